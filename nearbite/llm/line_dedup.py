"""Removal of passages that a corpus repeats, wherever in a line they start or end.

A passage is a run of at least ``min_words`` consecutive words. Its first
occurrence, in order of document id and place, stays; later ones are deleted. In the
same document a later one starts after the first ``min_words`` words of the first.
Winnowing finds them without comparing every run with every other: each stretch
of ``min_words`` words contributes the smallest hash of its shorter word groups
as a fingerprint, so equal stretches are bound to share one. Only stretches whose
fingerprint occurs more than once are compared, each by a hash of all its words.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables
from nearbite.session import scratch_path

MIN_WORDS = 50
# Fewer words than this of a line next to repeated whole lines are equal by chance, such as its first "The".
MIN_PART = 5
# Keys up to this size go to the texts; beyond it the texts are shuffled to them.
BROADCAST_BYTES = 64_000_000
_WORD = re.compile(r"\S+")
_BASE = 0x9E3779B97F4A7C15
_EVERYTHING = -1


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``size`` neighbours, by doubling."""
    span = 1
    while 2 * span <= size:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - size + span], values[size - span :])


def _hashes(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word groups, of all stretches of ``min_words`` words, and the fingerprint of each stretch."""
    words = text.split()
    n, group = len(words), (min_words + 1) // 2
    if n < min_words:
        return (np.empty(0, np.int64),) * 3
    powers, inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n) * powers, out=sums[1:])

    def rolling(size: int) -> np.ndarray:
        mixed = (sums[size:] - sums[:-size]) * inverse[: n - size + 1]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)

    groups = rolling(group)
    return groups, rolling(min_words), _extreme(groups, min_words - group + 1, np.minimum)


def _picked(text: str, min_words: int) -> np.ndarray:
    """Fingerprints of a text; one that it has at several places comes twice."""
    groups, _, least = _hashes(text, min_words)
    if not len(least):
        return least
    size = len(groups) - len(least) + 1
    padded = np.pad(least, size - 1, constant_values=np.iinfo(np.int64).min)
    prints, places = np.unique(groups[groups == _extreme(padded, size, np.maximum)], return_counts=True)
    return np.repeat(prints, np.minimum(places, 2))


def _sized(keys: DataFrame, numbers: str) -> DataFrame:
    """``keys``, a stored table with an array ``numbers``, broadcast to all texts if its measured size allows it."""
    size = keys.agg(F.sum(8 * F.size(numbers) + 64)).first()[0] or 0
    return F.broadcast(keys) if size <= BROADCAST_BYTES else keys.hint("shuffle_hash")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, digest, starts``: where repeated stretches of ``min_words`` words start, -1 if all words are repeats.

    Of each run of overlapping stretches, ``starts`` has the first word of the first and of the last one.

    ``digest`` is ``xxhash64`` of the text. Rows equal in both count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            bodies = [xxhash.xxh3_64_intdigest(" ".join(text.as_py().split())) - (1 << 63) for text in texts]
            picked = pa.array([_picked(text.as_py(), min_words) for text in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.array(bodies, pa.int64()), picked], ["doc_id", "digest", "body", "picked"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (text, prints) in enumerate(zip(batch["text"], batch["prints"], strict=True)):
                _, whole, least = _hashes(text.as_py(), min_words)
                starts = np.flatnonzero(np.isin(least, prints.values.to_numpy()))
                row = pa.array(np.full(len(starts), k))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["digest"].take(row), pa.array(whole[starts]), pa.array(starts, pa.int32())],
                    ["doc_id", "digest", "content", "start"],
                )

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "passages")
    keyed = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("digest"), "text")
    keyed.mapInArrow(profile, f"doc_id {kind}, digest long, body long, picked array<long>").write.parquet(path)
    profiles = spark.read.parquet(path).where("size(picked) > 0")

    # Of texts with the same words only the first is compared with others; the rest are repeats as a whole.
    place = F.struct("doc_id", "digest")
    firsts = profiles.groupBy("body").agg(F.min(place).alias("first"), F.min_by("picked", place).alias("picked"))
    copies = profiles.select("doc_id", "digest", "body").distinct().join(firsts.select("body", "first"), "body").where(place > F.col("first"))
    picked = firsts.select("first", F.explode("picked").alias("print"))
    shared = picked.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    hits = picked.join(shared, "print", "left_semi").groupBy("first").agg(F.collect_set("print").alias("prints"))
    hits_path = scratch_path(spark, "shared-prints")
    hits.select(F.col("first.doc_id").alias("id"), F.col("first.digest").alias("d"), "prints").write.parquet(hits_path)
    hits = _sized(spark.read.parquet(hits_path), "prints")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d"))
    around = keyed.join(hits, same).select("doc_id", "digest", "text", "prints")
    found_path = scratch_path(spark, "stretches")
    around.mapInArrow(stretches, f"doc_id {kind}, digest long, content long, start int").write.parquet(found_path)
    # Rows equal in id and text give the same places.
    found = spark.read.parquet(found_path).withColumn("place", F.struct("doc_id", "digest", "start"))
    original = found.groupBy("content").agg(F.min("place").alias("original"), F.max("place").alias("last")).where("last > original")
    overlaps = F.col("doc_id").eqNullSafe(F.col("original.doc_id")) & (F.col("digest") == F.col("original.digest")) & (F.col("start") < F.col("original.start") + min_words)
    later = found.join(original.drop("last"), "content").where((F.col("place") > F.col("original")) & ~overlaps)
    every = later.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("start")).alias("every"))
    firsts = F.filter("every", lambda x, k: (k == 0) | (x - F.get("every", k - 1) >= min_words))
    lasts = F.filter("every", lambda x, k: (k == F.size("every") - 1) | (F.get("every", k + 1) - x >= min_words))
    starts = every.select("doc_id", "digest", F.flatten(F.zip_with(firsts, lasts, lambda a, b: F.array(a, b))).alias("starts"))
    return starts.unionByName(copies.select("doc_id", "digest", F.array(F.lit(_EVERYTHING)).alias("starts")))


def _runs(starts: list[int], lines: list[int], n: int, min_words: int) -> list[tuple[int, int]]:
    """Words ``(first, end)`` to delete; ``lines`` has the first word of each line that isn't blank, and ``n``."""
    if starts[0] == _EVERYTHING:
        return [(0, n)]
    runs = [[first, last + min_words] for first, last in zip(starts[::2], starts[1::2], strict=True)]
    for run in runs:
        first, end = run
        opening, closing = lines[bisect_left(lines, first)], lines[bisect_right(lines, end) - 1]
        if end - closing < MIN_PART and closing - first >= min_words:
            run[1] = end = closing
        if opening - first < MIN_PART and end - opening >= min_words:
            run[0] = opening
    return [(first, end) for first, end in runs]


def _without(text: str, starts: list[int], min_words: int) -> tuple[str, list[int]]:
    """The text without its repeated passages, and the numbers of the lines that lost words or went."""
    lines = text.split("\n")
    places = [[m.span() for m in _WORD.finditer(line)] for line in lines]
    offsets = [0, *accumulate(map(len, places))]
    gone, inside = np.zeros(offsets[-1], bool), np.zeros(offsets[-1] + 1, bool)
    for first, end in _runs(starts, sorted({*offsets}), offsets[-1], min_words):
        gone[first:end] = inside[first + 1 : end] = True
    kept, changed = [], []
    for k, (line, words) in enumerate(zip(lines, places, strict=True)):
        marks = gone[offsets[k] : offsets[k + 1]]
        if not (marks.any() if words else inside[offsets[k]]):
            kept.append(line)
            continue
        changed.append(k)
        if not marks.all():
            edges = np.flatnonzero(np.diff(np.concatenate(([True], marks, [True])).astype(np.int8))).tolist()
            pieces = zip(edges[::2], edges[1::2], strict=True)
            kept.append(" ".join(line[words[a][0] if a else 0 : words[b - 1][1] if b < len(words) else None] for a, b in pieces))
    return "\n".join(kept), changed


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages deleted from ``text``, and ``removed_lines`` last: the lines they were in.

    White space between words does not matter. Lines that lose all words go, and
    blank lines inside a passage with them; of other lines the rest stays. Null and
    empty texts stay as they are. Exact copies of a document lose all their words if
    they have enough for a passage; rows equal in id and text count as one document.
    """

    @F.pandas_udf("text string, lines array<int>")
    def without(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        cut = [(None, None) if s is None else _without(t, list(s), min_words) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame(cut, columns=["text", "lines"])

    docs = docs.drop("removed_lines")
    path = scratch_path(docs.sparkSession, "repeats")
    repeated_passages(docs, min_words).withColumnsRenamed({"doc_id": "_id", "digest": "_digest", "starts": "_starts"}).write.parquet(path)
    repeats = _sized(docs.sparkSession.read.parquet(path), "_starts")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    joined = docs.join(repeats, same, "left").drop("_id", "_digest")
    cut = joined.withColumn("_cut", without(F.when(F.col("_starts").isNotNull(), F.col("text")), "_starts"))
    text = F.when(F.col("_starts").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    return cut.withColumn("text", text).withColumn("removed_lines", F.col("_cut.lines")).drop("_cut", "_starts")


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one already has."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
