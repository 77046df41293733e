"""Phrases of a corpus whose words belong together, found by sampling first and counting exactly afterwards.

A sample proposes phrases that may be frequent. A pass over all texts then
counts these and their border: every phrase whose own parts, one word shorter, were
proposed. If a phrase of the border turns out frequent, longer ones around it were
not looked at yet, so the pass is repeated for just those, until none is left.

These passes count hashes, packed into arrays, since most phrases of the border are
rare. Equal hashes can only raise a count, so no frequent phrase is lost. A last pass
counts the phrases themselves whose hash was frequent. Between passes sets of hashes
travel as bitmaps of fixed size. A phrase that one holds by accident is only counted
in vain, so results are exact and complete however full it gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbite.llm import tables, words
from nearbite.session import scratch_path

MIN_COUNT, LONGEST, TOP = 30, 4, 2000
# A longer phrase that covers this percentage of a phrase's occurrences stands for it.
COVERED = 80
SCALE = 2_000_000
# One text in so many is sampled; phrases that the sample has twice are proposed.
SAMPLE, SAMPLE_COUNT = 8, 2
# Hashes that a task gathers before it sends them on, and bytes of text whose hashes one task merges.
GATHERED, MERGED_BYTES = 4_000_000, 32_000_000
_CLASS = np.zeros(256, np.uint8)  # 0: part of a word, 1: between words, 2: between pieces of text
_CLASS[[0x20, 0x09]] = 1
_CLASS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
# A hash's upper 32 bits choose two of a bitmap's 2**27 bits: directly, and after this multiplication.
_BITMAP_BITS, _SPREAD = 27, 1540483477


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    upper = hashes >> np.uint64(32)
    found = np.ones(len(hashes), bool)
    for bits in (upper, upper * np.uint64(_SPREAD) & np.uint64(0xFFFFFFFF)):
        place = bits >> np.uint64(32 - _BITMAP_BITS)
        found &= (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _bitmap(found: DataFrame, earlier: bytes | None = None) -> bytes:
    """The 16 MB bitmap of all ``hash`` in ``found`` and of ``earlier``; executors put its words together."""
    bits = ("upper", f"(upper * {_SPREAD}L) & 4294967295L")
    places = found.select(F.expr("shiftrightunsigned(hash, 32)").alias("upper"))
    places = places.select(F.explode(F.array(*(F.shiftright(F.expr(b), 32 - _BITMAP_BITS) for b in bits))).alias("place"))
    rows = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    bitmap = np.frombuffer(earlier, np.uint64).copy() if earlier else np.zeros(1 << (_BITMAP_BITS - 6), np.uint64)
    bitmap[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return bitmap.tobytes()


class _Words:
    """The words of a group of texts in one language, and hashes of the phrases that start at each."""

    def __init__(self, lang: str, data: np.ndarray, texts: np.ndarray):
        data = words.LOWER[data]
        kind = _CLASS[data]
        starts, self.codes, self.vocabulary = words.cut(data, kind == 0, texts)
        self.pieces = np.cumsum(kind == 2)[starts] + np.searchsorted(texts[1:-1], starts, "right")
        seed = xxhash.xxh3_64_intdigest(lang)
        distinct = (xxhash.xxh3_64_intdigest(w, seed) for w in self.vocabulary.to_pylist())
        self.single = np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.codes]

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: hashes by first word, and whether the phrase stays within a piece of text."""
        hashes = self.single
        for size in range(1, LONGEST + 1):
            if size > 1:
                hashes = _mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.single[size - 1 :])
            yield size, hashes, self.pieces[size - 1 :] == self.pieces[: len(hashes)]


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        for _, data, texts in words.groups(batch["text"].filter(pc.equal(batch["lang"], lang))):
            found = _Words(lang, data, texts)
            if len(found.codes):
                yield lang, found


def _read(bitmap: Broadcast | None) -> np.ndarray | None:
    return None if bitmap is None else np.frombuffer(bitmap.value, np.uint64)


def _merge(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, n = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(joined)
    joined = joined[order]
    first = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]]))
    return joined[first], np.add.reduceat(n[order], first)


def _frequent_hashes(texts: DataFrame, parts: int, min_count: int, listed: Broadcast | None = None, before: Broadcast | None = None) -> DataFrame:
    """``words, hash, listed`` of phrases with at least ``min_count`` occurrences, rarely some with fewer.

    Counts those whose parts ``listed`` holds and ``before`` didn't, or all without ``listed``.
    Hashes are cut to 32 bits more than it takes to number the ``parts``, a power of two.
    """
    part_bits = parts.bit_length() - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = _read(listed), _read(before)
        gathered: dict[int, list] = {size: [] for size in range(1, LONGEST + 1)}

        def packed() -> Iterator[pa.RecordBatch]:
            for size, found in gathered.items():
                if found:
                    hashes, n = _merge(*zip(*found, strict=True))
                    cuts = np.searchsorted(hashes, np.arange(1, parts, dtype=np.uint64) << np.uint64(32))
                    rows = [(p, h.astype("<u4").tobytes(), c.astype("<u4").tobytes()) for p, (h, c) in enumerate(zip(np.split(hashes, cuts), np.split(n, cuts), strict=True)) if len(h)]
                    columns = [pa.array([size] * len(rows), pa.int32()), *map(pa.array, zip(*rows, strict=True))]
                    columns[1] = columns[1].cast(pa.int32())
                    yield pa.RecordBatch.from_arrays(columns, ["words", "part", "hashes", "counts"])
                    found.clear()

        held = 0
        for batch in batches:
            for _, group in _groups(batch):
                in_new = in_old = None
                for size, hashes, whole in group.phrases():
                    due = whole if size > 1 or before is None else np.zeros(len(hashes), bool)
                    if size > 1 and new is not None:
                        due = due & in_new[:-1] & in_new[1:]
                        if old is not None:
                            due &= ~(in_old[:-1] & in_old[1:])
                    if size < LONGEST:
                        in_new = None if new is None else _holds(new, hashes)
                        in_old = None if old is None else _holds(old, hashes)
                    if due.any():
                        distinct, n = np.unique(hashes[due] >> np.uint64(32 - part_bits), return_counts=True)
                        gathered[size].append((distinct, n))
                        held += len(distinct)
                if held > GATHERED:
                    yield from packed()
                    held = 0
        yield from packed()

    def merge(rows: pa.Table) -> pa.Table:
        size, part = rows["words"][0].as_py(), rows["part"][0].as_py()
        hashes, n = _merge(*([np.frombuffer(b, "<u4").astype(kind) for b in rows[c].to_pylist()] for c, kind in (("hashes", np.uint32), ("counts", np.int64))))
        frequent = (hashes[n >= min_count].astype(np.uint64) | np.uint64(part << 32)) << np.uint64(32 - part_bits)
        known = np.zeros(len(frequent), bool) if listed is None else _holds(_read(listed), frequent)
        return pa.table({"words": pa.array(np.full(len(frequent), size, np.int32)), "hash": frequent.view(np.int64), "listed": known})

    arrays = texts.mapInArrow(count, "words int, part int, hashes binary, counts binary")
    return arrays.groupBy("words", "part").applyInArrow(merge, "words int, hash long, listed boolean")


def _packed_counts(texts: DataFrame, parts: int, frequent: Broadcast) -> DataFrame:
    """``lang, words, part, phrases, counts`` of the phrases whose hash ``frequent`` holds, many to a row.

    Equal phrases are always in the same of the ``parts``, a power of two. The empty phrase counts all words.
    """
    part_bits = parts.bit_length() - 1
    names = ["lang", "words", "part", "phrases", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = _read(frequent)

        def packed(lang: str, size: int, part: np.ndarray, starts: np.ndarray, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            offsets = pa.array(np.append(starts, len(n)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, column) for column in (phrases.cast(pa.string()), pa.array(n, pa.int64()))]
            rows = len(starts)
            return pa.RecordBatch.from_arrays([pa.array([lang] * rows, pa.string()), pa.array([size] * rows, pa.int32()), pa.array(part, pa.int32()), *lists], names)

        for rows in batches:
            for lang, group in _groups(rows):
                yield packed(lang, 0, np.array([0]), np.array([0]), pa.array([""]), np.array([len(group.codes)]))
                for size, hashes, whole in group.phrases():
                    places = np.flatnonzero(whole & _holds(bitmap, hashes))
                    distinct, first, n = np.unique(hashes[places], return_index=True, return_counts=True)
                    if len(distinct):
                        words_of = [group.vocabulary.take(pa.array(group.codes[places[first] + k])) for k in range(size)]
                        phrases = pc.binary_join_element_wise(*words_of, pa.scalar(" ", pa.large_string()))
                        # Hashes are in order, so those of a part, which have the same upper bits, are neighbours.
                        part, starts = np.unique(distinct >> np.uint64(32) >> np.uint64(32 - part_bits), return_index=True)
                        yield packed(lang, size, part, starts, phrases, n)

    return texts.mapInArrow(count, "lang string, words int, part int, phrases array<string>, counts array<long>")


def _counts(texts: DataFrame, parts: int, frequent: Broadcast) -> DataFrame:
    """``lang, phrase, words, n`` of the phrases whose hash ``frequent`` holds; the empty phrase counts all words."""

    def merge(rows: pa.Table) -> pa.Table:
        lang, size = rows["lang"][0], rows["words"][0]
        listed = pa.table({"phrase": pc.list_flatten(rows["phrases"]).cast(pa.large_string()), "n": pc.list_flatten(rows["counts"])})
        found = listed.group_by("phrase").aggregate([("n", "sum")])
        columns = [pa.repeat(lang, len(found)), found["phrase"].cast(pa.string()), pa.repeat(size, len(found)), found["n_sum"]]
        return pa.table(columns, ["lang", "phrase", "words", "n"])

    packed = _packed_counts(texts, parts, frequent)
    return packed.groupBy("lang", "words", "part").applyInArrow(merge, "lang string, phrase string, words int, n long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: int = SAMPLE) -> DataFrame:
    """``lang, phrase, words, n``: exact counts of phrases of up to four words with at least ``min_count`` occurrences.

    A-Z are lower-cased. Words stand between blanks and tabs, phrases never cross
    ``.,;:!?`` or a line's end. Each language is counted by itself, a null one as
    ``und``. The empty phrase has the number of all words. Null texts hold none.
    """
    spark, share = docs.sparkSession, docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 1 << (size // MERGED_BYTES).bit_length()
    proposed = _frequent_hashes(texts.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0), parts, SAMPLE_COUNT)
    listed, before, passes = _bitmap(proposed), None, []
    while True:
        path = scratch_path(spark, "phrase-hashes")
        _frequent_hashes(texts, parts, min_count, share(listed), before and share(before)).write.parquet(path)
        passes.append(spark.read.parquet(path))
        missed = passes[-1].where(~F.col("listed") & (F.col("words") < LONGEST))
        if missed.isEmpty():
            break
        listed, before = _bitmap(missed, listed), listed
    path = scratch_path(spark, "phrases")
    counted = _counts(texts, parts, share(_bitmap(reduce(DataFrame.union, passes))))
    counted.where((F.col("n") >= min_count) | (F.col("words") == 0)).write.parquet(path)
    return spark.read.parquet(path)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, sample: int = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words with ``a`` occurrences is cut in two where its
    parts, with ``l`` and ``r`` occurrences, hold together least. Its score is the
    share of the parts' occurrences in which they meet, in millionths. Phrases
    that mostly occur inside a longer one are left out. ``n`` is the number of words.
    """
    counts = frequent_phrases(docs, min_count, sample)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("first"), part(k + 1, F.col("words") - k).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    wide = "decimal(38,0)"  # products may pass 64 bits
    score = F.expr(f"CAST(CAST({SCALE} AS decimal(8,0)) * CAST(a AS decimal(19,0)) AS {wide}) div (CAST(l AS {wide}) + r)")
    weakest = cuts.select("lang", "phrase", F.struct(score.alias("score"), "k", "a", "l", "r").alias("cut"))
    scored = weakest.groupBy("lang", "phrase").agg(F.min("cut").alias("cut")).select("lang", "phrase", "cut.*")

    longer = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    longer = longer.groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("covered"))
    alone = F.col("covered").isNull() | (100 * F.col("covered").cast("decimal(19,0)") < COVERED * F.col("a").cast("decimal(19,0)"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(alone)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language in all documents."""
    return collocations(tables.read(spark, tables_dir, "documents"))
