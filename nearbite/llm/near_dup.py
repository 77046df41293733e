"""Near-duplicate documents by MinHash, with odd sketches to weed out candidates.

A document is its set of word shingles. Documents with equal sets form one
node. Nodes that agree in a whole band of MinHash samples are candidates. The
samples are also folded into an odd sketch, a bitmap in which every sample flips
one bit: the bits in which two sketches differ tell how many samples differ,
most precisely where similarity is high. Candidates that pass this test are
confirmed on their full sets.

Groups of copies may be huge, so a node is first compared with the smallest
nodes of its bands only. Bands whose nodes are then still in several groups are
compared in full across groups, in blocks of bounded size that return only
links that join groups. So no connection is lost and no list of pairs is made.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables
from nearbite.llm.components import connected_components
from nearbite.session import scratch_path

# Smallest nodes that each node is compared with at first.
_HUBS = 3
# Shingles in a block of a band: bounds the memory of a task.
_BLOCK = 1_000_000
_SAMPLES, _BITS = 192, 1024
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_SEEDS = _mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, A-Z lower-cased; fewer words are one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = _mix(runs * np.uint64(3) + hashes[k : len(words) - size + 1 + k])
    return np.unique(runs)


def samples(found: np.ndarray) -> np.ndarray:
    """The MinHash samples of a non-empty set."""
    least = np.full(_SAMPLES, ~np.uint64(0))
    for k in range(0, len(found), 512):
        mixed = found[k : k + 512, None] * _SEEDS
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=0))
    return least


def band_size(similarity: float) -> int:
    """The most samples a band can have if all bands together miss less than one in a million pairs this similar."""
    return next(n for n in (6, 5, 4, 3, 2, 1) if n == 1 or (1 - similarity**n) ** (_SAMPLES // n) < 1e-6)


def bands(least: np.ndarray, size: int) -> np.ndarray:
    """A hash for every band of ``size`` samples."""
    n = _SAMPLES // size
    keys = np.arange(n, dtype=np.uint64)
    for column in least[: n * size].reshape(n, size).T:
        keys = _mix(keys * np.uint64(3) + column)
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    bits = _mix(least + _SEEDS) % np.uint64(_BITS)
    parity = np.bincount(bits.astype(np.int64), minlength=_BITS).astype(np.uint8) & 1
    return np.packbits(parity).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Sketches of sets this similar differ in more bits less than once in a million pairs."""
    differing = 1 - similarity
    samples_off = _SAMPLES * differing + 5 * (_SAMPLES * differing * similarity) ** 0.5
    expected = _BITS / 2 * (1 - np.exp(-4 * samples_off / _BITS))
    return int(np.ceil(expected + 3 * (expected / 2) ** 0.5))


def _profiles(docs: DataFrame, size: int, in_band: int) -> DataFrame:
    """``doc_id, node, n_shingles, bands, sketch``; equal sets have equal nodes, empty ones null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, keys, sketches = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), size)
                least = samples(found) if len(found) else None
                nodes.append(_node(found) if len(found) else None)
                sizes.append(len(found))
                keys.append(None if least is None else bands(least, in_band))
                sketches.append(None if least is None else odd_sketch(least))
            longs = pa.list_(pa.int64())
            columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, longs), pa.array(sketches, longs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "node", "n_shingles", "bands", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, node long, n_shingles long, bands array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _node(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for k in range(0, len(texts), 500):
                found = [shingles(text, size) for text in texts[k : k + 500]]
                columns = [pa.array(map(_node, found), pa.int64()), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>")


def links_across(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a, b`` that join all components of these rows that have a link, and no more than that takes."""
    nodes = rows["node"].to_numpy()
    _, group, sizes = np.unique(rows["component"].to_numpy(), return_inverse=True, return_counts=True)
    links: list[tuple[int, int]] = []
    if len(sizes) > 1:
        # Bits of signed values would be counted differently.
        sketches = np.array(rows["sketch"].tolist(), np.int64).view(np.uint64)
        sets = [np.sort(s) for s in rows["shingles"]]
        limit = most_differing_bits(percent / 100)
        for k in np.flatnonzero(group != sizes.argmax()):
            others = np.flatnonzero(group != group[k])
            near = others[np.bitwise_count(sketches[others] ^ sketches[k]).sum(axis=1) <= limit]
            if not len(near):
                continue
            held = np.concatenate([sets[j] for j in near])
            found = sets[k][np.minimum(np.searchsorted(sets[k], held), len(sets[k]) - 1)] == held
            lengths = np.array([len(sets[j]) for j in near])
            common = np.add.reduceat(found, np.cumsum(lengths) - lengths, dtype=np.int64)
            linked = near[100 * common >= percent * (lengths + len(sets[k]) - common)]
            joined, first = np.unique(group[linked], return_index=True)
            links += [(int(nodes[k]), int(nodes[j])) for j in linked[first]]
            group[np.isin(group, joined)] = group[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if the intersection of their shingle sets is at least
    ``percent`` percent of the union. ``component_id`` is the smallest ``doc_id``
    reachable by links and ``kept`` says whether that is the document itself.
    Texts without words, null ones included, are linked with nothing. Equal rows
    have equal results, so all rows of a kept id are kept; rows without an id
    are kept if no row with one is reachable. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "minhash")
    _profiles(docs, size, band_size(percent / 100)).write.parquet(path)
    profiles = spark.read.parquet(path)
    keyed = profiles.where(F.col("node").isNotNull())
    in_band = keyed.select("node", F.explode("bands").alias("band")).distinct()
    hubs = in_band.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed_path = scratch_path(spark, "bands")
    in_band.join(hubs, "band").write.parquet(placed_path)
    placed = spark.read.parquet(placed_path)

    involved = placed.select("node").distinct()
    sketches = keyed.join(involved, "node", "left_semi").groupBy("node").agg(F.first("sketch").alias("sketch"), F.min("doc_id").alias("id"))
    sets_path = scratch_path(spark, "sets")
    one_each = sketches.select("id").distinct().hint("shuffle_hash")
    _sets(docs.join(one_each, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi"), size).write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)
    sketches = sketches.drop("id")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` whose sketches and full sets are similar enough."""
        for end in "ab":
            pairs = pairs.join(sketches.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
        pairs = pairs.where(_differing(F.col("sketch_a"), F.col("sketch_b")) <= most_differing_bits(percent / 100)).select("a", "b")
        for end in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
        common = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - common
        return pairs.where(100 * common >= percent * union).select("a", "b")

    links_path = scratch_path(spark, "links")
    nearest = placed.where("node != hub").groupBy("node").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
    stars = nearest.select(F.explode(F.slice("hubs", 1, _HUBS)).alias("a"), F.col("node").alias("b"))
    confirmed(stars).write.parquet(links_path)
    groups = connected_components(spark.read.parquet(links_path))

    grouped = placed.select("band", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("band")
    mixed = grouped.join(split, "band", "left_semi").join(sketches, "node").join(sets, "node")
    placed_in = mixed.join(
        mixed.groupBy("band").agg(F.ceil(F.sum(F.size("shingles")) / _BLOCK).cast("int").alias("blocks")), "band"
    ).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    copied = placed_in.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    copied = copied.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    across = copied.groupBy("band", "low", "high").applyInPandas(lambda rows: links_across(rows, percent), "a long, b long")
    across.distinct().write.mode("append").parquet(links_path)
    groups = connected_components(spark.read.parquet(links_path))
    return _labelled(profiles.select("doc_id", "n_shingles", "node"), groups, "doc_id")


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ."""
    bits = [F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(_BITS // 64)]
    return functools.reduce(lambda x, y: x + y, bits)


def _labelled(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the smallest ``key`` of their node's component instead of the node."""
    joined = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node")
    least = joined.where("component is not null").groupBy("component").agg(F.min(key).alias("least"))
    labelled = joined.join(least, "component", "left").withColumn("component_id", F.coalesce("least", key))
    return labelled.drop("component", "least").withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"), size=3, percent=85)
