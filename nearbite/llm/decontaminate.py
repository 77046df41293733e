"""Benchmark passages in a training corpus, found even where words were exchanged.

Spaced seeds are masks over consecutive words that look only at some of them.
A changed word spoils the seeds that look at it and no others. Seeds of all
benchmark items are joined with those of all documents; hits on one diagonal,
that is, with the same distance between the places in item and document, cover
the words that both share there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables
from nearbite.operators.joins import keyed_join
from nearbite.session import scratch_path

# Places that each mask looks at, out of SPAN consecutive words.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 3, 4, 6))
SPAN = 8
# Inserted or missing words shift the rest of an item by at most this much within a match.
SHIFT = 8


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words; case and everything but letters, digits and marks are ignored."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, keys: list[str], place: str) -> DataFrame:
    """A row for every mask at every place of the array column ``hashes``."""
    shifted = [F.slice("hashes", k + 1, F.greatest(F.size("hashes") - SPAN + 1, F.lit(0))).alias(f"w{k}") for k in range(SPAN)]
    places = rows.where(F.size("hashes") >= SPAN).select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias(place, "w"))
    seeds = F.array(*(F.xxhash64(F.lit(m), *(F.col(f"w.w{k}") for k in mask)) for m, mask in enumerate(MASKS)))
    return places.select(*keys, place, F.posexplode(seeds).alias("mask", "seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``doc_id, digest, item_id, shared_words, overlap`` for documents that hold a benchmark item.

    Where seeds agree, the words around them are compared one by one. ``overlap`` is the
    part of the item's words that one stretch of the document has in place, shifted by up
    to ``SHIFT`` words where seeds show it; it is at least ``share``. ``digest`` is
    ``xxhash64`` of the document's text. Of items with equal words the smallest id is named. Null texts and
    items of fewer than eight words match nothing. Rows equal in id and text are
    reported once; other columns are ignored.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") >= SPAN)
    items = items.groupBy("hashes").agg(F.min("item_id").alias("item_id"))
    wanted = _seeds(items.withColumn("n_words", F.size("hashes")), ["item_id", "n_words"], "item_place")
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), word_hashes(F.col("text")).alias("hashes"))
    found = keyed_join(_seeds(texts, ["doc_id", "digest"], "place").drop("mask"), wanted, "seed")
    start = F.col("place") - F.col("item_place")
    # Overlapping groups of 2 * SHIFT starts: any two at most SHIFT apart share one.
    groups = F.array(F.floor(start / (2 * SHIFT)) * 2 * SHIFT, F.floor((start + SHIFT) / (2 * SHIFT)) * 2 * SHIFT - SHIFT)
    hits = found.select("doc_id", "digest", "item_id", start.alias("start"), F.explode(groups).alias("group"))
    hits_path = scratch_path(docs.sparkSession, "benchmark-hits")
    hits.groupBy("doc_id", "digest", "item_id", "group").agg(F.collect_set("start").alias("starts")).write.parquet(hits_path)
    hits = docs.sparkSession.read.parquet(hits_path)

    holders = hits.select(F.col("doc_id").alias("id"), F.col("digest").alias("d")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("d"))
    holding = keyed_join(docs.select("doc_id", "text"), holders, same, "left_semi").dropDuplicates(["doc_id", "text"])
    holding = holding.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("d"), word_hashes(F.col("text")).alias("words"))
    around = hits.join(items, "item_id").join(holding, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")))
    in_place = F.filter("hashes", lambda word, at: F.exists("starts", lambda s: (s + at >= 0) & (F.get("words", s + at) == word)))
    compared = around.select("doc_id", "digest", "item_id", F.size("hashes").alias("n_words"), F.size(in_place).alias("shared_words"))
    best = compared.groupBy("doc_id", "digest", "item_id", "n_words").agg(F.max("shared_words").alias("shared_words"))
    overlap = F.col("shared_words") / F.col("n_words")
    return best.withColumn("overlap", overlap).where(F.col("overlap") >= share).drop("n_words")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = contaminated(docs, benchmark, share).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    return docs.join(found.hint("shuffle_hash"), same, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return contaminated(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark")).drop("digest")
