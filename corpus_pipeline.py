"""Clean a text corpus and encode it: each stage works on what the one before kept.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``,
where ``docs`` has the columns of the ``documents`` table, and returns a DataFrame;
all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import bpe, decontaminate, line_dedup, near_dup, tables, tokens, toxicity
from nearbite.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less than half likely to be toxic."""
    model = toxicity.fit(docs, tables.read(spark, tables_dir, "labels"), F.lit(True))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; ``n_chars`` follows the text.

    Documents that lose all their words go.
    """
    cleaned = line_dedup.remove_repeated_lines(docs).where(F.col("removed_lines").isNull() | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("removed_lines").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Documents are told apart by id and text, so an id that different texts share, or
    none at all, does no harm. Of rows equal in both one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    keyed = docs.withColumn("_key", key)
    path = scratch_path(spark, "near-duplicates")
    groups = near_dup.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_key"))
    groups.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").write.parquet(path)
    found = spark.read.parquet(path)
    single = keyed.join(found.select("_key").hint("shuffle_hash"), "_key", "left_anti")
    repeated = keyed.join(found.where("kept").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_contaminated(docs, tables.read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents."""
    spec = tokens.read_spec(tokens.tokenizer_file("word_bpe_49k.json"))
    # The same workers serve the other stages, which need the memory.
    return bpe.encode_and_decode(docs, spec, keep_encoder=False).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result stored before the next reads it."""
    docs = tables.read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
