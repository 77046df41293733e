"""Token counts with a cache of digests: each distinct content is encoded once, ever.

The cache is a Parquet folder of ``(tokenizer, content, n_tokens)``, where both
keys are digests. A run joins the digests of its texts to the cache, encodes
one text of each content that is missing, appends those counts, and joins again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tokens
from nearbite.llm.tables import read
from nearbite.session import scratch_path

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def single_spaces(text: Column) -> Column:
    """White space runs as one space; for tokenizers that drop white space this keeps every count."""
    return F.regexp_replace(text, r"[\s\x{85}\p{Z}]+", " ")


def count_tokens(
    docs: DataFrame,
    spec: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, adding unseen contents to ``cache_dir``.

    ``spec`` is the tokenizer file's JSON text. ``normalise`` must not change any
    count; contents that it makes equal share one cache entry. Null texts count
    as empty and have no tokens. Repeated rows and ids each keep their row; other
    columns of ``docs`` are ignored. Two runs that append the same content leave
    equal entries, which are read as one.
    """
    spark = docs.sparkSession
    version = tokens.spec_digest(spec)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(normalise(text), 256))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("content"))
    # Digests are needed before and after the counting; stored, they are computed once.
    keyed_path = scratch_path(spark, "digests")
    keyed.write.parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)
    one_each = keyed.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    missing = one_each.join(_stored(spark, cache_dir, version), "content", "left_anti")
    texts = docs.select("doc_id", text.alias("text"), digest.alias("content"))
    # The few key columns are the hashed side, so texts stream past without being sorted.
    unseen = texts.join(
        missing.withColumnRenamed("content", "key").hint("shuffle_hash"),
        (F.col("content") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first_id")),
        "left_semi",
    )
    counted = unseen.select("content", "text").mapInArrow(_counter(spec), "content binary, n_tokens long")
    counted = counted.dropDuplicates(["content"])  # repeated rows are encoded together
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    return keyed.join(_stored(spark, cache_dir, version), "content", "left").select("doc_id", "n_bytes", "n_tokens")


def _stored(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA).drop("tokenizer")
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _counter(spec: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(spec)
        for batch in batches:
            counts = [len(ids) // 4 for group in tokens.in_groups(batch["text"].to_pylist()) for ids in encoder.encode(group)]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return count


def document_token_counts(
    spark: SparkSession, tables_dir: str, cache_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Without ``cache_dir`` the counts start from an empty cache of their own.
    """
    spec = tokens.read_spec(tokens.tokenizer_file("word_bpe_49k.json"))
    cache_dir = cache_dir or scratch_path(spark, "token-counts")
    counts = count_tokens(read(spark, tables_dir, "documents"), spec, cache_dir, single_spaces)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
