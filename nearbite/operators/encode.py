"""Dense integer id dictionaries, built without a global window or driver-side labels.

A dictionary maps every distinct non-null key to an id 0..n-1 in a chosen
order. The keys are range-partitioned and sorted inside partitions; each
row's position is its partition offset plus its index within the partition.
Offsets come from a per-partition count (one number per partition, the only
thing the driver sees), so no single task or the driver ever holds the keys. The positioned keys are
checkpointed because range boundaries are sampled and partition positions
must not change between the count and the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.session import freeze

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def dense_ids(
    keys: DataFrame,
    order_by: list[Column],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``keys`` 0..n-1 in ``order_by`` order (which must be total).

    ``keys`` must already hold one row per key. Returns its columns plus ``id_col``
    as an int.
    """
    spark = keys.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
    positioned = freeze(ranged.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _POSITION_BITS).cast("int")
    # One count per partition: bounded by the partition count, not by the data.
    sizes = dict(
        positioned.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), part + 1)
    return positioned.select(
        *[F.col(c) for c in keys.columns],
        (offset + F.col("_pos").bitwiseAND(F.lit(_POSITION_MASK))).cast("int").alias(id_col),
    )


def sorted_dictionary(
    df: DataFrame, key: str, id_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Dictionary of ``key``: ids in ascending code-point order of the key.

    Equals ``dense_rank() - 1`` over the key; null keys get no id.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return dense_ids(keys, [F.col(key).asc()], id_col, num_partitions)


def frequency_dictionary(
    df: DataFrame,
    key: str,
    id_col: str,
    count_col: str = "rows",
    num_partitions: int | None = None,
) -> DataFrame:
    """Dictionary of ``key``: most frequent key first, ties by key in code-point order.

    Follows ``StringIndexer(stringOrderType='frequencyDesc')`` semantics without
    holding the labels on the driver. Null keys get no id. Returns
    ``key, count_col, id_col``.
    """
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    return dense_ids(
        counts, [F.col(count_col).desc(), F.col(key).asc()], id_col, num_partitions
    )


def encode(df: DataFrame, dictionary: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add ``id_col`` to ``df`` by an equi-join on ``key``; rows with unknown keys keep a null id."""
    return df.join(dictionary.select(key, id_col), on=key, how="left")


def decode(df: DataFrame, dictionary: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add the string ``key`` back to ``df`` by an equi-join on ``id_col``."""
    return df.join(dictionary.select(key, id_col), on=id_col, how="inner")
