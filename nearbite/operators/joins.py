"""Joins of a large fact table against a derived key table, broadcast only after measuring it.

Key tables here (nearby restaurants, restaurant ids, requesting users,
dictionaries) are results of filters whose size depends on the data, so a
static size estimate from file statistics can be wrong either way. The key
side is measured first (a cheap job over the small side) and broadcast only
when its values take at most ``max_broadcast_bytes``; otherwise the join
shuffles, and adaptive execution splits any partition swollen by a hot key.
Broadcasting keeps the large side (reviews) from being shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearbite.session import freeze

DEFAULT_BROADCAST_BYTES = 64 << 20
# A key is frequent if it holds more than one in this many rows, so there are never more frequent keys than this.
FREQUENT_SHARE = 10_000


def _value_bytes(field: T.StructField) -> Column:
    name = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 16
    if isinstance(field.dataType, T.ArrayType):
        return F.greatest(F.size(name), F.lit(0)) * 8 + 16
    return F.lit(8)


def measured_bytes(table: DataFrame) -> int:
    """What the rows of a table of numbers, strings and number arrays take in memory, roughly."""
    width = sum((_value_bytes(f) for f in table.schema.fields), F.lit(16))
    return table.agg(F.sum(width.cast("long"))).first()[0] or 0


def keyed_join(
    big: DataFrame,
    keys: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``big.join(keys, on, how)``, broadcasting ``keys`` only below a measured size."""
    side = F.broadcast(keys) if measured_bytes(keys) <= max_broadcast_bytes else keys
    return big.join(side, on=on, how=how)


def join_totals(rows: DataFrame, key: str, *totals: Column, partitions: int | None = None) -> DataFrame:
    """``rows`` with aggregates over all rows of equal ``key`` added; rows with a null key are left out.

    Frequent keys, of which there can only be ``FREQUENT_SHARE``, have their totals
    broadcast, so that their rows stay where they are. Only rows of rarer keys are
    shuffled, into ``partitions`` parts if given. ``rows`` is read three times and
    should be a stored table.
    """
    summed = freeze(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"), *totals))
    is_frequent = F.col("_rows") * FREQUENT_SHARE > (summed.agg(F.sum("_rows")).first()[0] or 0)
    frequent, rare = summed.where(is_frequent).drop("_rows"), summed.where(~is_frequent).drop("_rows")
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    others = (others.repartition(partitions, key) if partitions else others).join(rare, key)
    return rows.join(F.broadcast(frequent), key).unionByName(others)
