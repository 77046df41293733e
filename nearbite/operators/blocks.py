"""Meetings of two large tables in groups of bounded size, for work that SQL expressions can't do."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_id: str,
    right_id: str,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    left_rows: int = 20_000,
    right_rows: int = 20_000,
) -> DataFrame:
    """Call ``work`` with blocks of ``left`` and ``right`` rows that have equal ``keys``.

    Every such pair of rows meets in exactly one call. A busy key is split by hashes
    of the two ids into blocks of about the given numbers of rows, and each block of
    one side meets each of the other, on as many tasks as there are meetings.
    """
    sizes = left.groupBy(*keys).agg(F.ceil(F.count("*") / left_rows).cast("int").alias("_rows"))
    sizes = sizes.join(right.groupBy(*keys).agg(F.ceil(F.count("*") / right_rows).cast("int").alias("_columns")), keys)

    def spread(table: DataFrame, row_id: str, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        placed = table.join(sizes, keys).withColumn(own, F.pmod(F.xxhash64(row_id), F.col(own_count)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1))).drop("_rows", "_columns")

    groups = [*keys, "_row", "_column"]
    blocks = spread(left, left_id, "_row", "_rows", "_column", "_columns").groupBy(*groups)
    return blocks.cogroup(spread(right, right_id, "_column", "_columns", "_row", "_rows").groupBy(*groups)).applyInArrow(work, schema)
