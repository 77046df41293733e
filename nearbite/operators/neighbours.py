"""Approximate nearest neighbours by cosine: an inverted file over cells of similar vectors.

Cell centres are learned from a bounded sample; every vector is then stored in its
nearest cell. A vector looks for neighbours in the ``probes`` cells nearest to it. With
n vectors there are about sqrt(n) / 4 cells, so the work grows with n ** 1.5, and small
tables are searched in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearbite.operators.blocks import meet
from nearbite.session import freeze

SAMPLE_ROWS = 100_000
PROBES = 8


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long number lists as a matrix."""
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def most_similar(vectors: DataFrame, key: str, k: int, cells: int | None = None, probes: int = PROBES) -> DataFrame:
    """``key, rank, similar, similarity``: up to ``k`` other vectors with the greatest cosine, best first.

    ``vectors`` has distinct ``key`` strings and ``features``; vectors of length zero take
    no part. Everyone gets ``k`` rows if that many others exist: those whose cells hold
    fewer look in twice as many.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    units = vectors.select(key, norm.alias("norm"), "features").where("norm > 0")
    units = freeze(units.select(key, F.transform("features", lambda x: x.cast("double") / F.col("norm")).alias("unit")))
    n = units.count()
    wanted = min(k, n - 1)
    empty = units.sparkSession.createDataFrame([], f"{key} string, rank int, similar string, similarity double")
    if wanted < 1:
        return empty
    cells = cells or math.ceil(math.sqrt(n) / 4)
    sample = units.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < math.ceil((1 << 20) * min(1.0, SAMPLE_ROWS / n)))
    model = KMeans(k=max(2, cells), seed=42, maxIter=10).fit(sample.select(array_to_vector("unit").alias("features")))
    centres = np.stack(model.clusterCenters())
    squares = (centres**2).sum(axis=1)

    def in_cells(rows: DataFrame, count: int) -> DataFrame:
        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    order = np.argsort(squares - 2 * matrix(batch["unit"]) @ centres.T, axis=1)[:, :count]
                    row = pa.array(np.repeat(np.arange(len(batch)), order.shape[1]))
                    columns = [pa.array(order.ravel().astype(np.int32)), batch[key].take(row), batch["unit"].take(row)]
                    yield pa.RecordBatch.from_arrays(columns, ["cell", key, "unit"])

        return rows.mapInArrow(nearest, f"cell int, {key} string, unit array<double>")

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        names, others = asked[key].to_numpy(), stored[key].to_numpy()
        out = []
        if len(names) and len(others):
            x, y = matrix(asked["unit"]), matrix(stored["unit"])
            for at in range(0, len(names), 500):
                # Rounded, so that both directions of a pair and equal vectors agree to the last digit.
                close = np.round(x[at : at + 500] @ y.T, 12)
                close[names[at : at + 500, None] == others] = -2
                best = np.argpartition(-close, min(k, len(others)) - 1, axis=1)[:, :k]
                out.append((np.repeat(names[at : at + 500], best.shape[1]), others[best.ravel()], np.take_along_axis(close, best, axis=1).ravel()))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        found = pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()), strict=True)], [key, "similar", "similarity"])
        return found.filter(pa.compute.greater(found["similarity"], -1.5))

    stored = freeze(in_cells(units, 1))
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), "similar")
    pending, done = units, []
    while True:
        found = meet(in_cells(pending, probes), stored, ["cell"], key, key, compare, f"{key} string, similar string, similarity double")
        found = found.withColumn("similarity", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "similarity")))
        ranked = freeze(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        full = ranked.where(F.col("rank") == wanted).select(key)
        done.append(ranked.join(full, key, "left_semi"))
        pending = pending.join(full, key, "left_anti")
        if probes >= len(centres) or pending.isEmpty():
            break
        probes *= 2
    for part in done:
        empty = empty.unionByName(part)
    return empty
