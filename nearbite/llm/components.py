"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.session import freeze


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of an edge ``(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes, after a logarithmic number of
    rounds in practice. The large star links a node's larger neighbours to its
    smallest one, the small star does so with the smaller ones. Every round is
    checkpointed, and neighbours are never gathered in one row.
    """
    links = freeze(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, both["a"] == least["u"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, large["a"] == least["u"])
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        links = freeze(small.where("a != b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
