"""Near-duplicate vectors with a forest of random-projection trees.

Each tree splits space near the median along random directions, again and again.
Vectors in a narrow band around a split go to both sides, and several trees make
it all but certain that some leaf holds both of two neighbours. The band is the
narrower the deeper the trees get, so leaves and the copies of a vector stay about
as many however large the table is. Trees grow in rounds: leaves that are still
large are split again by a sample of their own rows. Within leaves, cosines are
exact. Leaves that can't be split are compared in blocks, so no task holds a whole one.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables
from nearbite.llm.components import connected_components
from nearbite.operators.blocks import meet
from nearbite.session import scratch_path

# COPIES: leaves of one tree that hold a vector, on average. SAMPLE: rows that decide over the splits of one leaf.
TREES, COPIES, LEAF, SAMPLE, BLOCK = 6, 2.0, 1_000, 2_000, 1_500
# A node whose vectors spread less than this many times as far as linked ones may lie apart isn't split.
TIGHT = 2.5

# A node is a leaf (number, whether it is still too large), or (direction, from, to, node below, node above).
Node = tuple


def overlap_of(rows: int, leaf: int = LEAF) -> float:
    """The share of a node's vectors that goes to both sides, so that ``rows`` vectors have ``COPIES`` copies in the end."""
    return COPIES ** (1 / max(1, math.ceil(math.log2(max(2.0, COPIES * rows / leaf))))) - 1


def fit_tree(sample: np.ndarray, inside: int, overlap: float, least: float, seed: int, leaf: int = LEAF) -> Node:
    """A tree for ``inside`` unit vectors, of which ``sample`` is a part, with leaves of up to ``leaf`` as far as the sample can tell."""
    rng, numbers = np.random.default_rng(seed), iter(range(1 << 62))
    reach = math.sqrt(max(0.0, 2 - 2 * least) / sample.shape[1])

    def grow(members: np.ndarray, expected: float, root: bool = False) -> Node:
        if expected <= leaf or len(members) < 64:
            return next(numbers), expected > leaf and not root
        directions = rng.normal(size=(4, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        projected = sample[members] @ directions.T
        widest = int(projected.std(axis=0).argmax())
        along = projected[:, widest]
        if along.std() < TIGHT * reach:
            return next(numbers), False
        low, high = np.quantile(along, (0.5 - overlap / 2, 0.5 + overlap / 2))
        below, above = members[along <= high], members[along >= low]
        sides = [grow(side, expected * len(side) / len(members)) for side in (below, above)]
        return directions[widest], float(low), float(high), *sides

    return grow(np.arange(len(sample)), inside, root=True)


def leaves_of(tree: Node, vectors: np.ndarray) -> list[tuple[int, int, bool]]:
    """``(row, leaf, too large)`` for every leaf that holds a row of ``vectors``."""
    found: list[tuple[int, int, bool]] = []

    def descend(node: Node, rows: np.ndarray) -> None:
        if len(node) == 2:
            found.extend((row, *node) for row in rows.tolist())
        elif len(rows):
            direction, low, high, below, above = node
            along = vectors[rows] @ direction
            descend(below, rows[along <= high])
            descend(above, rows[along >= low])

    descend(tree, np.arange(len(vectors)))
    return found


def place_in_leaves(nodes: DataFrame, least: float, leaf: int = LEAF, trees: int = TREES) -> DataFrame:
    """``node, leaf`` for the rows ``node, group, vector`` of ``nodes``; leaves hold vectors of one group.

    A group that fits into one leaf needs only one tree.
    """
    spark = nodes.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = scratch_path(spark, "leaves")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.sort_values("node").iloc[0]
        tree = fit_tree(unit(rows["vector"].tolist()), int(first["inside"]), overlap_of(int(first["n"]), leaf), least, int(first["leaf"]) % (1 << 63), leaf)
        return pd.DataFrame({"leaf": [first["leaf"]], "tree": [pickle.dumps(tree)]})

    def route(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        placed = leaves_of(pickle.loads(fitted["tree"][0].as_py()), unit(rows["vector"].to_pylist())) if len(rows) and len(fitted) else []
        at, part, large = zip(*placed, strict=True) if placed else ((), (), ())
        kept = rows.select(["node", "leaf", "n"]).take(pa.array(at, pa.int64()))
        return kept.append_column("part", pa.array(part, pa.int64())).append_column("large", pa.array(large, pa.bool_()))

    sizes = nodes.groupBy("group").agg(F.count("*").alias("n"))
    tree = F.explode(F.sequence(F.lit(1), F.when(F.col("n") > leaf, trees).otherwise(1)))
    start = nodes.join(sizes, "group").select("node", "group", "n", tree.alias("tree"))
    placed = stored(start.select("node", F.xxhash64("group", "tree").alias("leaf"), "n", (F.col("n") > leaf).alias("large")))
    done = [placed.where("not large").select("node", "leaf")]
    while not (growing := placed.where("large")).isEmpty():
        inside = growing.groupBy("leaf").agg(F.count("*").alias("inside"))
        rows = growing.select("node", "leaf", "n").join(nodes.select("node", "vector"), "node")
        chance = F.pmod(F.xxhash64("node", "leaf"), F.lit(1 << 30)) * F.col("inside") < F.lit(SAMPLE << 30)
        fitted = stored(rows.join(inside, "leaf").where(chance).groupBy("leaf").applyInPandas(fit, "leaf long, tree binary"))
        routed = meet(rows, fitted, ["leaf"], "node", "leaf", route, "node long, leaf long, n long, part long, large boolean")
        placed = stored(routed.select("node", F.xxhash64("leaf", "part").alias("leaf"), "n", "large"))
        done.append(placed.where("not large").select("node", "leaf"))
    everywhere = done[0]
    for more in done[1:]:
        everywhere = everywhere.unionByName(more)
    return everywhere


def unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps very long and very short vectors from leaving the range of numbers
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks of one leaf, or within a block: ``node, links, hub``.

    ``links`` counts vectors, copies included, and leaves out pairs that also
    share an earlier leaf, so that summing over leaves counts each pair once.
    ``hub`` is the smallest node connected within these rows.
    """
    x, leaf = unit(rows["vector"].tolist()), int(rows["leaf"].iloc[0])
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    part, (first, second) = rows["block"].to_numpy(), (rows["low"].iloc[0], rows["high"].iloc[0])
    if first != second:
        linked &= part[:, None] != part[None, :]
    earlier = sorted({n for leaves in rows["leaves"] for n in leaves if n < leaf})
    if earlier:
        place, held = {n: k for k, n in enumerate(earlier)}, np.zeros((len(rows), len(earlier)), np.float32)
        for k, leaves in enumerate(rows["leaves"]):
            held[k, [place[n] for n in leaves if n < leaf]] = 1
        fresh = linked & (held @ held.T == 0)
    else:
        fresh = linked
    nodes = rows["node"].to_numpy()
    hubs = nodes.copy()
    some = np.flatnonzero(linked.any(axis=1))
    while len(some):
        best = np.minimum(hubs[some], np.where(linked[some], hubs[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (best == hubs[some]).all():
            break
        hubs[some] = best
    out = pd.DataFrame({"node": nodes, "links": fresh @ rows["copies"].to_numpy(), "hub": hubs})
    return out[(out["links"] > 0) | (out["hub"] != out["node"])]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, leaf: int = LEAF, trees: int = TREES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with the same label and a cosine of ``least`` or more are linked.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, ``kept`` whether that is the row's own. Rows with
    a null label or vector, a null or non-finite component, or only zeros are linked
    with nothing. Vectors of different lengths are not compared. Other columns are ignored.
    Groups of up to ``leaf`` vectors are compared in full, larger ones in ``trees`` trees.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    group = F.when(usable & F.col("label").isNotNull(), F.struct("label", F.size(vector).alias("size")))
    rows = vectors.select("vec_id", group.alias("group"), vector.alias("vector"))
    rows.withColumn("node", F.when(F.col("group").isNotNull(), F.xxhash64("group", "vector"))).write.parquet(path)
    rows = spark.read.parquet(path)
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("group").alias("group"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes_path = scratch_path(spark, "distinct-vectors")
    nodes.write.parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)

    placed = place_in_leaves(nodes, least, leaf, trees)
    leaves = placed.groupBy("node").agg(F.collect_set("leaf").alias("leaves"))
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("inside")).where("inside > 1")
    placed = nodes.select("node", "vector", "copies").join(leaves, "node").withColumn("leaf", F.explode("leaves"))
    split = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    split = split.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = split.groupBy("leaf", "low", "high").applyInPandas(lambda rows: compare(rows, least), "node long, links long, hub long")
    found_path = scratch_path(spark, "vector-links")
    found.write.parquet(found_path)
    found = spark.read.parquet(found_path)

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
    linked = linked.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    joined = rows.select("vec_id", "node").join(linked, "node", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)))
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    labelled = joined.join(smallest, "component", "left").withColumn("component_id", F.coalesce("least", "vec_id"))
    return labelled.select("vec_id", "n_links", "component_id", F.col("component_id").eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_duplicate_vectors(tables.read(spark, tables_dir, "embeddings"))
