"""Similar restaurants and recommendations around users, against full comparisons."""

from __future__ import annotations

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearbite.functions.geo import geodesic_km
from nearbite.operators import blocks
from nearbite.operators.neighbours import most_similar
from nearbite.plans import discovery


def exact_lists(keys, vectors, k):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T
    np.fill_diagonal(close, -2)
    return {(keys[i], keys[j]) for i, row in enumerate(np.argsort(-close, axis=1)[:, :k]) for j in row}


def test_most_similar_finds_the_exact_lists(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(5000, 10)) + rng.normal(size=(9, 10))[rng.integers(0, 9, 5000)]
    keys = [f"b{i}" for i in range(5000)]
    table = spark.createDataFrame([*zip(keys, vectors.tolist(), strict=True), ("zero", [0.0] * 10)], "business_id string, features array<double>")
    rows = most_similar(table, "business_id", 10, cells=40).collect()
    assert len({(r[0], r["rank"]) for r in rows}) == len(rows) == 50_000
    found = {(r["business_id"], r["similar"]): r["similarity"] for r in rows}
    assert len(found.keys() & exact_lists(keys, vectors, 10)) >= 0.9 * len(found)
    assert all(found.get((b, a), s) == s and a != b for (a, b), s in found.items())
    # One cell to look in, with two vectors in it on average: everyone still gets a full list.
    few = most_similar(table.where("business_id < 'b11'"), "business_id", 10, cells=60, probes=1)
    assert few.groupBy("business_id").count().where("count != 10").isEmpty()
    assert most_similar(table.limit(1), "business_id", 10).count() == 0


def test_similar_restaurants_share_ratings(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lists = discovery.similar_restaurants(spark, folder).cache()
    sizes = lists.groupBy("business_id").count().agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert sizes[0] == sizes[1] == 10
    reviews, businesses = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("reviews", "businesses"))
    rated = discovery.restaurant_reviews(reviews, businesses).where("stars is not null").select("user_id", "business_id", "stars")
    assert sizes[2] == rated.select("business_id").distinct().count()
    pairs = rated.alias("a").join(rated.alias("b"), "user_id").where("a.business_id != b.business_id")
    pairs = pairs.selectExpr("a.business_id", "b.business_id AS similar_id", "abs(a.stars - b.stars) AS difference").cache()
    close = pairs.join(lists, ["business_id", "similar_id"]).agg(F.avg("difference")).first()[0]
    assert close < pairs.agg(F.avg("difference")).first()[0]


@pytest.mark.parametrize("block", [20_000, 7])
def test_best_around_equals_scoring_everything(spark, monkeypatch, block):
    rng = np.random.default_rng(4)
    centres = [(45.4, -73.5), (0.0, 179.95), (89.9, 10.0), (-33.0, 151.0)]

    def points(n, name):
        at = np.array(centres)[rng.integers(0, 4, n)] + rng.normal(scale=0.12, size=(n, 2))
        at[:, 0] = np.clip(at[:, 0], -90, 90)
        at[:, 1] = (at[:, 1] + 180) % 360 - 180
        rows = [(f"{name}{i}", rng.normal(size=4).astype(float).tolist(), *map(float, p)) for i, p in enumerate(at)]
        return spark.createDataFrame(rows, f"{name} string, features array<float>, latitude double, longitude double").cache()

    users, candidates = points(60, "user_id"), points(150, "business_id")
    monkeypatch.setattr(discovery, "meet", partial(blocks.meet, left_rows=block, right_rows=block))
    got = discovery.best_around(users, candidates, 20.0, 3).collect()
    pairs = users.withColumnsRenamed({"features": "x", "latitude": "lat", "longitude": "lon"}).crossJoin(candidates)
    pairs = pairs.withColumn("km", geodesic_km("lat", "lon", "latitude", "longitude")).where("km < 20").collect()
    expected = {}
    for r in pairs:
        score = float(np.dot(r["x"], r["features"]))
        expected.setdefault(r["user_id"], []).append((-score, r["business_id"], r["km"]))
    rows = sorted((r["user_id"], r["rank"], r["business_id"]) for r in got)
    assert rows == sorted((u, i, b) for u, found in expected.items() for i, (_, b, _) in enumerate(sorted(found)[:3], 1))
    kms = {(u, b): km for u, found in expected.items() for _, b, km in found}
    assert all(abs(r["distance_km"] - kms[r["user_id"], r["business_id"]]) < 1e-6 for r in got)


def test_memory_of_scoring_does_not_grow_with_the_candidates_around(spark, monkeypatch):
    table = spark.createDataFrame([], "user_id string, business_id string, features array<float>, latitude double, longitude double")
    scorers = []

    def meet(left, right, keys, left_id, right_id, work, schema):
        scorers.append(work)
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(discovery, "meet", meet)
    discovery.best_around(table.drop("business_id"), table.drop("user_id"), 20.0, 3)

    def side(n, name, lat, lon):
        rows = {name: [f"{i:05}" for i in range(n)], "features": [[1.0, i / n] for i in range(n)]}
        return pa.table(rows | {lat: [45.0] * n, lon: [7.0] * n})

    users, candidates = side(500, "user_id", "latitude", "longitude"), side(20_000, "business_id", "o_lat", "o_lon")
    tracemalloc.start()
    try:
        found = scorers[0](users, candidates)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
    assert len(found) == 1500 and found["business_id"][-3].as_py() == "19999"


def test_users_get_the_best_around_their_last_restaurant(spark, data_root):
    rows = discovery.recommend_around_users(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(r["distance_km"] < 20 and 1 <= r["rank"] <= 5 for r in rows)
    assert len({(r["user_id"], r["business_id"]) for r in rows}) == len(rows)
    assert len({(r["user_id"], r["rank"]) for r in rows}) == len(rows)
