"""Dictionaries and spatial operators: dense ids, decoding, radius joins, nearest neighbours."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nearbite.functions.geo import geodesic_km
from nearbite.operators.encode import dense_ids, frequency_dictionary, sorted_dictionary
from nearbite.operators.spatial import nearest_k, radius_join, search_radii


def test_sorted_dictionary_edge_case(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "k string")
    d = {r["k"]: r["i"] for r in sorted_dictionary(df, "k", "i").collect()}
    assert d == {"a": 0, "b": 1, "z": 2}


def test_frequency_dictionary_edge_case(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "k string")
    d = {r["k"]: r["i"] for r in frequency_dictionary(df, "k", "i").collect()}
    assert d == {"z": 0, "a": 1, "b": 2}


def test_ids_are_dense_and_decode(spark, small_dir):
    from nearbite.sources.tables import Tables

    reviews = Tables(spark, small_dir).reviews
    d = sorted_dictionary(reviews, "user_id", "user_idx", num_partitions=5)
    rows = d.collect()
    ids = sorted(r["user_idx"] for r in rows)
    assert ids == list(range(len(rows)))
    users = sorted(r["user_id"] for r in rows)
    by_id = sorted(rows, key=lambda r: r["user_idx"])
    assert [r["user_id"] for r in by_id] == users
    assert len(users) == reviews.select("user_id").distinct().count()


def test_dense_ids_keep_repeated_rows(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (0.5, "b")], "d double, k string")
    got = sorted((r["d"], r["k"], r["i"]) for r in dense_ids(df, [F.col("d"), F.col("k")], "i", 3).collect())
    assert got == [(0.5, "b", 0), (1.0, "a", 1), (1.0, "a", 2)]


def _brute_pairs(spark, origins, points):
    o = spark.createDataFrame(origins, "origin_id long, o_lat double, o_lon double, radius_km double")
    p = spark.createDataFrame(points, "business_id string, latitude double, longitude double")
    return o, p


# Made-up points and search origins around the meridian, the poles and the equator.
POINTS = [
    ("p1", 45.40, -73.49), ("p2", 45.50, -73.60), ("p3", 10.0, -179.95), ("p4", 10.0, 179.95),
    ("p5", 89.95, -100.0), ("p6", 89.99, 80.0), ("p7", 0.0, 0.0), ("p8", -45.0, 106.0),
    ("p9", 45.39322, -73.493), ("p10", 45.39322, -73.493),
]
ORIGINS = [
    (1, 45.39322, -73.493, 20.0), (2, 10.0, 179.99, 15.0), (3, 89.9, 12.0, 250.0),
    (4, 0.1, 0.1, 30.0), (5, 45.0, -73.0, None),
]


def test_radius_join_matches_all_pairs(spark):
    o, p = _brute_pairs(spark, ORIGINS, POINTS)
    got = {(r["origin_id"], r["business_id"]) for r in radius_join(o, p).collect()}
    every = o.crossJoin(p).withColumn("d", geodesic_km("o_lat", "o_lon", "latitude", "longitude"))
    want = {(r["origin_id"], r["business_id"]) for r in every.where(F.col("d") < F.col("radius_km")).collect()}
    assert got == want
    assert (2, "p3") in got and (2, "p4") in got and (3, "p5") in got and (3, "p6") in got


def test_nearest_k_matches_sorting_all_pairs(spark):
    o, p = _brute_pairs(spark, ORIGINS, POINTS)
    got = [
        (r["origin_id"], r["rank"], r["business_id"])
        for r in nearest_k(o.drop("radius_km"), p, "business_id", 3).orderBy("origin_id", "rank").collect()
    ]
    every = o.crossJoin(p).withColumn("d", geodesic_km("o_lat", "o_lon", "latitude", "longitude")).collect()
    want = []
    for oid in sorted({r["origin_id"] for r in every}):
        rows = sorted((r["d"], r["business_id"]) for r in every if r["origin_id"] == oid and r["d"] is not None)
        want += [(oid, i + 1, b) for i, (_, b) in enumerate(rows[:3])]
    assert got == want


def test_union_by_name_aligns_drops_extra_and_keeps_repeats(spark):
    from nearbite.plans.ratings import union_by_name

    a = spark.createDataFrame([("b1", "u1", 4)], "business_id string, user_id string, stars int")
    b = spark.createDataFrame(
        [(5, "u2", "b2", "x"), (5, "u2", "b2", "x")], "stars int, user_id string, business_id string, extra string"
    )
    out = union_by_name(a, b)
    assert out.columns == ["business_id", "user_id", "stars"]
    assert sorted(map(tuple, out.collect())) == [("b1", "u1", 4), ("b2", "u2", 5), ("b2", "u2", 5)]


def test_matrix_sums_repeated_ratings(spark):
    from nearbite.plans.ratings import rating_cells, rating_vectors

    rows = [("u1", "b1", 4, 0, 0), ("u1", "b1", 5, 0, 0), ("u1", "b2", None, 0, 1), ("u2", "b2", 3, 1, 1)]
    indexed = spark.createDataFrame(rows, "user_id string, business_id string, stars int, user_idx int, item_idx int")
    cells = {(r["user_idx"], r["item_idx"]): (r["stars_sum"], r["ratings"]) for r in rating_cells(indexed).collect()}
    assert cells == {(0, 0): (9, 2), (1, 1): (3, 1)}
    vec = {r["user_idx"]: (r["size"], r["indices"], r["values"]) for r in rating_vectors(indexed).collect()}
    assert vec == {0: (2, [0], [9.0]), 1: (2, [1], [3.0])}


def test_nearest_neighbours_across_the_date_line(spark):
    # Cells that do not divide 360 degrees evenly would hide the nearer point.
    origin = spark.createDataFrame([(1, 0.0, 177.2)], "origin_id long, o_lat double, o_lon double")
    rows = [("across", 0.0, -179.95), ("same side", 0.0, 174.33), ("pole", 90.0, 0.0)]
    points = spark.createDataFrame(rows, "business_id string, latitude double, longitude double")
    found = sorted((r["rank"], r["business_id"]) for r in nearest_k(origin, points, "business_id", 3).collect())
    assert found == [(1, "across"), (2, "same side"), (3, "pole")]


def test_search_radii_hold_k_points_and_little_more(spark):
    rng = random.Random(11)
    city = [(f"c{n}", 45.0 + rng.uniform(-0.1, 0.1), 10.0 + rng.uniform(-0.1, 0.1)) for n in range(2_000)]
    spread = [(f"s{n}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(300)]
    places = [(45.0, 10.0), (45.5, 10.0), (45.0, 20.0), (90.0, 0.0), (-89.999, 77.0), (0.0, 180.0), (0.0, -180.0)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    origins = spark.createDataFrame([(n, *p) for n, p in enumerate(places)], "origin_id long, o_lat double, o_lon double")
    points = spark.createDataFrame(city + spread, "business_id string, latitude double, longitude double")
    every = origins.crossJoin(points).withColumn("d", geodesic_km("o_lat", "o_lon", "latitude", "longitude")).collect()
    distances = {n: sorted((r["d"], r["business_id"]) for r in every if r["origin_id"] == n) for n in range(len(places))}
    radii = {r["origin_id"]: r["_radius"] for r in search_radii(origins, points, 10).collect()}
    assert all(distances[n][9][0] < radii[n] for n in distances)
    # Cells are small against the radius, and the smallest are 800 m high.
    assert all(radii[n] < 3 * distances[n][9][0] + 2 for n in distances)
    got = sorted((r["origin_id"], r["rank"], r["business_id"]) for r in nearest_k(origins, points, "business_id", 10).collect())
    assert got == [(n, i, b) for n in sorted(distances) for i, (_, b) in enumerate(distances[n][:10], 1)]
    few = nearest_k(origins, points.limit(3), "business_id", 10)
    assert few.count() == 3 * len(places)
    assert nearest_k(origins, points.limit(0), "business_id", 10).count() == 0
