"""Column functions: distances, star casts, the split hash and quote-aware splitting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from nearbite.functions.geo import bounding_box, geodesic_km, haversine_km
from nearbite.functions.ratings import fold_of, is_training, split_hash, truncate_stars

ORIGIN = (45.393220, -73.493000)

# Test points with their expected distances:
# (from, to, ellipsoidal km, spherical km with R = 6373 or None)
DISTANCE_VECTORS = [
    (ORIGIN, ORIGIN, 0.0, 0.0),
    (ORIGIN, (45.43322, -73.493), 4.445594, 4.449193),
    (ORIGIN, (45.39322, -73.429), 5.011562, 4.999023),
    (ORIGIN, (45.5017, -73.5673), 13.384520, 13.386935),
    (ORIGIN, (43.6532, -79.3832), 506.450450, 505.461798),
    ((0.0, 0.0), (0.0, 1.0), 111.319491, None),
    ((0.0, 0.0), (90.0, 0.0), 10001.965729, None),
]


def test_distance_vectors(spark):
    rows = [(a[0], a[1], b[0], b[1]) for a, b, _, _ in DISTANCE_VECTORS]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, lob double")
    got = df.select(
        geodesic_km("la", "lo", "lb", "lob").alias("g"), haversine_km("la", "lo", "lb", "lob").alias("h")
    ).collect()
    for (_, _, g, h), row in zip(DISTANCE_VECTORS, got):
        assert row["g"] == pytest.approx(g, abs=1e-6)
        if h is not None:
            assert row["h"] == pytest.approx(h, abs=1e-6)


def test_distance_is_symmetric_and_wraps_the_meridian(spark):
    df = spark.createDataFrame(
        [(10.0, 179.9, 10.0, -179.9), (-33.9, 151.2, 51.5, -0.12)], "a double, b double, c double, d double"
    )
    r = df.select(
        geodesic_km("a", "b", "c", "d").alias("ab"), geodesic_km("c", "d", "a", "b").alias("ba")
    ).collect()
    assert r[0]["ab"] == pytest.approx(21.9279, abs=1e-3)
    for row in r:
        assert row["ab"] == pytest.approx(row["ba"], rel=1e-12)


def test_invalid_coordinates_give_null(spark):
    rows = [(None, 1.0), (float("nan"), 1.0), (5000.0, 1.0), (1.0, 181.0), (91.0, 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    out = df.select(
        geodesic_km(F.lit(ORIGIN[0]), F.lit(ORIGIN[1]), "lat", "lon").alias("g"),
        haversine_km(F.lit(ORIGIN[0]), F.lit(ORIGIN[1]), "lat", "lon").alias("h"),
    ).collect()
    assert all(r["g"] is None and r["h"] is None for r in out)


def test_bounding_box_never_removes_a_match(spark):
    # Points on rings around origins near the pole, the meridian and the equator.
    origins = [ORIGIN, (89.9, 12.0), (-17.78, 179.99), (0.3, 32.58)]
    for lat0, lon0 in origins:
        for radius in (0.5, 5.0, 20.0, 250.0):
            pts = []
            for k in range(72):
                bearing = math.radians(5 * k)
                for frac in (0.9, 0.999):
                    d = radius * frac / 6371.0
                    la1, lo1 = math.radians(lat0), math.radians(lon0)
                    la2 = math.asin(math.sin(la1) * math.cos(d) + math.cos(la1) * math.sin(d) * math.cos(bearing))
                    lo2 = lo1 + math.atan2(
                        math.sin(bearing) * math.sin(d) * math.cos(la1), math.cos(d) - math.sin(la1) * math.sin(la2)
                    )
                    lon = (math.degrees(lo2) + 540.0) % 360.0 - 180.0
                    pts.append((math.degrees(la2), lon))
            df = spark.createDataFrame(pts, "latitude double, longitude double")
            inside = df.where(geodesic_km(F.lit(lat0), F.lit(lon0), "latitude", "longitude") < radius)
            kept = inside.where(bounding_box(lat0, lon0, radius))
            assert inside.count() == kept.count()


def test_truncate_stars(spark):
    df = spark.createDataFrame([("4.9",), ("4.5",), ("x",), (None,), ("0.5",), ("7.0",), ("-1.5",)], "s string")
    got = [r[0] for r in df.select(truncate_stars("s")).collect()]
    assert got == [4, 4, None, None, 0, 7, -1]


def test_split_hash_matches_md5_rule(spark):
    import hashlib

    pairs = [("u1", "b1"), ("ÄÖ", "b_2"), ("x" * 40, "-")]
    df = spark.createDataFrame(pairs, "user_id string, business_id string")
    got = df.select(split_hash().alias("h"), is_training().alias("t"), fold_of().alias("f")).collect()
    for (u, b), row in zip(pairs, got):
        h = int(hashlib.md5(f"42|{u}|{b}".encode()).hexdigest()[:8], 16)
        assert row["h"] == h
        assert row["t"] == (h % 100 < 80)
        assert row["f"] == h % 3


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    from nearbite.plans.ratings import rating_split

    a = rating_split(spark, small_dir)
    b = a.repartition(7, "user_id")
    key = ["business_id", "user_id", "stars", "split"]
    assert sorted(map(tuple, a.select(key).collect()), key=repr) == sorted(
        map(tuple, b.select(key).collect()), key=repr
    )


def test_nearly_antipodal_pairs(spark):
    from nearbite.functions.geo import HALF_MERIDIAN_KM

    rows = [
        (0.0, 0.0, 0.5, 179.5, 19936.288579),  # a pair on which Vincenty's iteration fails
        (45.39322, -73.493, -45.39322, 106.507, HALF_MERIDIAN_KM),  # exact antipode
        (0.0, 0.0, 0.0, 180.0, HALF_MERIDIAN_KM),
        (90.0, 0.0, -90.0, 0.0, HALF_MERIDIAN_KM),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    for r in df.select("want", geodesic_km("a", "b", "c", "d").alias("g")).collect():
        assert r["g"] == pytest.approx(r["want"], abs=1e-6)


def test_bisection_agrees_with_vincenty(spark):
    import random

    from nearbite.functions.geo import geodesic_bisection_km

    rng = random.Random(7)
    rows = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180))
        for _ in range(400)
    ] + [(0.0, 0.0, 0.0, 1.0), (-30.0, 20.0, -30.0, 20.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        geodesic_km("a", "b", "c", "d").alias("v"), geodesic_bisection_km("a", "b", "c", "d").alias("b")
    ).collect()
    assert all(abs(r["v"] - r["b"]) < 1e-6 for r in out)
    assert all(r["v"] <= 20003.931458624 for r in out)
