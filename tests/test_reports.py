"""Reports checked against brute force: approximate counts and quantiles, profiles, pivots."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from nearbite.plans import ratings, restaurants
from nearbite.plans.ratings import PROFILED_TABLES
from sqlcheck import duckdb_rows


def _folders(data_root):
    return [os.path.join(data_root, f) for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root, f))]


def test_approx_distinct_reviewers_within_bound(spark, data_root):
    for d in _folders(data_root):
        est = ratings.approx_distinct_reviewers(spark, d).first()["users_estimate"]
        exact = ratings.ratings_summary(spark, d).first()["users"]
        assert abs(est - exact) <= 0.03 * exact


def test_approx_reviewers_per_restaurant_within_bound(spark, data_root):
    for d in _folders(data_root):
        est = {r[0]: r[1] for r in ratings.approx_reviewers_per_restaurant(spark, d).collect()}
        summary = ratings.restaurant_reviews(
            restaurants.Tables(spark, d).reviews, restaurants.Tables(spark, d).businesses
        )
        exact = {r[0]: r[1] for r in summary.groupBy("business_id").agg(F.count_distinct("user_id")).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())


def test_distance_quantiles_meet_rank_condition(spark, data_root):
    for d in _folders(data_root):
        got = {r["quantile"]: r["distance_km"] for r in restaurants.distance_quantiles(spark, d).collect()}
        dist = sorted(
            r["distance_km"]
            for r in restaurants.business_distances(spark, d)
            .join(restaurants.restaurants(restaurants.Tables(spark, d).businesses).select("business_id", "latitude", "longitude"),
                  ["business_id", "latitude", "longitude"])
            .where("distance_km is not null")
            .collect()
        )
        n = len(dist)
        assert sorted(got) == list(restaurants.QUANTILES)
        values = [got[q] for q in sorted(got)]
        assert values == sorted(values)
        for q, v in got.items():
            ranks = [i + 1 for i, x in enumerate(dist) if x == pytest.approx(v, abs=1e-9)]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (q, v)


def test_table_profile_matches_duckdb(spark, small_dir):
    got = {(r["table_name"], r["column_name"]): r for r in ratings.table_profile(spark, small_dir).collect()}
    con = duckdb.connect()
    for name in PROFILED_TABLES:
        path = os.path.join(small_dir, f"{name}.parquet")
        cols = [c[0] for c in con.sql(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
        rows = con.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
        for c in cols:
            non_null = con.sql(f'SELECT count("{c}") FROM read_parquet(\'{path}\')').fetchall()[0][0]
            r = got[(name, c)]
            assert (r["rows"], r["non_null"]) == (rows, non_null)
    assert got[("profiles", "reviews")]["data_type"] == "array<struct<business_id:string,stars:double>>"
    assert got[("reviews", "date")]["data_type"] == "date"



def test_cluster_labels_are_in_range(spark, small_dir):
    from nearbite.plans.serving import cluster_users

    got = cluster_users(spark, small_dir, k=4).collect()
    assert got and all(0 <= r["cluster"] < 4 for r in got)
    assert len({r["user_id"] for r in got}) == len(got)


HOT_KEY_JOBS = [
    ratings.approx_reviewers_per_restaurant,
    ratings.rating_histogram,
    ratings.monthly_rating_trend,
    ratings.orphan_reviews,
    restaurants.local_restaurant_summary,
]


@pytest.mark.parametrize("job", HOT_KEY_JOBS, ids=lambda job: job.__name__)
def test_reviews_are_combined_before_they_are_shuffled(spark, small_dir, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = [k for k, line in enumerate(plan) if "reviews.parquet" in line]
    assert scans
    for scan in scans:
        exchange = max(k for k in range(scan) if "Exchange" in plan[k])
        assert any("Aggregate" in line for line in plan[exchange:scan])
