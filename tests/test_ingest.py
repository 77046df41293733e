"""Ingest jobs: raw CSV lines, review validation, CSV round trips and the profile store."""

from __future__ import annotations

import csv as pycsv
import io
import os

from pyspark.sql import functions as F
from nearbite.sources.profiles import parse_profile_json, profile_ratings, quarantine_entries
from nearbite.sources.ratings_store import merge_profiles
from nearbite.sources.tables import Tables


def test_profile_json_and_flatten(spark):
    # Made-up profile documents.
    docs = [
        '{"user_id": "1", "submitted_at": "2018-01-01T00:00:00Z", "reviews": [{"business_id": "b1", "stars": 4.5}]}',
        '{"user_id": "2", "submitted_at": "2018-01-02T00:00:00Z", "reviews": []}',
        '{"user_id": null, "submitted_at": "2018-01-03T00:00:00Z", "reviews": [{"business_id": "b1", "stars": 4.9}]}',
        '{"user_id": "3", "submitted_at": "2018-01-04T00:00:00Z", "reviews": [{"business_id": null, "stars": null}]}',
    ]
    profiles = parse_profile_json(spark.createDataFrame([(d,) for d in docs], "value string"))
    rows = sorted(map(tuple, profile_ratings(profiles).collect()), key=repr)
    assert rows == sorted([("b1", "1", 4), (None, "3", None)], key=repr)
    businesses = spark.createDataFrame([("b1",)], "business_id string")
    reasons = sorted(r["reason"] for r in quarantine_entries(profiles, businesses).collect())
    assert reasons == ["no_business", "no_user"]


def test_ratings_store_is_order_independent_and_idempotent(spark, small_dir, scratch_dir):
    profiles = Tables(spark, small_dir).profiles
    times = sorted({r[0] for r in profiles.select("submitted_at").collect()})
    cut = times[len(times) // 2]
    early = profiles.where(F.col("submitted_at") < cut)
    late = profiles.where(F.col("submitted_at") >= cut)
    merge_profiles(late, f"{scratch_dir}/late")
    merge_profiles(early, f"{scratch_dir}/both", f"{scratch_dir}/late")

    def rows(ratings):
        return sorted(map(tuple, ratings.collect()), key=repr)

    expected = rows(merge_profiles(profiles, f"{scratch_dir}/at-once"))
    assert expected and rows(spark.read.parquet(f"{scratch_dir}/both/ratings")) == expected
    assert rows(merge_profiles(early, f"{scratch_dir}/again", f"{scratch_dir}/both")) == expected


def test_newer_empty_profile_removes_ratings(spark, scratch_dir):
    from nearbite.sources.tables import PROFILES_SCHEMA
    import datetime as dt

    old = [("u", dt.datetime(2018, 1, 1), [("b1", 4.0), ("b2", 3.0)])]
    new = [("u", dt.datetime(2018, 2, 1), [])]
    merge_profiles(spark.createDataFrame(new, PROFILES_SCHEMA), f"{scratch_dir}/new")
    merged = merge_profiles(spark.createDataFrame(old, PROFILES_SCHEMA), f"{scratch_dir}/merged", f"{scratch_dir}/new")
    assert merged.count() == 0
