"""Streaming jobs end equal to their batch results, also when stopped and restarted."""

from __future__ import annotations

from pyspark.sql import functions as F

from nearbite.plans.restaurants import local_ratings
from nearbite.streaming.jobs import (
    current_counts,
    local_ratings_stream_query,
    monthly_counts_query,
    profile_stream_query,
)
from nearbite.sources.profiles import profile_ratings
from nearbite.sources.tables import Tables


def _land_in_parts(df, folder, parts):
    """Write a table into a landing folder as ``parts`` files, as an uploader would."""
    df.repartition(parts).write.parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_local_ratings_stream_survives_restart(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    landing = f"{scratch_dir}/landing"
    _land_in_parts(t.reviews, landing, 4)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # First run takes one file, the restart picks up the rest from the checkpoint.
    local_ratings_stream_query(spark, landing, t.businesses, out, ckpt, trigger={"once": True}, max_files_per_trigger=1)
    local_ratings_stream_query(spark, landing, t.businesses, out, ckpt, max_files_per_trigger=1)
    local_ratings_stream_query(spark, landing, t.businesses, out, ckpt)
    got = spark.read.parquet(out).select("business_id", "user_id", "stars")
    assert _rows(got) == _rows(local_ratings(t.reviews, t.businesses))


def test_profile_stream_survives_restart(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    landing = f"{scratch_dir}/landing"
    _land_in_parts(t.profiles, landing, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    profile_stream_query(spark, landing, out, ckpt, trigger={"once": True}, max_files_per_trigger=1)
    profile_stream_query(spark, landing, out, ckpt)
    assert _rows(spark.read.parquet(out)) == _rows(profile_ratings(t.profiles, with_time=True))


def test_monthly_counts_with_late_rows_and_restart(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    landing = f"{scratch_dir}/landing"
    # Arrival order: newest half first, so the older half arrives late.
    dates = sorted(r[0] for r in t.reviews.select("date").where("date is not null").collect())
    cut = dates[len(dates) // 2]
    newer = t.reviews.where(F.col("date") >= cut)
    older = t.reviews.where((F.col("date") < cut) | F.col("date").isNull())
    newer.coalesce(1).write.parquet(f"{landing}/a")
    changes, ckpt = f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"
    monthly_counts_query(spark, f"{landing}/*", t.businesses, changes, ckpt)
    older.coalesce(1).write.parquet(f"{landing}/b")
    monthly_counts_query(spark, f"{landing}/*", t.businesses, changes, ckpt)
    got = current_counts(spark, changes)
    rest = t.businesses.where(F.col("categories").contains("Restaurants")).select("business_id").distinct()
    want = (
        t.reviews.where(F.col("date").isNotNull())
        .join(rest, "business_id")
        .groupBy("business_id", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    assert _rows(got.select("business_id", "month", "reviews")) == _rows(want)


def test_new_user_stream_recommends_nearby_restaurants(spark, small_dir, scratch_dir):
    from nearbite.plans.restaurants import nearby_restaurants
    from nearbite.streaming.jobs import NEW_USER_RECS_SCHEMA, new_user_stream_query, read_committed

    t = Tables(spark, small_dir)
    landing = f"{scratch_dir}/landing"
    _land_in_parts(t.profiles, landing, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    new_user_stream_query(spark, landing, t.reviews, t.businesses, out, ckpt, max_files_per_trigger=1)
    got = read_committed(spark, out, NEW_USER_RECS_SCHEMA).collect()
    near = {r[0] for r in nearby_restaurants(t.businesses).select("business_id").collect()}
    assert got and all(r["business_id"] in near for r in got)
    by_user = {}
    for r in got:
        by_user.setdefault((r["user_id"], r["batch_id"]), []).append(r)
    for rows in by_user.values():
        ranks = sorted(r["rank"] for r in rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        scores = [r["score"] for r in sorted(rows, key=lambda r: r["rank"])]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_new_user_stream_answers_users_who_only_rated_far_restaurants(spark, small_dir, scratch_dir):
    from nearbite.plans.restaurants import nearby_restaurants, restaurant_reviews
    from nearbite.sources.tables import PROFILES_SCHEMA
    from nearbite.streaming.jobs import NEW_USER_RECS_SCHEMA, new_user_stream_query, read_committed

    t = Tables(spark, small_dir)
    near = nearby_restaurants(t.businesses).select("business_id")
    rated = restaurant_reviews(t.reviews, t.businesses).where("stars is not null")
    far = rated.join(near, "business_id", "left_anti").first()["business_id"]
    # The user is made up for the test.
    profile = t.profiles.limit(1).select(
        *(F.lit("far-away").alias(c) if c == "user_id"
          else F.from_json(F.lit(f'[{{"business_id": "{far}", "stars": 5}}]'), PROFILES_SCHEMA[c].dataType).alias(c) if c == "reviews"
          else F.col(c) for c in PROFILES_SCHEMA.fieldNames())
    )
    landing = f"{scratch_dir}/landing"
    profile.write.parquet(landing)
    new_user_stream_query(spark, landing, t.reviews, t.businesses, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    got = read_committed(spark, f"{scratch_dir}/out", NEW_USER_RECS_SCHEMA).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5] and {r["user_id"] for r in got} == {"far-away"}


def test_counts_continue_after_a_restart(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    landing = f"{scratch_dir}/landing"
    late = F.pmod(F.xxhash64("review_id"), F.lit(3)) == 0
    t.reviews.where(~late).write.parquet(landing)
    changes, ckpt = f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"
    monthly_counts_query(spark, landing, t.businesses, changes, ckpt)
    before = _rows(current_counts(spark, changes))
    t.reviews.where(late).write.mode("append").parquet(landing)
    monthly_counts_query(spark, landing, t.businesses, changes, ckpt, max_files_per_trigger=1)
    after = _rows(current_counts(spark, changes))
    assert before and before != after
    rest = t.businesses.where(F.col("categories").contains("Restaurants")).select("business_id").distinct()
    want = (
        t.reviews.where(F.col("date").isNotNull()).join(rest, "business_id")
        .groupBy("business_id", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("reviews"))
    )
    assert after == _rows(want)
