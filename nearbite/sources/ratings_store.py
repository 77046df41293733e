"""Current ratings of profile users, where a user's newest profile replaces their earlier ratings.

A store is a folder with two Parquet tables: ``users`` with the time of each
user's newest profile, and ``ratings``. A merge reads one store and writes the
next one to a new folder. A user's newest time is a maximum, and ratings of that
time are combined with a maximum, so profiles may arrive in any order and
merging them again changes nothing. An empty newest profile hides older
ratings too, since its time stays in ``users``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.ratings import truncate_stars
from nearbite.session import scratch_path
from nearbite.sources.profiles import profile_entries
from nearbite.sources.tables import Tables


def merge_profiles(profiles: DataFrame, store: str, previous: str | None = None) -> DataFrame:
    """Merge ``profiles`` with the store ``previous``, if any, into the new folder ``store``; returns its ratings.

    Profiles without a user and entries without a business are left out.
    """
    spark = profiles.sparkSession
    times = profiles.where("user_id IS NOT NULL").select("user_id", "submitted_at")
    entries = profile_entries(profiles).where("user_id IS NOT NULL AND business_id IS NOT NULL")
    ratings = entries.select("user_id", "business_id", truncate_stars("stars").alias("stars"), "submitted_at")
    if previous:
        times = times.unionByName(spark.read.parquet(f"{previous}/users"))
        ratings = ratings.unionByName(spark.read.parquet(f"{previous}/ratings"))
    newest = times.groupBy("user_id").agg(F.max("submitted_at").alias("submitted_at"))
    newest.write.mode("errorifexists").parquet(f"{store}/users")
    current = ratings.join(spark.read.parquet(f"{store}/users"), ["user_id", "submitted_at"], "left_semi")
    merged = current.groupBy("user_id", "business_id").agg(F.max("stars").alias("stars"), F.max("submitted_at").alias("submitted_at"))
    merged.write.mode("errorifexists").parquet(f"{store}/ratings")
    return spark.read.parquet(f"{store}/ratings")


def profile_ratings_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, previous_dir: str | None = None
) -> DataFrame:
    """Merge all profiles into the ratings of an earlier merge, if any, and return the current ones."""
    return merge_profiles(Tables(spark, tables_dir).profiles, output_dir or scratch_path(spark, "ratings_store"), previous_dir)


PROFILE_RATINGS_MERGE_SQL = """
WITH p AS (SELECT * FROM profiles WHERE user_id IS NOT NULL),
newest AS (SELECT user_id, max(submitted_at) AS t FROM p GROUP BY user_id),
kept AS (SELECT p.* FROM p JOIN newest n ON p.user_id = n.user_id AND p.submitted_at = n.t),
e AS (SELECT k.user_id, k.submitted_at, u.e.business_id AS business_id, u.e.stars AS stars
      FROM kept k, unnest(k.reviews) AS u(e))
SELECT user_id, business_id, max(CAST(trunc(stars) AS INTEGER)) AS stars, max(submitted_at) AS submitted_at
FROM e WHERE business_id IS NOT NULL GROUP BY user_id, business_id
"""
