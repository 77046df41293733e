"""User profiles: nested rating lists sent by the app, flattened, checked and merged.

A profile row holds a user id, an arrival time and a list of
``(business_id, stars)`` entries. Flattening uses ``inline`` on the declared
nested schema, so any number of profiles is handled by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nearbite.functions.ratings import truncate_stars
from nearbite.session import scratch_path
from nearbite.sources.tables import PROFILES_SCHEMA, Tables

# Stands between the JSON documents of a file (RFC 7464), which can't hold it themselves.
DOCUMENT_SEPARATOR = "\x1e"


def parse_profile_json(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse JSON profile documents (one per row) with the declared schema."""
    parsed = lines.select(F.from_json(F.col(column), PROFILES_SCHEMA).alias("p"))
    return parsed.select("p.*")


def read_profile_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Profiles from files of multi-line JSON documents, and the broken documents with their text unchanged.

    A file holds one document or several with record separators between them, so
    large files are still read in parallel. Broken is what isn't one complete JSON object
    with the declared types; blank documents are skipped.
    """
    texts = spark.read.option("lineSep", DOCUMENT_SEPARATOR).text(path).where("trim(BOTH ' \t\r\n' FROM value) != ''")
    declared = StructType([*PROFILES_SCHEMA, StructField("broken", StringType())])
    profile = F.from_json("value", declared, {"columnNameOfCorruptRecord": "broken"})
    # In brackets, text after the object's end breaks the list or makes it longer.
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")) == 1
    parsed = texts.select("value", profile.alias("p"), F.coalesce(alone, F.lit(False)).alias("alone"))
    whole = F.col("alone") & F.col("p").isNotNull() & F.col("p.broken").isNull()
    return parsed.where(whole).select("p.*").drop("broken"), parsed.where(~whole).select(F.col("value").alias("document"))


def profile_json_ingest(spark: SparkSession, documents_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rating rows from the profile documents in a folder; writes them and the ``quarantine`` of broken ones."""
    out = output_dir or scratch_path(spark, "profile_json")
    profiles, broken = read_profile_documents(spark, documents_dir)
    broken.write.mode("errorifexists").parquet(f"{out}/quarantine")
    entries = profile_entries(profiles).select("business_id", "user_id", truncate_stars("stars").alias("stars"))
    entries.write.mode("errorifexists").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def profile_entries(profiles: DataFrame) -> DataFrame:
    """One row per list entry: user_id, submitted_at, business_id, stars (double, as sent).

    Empty and null lists give no rows; repeated profiles and entries repeat.
    """
    return profiles.select("user_id", "submitted_at", F.inline("reviews"))


def profile_ratings(profiles: DataFrame, with_time: bool = False) -> DataFrame:
    """Entries of profiles with a user id, stars truncated toward zero to an int."""
    entries = profile_entries(profiles.where(F.col("user_id").isNotNull()))
    cols = [
        "business_id",
        "user_id",
        truncate_stars("stars").alias("stars"),
    ]
    if with_time:
        cols.append("submitted_at")
    return entries.select(*cols)


def quarantine_entries(profiles: DataFrame, businesses: DataFrame) -> DataFrame:
    """Entries a recommendation run cannot use, each with its first failing reason."""
    entries = profile_entries(profiles)
    known = businesses.select("business_id").distinct().withColumn("_known", F.lit(True))
    checked = entries.join(known, "business_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("business_id").isNull(), F.lit("no_business"))
        .when(F.col("stars").isNull(), F.lit("no_stars"))
        .when(F.col("_known").isNull(), F.lit("unknown_business"))
    )
    return checked.select(
        "user_id", "business_id", "stars", "submitted_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def latest_profile_ratings(profiles: DataFrame) -> DataFrame:
    """Ratings of each user's newest profile(s), one row per (user, business).

    Rows sharing the newest ``submitted_at`` are merged; a pair's stars is the
    largest truncated value among its entries. Older profiles leave nothing.
    Users are compared with a per-user maximum (a partial aggregate), so a
    prolific user never lands whole on one task.
    """
    with_user = profiles.where(F.col("user_id").isNotNull())
    newest = with_user.groupBy("user_id").agg(F.max("submitted_at").alias("_newest"))
    kept = with_user.join(newest, "user_id").where(F.col("submitted_at") == F.col("_newest"))
    entries = profile_entries(kept).where(F.col("business_id").isNotNull())
    return entries.groupBy("user_id", "business_id").agg(
        F.max(truncate_stars("stars")).alias("stars"),
        F.max("submitted_at").alias("submitted_at"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.
# ---------------------------------------------------------------------------


def profile_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every profile with a user id into (business_id, user_id, stars) rows."""
    return profile_ratings(Tables(spark, tables_dir).profiles)


def profile_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile entries that cannot be used, with the reason."""
    t = Tables(spark, tables_dir)
    return quarantine_entries(t.profiles, t.businesses)



# Equivalent SQL (DuckDB, over views named after the input tables) stating what
# the jobs above return; the test suite compares each job with its statement.

PROFILE_INGEST_SQL = """
SELECT u.e.business_id AS business_id, p.user_id, CAST(trunc(u.e.stars) AS INTEGER) AS stars
FROM profiles p, unnest(p.reviews) AS u(e)
WHERE p.user_id IS NOT NULL
"""

PROFILE_QUARANTINE_SQL = """
WITH e AS (
    SELECT p.user_id, u.e.business_id AS business_id, u.e.stars AS stars, p.submitted_at
    FROM profiles p, unnest(p.reviews) AS u(e)
), checked AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN business_id IS NULL THEN 'no_business'
        WHEN stars IS NULL THEN 'no_stars'
        WHEN business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
            THEN 'unknown_business'
    END AS reason FROM e
)
SELECT user_id, business_id, stars, submitted_at, reason FROM checked WHERE reason IS NOT NULL
"""
