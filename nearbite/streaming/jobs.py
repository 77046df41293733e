"""Structured Streaming jobs over arriving reviews and profiles.

Each job reads its source with a declared schema, keeps progress in a
checkpoint folder and writes through a sink that makes replays harmless:

* row streams append to a Parquet file sink, whose commit log gives
  exactly-once output across restarts;
* the monthly review count is a streaming aggregation in update mode; every micro-batch appends the changed counts, tagged with its batch
  id, to a change log, and the current table is the latest count per key;
* the new-user recommender folds each micro-batch's users into a fixed
  factor model and commits each batch's output folder once, by renaming a
  finished attempt into place.

The jobs run with ``availableNow`` triggers by default, so a call processes
everything that has arrived and returns; a long-running deployment passes a
processing-time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.plans.model import BASE_SETTINGS, ALSSettings, Recommender, fit, prepare
from nearbite.plans.serving import fold_in, top_k_among
from nearbite.plans.restaurants import (
    LOCAL_RATINGS_SQL,
    nearby_restaurants,
    restaurant_reviews,
    restaurants,
)
from nearbite.session import freeze, rename_new, scratch_path
from nearbite.sources.profiles import profile_ratings
from nearbite.sources.tables import PROFILES_SCHEMA, REVIEWS_SCHEMA, Tables


def _jvm_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a glob.

    The file source needs a folder; a single file becomes a glob that matches
    exactly that file.
    """
    p, fs = _jvm_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, path))


def run_query(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def commit_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root`` exactly once.

    The rows go to a fresh attempt folder, which is renamed to
    ``root/batch_id=N`` only if that batch has not been committed yet. A
    replayed batch therefore never duplicates or half-replaces output.
    """
    spark = df.sparkSession
    target = f"{root}/batch_id={batch_id}"
    tp, fs = _jvm_path(spark, target)
    if fs.exists(tp):
        return
    attempt = f"{root}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(attempt)
    if not rename_new(spark, attempt, target):
        raise RuntimeError(f"batch {batch_id} of {root} was committed by another query")


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batches under ``root`` (attempt folders are ignored)."""
    p, fs = _jvm_path(spark, root)
    if not fs.exists(p) or not fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*")):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.schema(schema + ", batch_id int").option("basePath", root).parquet(
        f"{root}/batch_id=*"
    )


# ---------------------------------------------------------------------------
# Local ratings, continuously.
# ---------------------------------------------------------------------------


def local_ratings_stream_query(
    spark: SparkSession,
    reviews_path: str,
    businesses: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Join arriving reviews with the static nearby restaurants and append to ``output_path``."""
    near = nearby_restaurants(businesses).select("business_id")
    stream = read_stream(spark, reviews_path, REVIEWS_SCHEMA, max_files_per_trigger)
    joined = stream.select("business_id", "user_id", "stars").join(near, "business_id")
    writer = (
        joined.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
        .outputMode("append")
    )
    return run_query(writer, trigger)


def local_ratings_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Local ratings maintained from the reviews stream; returns the table after catching up."""
    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "local_ratings_stream")
    local_ratings_stream_query(
        spark, t.path("reviews"), t.businesses, f"{out}/local_ratings", f"{out}/_checkpoint"
    )
    return spark.read.parquet(f"{out}/local_ratings")


# ---------------------------------------------------------------------------
# Profiles, continuously.
# ---------------------------------------------------------------------------


def profile_stream_query(
    spark: SparkSession,
    profiles_path: str,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Flatten arriving profiles into rating rows and append them to ``output_path``."""
    stream = read_stream(spark, profiles_path, PROFILES_SCHEMA, max_files_per_trigger)
    rows = profile_ratings(stream, with_time=True)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
        .outputMode("append")
    )
    return run_query(writer, trigger)


def profile_stream_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile rating rows ingested from the profiles stream."""
    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "profile_stream")
    profile_stream_query(spark, t.path("profiles"), f"{out}/ratings", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/ratings")


# ---------------------------------------------------------------------------
# Monthly review counts per restaurant, with late rows.
# ---------------------------------------------------------------------------

COUNTS_SCHEMA = "business_id string, month date, reviews bigint"


def monthly_counts_query(
    spark: SparkSession,
    reviews_path: str,
    businesses: DataFrame,
    changes_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Running review counts per (restaurant, month) written to a change log.

    Reviews count however late they come, so there is no watermark. The state is
    one row per restaurant and month, as many as the table that is kept.
    """
    rest_ids = restaurants(businesses).select("business_id").distinct()
    stream = read_stream(spark, reviews_path, REVIEWS_SCHEMA, max_files_per_trigger)
    monthly = (
        stream.where(F.col("date").isNotNull())
        .select("business_id", F.trunc("date", "month").cast("timestamp").alias("month_ts"))
        .join(rest_ids, "business_id")
        .groupBy("business_id", "month_ts")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "business_id", F.to_date("month_ts").alias("month"), "reviews"
        )
        commit_batch_once(changed, changes_path, batch_id)

    writer = (
        monthly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert)
    )
    return run_query(writer, trigger)


def current_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """The counts table: for each (business, month) the count from its latest batch."""
    changes = read_committed(spark, changes_path, COUNTS_SCHEMA)
    return changes.groupBy("business_id", "month").agg(F.max_by("reviews", "batch_id").alias("reviews"))


def restaurant_review_counts_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monthly review counts per restaurant from the reviews stream, late reviews included."""
    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "monthly_counts")
    monthly_counts_query(spark, t.path("reviews"), t.businesses, f"{out}/changes", f"{out}/_checkpoint")
    return current_counts(spark, f"{out}/changes")


# ---------------------------------------------------------------------------
# New users, continuously.
# ---------------------------------------------------------------------------

NEW_USER_RECS_SCHEMA = "user_id string, submitted_at timestamp, rank int, business_id string, score float"


def new_user_stream_query(
    spark: SparkSession,
    profiles_path: str,
    reviews: DataFrame,
    businesses: DataFrame,
    output_path: str,
    checkpoint_path: str,
    k: int = 5,
    settings: ALSSettings = BASE_SETTINGS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    model_dir: str | None = None,
):
    """For each micro-batch of profiles, the top ``k`` nearby restaurants per user.

    The factor model is loaded from ``model_dir`` (as saved by
    ``train_and_save_model``) or, without one, fitted once on the reviews of all
    restaurants when the query starts. Each batch folds its users' ratings of
    restaurants in the model, near or far, into user factors with the item factors
    held fixed (the ALS user step), then scores the nearby restaurants that have factors.
    """
    near_ids = nearby_restaurants(businesses).select("business_id").distinct()
    if model_dir:
        base = Recommender.load(spark, model_dir)
    else:
        base_prepared = prepare(restaurant_reviews(reviews, businesses))
        base = fit(base_prepared, settings, rows=base_prepared.rows)
    item_factors = base.model.itemFactors.select(F.col("id").alias("item_idx"), "features")
    candidates = freeze(
        base.items.join(item_factors, "item_idx").join(near_ids, "business_id", "left_semi").select("business_id", "features")
    )
    stream = read_stream(spark, profiles_path, PROFILES_SCHEMA, max_files_per_trigger)

    def recommend(batch: DataFrame, batch_id: int) -> None:
        ratings = profile_ratings(batch, with_time=True).where(F.col("stars").isNotNull())
        if ratings.isEmpty():
            return
        users = ratings.groupBy("user_id").agg(F.max("submitted_at").alias("submitted_at"))
        top = top_k_among(fold_in(base, ratings.drop("submitted_at"), settings.reg_param), candidates, k)
        result = top.join(users, "user_id").select("user_id", "submitted_at", "rank", "business_id", "score")
        commit_batch_once(result, output_path, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(recommend)
    return run_query(writer, trigger)


def new_user_stream_recommend(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top-5 nearby restaurants for each arriving profile user, from a model that includes them."""
    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "new_user_stream")
    new_user_stream_query(
        spark, t.path("profiles"), t.reviews, t.businesses, f"{out}/recs", f"{out}/_checkpoint"
    )
    return read_committed(spark, f"{out}/recs", NEW_USER_RECS_SCHEMA)


# Equivalent SQL (DuckDB, over views named after the input tables): once every
# arrived row is processed, the streaming tables equal these batch statements.

LOCAL_RATINGS_STREAM_SQL = LOCAL_RATINGS_SQL

PROFILE_STREAM_INGEST_SQL = """
SELECT u.e.business_id AS business_id, p.user_id, CAST(trunc(u.e.stars) AS INTEGER) AS stars, p.submitted_at
FROM profiles p, unnest(p.reviews) AS u(e)
WHERE p.user_id IS NOT NULL
"""

RESTAURANT_REVIEW_COUNTS_SQL = """
SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews
FROM reviews
WHERE date IS NOT NULL
  AND business_id IN (SELECT business_id FROM businesses WHERE contains(categories, 'Restaurants'))
GROUP BY business_id, month
"""
