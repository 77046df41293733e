"""Evaluation as the recommender would have served: year by year, and by ranked lists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.encode import frequency_dictionary
from nearbite.operators.joins import keyed_join
from nearbite.plans.model import BASE_SETTINGS, REGULARIZED_SETTINGS, ALSSettings, PreparedRatings, fit, local_prepared, offset_predictions
from nearbite.plans.restaurants import nearby_restaurants
from nearbite.session import freeze
from nearbite.sources.tables import Tables

BACKTEST_SCHEMA = "year int, train_rows bigint, test_rows bigint, scored_rows bigint, baseline_rmse double, rmse double"


def backtest(ratings: DataFrame, settings: ALSSettings = REGULARIZED_SETTINGS, parallelism: int = 4) -> DataFrame:
    """For every year but the first: errors of a model that knew only the years before.

    ``ratings`` has business_id, user_id, stars and year, none null. A year's row is
    scored if its user and business both occur in earlier years. ``baseline_rmse`` is the
    error of predicting the mean of all earlier stars for the scored rows. A few
    fits run side by side, each a Spark job of its own.
    """
    spark = ratings.sparkSession
    ratings = freeze(ratings)
    users = frequency_dictionary(ratings, "user_id", "user_idx").select("user_id", "user_idx")
    items = frequency_dictionary(ratings, "business_id", "item_idx").select("business_id", "item_idx")
    rows = freeze(keyed_join(keyed_join(ratings, users, "user_id"), items, "business_id").withColumn("stars", F.col("stars").cast("float")))
    sizes = sorted(rows.groupBy("year").agg(F.count("*"), F.sum("stars")).collect())  # one row per year

    def evaluate(at: int) -> tuple:
        year, test_rows, _ = sizes[at]
        train_rows, stars = (sum(size[c] for size in sizes[:at]) for c in (1, 2))
        known = rows.where(F.col("year") <= year).withColumn("is_train", F.col("year") < year)
        scored = offset_predictions(PreparedRatings(known, users, items), settings)

        def rmse(prediction):
            return F.sqrt(F.avg(F.pow(F.col("stars") - prediction, 2)))

        errors = scored.agg(F.count("*"), rmse(F.lit(stars / train_rows)), rmse(F.col("prediction"))).first()
        return (year, train_rows, test_rows, *errors)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame(list(pool.map(evaluate, range(1, len(sizes)))), BACKTEST_SCHEMA)


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all earlier years, predict the next year's local ratings, compare with the training mean."""
    t = Tables(spark, tables_dir)
    dated = t.reviews.where("stars IS NOT NULL AND date IS NOT NULL").select("business_id", "user_id", "stars", F.year("date").alias("year"))
    return backtest(keyed_join(dated, nearby_restaurants(t.businesses).select("business_id"), "business_id"))


LIKED_STARS = 4


def liked_pairs(prepared: PreparedRatings, least: float = LIKED_STARS) -> DataFrame:
    """``user_id, business_id`` of test rows with mean stars of at least ``least``, for users with training rows."""
    means = prepared.test.groupBy("user_id", "business_id").agg(F.avg("stars").alias("mean")).where(F.col("mean") >= least)
    return means.join(prepared.train.select("user_id"), "user_id", "left_semi").select("user_id", "business_id")


def ranking_quality(liked: DataFrame, lists: DataFrame, method: str) -> DataFrame:
    """One row: how many ``liked`` pairs the users' ``lists`` hold, as a share of the lists and of the pairs."""
    users = liked.select("user_id").distinct()
    entries = lists.join(users, "user_id", "left_semi").agg(F.count("*").alias("entries"))
    hits = liked.join(lists.select("user_id", "business_id"), ["user_id", "business_id"], "left_semi").agg(F.count("*").alias("hits"))
    totals = liked.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("liked"))
    return totals.crossJoin(hits).crossJoin(entries).select(  # three single rows
        F.lit(method).alias("method"), "users", "liked", "hits",
        F.try_divide("hits", "entries").alias("precision"), F.try_divide("hits", "liked").alias("recall"),
    )


def ranking_evaluation(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How often top-``k`` lists hold businesses that users went on to like, against the most reviewed ones."""
    prepared = local_prepared(spark, tables_dir)
    liked = freeze(liked_pairs(prepared))
    lists = freeze(fit(prepared, BASE_SETTINGS).top_k_all(k))
    most = prepared.train.groupBy("business_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "business_id").limit(k)
    popular = liked.select("user_id").distinct().crossJoin(F.broadcast(most.select("business_id")))  # k rows
    return ranking_quality(liked, lists, "model").unionByName(ranking_quality(liked, popular, "popular"))


# The popularity baseline's row, from local ratings split as view ``split`` (business_id, user_id, stars, is_train).
POPULAR_RANKING_SQL = """
WITH liked AS (
    SELECT user_id, business_id FROM split WHERE NOT is_train AND user_id IN (SELECT user_id FROM split WHERE is_train)
    GROUP BY ALL HAVING avg(stars) >= 4
),
popular AS (SELECT business_id FROM split WHERE is_train GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 10),
n AS (SELECT count(DISTINCT user_id) AS users, count(*) AS liked, count(*) FILTER (business_id IN (FROM popular)) AS hits FROM liked)
SELECT 'popular' AS method, users, liked, hits, hits / nullif(users * (SELECT count(*) FROM popular), 0) AS precision,
       hits / nullif(liked, 0) AS recall
FROM n
"""
