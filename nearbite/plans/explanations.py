"""Reasons for recommendations: the place a user liked that is most like the recommended one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.joins import keyed_join
from nearbite.plans.discovery import item_factors
from nearbite.plans.model import Recommender, local_prepared
from nearbite.plans.restaurants import write_table
from nearbite.session import scratch_path


def explain(recommendations: DataFrame, liked: DataFrame, factors: DataFrame) -> DataFrame:
    """``recommendations`` (user_id, rank, business_id) with ``because_id, similarity``.

    ``because_id`` is the business of ``liked`` (user_id, business_id) with the greatest
    cosine of ``factors`` (business_id, features) to the recommended one, which doesn't
    explain itself. Both are null for users who like nothing else. Factors of length
    zero are like no others: their similarity is 0.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    scale = F.when(F.col("norm") > 0, 1 / F.col("norm")).otherwise(0.0)
    units = factors.withColumn("norm", norm).select("business_id", F.transform("features", lambda x: x.cast("double") * scale).alias("unit"))
    units = write_table(units, scratch_path(factors.sparkSession, "units"))
    reasons = keyed_join(liked.select("user_id", "business_id"), units, "business_id")
    reasons = reasons.select("user_id", F.col("business_id").alias("because_id"), F.col("unit").alias("liked_unit"))
    pairs = keyed_join(recommendations.select("user_id", "rank", "business_id"), units, "business_id").join(reasons, "user_id")
    cosine = F.aggregate(F.zip_with("unit", "liked_unit", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    close = pairs.where("business_id != because_id").withColumn("similarity", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    best = close.groupBy("user_id", "rank").agg(F.max(F.struct("similarity", "because_id")).alias("best"))
    explained = recommendations.join(best, ["user_id", "rank"], "left")
    return explained.select("user_id", "rank", "business_id", "best.because_id", "best.similarity")


def explain_recommendations(spark: SparkSession, tables_dir: str, model_dir: str, k: int = 5, least: float = 4.0) -> DataFrame:
    """For each user's top ``k`` from a saved model, the liked place that resembles it most.

    ``tables_dir`` holds the tables that the model was trained on. A user likes the
    businesses that their training ratings give ``least`` stars or more on average.
    """
    rec = Recommender.load(spark, model_dir)
    means = local_prepared(spark, tables_dir).train.groupBy("user_id", "business_id").agg(F.avg("stars").alias("mean"))
    recommendations = write_table(rec.top_k_all(k), scratch_path(spark, "recommendations"))
    return explain(recommendations, means.where(F.col("mean") >= least), item_factors(rec))
