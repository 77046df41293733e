"""Erasing users from the stored tables and from a saved model, without training it again."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.joins import keyed_join
from nearbite.plans.model import Recommender
from nearbite.plans.restaurants import write_table
from nearbite.session import freeze
from nearbite.sources.tables import Tables

USER_TABLES = ("reviews", "profiles", "rec_requests")


def without_users(rec: Recommender, users: DataFrame) -> Recommender:
    """``rec`` without the given ``user_id`` rows; all other numbers and factors stay as they are."""
    spark, old = rec.users.sparkSession, rec.model
    gone = rec.users.join(users, "user_id", "left_semi").select(F.col("user_idx").alias("id"))
    factors = freeze(keyed_join(old.userFactors, gone, "id", "left_anti").select("id", "features"))
    build = spark._jvm.org.apache.spark.ml.recommendation.ALSModel
    model = ALSModel._from_java(build(old.uid, old.rank, factors._jdf, old.itemFactors._jdf))
    for param, value in old.extractParamMap().items():
        model.set(param, value)
    return Recommender(model, keyed_join(rec.users, users, "user_id", "left_anti"), rec.items)


def forget_users(spark: SparkSession, tables_dir: str, model_dir: str, users: DataFrame, output_dir: str) -> DataFrame:
    """Write the user tables and the saved model anew under ``output_dir``, without ``users``.

    Returns ``store, rows_before, rows_erased`` for the three tables and the model's user
    dictionary and factors. Ids match exactly; rows without a user stay. Raises if an
    erased user is found in what was written. The folders read are left as they were:
    replace them by the new ones to complete the erasure.
    """
    t, report = Tables(spark, tables_dir), []
    users = freeze(users.where("user_id IS NOT NULL").select("user_id").distinct())

    def compare(store: str, before: DataFrame, after: DataFrame, erased: DataFrame, key: str) -> None:
        if not keyed_join(after, erased, key, "left_semi").isEmpty():
            raise RuntimeError(f"{store} still holds users that should have been erased")
        rows = before.count()
        report.append((store, rows, rows - after.count()))

    for name in USER_TABLES:
        before = getattr(t, name)
        kept = keyed_join(before, users, "user_id", "left_anti").select(before.columns)
        compare(name, before, write_table(kept, f"{output_dir}/{name}.parquet"), users, "user_id")
    old = Recommender.load(spark, model_dir)
    without_users(old, users).save(f"{output_dir}/model")
    new = Recommender.load(spark, f"{output_dir}/model")
    compare("user_dictionary", old.users, new.users, users, "user_id")
    numbers = old.users.join(users, "user_id", "left_semi").select(F.col("user_idx").alias("id"))
    compare("user_factors", old.model.userFactors, new.model.userFactors, numbers, "id")
    return spark.createDataFrame(report, "store string, rows_before bigint, rows_erased bigint")
