"""Declared schemas of the recommender's input tables and a loader for them.

Tables are read with their declared schema, never inferred, so a reader fails
fast on a changed export instead of silently retyping a column.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("funny", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
    ]
)

PROFILE_ENTRY = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("reviews", T.ArrayType(PROFILE_ENTRY)),
    ]
)

REC_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

BUSINESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ORIGINS_SCHEMA = T.StructType(
    [
        T.StructField("origin_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
    ]
)

SCHEMAS = {
    "businesses": BUSINESSES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "rec_requests": REC_REQUESTS_SCHEMA,
    "business_lines": BUSINESS_LINES_SCHEMA,
    "origins": ORIGINS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables stored in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def businesses(self) -> DataFrame:
        return self.read("businesses")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.read("profiles")

    @cached_property
    def rec_requests(self) -> DataFrame:
        return self.read("rec_requests")

    @cached_property
    def business_lines(self) -> DataFrame:
        return self.read("business_lines")

    @cached_property
    def origins(self) -> DataFrame:
        return self.read("origins")
