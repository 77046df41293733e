"""What the members of each taste cluster like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbite.plans.restaurants import restaurant_reviews, restaurants, write_table
from nearbite.plans.serving import cluster_users
from nearbite.session import scratch_path
from nearbite.sources.tables import Tables


def describe_clusters(clusters: DataFrame, reviews: DataFrame, businesses: DataFrame, top: int = 10, min_ratings: int = 5) -> DataFrame:
    """``cluster, members, top``: each cluster's size and the restaurants that its members rate highest.

    ``clusters`` has one ``cluster`` per ``user_id``. A restaurant counts from
    ``min_ratings`` stars by members on; the list may be empty.
    """
    rated = restaurant_reviews(reviews.where("stars IS NOT NULL").select("user_id", "business_id", "stars"), businesses)
    # Each user's stars are summed up first, so a busy restaurant or user is no single task's work.
    sums = rated.groupBy("user_id", "business_id").agg(F.sum("stars").alias("stars"), F.count("*").alias("n")).join(clusters, "user_id")
    means = sums.groupBy("cluster", "business_id").agg((F.sum("stars") / F.sum("n")).alias("mean_stars"), F.sum("n").alias("ratings"))
    order = Window.partitionBy("cluster").orderBy(F.desc("mean_stars"), F.desc("ratings"), "business_id")
    best = means.where(F.col("ratings") >= min_ratings).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = restaurants(businesses).select("business_id", "name").dropDuplicates(["business_id"])
    entry = F.struct("rank", "business_id", "name", "mean_stars", "ratings")
    lists = best.join(names, "business_id").groupBy("cluster").agg(F.array_sort(F.collect_list(entry)).alias("ranked"))
    kind = "array<struct<business_id:string,name:string,mean_stars:double,ratings:bigint>>"
    ordered = F.transform("ranked", lambda e: F.struct(*(e[c].alias(c) for c in ("business_id", "name", "mean_stars", "ratings"))))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    return sizes.join(lists, "cluster", "left").select("cluster", "members", F.coalesce(ordered, F.array()).cast(kind).alias("top"))


def cluster_taste_profile(spark: SparkSession, tables_dir: str, clusters_dir: str | None = None) -> DataFrame:
    """Describe the taste clusters of all restaurant reviewers.

    ``clusters_dir`` names stored assignments of an earlier run. Without it users are
    clustered here and the assignments are stored first.
    """
    t = Tables(spark, tables_dir)
    if clusters_dir:
        clusters = spark.read.parquet(clusters_dir)
    else:
        clusters = write_table(cluster_users(spark, tables_dir), scratch_path(spark, "clusters"))
    return describe_clusters(clusters, t.reviews, t.businesses)
