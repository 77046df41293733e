"""Serving jobs: recommendation exports, delivery to a service, new users and clusters.

Exports fold each user's top-k list into a JSON object or array with
JVM-side functions (``map_from_entries``, ``to_json``); a list holds at most k
entries, so grouping by user is bounded. Delivery goes through a
caller-supplied sender on the executors, with a stable idempotency key per
request so retries never double-deliver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlencode

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from nearbite.plans.model import (
    BASE_SETTINGS,
    ALSSettings,
    Recommender,
    evaluation,
    fit,
    local_prepared,
    predictions,
    prepare,
)
from nearbite.plans.ratings import indexed_restaurant_reviews, rating_vectors
from nearbite.plans.restaurants import local_ratings
from nearbite.session import scratch_path
from nearbite.sources.csv import read_csv, write_csv
from nearbite.sources.profiles import profile_ratings
from nearbite.sources.tables import Tables

EXPORT_K = 5


def recs_map(top_k: DataFrame) -> DataFrame:
    """Per user, ``recs``: a map business_id -> score with keys in code-point order."""
    return top_k.groupBy("user_id").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("business_id", "score")))
        ).alias("recs")
    )


def recs_json_bodies(top_k: DataFrame) -> DataFrame:
    """Per user, ``body``: the JSON object of the user's map, keys in code-point order."""
    return recs_map(top_k).select("user_id", F.to_json("recs").alias("body"))


def recs_json_array(top_k: DataFrame) -> DataFrame:
    """Per user, ``recommendations``: a JSON array of {business_id, score} in rank order."""
    nested = top_k.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "business_id", "score"))).alias("_l")
    )
    return nested.select(
        "user_id",
        F.to_json(
            F.transform("_l", lambda r: F.struct(r["business_id"].alias("business_id"), r["score"].alias("score")))
        ).alias("recommendations"),
    )


def write_json_lines(bodies: DataFrame, path: str) -> None:
    """Write one JSON line per user: {"user_id": ..., "recs": {...}}."""
    bodies.select(
        F.concat(
            F.lit('{"user_id":'),
            F.regexp_extract(F.to_json(F.struct("user_id")), r"^\{\"user_id\":(.*)\}$", 1),
            F.lit(',"recs":'),
            F.col("body"),
            F.lit("}"),
        ).alias("value")
    ).write.mode("errorifexists").text(path)


def export_model_top_k(spark: SparkSession, tables_dir: str, k: int = EXPORT_K) -> DataFrame:
    """Top ``k`` per user from the train-and-evaluate model."""
    rec = fit(local_prepared(spark, tables_dir), BASE_SETTINGS)
    return rec.top_k_all(k)


def recs_json_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each user's top 5 as a JSON object from business id to score; also written as JSON lines."""
    out = output_dir or scratch_path(spark, "recs_json")
    bodies = recs_json_bodies(export_model_top_k(spark, tables_dir))
    bodies.write.mode("errorifexists").parquet(f"{out}/bodies")
    bodies = spark.read.parquet(f"{out}/bodies")
    write_json_lines(bodies, f"{out}/json")
    return bodies


def recs_csv_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every user's nested top-5 list as JSON text in a headed CSV folder, read back."""
    table = recs_json_array(export_model_top_k(spark, tables_dir))
    out = output_dir or scratch_path(spark, "recs_csv")
    marker = write_csv(table, out, mode="overwrite")
    return read_csv(spark, out, "user_id string, recommendations string", marker)


def with_idempotency_key(bodies: DataFrame) -> DataFrame:
    """Add ``idempotency_key`` = md5 hex of user_id + '|' + body: same body, same key."""
    return bodies.withColumn(
        "idempotency_key", F.md5(F.concat(F.col("user_id"), F.lit("|"), F.col("body")))
    )


# A sender takes the query string (``user_id=...``, URL-encoded), the JSON body and
# the idempotency key of one request, and returns an HTTP-like status code.
Sender = Callable[[str, str, str], int]


@dataclass
class DeliveryFailed(RuntimeError):
    failed_users: int

    def __str__(self) -> str:
        return f"{self.failed_users} recommendation requests were not accepted"


def deliver(
    requests: DataFrame,
    sender_factory: Callable[[], Sender],
    status_path: str,
    attempts: int = 3,
) -> DataFrame:
    """Send every request through a sender built on each executor; record and check status.

    ``sender_factory`` is called once per task to build the sender (so clients
    and credentials are created where they are used). Each request is tried
    up to ``attempts`` times with the same idempotency key; the per-user status
    is written to ``status_path`` and the job fails if any request was not
    accepted (status outside 200..299).
    """

    def send_batches(batches):
        sender = sender_factory()
        for pdf in batches:
            statuses, tries = [], []
            for user_id, body, key in zip(pdf["user_id"], pdf["body"], pdf["idempotency_key"]):
                status, n = 0, 0
                while n < attempts:
                    n += 1
                    try:
                        status = int(sender(urlencode({"user_id": user_id}), body, key))
                    except Exception:
                        status = 0
                    if 200 <= status < 300:
                        break
                statuses.append(status)
                tries.append(n)
            yield pd.DataFrame(
                {"user_id": pdf["user_id"], "idempotency_key": pdf["idempotency_key"],
                 "status": statuses, "attempts": tries}
            )

    result = requests.select("user_id", "body", "idempotency_key").mapInPandas(
        send_batches, "user_id string, idempotency_key string, status int, attempts int"
    )
    result.write.mode("errorifexists").parquet(status_path)
    status = requests.sparkSession.read.parquet(status_path)
    failed = status.where(~F.col("status").between(200, 299)).count()
    if failed:
        raise DeliveryFailed(failed)
    return status


def recs_publish(
    spark: SparkSession,
    tables_dir: str,
    sender_factory: Callable[[], Sender] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The requests to send, one per user with body and idempotency key, and their delivery.

    The requests are stored under ``output_dir`` first, so a retry sends what the
    first attempt sent. With a ``sender_factory`` each is delivered, every user's
    status is stored as ``delivery``, and a refused request fails the job.
    """
    out = output_dir or scratch_path(spark, "publish")
    bodies = recs_json_bodies(export_model_top_k(spark, tables_dir))
    with_idempotency_key(bodies).write.mode("errorifexists").parquet(f"{out}/requests")
    requests = spark.read.parquet(f"{out}/requests")
    if sender_factory is not None:
        deliver(requests, sender_factory, f"{out}/delivery")
    return requests


# ---------------------------------------------------------------------------
# New users: their profile ratings always train; the model is refit.
# ---------------------------------------------------------------------------


@dataclass
class NewUserResult:
    recs: DataFrame  # user_id, recs map<string,float>
    evaluation: DataFrame  # train/test/scored/dropped rows and rmse
    recommender: Recommender


def recommend_for_profiles(
    reviews: DataFrame,
    businesses: DataFrame,
    profiles: DataFrame,
    settings: ALSSettings = BASE_SETTINGS,
    k: int = EXPORT_K,
) -> NewUserResult:
    """Fit on local ratings plus profile ratings and return each profile user's top-k map."""
    local = local_ratings(reviews, businesses)
    from_profiles = profile_ratings(profiles)
    prepared = prepare(local, always_train=from_profiles)
    rec = fit(prepared, settings)
    profile_users = from_profiles.where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull()
    ).select("user_id").distinct()
    top = rec.top_k_for(profile_users, k)
    return NewUserResult(recs_map(top), evaluation(prepared, predictions(rec, prepared.test)), rec)


def recommend_new_user(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    sender_factory: Callable[[], Sender] | None = None,
) -> DataFrame:
    """Add submitted profiles to local ratings, refit, and return each profile user's top-5 map.

    Writes the held-out evaluation, one JSON line per user and the publish
    requests (body and idempotency key per user) under ``output_dir``; with a
    ``sender_factory``, also delivers each request and records its status.
    """
    t = Tables(spark, tables_dir)
    result = recommend_for_profiles(t.reviews, t.businesses, t.profiles)
    out = output_dir or scratch_path(spark, "new_users")
    result.evaluation.write.mode("errorifexists").parquet(f"{out}/evaluation")
    # The maps are computed once and every output is written from the stored table.
    result.recs.write.mode("errorifexists").parquet(f"{out}/recs")
    recs = spark.read.parquet(f"{out}/recs")
    bodies = recs.select("user_id", F.to_json("recs").alias("body"))
    write_json_lines(bodies, f"{out}/recs_json")
    requests = with_idempotency_key(bodies)
    requests.write.mode("errorifexists").parquet(f"{out}/requests")
    if sender_factory is not None:
        deliver(spark.read.parquet(f"{out}/requests"), sender_factory, f"{out}/delivery")
    return recs


# ---------------------------------------------------------------------------
# Fold-in: factors for arriving users without refitting the model.
# ---------------------------------------------------------------------------

# Rows in a block of factors: blocks of users meet blocks of candidates in one matrix product.
BLOCK_ROWS = 1024


def fold_in(rec: Recommender, ratings: DataFrame, reg_param: float) -> DataFrame:
    """Latent factors for the users in ``ratings`` with the item factors held fixed.

    Solves each user's regularized least-squares problem
    ``(Y'Y + reg_param * n * I) x = Y'r`` over the items they rated that have
    factors, the same step ALS takes for every user. Groups hold one user's
    ratings. Returns ``user_id, features``.
    """
    items = rec.model.itemFactors.select(F.col("id").alias("item_idx"), "features")
    rated = (
        ratings.where(F.col("stars").isNotNull() & F.col("business_id").isNotNull())
        .join(rec.items, "business_id")
        .join(items, "item_idx")
        .select("user_id", F.col("stars").cast("double").alias("stars"), "features")
    )
    rank = rec.model.rank

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        y = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        r = pdf["stars"].to_numpy(dtype=np.float64)
        a = y.T @ y + reg_param * len(r) * np.eye(rank)
        x = np.linalg.solve(a, y.T @ r)
        return pd.DataFrame({"user_id": [pdf["user_id"].iloc[0]], "features": [x.astype(np.float32).tolist()]})

    return rated.groupBy("user_id").applyInPandas(solve, "user_id string, features array<float>")


def _factor_blocks(rows: DataFrame, key: str, name: str, size: int) -> DataFrame:
    """Rows ``key, features`` packed into arrays ``<name>_ids`` and ``<name>_factors`` of up to ``size`` rows."""

    def pack(batches):
        for pdf in batches:
            for start in range(0, len(pdf), size):
                part = pdf.iloc[start : start + size].sort_values(key)
                factors = np.stack(part["features"].to_numpy()).astype(np.float32)
                yield pd.DataFrame({f"{name}_ids": [part[key].tolist()], f"{name}_factors": [factors.tobytes()]})

    return rows.select(key, "features").mapInPandas(pack, f"{name}_ids array<string>, {name}_factors binary")


def top_k_among(users: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``k`` candidates per user by factor dot product.

    ``users`` has user_id, features; ``candidates`` has business_id, features.
    Each block of users is scored against each block of candidates on the
    executors, and the best ``k`` of each pair are merged per user. Ties go to the
    smaller business id. Returns user_id, rank, business_id, score.
    """

    def score(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                x = np.frombuffer(row.user_factors, np.float32).reshape(len(row.user_ids), -1)
                y = np.frombuffer(row.item_factors, np.float32).reshape(len(row.item_ids), -1)
                scores = x @ y.T
                # A stable sort leaves ties in the order of ids, by which blocks are sorted.
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                yield pd.DataFrame({
                    "user_id": np.repeat(np.asarray(row.user_ids, object), best.shape[1]),
                    "business_id": np.asarray(row.item_ids, object)[best.ravel()],
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                })

    pairs = _factor_blocks(users, "user_id", "user", block_rows).crossJoin(
        _factor_blocks(candidates, "business_id", "item", block_rows)
    )
    scored = pairs.mapInPandas(score, "user_id string, business_id string, score float")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "business_id", "score")


# ---------------------------------------------------------------------------
# Clustering users by their sparse rating vectors.
# ---------------------------------------------------------------------------


def sparse_vectors(vectors: DataFrame) -> DataFrame:
    """``user_idx, features`` with MLlib vectors from the columns size, indices and values.

    The columns are stored in the layout that vectors have in tables and read back as
    vectors, so no row passes through Python.
    """
    kind = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    layout = F.struct(F.lit(0).alias("type"), "size", "indices", "values").cast(kind)
    path = scratch_path(vectors.sparkSession, "vectors")
    vectors.select(F.col("user_idx").cast("int"), layout.alias("features")).write.parquet(path)
    schema = StructType().add("user_idx", IntegerType()).add("features", VectorUDT())
    return vectors.sparkSession.read.schema(schema).parquet(path)


def cluster_vectors(vectors: DataFrame, k: int = 9, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """K-means (k-means|| init, fixed seed) over (size, indices, values) rating vectors.

    Distances and centre updates run in MLlib.
    """
    features = sparse_vectors(vectors)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(features)
    return model.transform(features).select("user_idx", F.col("prediction").cast("int").alias("cluster"))


def cluster_users(spark: SparkSession, tables_dir: str, k: int = 9) -> DataFrame:
    """Group restaurant reviewers into ``k`` taste clusters."""
    t = Tables(spark, tables_dir)
    indexed = indexed_restaurant_reviews(t.reviews, t.businesses)
    users = indexed.select("user_id", "user_idx").where(F.col("user_idx").isNotNull()).distinct()
    clusters = cluster_vectors(rating_vectors(indexed), k=k)
    return clusters.join(users, "user_idx").select("user_id", "cluster")

