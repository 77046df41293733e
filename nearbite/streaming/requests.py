"""Recommendation requests answered as they arrive, from a saved model.

Users the model doesn't know get the most reviewed nearby restaurants. Each
micro-batch is committed once under its number, so a request is answered once
whatever the batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.encode import frequency_dictionary
from nearbite.operators.joins import keyed_join
from nearbite.plans.model import Recommender, sized_requests
from nearbite.plans.restaurants import local_ratings
from nearbite.session import scratch_path
from nearbite.sources.tables import REC_REQUESTS_SCHEMA, Tables
from nearbite.streaming.jobs import commit_batch_once, read_committed, read_stream, run_query

ANSWERS_SCHEMA = "request_id bigint, rank int, source string, business_id string, score float"


def popular_businesses(ratings: DataFrame) -> DataFrame:
    """``business_id, rank``: most rows with stars first, ties in code-point order of the id."""
    ranked = frequency_dictionary(ratings.where("stars IS NOT NULL"), "business_id", "place")
    return ranked.select("business_id", (F.col("place") + 1).alias("rank"))


def answer_requests(rec: Recommender, popular: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers to a table of requests: ``request_id, rank, source, business_id, score``."""
    requests = sized_requests(requests)
    trained = rec.users.join(rec.model.userFactors, F.col("user_idx") == F.col("id"), "left_semi")
    from_model = rec.answer(requests).select("request_id", "rank", F.lit("model").alias("source"), "business_id", "score")
    others = requests.join(trained, "user_id", "left_anti")
    ranks = F.explode(F.sequence(F.lit(1), F.least("n", F.lit(popular.count())).cast("int"))).alias("rank")
    listed = keyed_join(others.select("request_id", ranks), popular, "rank") if not popular.isEmpty() else None
    if listed is None:
        return from_model
    fallback = listed.select("request_id", "rank", F.lit("popular").alias("source"), "business_id", F.lit(None).cast("float").alias("score"))
    return from_model.unionByName(fallback)


def answer_stream_query(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    popular: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Answer arriving requests from the newest model under ``model_dir`` and commit them to ``output_path``."""
    rec = Recommender.load(spark, model_dir)
    stream = read_stream(spark, requests_path, REC_REQUESTS_SCHEMA, max_files_per_trigger)

    def answer(batch: DataFrame, batch_id: int) -> None:
        commit_batch_once(answer_requests(rec, popular, batch), output_path, batch_id)

    return run_query(stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(answer), trigger)


def answer_request_stream(spark: SparkSession, tables_dir: str, model_dir: str, output_dir: str | None = None) -> DataFrame:
    """All requests of the table answered as a stream, from the model that ``train_and_save_model`` saved."""
    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "answers")
    popular = popular_businesses(local_ratings(t.reviews, t.businesses))
    answer_stream_query(spark, t.path("rec_requests"), model_dir, popular, f"{out}/answers", f"{out}/_checkpoint")
    return read_committed(spark, f"{out}/answers", ANSWERS_SCHEMA).select("request_id", "rank", "source", "business_id", "score")
