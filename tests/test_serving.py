"""Serving: map and array exports, idempotent delivery, clustering."""

from __future__ import annotations

import hashlib
import json
import os
from urllib.parse import parse_qs

import pytest
from pyspark.sql import functions as F

from nearbite.plans.serving import (
    DeliveryFailed,
    cluster_vectors,
    deliver,
    recs_json_array,
    recs_json_bodies,
    recs_publish,
    with_idempotency_key,
)

# Made-up top-k rows; keys chosen to show code-point ordering.
TOP = [("u1", 1, "b", 3.5), ("u1", 2, "_k", 2.5), ("u1", 3, "Y", 1.5), ("u2", 1, "a", 1.0)]


def test_json_map_keys_in_code_point_order(spark):
    top = spark.createDataFrame(TOP, "user_id string, rank int, business_id string, score float")
    bodies = {r["user_id"]: r["body"] for r in recs_json_bodies(top).collect()}
    assert list(json.loads(bodies["u1"]).keys()) == ["Y", "_k", "b"]
    assert json.loads(bodies["u1"]) == {"Y": 1.5, "_k": 2.5, "b": 3.5}
    arrays = {r["user_id"]: json.loads(r["recommendations"]) for r in recs_json_array(top).collect()}
    assert [x["business_id"] for x in arrays["u1"]] == ["b", "_k", "Y"]


def file_sender_factory(folder):
    """Senders that write each request to a file named by its idempotency key."""

    def factory():
        os.makedirs(folder, exist_ok=True)

        def send(query, body, key):
            with open(os.path.join(folder, key + ".json"), "w", encoding="utf-8") as file:
                json.dump([query, json.loads(body)], file)
            return 200

        return send

    return factory


def test_publishing_sends_every_request_and_keeps_its_status(spark, small_dir, scratch_dir):
    sent, out = f"{scratch_dir}/sent", f"{scratch_dir}/out"
    requests = recs_publish(spark, small_dir, file_sender_factory(sent), out).collect()
    assert requests
    for r in requests:
        assert r["idempotency_key"] == hashlib.md5(f"{r['user_id']}|{r['body']}".encode()).hexdigest()
        with open(f"{sent}/{r['idempotency_key']}.json", encoding="utf-8") as file:
            query, body = json.load(file)
        assert parse_qs(query) == {"user_id": [r["user_id"]]} and body == json.loads(r["body"])
    statuses = spark.read.parquet(f"{out}/delivery").collect()
    assert {(s["user_id"], s["status"]) for s in statuses} == {(r["user_id"], 200) for r in requests}


def test_delivery_is_idempotent_and_recorded(spark, scratch_dir):
    top = spark.createDataFrame(TOP, "user_id string, rank int, business_id string, score float")
    req = with_idempotency_key(recs_json_bodies(top))
    sent = f"{scratch_dir}/sent"
    status = deliver(req, file_sender_factory(sent), f"{scratch_dir}/status")
    assert status.where(F.col("status") == 200).count() == 2
    keys = {r["idempotency_key"] for r in req.collect()}
    assert {f[:-5] for f in os.listdir(sent)} == keys
    again = deliver(req, file_sender_factory(sent), f"{scratch_dir}/status2")
    assert {r["idempotency_key"] for r in again.collect()} == keys
    assert len(os.listdir(sent)) == 2


def test_delivery_fails_on_rejection(spark, scratch_dir):
    top = spark.createDataFrame(TOP, "user_id string, rank int, business_id string, score float")
    req = with_idempotency_key(recs_json_bodies(top))

    def rejecting():
        return lambda user_id, body, key: 503

    with pytest.raises(DeliveryFailed):
        deliver(req, rejecting, f"{scratch_dir}/status")


def test_identical_vectors_share_a_cluster(spark):
    rows = [(i, 4, [0, 2], [5.0, 1.0]) for i in range(5)] + [(10 + i, 4, [1, 3], [2.0, 4.0]) for i in range(5)]
    rows += [(99, 4, [], [])]
    vec = spark.createDataFrame(rows, "user_idx int, size int, indices array<int>, values array<double>")
    got = {r["user_idx"]: r["cluster"] for r in cluster_vectors(vec, k=2).collect()}
    assert len({got[i] for i in range(5)}) == 1
    assert len({got[10 + i] for i in range(5)}) == 1
    assert set(got.values()) <= {0, 1}
