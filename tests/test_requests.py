"""Requests answered from a saved model: as one table, as a stream, and across a restart."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nearbite.plans import model
from nearbite.plans.restaurants import local_ratings
from nearbite.sources.tables import REC_REQUESTS_SCHEMA, Tables
from nearbite.streaming import requests
from nearbite.streaming.jobs import read_committed


@pytest.fixture(scope="module")
def saved(spark, data_root, tmp_path_factory):
    folder, path = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("model"))
    model.train_and_save_model(spark, folder, path)
    t = Tables(spark, folder)
    ratings = local_ratings(t.reviews, t.businesses).cache()
    return path, ratings, model.Recommender.load(spark, path)


def ask(spark, rows):
    return spark.createDataFrame([(*r, datetime(2018, 1, 1 + i % 28)) for i, r in enumerate(rows)], REC_REQUESTS_SCHEMA)


def test_stream_with_a_restart_equals_one_table(spark, saved, scratch_dir):
    path, ratings, rec = saved
    users = [r[0] for r in rec.top_k_all(1).select("user_id").orderBy("user_id").limit(4).collect()]
    rows = [(1, users[0], 5), (2, users[0], None), (3, users[1], 1_000_000_000), (4, "nobody", 3), (5, None, 2), (6, users[2], 0), (7, "nobody", 10**9), (8, users[3], 17), (9, users[3], -1)]
    popular = requests.popular_businesses(ratings)
    incoming, out = os.path.join(scratch_dir, "requests"), os.path.join(scratch_dir, "answers")
    arguments = (spark, incoming, path, popular, out, os.path.join(scratch_dir, "progress"))
    for part in (rows[5:], rows[:5]):  # the earlier requests arrive after a restart
        ask(spark, part).coalesce(1).write.mode("append").parquet(incoming)
        requests.answer_stream_query(*arguments)
    requests.answer_stream_query(*arguments)
    got = sorted(map(tuple, read_committed(spark, out, requests.ANSWERS_SCHEMA).drop("batch_id").collect()), key=str)
    assert got == sorted(map(tuple, requests.answer_requests(rec, popular, ask(spark, rows)).collect()), key=str)

    counts = Counter(r["business_id"] for r in ratings.where("stars IS NOT NULL").select("business_id").collect())
    most = sorted(counts, key=lambda b: (-counts[b], b))
    lists = {i: [(r[1], r[2], r[3]) for r in sorted(got, key=lambda r: (r[0], r[1])) if r[0] == i] for i, *_ in rows}
    assert lists[4] == [(i, "popular", b) for i, b in enumerate(most[:3], 1)]
    assert [b for _, _, b in lists[7]] == most and len(lists[5]) == 2 and not lists[6] and not lists[9]
    assert len(lists[3]) == rec.model.itemFactors.count() and len(lists[2]) == 5 and len(lists[8]) == min(17, len(lists[3]))
    scores = rec.top_k_for(ask(spark, rows[:1]), 5).orderBy("rank").agg(F.collect_list("score")).first()[0]
    assert [r[4] for r in sorted(r for r in got if r[0] == 1)] == pytest.approx(sorted(scores, reverse=True))
