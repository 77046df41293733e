"""Keywords, introductions of new restaurants, explanations and erasure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from nearbite.functions.geo import geodesic_km
from nearbite.operators import joins
from nearbite.plans import erasure, explanations, keywords, model, newcomers
from nearbite.sources.tables import BUSINESSES_SCHEMA, Tables


def test_keywords_of_made_up_reviews(spark):
    # Reviews made up for the test.
    rows = [("r1", "a", "Soup, SOUP and tea"), ("r1", "a", "Soup, SOUP and tea"), ("r2", "a", "soup"), ("r3", "b", "tea2go and"), ("r4", "b", ""), ("r5", "b", None)]
    got = keywords.telling_words(spark.createDataFrame(rows, "review_id string, business_id string, text string"))
    # Of four reviews with a text each restaurant has two.
    expected = [("a", 1, "soup", 2, 1.0), ("b", 1, "go", 1, 0.5)]
    assert sorted(map(tuple, got.collect())) == expected


def test_more_reviews_make_more_tasks_that_count_words(spark, monkeypatch):
    # Reviews made up for the test.
    rows = [(f"r{k}", f"b{k % 60}", f"dish{k % 7} place{k % 60}") for k in range(600)]
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, text string")
    expected = sorted(map(tuple, keywords.telling_words(reviews).collect()))
    tasks, write = [], keywords.write_table

    def counted(df, path):
        tasks.append(df.select(F.spark_partition_id()).distinct().count())
        return write(df, path)

    monkeypatch.setattr(keywords, "write_table", counted)
    assert sorted(map(tuple, keywords.telling_words(reviews, task_bytes=1000).collect())) == expected
    assert min(tasks) > 20


def test_totals_are_the_same_for_frequent_and_rare_keys(spark, monkeypatch):
    rows = spark.createDataFrame([("x" if k % 2 else f"k{k % 30}", k) for k in range(500)] + [(None, 1)], "word string, n long")
    expected = sorted(map(tuple, rows.join(rows.groupBy("word").agg(F.sum("n").alias("total")), "word").collect()))
    for share in (1, 3, 10_000):
        monkeypatch.setattr(joins, "FREQUENT_SHARE", share)
        assert sorted(map(tuple, joins.join_totals(rows, "word", F.sum("n").alias("total")).collect())) == expected


def test_guests_match_all_pairs(spark, mid_dir):
    t = Tables(spark, mid_dir)
    located = newcomers.labelled_restaurants(t.businesses.dropDuplicates(["business_id"])).cache()
    new = located.where(F.crc32("business_id") % 4 == 0)
    liked = newcomers.liked_businesses(t.reviews).join(located, "business_id").cache()
    got = newcomers.likely_guests(new, liked).collect()
    old = liked.select(F.col("business_id").alias("old"), "user_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("labels").alias("kinds"))
    pairs = new.join(old, F.arrays_overlap("labels", "kinds")).where(geodesic_km("latitude", "longitude", "lat", "lon") < 20)
    best: dict[str, list] = {}
    for r in pairs.groupBy("business_id", "user_id").count().collect():
        best.setdefault(r["business_id"], []).append((-r["count"], r["user_id"]))
    expected = {(b, rank, user, -n) for b, users in best.items() for rank, (n, user) in enumerate(sorted(users)[:10], 1)}
    assert len(expected) > 100 and set(map(tuple, got)) == expected and len(got) == len(expected)


def test_labels_of_made_up_restaurants(spark):
    # Directory entries made up for the test.
    def entry(key, categories, lat=1.0):
        return tuple({"business_id": key, "categories": categories, "latitude": lat, "longitude": 2.0}.get(f) for f in BUSINESSES_SCHEMA.fieldNames())

    rows = [entry("a", "Restaurants;Thai, Pop-Up Restaurants;;thai"), entry("b", "Thai"), entry("c", "Restaurants", None), entry("d", "Restaurants")]
    got = newcomers.labelled_restaurants(spark.createDataFrame(rows, BUSINESSES_SCHEMA))
    assert {r["business_id"]: r["labels"] for r in got.collect()} == {"a": ["Thai", "Pop-Up Restaurants", "thai"], "d": []}


def test_explanations_match_all_cosines(spark):
    rng = np.random.default_rng(8)
    vectors = {f"b{i}": rng.normal(size=4) for i in range(12)} | {"zero": np.zeros(4)}
    factors = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "business_id string, features array<float>")
    likes = {"u": ["b1", "b2", "b3", "zero"], "v": ["b5"], "w": []}
    asked = [(u, rank, b) for u in likes for rank, b in enumerate(("b1", "b5", "b9"), 1)]
    recommended = spark.createDataFrame(asked, "user_id string, rank int, business_id string")
    liked = spark.createDataFrame([(u, b) for u, names in likes.items() for b in names], "user_id string, business_id string")
    got = {(r["user_id"], r["rank"]): r for r in explanations.explain(recommended, liked, factors).collect()}
    assert len(got) == len(asked)
    for user, rank, b in asked:
        def cosine(other, b=b):
            x, y = vectors[b], vectors[other]
            return 0.0 if other == "zero" else x @ y / np.linalg.norm(x) / np.linalg.norm(y)

        others = [o for o in likes[user] if o != b]
        row = got[user, rank]
        if others:
            assert row["because_id"] == max(others, key=cosine) and abs(row["similarity"] - cosine(row["because_id"])) < 1e-6
        else:
            assert row["because_id"] is None and row["similarity"] is None


def test_erased_users_are_gone_and_others_unchanged(spark, small_dir, scratch_dir):
    model.train_and_save_model(spark, small_dir, f"{scratch_dir}/model")
    before = model.Recommender.load(spark, f"{scratch_dir}/model")
    users = before.users.where("user_idx % 3 = 0").select("user_id")
    gone = {r[0] for r in users.collect()}
    report = {r["store"]: r for r in erasure.forget_users(spark, small_dir, f"{scratch_dir}/model", users.union(users), f"{scratch_dir}/after").collect()}
    assert set(report) == {"reviews", "profiles", "rec_requests", "user_dictionary", "user_factors"}
    assert report["user_dictionary"]["rows_erased"] == len(gone) > 0
    after = model.Recommender.load(spark, f"{scratch_dir}/after/model")

    def rows(table):
        return sorted((tuple(r) for r in table.collect() if r["user_id"] not in gone), key=repr)

    assert rows(after.top_k_all(5)) == rows(before.top_k_all(5)) and after.users.count() == len(rows(before.users))
    assert rows(after.users) == rows(before.users)
    for name in erasure.USER_TABLES:
        kept = spark.read.parquet(f"{scratch_dir}/after/{name}.parquet")
        assert rows(kept) == rows(getattr(Tables(spark, small_dir), name)) and kept.count() == len(rows(kept))
    # Made-up ids: another case and a blank are other users.
    near = spark.createDataFrame([(next(iter(gone)) + " ",), (None,)], "user_id string")
    again = erasure.forget_users(spark, f"{scratch_dir}/after", f"{scratch_dir}/after/model", users.union(near), f"{scratch_dir}/again")
    assert all(r["rows_erased"] == 0 for r in again.collect())
