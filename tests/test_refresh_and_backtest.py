"""Directory refreshes, yearly backtests, ranking measures, JSON profiles and taste profiles."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from nearbite.functions.ratings import is_training
from nearbite.plans import backtest, directory, model, tastes
from nearbite.plans.restaurants import local_ratings
from nearbite.sources import profiles
from nearbite.sources.tables import BUSINESS_LINES_SCHEMA, BUSINESSES_SCHEMA, Tables
from sqlcheck import assert_same_rows

HEADER = ",".join(BUSINESSES_SCHEMA.names)


def business(business_id, name, categories="Restaurants"):
    return (business_id, name, *[None] * 5, 45.0, float("nan"), None, None, None, categories)


def export(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, BUSINESS_LINES_SCHEMA)


def line(business_id, name, categories="Restaurants"):
    return f"{business_id},{name},,,,,,45.5,nan,,,,{categories}"


def test_refresh_keeps_known_numbers(spark, scratch_dir):
    businesses = [business("b", "B"), business("d", "D"), business("d", "D"), business("a", "A", "Shops"), business("c", "C")]
    files = {
        "2.csv": ["", HEADER, line("c", "newest"), line("", "nameless"), "cut,off"],
        "1.csv": [HEADER, line("c", "older"), line("aa", "AA"), "", line("b", "closed", "Shops"), line("aa", "AA2"), line("0", "first")],
    }
    tables = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(businesses, BUSINESSES_SCHEMA).write.parquet(f"{tables}/businesses.parquet")
    export(spark, files).write.parquet(f"{tables}/business_lines.parquet")
    first, second = (os.path.join(scratch_dir, name) for name in ("first", "second"))
    expected = [(2, "newest", "c"), (3, "D", "d"), (4, "first", "0"), (5, "AA2", "aa")]
    for catalog in (directory.directory_refresh(spark, tables, first), directory.directory_refresh(spark, tables, second, previous_dir=first)):
        assert sorted((r["item_idx"], r["name"], r["business_id"]) for r in catalog.collect()) == expected
    for name in ("directory", "numbers"):
        a, b = (spark.read.parquet(f"{folder}/{name}") for folder in (first, second))
        assert a.count() == b.count() == 6 and sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))
    assert [(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{first}/quarantine").orderBy("line_no").collect()] == [("2.csv", 4), ("2.csv", 5)]


def test_refresh_equals_sql(spark, small_dir, scratch_dir):
    got = directory.directory_refresh(spark, small_dir, scratch_dir + "/out")
    assert assert_same_rows(got, small_dir, directory.DIRECTORY_REFRESH_SQL, records=f"{scratch_dir}/out/records/*.parquet")


def test_backtest_by_hand(spark):
    rows = [("b1", "u1", 4, 2010), ("b2", "u2", 2, 2010), ("b1", "u2", 5, 2012), ("b1", "u9", 1, 2012), ("b3", "u9", 3, 2013)]
    got = backtest.backtest(spark.createDataFrame(rows, "business_id string, user_id string, stars int, year int")).orderBy("year").collect()
    assert [tuple(r)[:4] for r in got] == [(2012, 2, 2, 1), (2013, 4, 1, 0)]
    assert got[0]["baseline_rmse"] == pytest.approx(2.0) and got[0]["rmse"] is not None
    assert got[1]["baseline_rmse"] is None and got[1]["rmse"] is None
    assert backtest.backtest(spark.createDataFrame(rows[:2], "business_id string, user_id string, stars int, year int")).count() == 0


def test_backtest_beats_the_mean(spark, mid_dir):
    rows = backtest.yearly_backtest(spark, mid_dir).where("scored_rows > 0").collect()
    error, baseline = (math.fsum(r["scored_rows"] * r[c] ** 2 for r in rows) for c in ("rmse", "baseline_rmse"))
    assert sum(r["scored_rows"] for r in rows) >= 100 and error < baseline


def test_ranking_quality_by_hand(spark):
    liked = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "c")], "user_id string, business_id string")
    lists = spark.createDataFrame([("u", "a"), ("u", "x"), ("v", "b"), ("w", "c")], "user_id string, business_id string")
    assert tuple(backtest.ranking_quality(liked, lists, "m").first()) == ("m", 2, 3, 1, 1 / 3, 1 / 3)
    assert tuple(backtest.ranking_quality(liked.limit(0), lists, "m").first()) == ("m", 0, 0, 0, None, None)


def test_popular_ranking_equals_sql(spark, mid_dir, scratch_dir):
    t = Tables(spark, mid_dir)
    split = local_ratings(t.reviews, t.businesses).where("stars IS NOT NULL").withColumn("is_train", is_training())
    split.write.parquet(f"{scratch_dir}/split")
    got = backtest.ranking_evaluation(spark, mid_dir).cache()
    assert_same_rows(got.where("method = 'popular'"), mid_dir, backtest.POPULAR_RANKING_SQL, split=f"{scratch_dir}/split/*.parquet")
    model_row = got.where("method = 'model'").first()
    assert 0 <= model_row["hits"] <= model_row["liked"] and model_row["users"] == got.where("method = 'popular'").first()["users"]


def test_json_documents(spark, scratch_dir):
    whole = ['{\r\n "reviews": [\n {"stars": 4.9, "business_id": "x"}, {"business_id": null, "stars": null}],\n "user_id": "é\\n "}', '{"user_id": null, "reviews": [{"business_id": "y", "stars": -0.5}]}', '{"user_id":"e","reviews":[]}', '{"user_id":"n","reviews":null}']
    broken = ["{\n", '{"user_id": "a"} {"user_id": "b"}', '{"user_id": "a"}, {"user_id": "b"}', "[1]", "null", '{"user_id": "a", "reviews": "none"}']
    os.mkdir(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/many.json", "w", encoding="utf-8", newline="") as file:
        file.write("\x1e".join(["", *whole[:2], whole[0], *broken, " \n"]))
    for i, text in enumerate(whole[2:]):
        with open(f"{scratch_dir}/in/{i}.json", "w", encoding="utf-8") as file:
            file.write(text)
    rows = profiles.profile_json_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("x", "é\n ", 4), (None, "é\n ", None)] * 2 + [("y", None, 0)], key=str)
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()) == sorted(broken)


def test_taste_profile_by_hand(spark):
    businesses = spark.createDataFrame([business("a", " A,"), business("a", " A,"), business("b", "B"), business("s", "S", "Shops")], BUSINESSES_SCHEMA)
    stars = [("u", "a", 5), ("u", "a", 4), ("v", "a", None), ("v", "b", 5), ("v", "b", 5), ("w", "b", 1), ("u", "s", 5), ("u", "s", 5)]
    reviews = spark.createDataFrame(stars, "user_id string, business_id string, stars int")
    clusters = spark.createDataFrame([("u", 0), ("v", 0), ("w", 3)], "user_id string, cluster int")
    got = {r["cluster"]: (r["members"], [tuple(e) for e in r["top"]]) for r in tastes.describe_clusters(clusters, reviews, businesses, 10, 2).collect()}
    assert got == {0: (2, [("b", "B", 5.0, 2), ("a", " A,", 4.5, 2)]), 3: (1, [])}
