"""Physical plans: distance work stays in the JVM, filters reach the scan, top-k limits early."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from nearbite.operators.spatial import radius_join
from nearbite.plans import restaurants
from nearbite.sources.tables import Tables


def _plan(df, capsys) -> str:
    df.explain("extended")
    df.explain("formatted")
    return capsys.readouterr().out


def test_radius_search_has_no_python_and_pushes_filters(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    plan = _plan(restaurants.local_ratings(t.reviews, t.businesses), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "StringContains(categories,Restaurants)" in plan
    assert "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(longitude," in plan
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:int>" in plan


def test_local_ratings_never_shuffle_reviews_when_keys_are_small(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    plan = _plan(restaurants.local_ratings(t.reviews, t.businesses), capsys)
    assert "BroadcastHashJoin" in plan


def test_top_k_per_origin_limits_before_the_shuffle(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    origins = restaurants._origin_points(t.origins).withColumn("_r", F.lit(50.0))
    found = radius_join(origins, restaurants._restaurant_points(t.businesses), "_r")
    ranked = found.withColumn(
        "rank", F.row_number().over(Window.partitionBy("origin_id").orderBy("distance_km", "business_id"))
    ).where("rank <= 10")
    plan = _plan(ranked, capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ranked_nearby_list_has_no_global_window(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    ranked = restaurants.rank_by_distance(restaurants.nearby_restaurants(t.businesses))
    plan = _plan(ranked, capsys)
    assert "Window [" not in plan.split("== Physical Plan ==")[1]
