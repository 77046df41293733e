"""Discovery jobs: restaurants like a given one, and the best ones around where a user last ate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbite.functions.geo import WGS84_A, WGS84_F, valid_coordinates
from nearbite.operators.blocks import meet
from nearbite.operators.neighbours import matrix, most_similar
from nearbite.operators.spatial import circle_cells, point_cells
from nearbite.plans.model import BASE_SETTINGS, REGULARIZED_SETTINGS, ALSSettings, Recommender, fit, prepare
from nearbite.plans.restaurants import LOCAL_RADIUS_KM, restaurant_reviews, restaurants, write_table
from nearbite.session import scratch_path
from nearbite.sources.tables import Tables


def restaurant_model(reviews: DataFrame, businesses: DataFrame, settings: ALSSettings) -> Recommender:
    """Factors from all restaurant reviews with stars, wherever the restaurants are."""
    prepared = prepare(restaurant_reviews(reviews, businesses))
    return fit(prepared, settings, rows=prepared.rows)


def item_factors(rec: Recommender) -> DataFrame:
    return rec.items.join(rec.model.itemFactors, F.col("item_idx") == F.col("id")).select("business_id", "features")


def similar_restaurants(spark: SparkSession, tables_dir: str, k: int = 10, output_dir: str | None = None) -> DataFrame:
    """For each rated restaurant the ``k`` whose learned factors are closest by cosine.

    The factors are written under ``output_dir`` (default: a fresh folder in the shared
    checkpoint storage), so lists for new restaurants can be made from the same ones.
    """
    t = Tables(spark, tables_dir)
    rec = restaurant_model(t.reviews, t.businesses, REGULARIZED_SETTINGS)
    factors = write_table(item_factors(rec), f"{output_dir or scratch_path(spark, 'similar')}/factors")
    return most_similar(factors, "business_id", k).select("business_id", "rank", F.col("similar").alias("similar_id"), "similarity")


# Degrees of latitude and longitude in a cell of users who share their candidates.
CELL_DEG = 0.2
MAX_RADIUS_KM = 100.0
# Pairs of user and candidate that a task scores at once. It bounds memory, not results.
SCORED_PAIRS = 1_000_000


def places(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points on the WGS-84 ellipsoid in space, in km from its centre."""
    lat, lon = np.radians(lat), np.radians(lon)
    flat = WGS84_F * (2 - WGS84_F)
    normal = WGS84_A / 1000 / np.sqrt(1 - flat * np.sin(lat) ** 2)
    return np.stack([normal * np.cos(lat) * np.cos(lon), normal * np.cos(lat) * np.sin(lon), normal * (1 - flat) * np.sin(lat)], axis=1)


def surface_km(chord: np.ndarray) -> np.ndarray:
    """Length along the ellipsoid of a straight line through it: within a millimetre at 20 km, 3 cm at 100 km."""
    return chord + chord**3 / (24 * 6367.0**2)


def best_around(users: DataFrame, candidates: DataFrame, radius_km: float, k: int) -> DataFrame:
    """Per user the ``k`` candidates with the highest scores strictly within ``radius_km`` of their place.

    ``users`` has user_id, features, latitude, longitude; ``candidates`` has business_id,
    features, latitude, longitude. Both have valid coordinates. A candidate is sent to
    every grid cell that its circle touches, a user only to their own, so the users of a
    cell share one matrix product. Returns user_id, rank, business_id, distance_km, score.
    """
    if radius_km > MAX_RADIUS_KM:
        raise ValueError(f"radius_km is at most {MAX_RADIUS_KM}")
    columns = round(360 / CELL_DEG)
    homes = point_cells(users, columns)
    circles = candidates.withColumnsRenamed({"latitude": "o_lat", "longitude": "o_lon"}).withColumn("_radius", F.lit(float(radius_km)))
    reachable = circle_cells(circles, "_radius", columns).drop("_radius")

    def score(near: pa.Table, around: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(near) and len(around):
            near, around = near.sort_by("user_id"), around.sort_by("business_id")
            names, items = near["user_id"].to_numpy(), around["business_id"].to_numpy()
            x, y = matrix(near["features"]), matrix(around["features"])
            home = places(near["latitude"].to_numpy(), near["longitude"].to_numpy())
            place = places(around["o_lat"].to_numpy(), around["o_lon"].to_numpy())
            step = max(1, SCORED_PAIRS // len(items))
            for at in range(0, len(names), step):
                part = slice(at, at + step)
                km = surface_km(np.sqrt(sum((home[part, axis, None] - place[:, axis]) ** 2 for axis in range(3))))
                scores = np.where(km < radius_km, (x[part] @ y.T).astype(np.float32), -np.inf)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row, column = np.repeat(np.arange(len(scores)), best.shape[1]), best.ravel()
                kept = np.isfinite(scores[row, column])
                row, column = row[kept], column[kept]
                out.append((names[part][row], items[column], km[row, column], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[]] * 4
        types = (pa.string(), pa.string(), pa.float64(), pa.float32())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["user_id", "business_id", "distance_km", "score"])

    found = meet(homes, reachable, ["_cy", "_cx"], "user_id", "business_id", score, "user_id string, business_id string, distance_km double, score float")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "business_id", "distance_km", "score")


def last_restaurants(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """``user_id, last_business_id``: the restaurant of ``places`` in each user's latest dated review."""
    dated = reviews.where(F.col("date").isNotNull()).join(places.select("business_id"), "business_id", "left_semi")
    return dated.groupBy("user_id").agg(F.max_by("business_id", F.struct("date", "review_id")).alias("last_business_id"))


def recommend_around_users(spark: SparkSession, tables_dir: str, radius_km: float = LOCAL_RADIUS_KM, k: int = 5) -> DataFrame:
    """For every restaurant reviewer, the best restaurants around the one they reviewed last."""
    t = Tables(spark, tables_dir)
    places = restaurants(t.businesses).where(valid_coordinates("latitude", "longitude"))
    places = places.select("business_id", "latitude", "longitude").dropDuplicates(["business_id"])
    rec = restaurant_model(t.reviews, t.businesses, BASE_SETTINGS)
    tastes = rec.users.join(rec.model.userFactors, F.col("user_idx") == F.col("id")).select("user_id", "features")
    last = last_restaurants(t.reviews, places)
    homes = places.withColumnRenamed("business_id", "last_business_id")
    users = write_table(tastes.join(last, "user_id").join(homes, "last_business_id"), scratch_path(spark, "users"))
    best = best_around(users.drop("last_business_id"), item_factors(rec).join(places, "business_id"), radius_km, k)
    return best.join(users.select("user_id", "last_business_id"), "user_id").select(
        "user_id", "rank", "last_business_id", "business_id", "distance_km", "score"
    )
