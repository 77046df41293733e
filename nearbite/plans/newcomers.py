"""Restaurants that nobody has rated yet, introduced to people nearby who like their kind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbite.functions.geo import valid_coordinates
from nearbite.operators.blocks import meet
from nearbite.operators.spatial import circle_cells, point_cells
from nearbite.plans.directory import directory_refresh
from nearbite.plans.discovery import CELL_DEG, MAX_RADIUS_KM, places, surface_km
from nearbite.plans.restaurants import LOCAL_RADIUS_KM, RESTAURANT_TERM, restaurants, write_table
from nearbite.session import scratch_path
from nearbite.sources.tables import Tables


def labelled_restaurants(businesses: DataFrame) -> DataFrame:
    """``business_id, latitude, longitude, labels`` of restaurants with a valid place.

    Labels are the categories between ``;`` and ``,`` without outer spaces; the general
    term for restaurants isn't one.
    """
    labels = F.transform(F.split("categories", "[;,]"), lambda c: F.trim(c))
    labels = F.array_distinct(F.filter(labels, lambda c: ~c.isin("", RESTAURANT_TERM)))
    located = restaurants(businesses).where(valid_coordinates("latitude", "longitude"))
    return located.select("business_id", "latitude", "longitude", labels.alias("labels"))


def liked_businesses(reviews: DataFrame, least: float = 4.0) -> DataFrame:
    """``user_id, business_id`` where a user's mean stars are ``least`` or more, copies of a review counted once."""
    rated = reviews.where("stars IS NOT NULL").select("review_id", "user_id", "business_id", "stars").dropDuplicates(["review_id"])
    return rated.groupBy("user_id", "business_id").agg(F.avg("stars").alias("mean")).where(F.col("mean") >= least).drop("mean")


def _kinds(labels: pa.ChunkedArray, known: dict[str, int]) -> np.ndarray:
    """One row per list of labels with a 1 for each that it holds."""
    held = np.zeros((len(labels), len(known)), np.float32)
    for row, names in enumerate(labels.to_pylist()):
        held[row, [known[n] for n in names if n in known]] = 1
    return held


def likely_guests(new: DataFrame, liked: DataFrame, radius_km: float = LOCAL_RADIUS_KM, k: int = 10) -> DataFrame:
    """``business_id, rank, user_id, matches``: per new restaurant the ``k`` users who like most places like it.

    ``new`` has business_id, latitude, longitude, labels; ``liked`` the same and a
    user_id, a row for each place a user likes. A match lies strictly within
    ``radius_km`` and shares a label. Ties go to the smaller user_id.

    Users' places are sent to the grid cells around them that have a new restaurant.
    All places of one user meet a new restaurant in one block, which returns only its
    best ``k`` users, so matches are never listed one by one.
    """
    if radius_km > MAX_RADIUS_KM:
        raise ValueError(f"radius_km is at most {MAX_RADIUS_KM}")
    columns = round(360 / CELL_DEG)
    homes = point_cells(new, columns)
    names = {"business_id": "place_id", "latitude": "o_lat", "longitude": "o_lon", "labels": "kinds"}
    liked = liked.select("user_id", *(F.col(old).alias(new) for old, new in names.items()))
    circles = liked.select("place_id", "o_lat", "o_lon", F.lit(float(radius_km)).alias("_radius")).distinct()
    reach = circle_cells(circles, "_radius", columns).select("place_id", "_cy", "_cx")
    reach = reach.join(homes.select("_cy", "_cx").distinct(), ["_cy", "_cx"], "left_semi")
    around = liked.join(reach, "place_id")

    def count(newcomers: pa.Table, likes: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(newcomers) and len(likes):
            likes = likes.sort_by("user_id")
            users, starts = np.unique(likes["user_id"].to_numpy(), return_index=True)
            ids, first, of_like = np.unique(likes["place_id"].to_numpy(), return_index=True, return_inverse=True)
            old = likes.take(pa.array(first))
            known = {n: i for i, n in enumerate(sorted({n for names in newcomers["labels"].to_pylist() for n in names}))}
            kinds, old_kinds = _kinds(newcomers["labels"], known), _kinds(old["kinds"], known)
            place = places(newcomers["latitude"].to_numpy(), newcomers["longitude"].to_numpy())
            old_place = places(old["o_lat"].to_numpy(), old["o_lon"].to_numpy())
            names = newcomers["business_id"].to_numpy()
            for at in range(0, len(names), 100):
                part = slice(at, at + 100)
                km = surface_km(np.sqrt(sum((place[part, axis, None] - old_place[:, axis]) ** 2 for axis in range(3))))
                match = (km < radius_km) & (kinds[part] @ old_kinds.T > 0)
                matches = np.add.reduceat(match[:, of_like], starts, axis=1, dtype=np.int64)
                best = np.argsort(-matches, axis=1, kind="stable")[:, :k]
                row, column = np.repeat(np.arange(len(matches)), best.shape[1]), best.ravel()
                kept = matches[row, column] > 0
                row, column = row[kept], column[kept]
                out.append((names[part][row], users[column], matches[row, column]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[]] * 3
        types = (pa.string(), pa.string(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["business_id", "user_id", "matches"])

    found = meet(homes, around, ["_cy", "_cx"], "business_id", "user_id", count, "business_id string, user_id string, matches long", left_rows=2_000)
    order = Window.partitionBy("business_id").orderBy(F.desc("matches"), "user_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("business_id", "rank", "user_id", "matches")


def introduce_new_restaurants(spark: SparkSession, tables_dir: str, directory_dir: str | None = None) -> DataFrame:
    """For every restaurant without a rating, the ten users nearby who like most places of its kind.

    Reads the directory that an earlier refresh wrote to ``directory_dir``. Without it
    the directory is refreshed here first.
    """
    t = Tables(spark, tables_dir)
    if not directory_dir:
        directory_dir = scratch_path(spark, "directory")
        directory_refresh(spark, tables_dir, directory_dir)
    located = write_table(labelled_restaurants(spark.read.parquet(f"{directory_dir}/directory")), scratch_path(spark, "located"))
    new = located.join(t.reviews.where("stars IS NOT NULL").select("business_id").distinct(), "business_id", "left_anti")
    liked = write_table(liked_businesses(t.reviews).join(located, "business_id"), scratch_path(spark, "liked"))
    return likely_guests(new, liked)
