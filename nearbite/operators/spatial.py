"""Spatial selection: points within a radius of one origin or of many origins, and k nearest.

One origin: a bounding box on the raw coordinates (pushed into the Parquet
scan) prunes rows before the exact ellipsoidal distance is computed.

Many origins: both sides are keyed by grid cells. Each origin lists the cells
its padded circle can touch (wrapping at ±180° and covering every longitude
near a pole); each point gets its one cell. An equi-join on the cell replaces
a cross join, and the exact distance is checked after it. Nearest neighbours
first find out from the number of points per cell how far each origin has to
look, and then run one such join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearbite.session import freeze
from nearbite.functions.geo import (
    HALF_MERIDIAN_KM,
    MIN_MERIDIAN_RADIUS_KM,
    ROBUST_ABOVE_KM,
    bounding_box,
    geodesic_km,
    haversine_km,
    valid_coordinates,
)


def within_radius(
    points: DataFrame,
    lat0: float,
    lon0: float,
    radius_km: float,
    distance_col: str = "distance_km",
) -> DataFrame:
    """Rows of ``points`` (with latitude/longitude) strictly closer than ``radius_km``."""
    boxed = points.where(bounding_box(lat0, lon0, radius_km))
    robust = radius_km >= ROBUST_ABOVE_KM
    return with_distance(boxed, lat0, lon0, distance_col, robust=robust).where(
        F.col(distance_col) < F.lit(float(radius_km))
    )


def with_distance(
    points: DataFrame,
    lat0: float,
    lon0: float,
    distance_col: str = "distance_km",
    robust: bool = True,
) -> DataFrame:
    """Add the ellipsoidal distance in km from (lat0, lon0); null for invalid coordinates.

    Pass ``robust=False`` when the distance is only compared with radii below
    ``ROBUST_ABOVE_KM``.
    """
    dist = geodesic_km(F.lit(float(lat0)), F.lit(float(lon0)), "latitude", "longitude", robust=robust)
    return points.withColumn(distance_col, dist)


# Grids by their number of columns around the globe, with cells of 0.05 to 30 degrees.
GRIDS = (7200, 1800, 450, 90, 12)


def _grid_for(radius_km: Column) -> Column:
    """The finest grid whose cells are at least as high as the radius."""
    grid = F.lit(GRIDS[-1])
    for columns in reversed(GRIDS[:-1]):
        grid = F.when(radius_km <= 360.0 / columns * 111.0, columns).otherwise(grid)
    return grid


def point_cells(points: DataFrame, n_lon: int | Column) -> DataFrame:
    """Add each point's cell in a grid of ``n_lon`` equal columns around the globe."""
    cell_deg = 360.0 / n_lon
    lon_idx = F.floor((F.col("longitude") + 180.0) / cell_deg).cast("int")
    return points.select(
        "*",
        F.floor((F.col("latitude") + 90.0) / cell_deg).cast("int").alias("_cy"),
        F.pmod(lon_idx, F.lit(n_lon)).alias("_cx"),
    )


def circle_cells(origins: DataFrame, radius_col: str, n_lon: int | Column) -> DataFrame:
    """Explode each origin into the grid cells its padded circle may touch.

    The per-origin cell list is built with JVM expressions; its size depends on
    the radius, not on the number of points. Longitude ranges never wrap onto
    themselves (a full circle takes the every-longitude branch), so an origin
    lists each cell once.
    """
    cell_deg = 360.0 / n_lon
    # Degrees of latitude per km of geodesic at most, with a 1% margin.
    pad = 1.01 / math.radians(1.0) / MIN_MERIDIAN_RADIUS_KM
    lat = F.col("o_lat")
    reach = F.col(radius_col) * pad + F.lit(1e-6)
    lat_lo = F.greatest(F.lit(-90.0), lat - reach)
    lat_hi = F.least(F.lit(90.0), lat + reach)
    reaches_pole = (F.abs(lat) + reach) >= 90.0
    ratio = F.sin(F.radians(F.least(reach, F.lit(90.0)))) / F.cos(F.radians(lat))
    span = F.when(reaches_pole | (ratio >= 1.0), F.lit(180.0)).otherwise(
        F.least(F.lit(180.0), F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * 1.01 + 1e-6)
    )
    cy_lo = F.floor((lat_lo + 90.0) / cell_deg).cast("int")
    cy_hi = F.floor((lat_hi + 90.0) / cell_deg).cast("int")
    cx_lo = F.floor((F.col("o_lon") - span + 180.0) / cell_deg).cast("int")
    cx_hi = F.floor((F.col("o_lon") + span + 180.0) / cell_deg).cast("int")
    all_lon = span >= 180.0
    cx_seq = F.when(all_lon, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.sequence(cx_lo, F.least(cx_hi, cx_lo + F.lit(n_lon - 1)))
    )
    return (
        origins.select("*", F.explode(F.sequence(cy_lo, cy_hi)).alias("_cy"))
        .select("*", F.explode(cx_seq).alias("_cx_raw"))
        .select(
            *[c for c in origins.columns],
            "_cy",
            F.pmod(F.col("_cx_raw"), F.lit(n_lon)).alias("_cx"),
        )
    )


def radius_join(
    origins: DataFrame,
    points: DataFrame,
    radius_col: str = "radius_km",
    distance_col: str = "distance_km",
    cell_deg: float | None = None,
    max_radius_km: float | None = None,
) -> DataFrame:
    """Pairs (origin, point) with ellipsoidal distance strictly below the origin's radius.

    ``origins`` has ``o_lat``, ``o_lon`` and ``radius_col``; ``points`` has
    ``latitude``, ``longitude``. Null radii and invalid coordinates never match.
    ``max_radius_km`` (read from the origins when not given) decides whether
    the antipodal fallback of the distance is needed. Unless ``cell_deg`` is given,
    each origin is looked up in cells that fit its own radius.
    """
    origins = origins.where(
        F.col(radius_col).isNotNull()
        & valid_coordinates("o_lat", "o_lon")
        & (F.col(radius_col) > 0)
    )
    points = points.where(valid_coordinates("latitude", "longitude"))
    # Whole columns only: a narrower last one would shift every range that wraps at ±180°.
    grid = _grid_for(F.col(radius_col)) if cell_deg is None else F.lit(math.ceil(360.0 / cell_deg))
    origins = origins.withColumn("_grid", grid)
    used = [r[0] for r in origins.select("_grid").distinct().collect()] or [GRIDS[0]]  # at most one row per grid
    left = [circle_cells(origins.where(F.col("_grid") == n), radius_col, n) for n in used]
    right = [point_cells(points, n).withColumn("_grid", F.lit(n)) for n in used]
    pairs = reduce(DataFrame.unionByName, left).join(reduce(DataFrame.unionByName, right), ["_grid", "_cy", "_cx"])
    pairs = pairs.drop("_grid", "_cy", "_cx")
    if max_radius_km is None:
        max_radius_km = origins.agg(F.max(radius_col)).first()[0] or 0.0
    robust = max_radius_km >= ROBUST_ABOVE_KM
    dist = geodesic_km("o_lat", "o_lon", "latitude", "longitude", robust=robust)
    return pairs.withColumn(distance_col, dist).where(F.col(distance_col) < F.col(radius_col))


# Grids in which points are counted: columns around the globe, cells of 30 degrees down to about 800 m.
COUNT_GRIDS = tuple(12 * 4**n for n in range(7))
# Near the poles, where columns narrow, no finer grid than this is used.
POLAR_GRID = COUNT_GRIDS[2]
# A little more than a degree of latitude or longitude is long anywhere.
DEGREE_KM = 112.0
EVERYWHERE_KM = HALF_MERIDIAN_KM + 1.0


def _far_enough(circles: DataFrame, counts: DataFrame, k: int, origin_key: str) -> DataFrame:
    """Per origin a radius within which ``counts`` prove ``k`` points, from circles ``_radius`` over grids ``_grid``.

    Cells are taken by the farthest that any of their points can be, until they hold
    ``k`` points. Origins whose circles hold fewer have no row.
    """
    polar = F.abs("o_lat") + F.col("_radius") / 100.0 > 80.0
    circles = circles.withColumn("_grid", F.when(polar, F.least("_grid", F.lit(POLAR_GRID))).otherwise(F.col("_grid")))
    cells = circle_cells(circles.distinct(), "_radius", F.col("_grid")).join(counts, ["_grid", "_cy", "_cx"])
    edge = 360.0 / F.col("_grid")
    # Points on the north pole itself are in a row of cells of their own beyond it.
    centre = [F.least((F.col("_cy") + 0.5) * edge - 90.0, F.lit(90.0)), (F.col("_cx") + 0.5) * edge - 180.0]
    # From the centre half an edge north or south and half an edge east or west reach every point of a cell.
    farthest = haversine_km("o_lat", "o_lon", *centre) * 1.01 + edge * DEGREE_KM
    nearer = Window.partitionBy(origin_key, "_grid", "_radius").orderBy("_farthest").rowsBetween(Window.unboundedPreceding, 0)
    summed = cells.withColumn("_farthest", farthest).withColumn("_within", F.sum("_points").over(nearer))
    return summed.where(F.col("_within") >= k).groupBy(origin_key, "o_lat", "o_lon").agg(F.min("_farthest").alias("_radius"))


def search_radii(origins: DataFrame, points: DataFrame, k: int, origin_key: str = "origin_id") -> DataFrame:
    """``origin_key, o_lat, o_lon, _radius``: for every origin a radius in km that holds its ``k`` nearest points.

    Only counts of points per cell are looked at. The cells around an origin give a first
    radius on the finest grid that has enough points there; smaller cells within
    this radius then narrow it to little more than the distance of the k-th point. An
    origin near a city thus isn't compared with all of it. With fewer than ``k`` points in
    all, the radius covers the globe.
    """
    grids = F.explode(F.array(*map(F.lit, COUNT_GRIDS))).alias("_grid")
    cells = point_cells(points.select("latitude", "longitude", grids), F.col("_grid"))
    counts = freeze(cells.groupBy("_grid", "_cy", "_cx").agg(F.count("*").alias("_points")))
    around = F.when(F.col("_grid") == COUNT_GRIDS[0], EVERYWHERE_KM).otherwise(360.0 / F.col("_grid") * 100.0)
    first = _far_enough(origins.select("*", grids).withColumn("_radius", around), counts, k, origin_key)
    # Cells of at least a fifteenth of the radius: a circle touches some hundreds of them at most.
    finer = F.lit(COUNT_GRIDS[0])
    for columns in COUNT_GRIDS[1:]:
        finer = F.when(F.col("_radius") <= 15 * DEGREE_KM * 360.0 / columns, columns).otherwise(finer)
    first = freeze(first)
    second = _far_enough(first.withColumn("_grid", finer), counts, k, origin_key)
    both = first.unionByName(second).groupBy(origin_key).agg(F.min("_radius").alias("_radius"))
    radius = F.least(F.coalesce("_radius", F.lit(EVERYWHERE_KM)), F.lit(EVERYWHERE_KM))
    return origins.join(both, origin_key, "left").withColumn("_radius", radius)


def nearest_k(
    origins: DataFrame,
    points: DataFrame,
    key_col: str,
    k: int,
    origin_key: str = "origin_id",
    distance_col: str = "distance_km",
) -> DataFrame:
    """The ``k`` nearest points for every origin, ranked 1..k (ties by ``key_col``).

    ``points`` must hold one row per ``key_col``, ``origins`` one per ``origin_key``.
    Each origin is joined once with the points in the cells that its own search radius
    touches. Origins and points without valid coordinates are left out. Returns
    ``origin_key, rank, key_col, distance_col``.
    """
    points = points.where(valid_coordinates("latitude", "longitude")).select(key_col, "latitude", "longitude")
    origins = origins.where(valid_coordinates("o_lat", "o_lon")).select(origin_key, "o_lat", "o_lon")
    circles = freeze(search_radii(origins, points, k, origin_key))
    found = radius_join(circles, points, "_radius", distance_col)
    order = Window.partitionBy(origin_key).orderBy(F.col(distance_col), F.col(key_col))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(origin_key, F.col("rank").cast("int").alias("rank"), key_col, distance_col)
