"""Restaurant selection jobs: category filter, catalog, radius searches and local ratings.

A restaurant is a directory row whose ``categories`` contains the exact,
case-sensitive substring ``Restaurants``. Distances are ellipsoidal (WGS-84)
unless a job says otherwise. Every job reads whole tables and leaves the
physical plan to Catalyst: the category and bounding-box predicates reach the
Parquet scan, and joins against the restaurant side are planned by adaptive
execution, which broadcasts that side only when its measured size is small
and otherwise shuffles with skew splitting for hot businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.geo import (
    geodesic_km,
    geodesic_sql,
    haversine_km,
    haversine_sql,
    valid_coordinates,
)
from nearbite.operators.encode import dense_ids, sorted_dictionary
from nearbite.operators.joins import keyed_join
from nearbite.operators.spatial import nearest_k, radius_join, with_distance, within_radius
from nearbite.session import scratch_path
from nearbite.sources.tables import Tables

# The fixed search origin (degrees) and radii of the local-ratings jobs.
ORIGIN_LAT = 45.393220
ORIGIN_LON = -73.493000
LOCAL_RADIUS_KM = 20.0
SMALL_RADIUS_KM = 5.0
RESTAURANT_TERM = "Restaurants"


def restaurants(businesses: DataFrame, term: str = RESTAURANT_TERM) -> DataFrame:
    """Directory rows whose categories contain ``term`` (case-sensitive substring).

    Null categories are dropped; repeated directory rows are kept.
    """
    return businesses.where(F.col("categories").contains(term))


def nearby_restaurants(
    businesses: DataFrame,
    lat0: float = ORIGIN_LAT,
    lon0: float = ORIGIN_LON,
    radius_km: float = LOCAL_RADIUS_KM,
) -> DataFrame:
    """Restaurant rows strictly within ``radius_km`` of the origin, with ``distance_km``."""
    return within_radius(restaurants(businesses), lat0, lon0, radius_km)


def rank_by_distance(nearby: DataFrame) -> DataFrame:
    """Number rows 1, 2, ... nearest first, ties by business id.

    Ranks are positions in a range-partitioned sort, so no single task has to
    hold the whole list; identical repeated rows take consecutive ranks.
    """
    rows = nearby.select("business_id", "name", "latitude", "longitude", "distance_km")
    order = [F.col(c).asc() for c in ("distance_km", "business_id", "name", "latitude", "longitude")]
    ranked = dense_ids(rows, order, "_pos")
    return ranked.select(
        "business_id", "name", "latitude", "longitude", "distance_km",
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def local_ratings(
    reviews: DataFrame,
    businesses: DataFrame,
    lat0: float = ORIGIN_LAT,
    lon0: float = ORIGIN_LON,
    radius_km: float = LOCAL_RADIUS_KM,
) -> DataFrame:
    """Reviews joined with every nearby restaurant row of their business.

    An inner equi-join: a business listed twice doubles its reviews, as the
    directory says. Returns ``business_id, user_id, stars``.
    """
    near = nearby_restaurants(businesses, lat0, lon0, radius_km).select("business_id")
    return keyed_join(reviews.select("business_id", "user_id", "stars"), near, "business_id")


def restaurant_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews of businesses that are restaurants, each review once (a semi-join)."""
    keys = restaurants(businesses).select("business_id").distinct()
    return keyed_join(reviews, keys, "business_id", "left_semi")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.
# ---------------------------------------------------------------------------


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def restaurant_catalog(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Restaurants with an item id assigned over all directory ids before filtering.

    Ids have gaps where non-restaurants were; a business listed twice appears
    twice with one id. The catalog is written as a table under ``output_dir``
    (default: a fresh folder in the shared checkpoint storage).
    """
    t = Tables(spark, tables_dir)
    ids = sorted_dictionary(t.businesses, "business_id", "item_idx")
    rest = restaurants(t.businesses).select("business_id", "name", "latitude", "longitude")
    catalog = rest.join(ids, "business_id", "inner").select(
        "item_idx", "name", "latitude", "longitude", "business_id"
    )
    return write_table(catalog, f"{output_dir or scratch_path(spark, 'catalog')}/catalog")


def nearby_restaurants_ranked(
    spark: SparkSession,
    tables_dir: str,
    radius_km: float = LOCAL_RADIUS_KM,
    output_dir: str | None = None,
) -> DataFrame:
    """Restaurants strictly within ``radius_km`` of the origin, nearest first, with rank.

    The ranked list is written as a table under ``output_dir``.
    """
    t = Tables(spark, tables_dir)
    ranked = rank_by_distance(nearby_restaurants(t.businesses, radius_km=radius_km))
    return write_table(ranked, f"{output_dir or scratch_path(spark, 'nearby')}/nearby_restaurants")


def nearby_restaurants_5km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants strictly within 5 km of the origin, nearest first."""
    return nearby_restaurants_ranked(spark, tables_dir, SMALL_RADIUS_KM)


def business_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ellipsoidal distance from the origin to every directory row."""
    t = Tables(spark, tables_dir)
    return with_distance(
        t.businesses.select("business_id", "latitude", "longitude"), ORIGIN_LAT, ORIGIN_LON
    )


def business_haversine_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spherical (R = 6373 km) distance from the origin to every directory row."""
    t = Tables(spark, tables_dir)
    return t.businesses.select(
        "business_id",
        haversine_km(F.lit(ORIGIN_LAT), F.lit(ORIGIN_LON), "latitude", "longitude").alias(
            "distance_km"
        ),
    )


def radius_method_disagreement(
    spark: SparkSession, tables_dir: str, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Restaurants inside the radius by one distance method but not the other."""
    t = Tables(spark, tables_dir)
    rest = (
        restaurants(t.businesses)
        .where(valid_coordinates("latitude", "longitude"))
        .select("business_id", "latitude", "longitude")
        .dropDuplicates(["business_id"])
    )
    o_lat, o_lon = F.lit(ORIGIN_LAT), F.lit(ORIGIN_LON)
    # Only rows inside the radius by either method are reported, so nearly
    # antipodal distances are never needed here.
    scored = rest.select(
        "business_id",
        geodesic_km(o_lat, o_lon, "latitude", "longitude", robust=False).alias("geodesic_km"),
        haversine_km(o_lat, o_lon, "latitude", "longitude").alias("haversine_km"),
    )
    r = F.lit(float(radius_km))
    return scored.where((F.col("geodesic_km") < r) != (F.col("haversine_km") < r))


def _origin_points(origins: DataFrame) -> DataFrame:
    return origins.select(
        "origin_id",
        F.col("latitude").alias("o_lat"),
        F.col("longitude").alias("o_lon"),
        "radius_km",
    )


def _restaurant_points(businesses: DataFrame) -> DataFrame:
    return (
        restaurants(businesses)
        .where(valid_coordinates("latitude", "longitude"))
        .select("business_id", "latitude", "longitude")
        .dropDuplicates(["business_id"])
    )


def nearby_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every search origin, the distinct restaurants strictly within its own radius."""
    t = Tables(spark, tables_dir)
    pairs = radius_join(_origin_points(t.origins), _restaurant_points(t.businesses))
    return pairs.select("origin_id", "business_id", "distance_km")


def nearest_restaurants_per_origin(
    spark: SparkSession, tables_dir: str, k: int = 10
) -> DataFrame:
    """The ``k`` nearest distinct restaurants to every search origin, radius ignored."""
    t = Tables(spark, tables_dir)
    origins = _origin_points(t.origins).drop("radius_km")
    return nearest_k(origins, _restaurant_points(t.businesses), "business_id", k)


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def distance_quantiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of restaurant distance from the origin (one pass, mergeable sketch)."""
    t = Tables(spark, tables_dir)
    dist = with_distance(restaurants(t.businesses), ORIGIN_LAT, ORIGIN_LON).where(
        F.col("distance_km").isNotNull()
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    row = dist.agg(
        F.percentile_approx("distance_km", qs, accuracy).alias("values")
    )
    return row.select(
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("distance_km"))).alias(
            "q"
        )
    ).select(F.col("q.quantile").alias("quantile"), F.col("q.distance_km").alias("distance_km"))


def duplicate_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids listed more than once in the directory, with their listing count."""
    t = Tables(spark, tables_dir)
    return (
        t.businesses.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("listings"))
        .where(F.col("listings") >= 2)
    )


def coordinate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows whose coordinates cannot be placed on the globe, with the reason."""
    t = Tables(spark, tables_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out_of_range = ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
    reason = F.when(missing, F.lit("missing")).when(out_of_range, F.lit("out_of_range"))
    return (
        t.businesses.select("business_id", "latitude", "longitude", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts before and after each filter of the local-ratings job.

    Directory stages come from one aggregation pass over the businesses; review
    stages from one pass over the reviews joined to the restaurant keys.
    """
    t = Tables(spark, tables_dir)
    biz = with_distance(
        t.businesses.select("business_id", "categories", "latitude", "longitude"),
        ORIGIN_LAT,
        ORIGIN_LON,
        robust=False,
    )
    is_rest = F.col("categories").contains(RESTAURANT_TERM)
    d = F.col("distance_km")
    biz_counts = biz.agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count(F.when(is_rest, 1)).alias("restaurants"),
        F.count(F.when(is_rest & (d < LOCAL_RADIUS_KM), 1)).alias("nearby_20km"),
        F.count(F.when(is_rest & (d < SMALL_RADIUS_KM), 1)).alias("nearby_5km"),
    )
    # Per restaurant id: whether it is a restaurant and how many nearby listings it has.
    keys = (
        biz.where(is_rest)
        .groupBy("business_id")
        .agg(F.count(F.when(d < LOCAL_RADIUS_KM, 1)).alias("_near_listings"))
    )
    rev = keyed_join(t.reviews.select("business_id"), keys, "business_id", "left")
    rev_counts = rev.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.col("_near_listings")).alias("restaurant_reviews"),
        F.coalesce(F.sum("_near_listings"), F.lit(0)).cast("long").alias("local_reviews"),
    )
    def stacked(counts: DataFrame, stages: list[str]) -> DataFrame:
        expr = "stack({}, {}) as (stage, rows)".format(
            len(stages), ", ".join(f"'{s}', cast({s} as bigint)" for s in stages)
        )
        return counts.selectExpr(expr)

    return stacked(biz_counts, ["businesses", "restaurants", "nearby_20km", "nearby_5km"]).unionByName(
        stacked(rev_counts, ["reviews", "restaurant_reviews", "local_reviews"])
    )


def local_ratings_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ratings given to restaurants strictly within 20 km of the origin.

    Written under ``output_dir`` twice: as a headed UTF-8 CSV folder
    (``local_ratings_csv``) and as a Parquet table (``local_ratings``).
    """
    from nearbite.sources.csv import write_csv

    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "local_ratings")
    table = write_table(local_ratings(t.reviews, t.businesses), f"{out}/local_ratings")
    write_csv(table, f"{out}/local_ratings_csv", null_marker="")
    return table


def local_restaurant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant within 20 km: distance, review rows, distinct reviewers, mean stars."""
    t = Tables(spark, tables_dir)
    near = (
        nearby_restaurants(t.businesses)
        .groupBy("business_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    stats = (
        t.reviews.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("user_id").alias("users"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    return near.join(stats, "business_id", "left").select(
        "business_id",
        "distance_km",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        "mean_stars",
    )


def top_rated_nearby(
    spark: SparkSession, tables_dir: str, min_rated: int = 5, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Restaurants within ``radius_km`` with at least ``min_rated`` rated reviews, best first.

    Ranked by mean stars, then rated review count (more first), then business
    id; ranks come from a range-partitioned sort, not a single-task window.
    """
    t = Tables(spark, tables_dir)
    near = (
        nearby_restaurants(t.businesses, radius_km=radius_km)
        .groupBy("business_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    stats = t.reviews.where(F.col("stars").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rated_reviews"), F.avg("stars").alias("mean_stars")
    ).where(F.col("rated_reviews") >= min_rated)
    table = stats.join(near, "business_id")
    order = [F.col("mean_stars").desc(), F.col("rated_reviews").desc(), F.col("business_id").asc()]
    ranked = dense_ids(table, order, "_pos")
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        "business_id", "distance_km", "rated_reviews", "mean_stars",
    )


def origin_review_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every search origin with a radius: restaurants inside it and their review rows.

    Reviews are counted per business first (a partial aggregate, so a hot
    business costs one row per mapper), then joined to the origin matches.
    """
    t = Tables(spark, tables_dir)
    origins = _origin_points(t.origins).where(F.col("radius_km").isNotNull())
    pairs = radius_join(origins, _restaurant_points(t.businesses)).select("origin_id", "business_id")
    per_business = t.reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("_reviews"))
    demand = (
        pairs.join(per_business, "business_id", "left")
        .groupBy("origin_id")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        )
    )
    return origins.select("origin_id").join(demand, "origin_id", "left").select(
        "origin_id",
        F.coalesce("restaurants", F.lit(0)).cast("long").alias("restaurants"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over views named after the input tables) stating what
# the jobs above return; the test suite compares each job with its statement.
# ---------------------------------------------------------------------------

# Statements that only compare distances with small radii use Vincenty alone,
# as the jobs do; those reporting any distance carry the antipodal fallback.
_ORIGIN_DISTANCE_SQL = geodesic_sql(repr(ORIGIN_LAT), repr(ORIGIN_LON), "latitude", "longitude", robust=False)
_ORIGIN_DISTANCE_ROBUST_SQL = geodesic_sql(repr(ORIGIN_LAT), repr(ORIGIN_LON), "latitude", "longitude")
_RESTAURANT_DISTANCES_CTE = f"""
restaurant_rows AS (
    SELECT *, {_ORIGIN_DISTANCE_SQL} AS distance_km
    FROM businesses WHERE contains(categories, 'Restaurants')
)"""

RESTAURANT_CATALOG_SQL = """
WITH ids AS (
    SELECT business_id, CAST(dense_rank() OVER (ORDER BY business_id) - 1 AS INTEGER) AS item_idx
    FROM (SELECT DISTINCT business_id FROM businesses)
)
SELECT ids.item_idx, b.name, b.latitude, b.longitude, b.business_id
FROM businesses b JOIN ids USING (business_id)
WHERE contains(b.categories, 'Restaurants')
"""


def _nearby_ranked_sql(radius_km: float) -> str:
    return f"""
WITH {_RESTAURANT_DISTANCES_CTE}
SELECT business_id, name, latitude, longitude, distance_km,
       CAST(row_number() OVER (ORDER BY distance_km, business_id, name, latitude, longitude) AS INTEGER) AS rank
FROM restaurant_rows WHERE distance_km < {radius_km!r}
"""


NEARBY_RESTAURANTS_SQL = _nearby_ranked_sql(LOCAL_RADIUS_KM)
NEARBY_RESTAURANTS_5KM_SQL = _nearby_ranked_sql(SMALL_RADIUS_KM)

BUSINESS_DISTANCES_SQL = f"""
SELECT business_id, latitude, longitude, {_ORIGIN_DISTANCE_ROBUST_SQL} AS distance_km FROM businesses
"""

BUSINESS_HAVERSINE_DISTANCES_SQL = f"""
SELECT business_id, {haversine_sql(repr(ORIGIN_LAT), repr(ORIGIN_LON), "latitude", "longitude")} AS distance_km
FROM businesses
"""

RADIUS_METHOD_DISAGREEMENT_SQL = f"""
WITH r AS (
    SELECT DISTINCT business_id, latitude, longitude FROM businesses
    WHERE contains(categories, 'Restaurants') AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), d AS (
    SELECT business_id, {_ORIGIN_DISTANCE_SQL} AS geodesic_km,
           {haversine_sql(repr(ORIGIN_LAT), repr(ORIGIN_LON), "latitude", "longitude")} AS haversine_km
    FROM r
)
SELECT business_id, geodesic_km, haversine_km FROM d
WHERE (geodesic_km < {LOCAL_RADIUS_KM!r}) <> (haversine_km < {LOCAL_RADIUS_KM!r})
"""

_PAIR_DISTANCE_SQL = geodesic_sql("o.latitude", "o.longitude", "r.latitude", "r.longitude", robust=False)
_PAIR_DISTANCE_ROBUST_SQL = geodesic_sql("o.latitude", "o.longitude", "r.latitude", "r.longitude")
_DISTINCT_RESTAURANTS_CTE = """
r AS (
    SELECT DISTINCT business_id, latitude, longitude FROM businesses
    WHERE contains(categories, 'Restaurants') AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)"""

NEARBY_BY_ORIGIN_SQL = f"""
WITH {_DISTINCT_RESTAURANTS_CTE},
pairs AS (
    SELECT o.origin_id, r.business_id, {_PAIR_DISTANCE_SQL} AS distance_km, o.radius_km
    FROM origins o, r WHERE o.radius_km IS NOT NULL
)
SELECT origin_id, business_id, distance_km FROM pairs WHERE distance_km < radius_km
"""

NEAREST_RESTAURANTS_PER_ORIGIN_SQL = f"""
WITH {_DISTINCT_RESTAURANTS_CTE},
pairs AS (
    SELECT o.origin_id, r.business_id, {_PAIR_DISTANCE_ROBUST_SQL} AS distance_km FROM origins o, r
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY origin_id ORDER BY distance_km, business_id) AS rank
    FROM pairs WHERE distance_km IS NOT NULL
)
SELECT origin_id, CAST(rank AS INTEGER) AS rank, business_id, distance_km FROM ranked WHERE rank <= 10
"""

DUPLICATE_BUSINESSES_SQL = """
SELECT business_id, count(*) AS listings FROM businesses GROUP BY business_id HAVING count(*) >= 2
"""

COORDINATE_VALIDATION_SQL = """
SELECT business_id, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
            ELSE 'out_of_range' END AS reason
FROM businesses
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
   OR NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
"""

FUNNEL_COUNTS_SQL = f"""
WITH {_RESTAURANT_DISTANCES_CTE},
near AS (SELECT business_id FROM restaurant_rows WHERE distance_km < {LOCAL_RADIUS_KM!r})
SELECT 'businesses' AS stage, (SELECT count(*) FROM businesses) AS rows
UNION ALL SELECT 'restaurants', (SELECT count(*) FROM restaurant_rows)
UNION ALL SELECT 'nearby_20km', (SELECT count(*) FROM restaurant_rows WHERE distance_km < {LOCAL_RADIUS_KM!r})
UNION ALL SELECT 'nearby_5km', (SELECT count(*) FROM restaurant_rows WHERE distance_km < {SMALL_RADIUS_KM!r})
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews)
UNION ALL SELECT 'restaurant_reviews',
    (SELECT count(*) FROM reviews WHERE business_id IN (SELECT business_id FROM restaurant_rows))
UNION ALL SELECT 'local_reviews', (SELECT count(*) FROM reviews JOIN near USING (business_id))
"""

LOCAL_RATINGS_SQL = f"""
WITH {_RESTAURANT_DISTANCES_CTE}
SELECT rv.business_id, rv.user_id, rv.stars
FROM reviews rv JOIN restaurant_rows r ON rv.business_id = r.business_id
WHERE r.distance_km < {LOCAL_RADIUS_KM!r}
"""

LOCAL_RESTAURANT_SUMMARY_SQL = f"""
WITH {_RESTAURANT_DISTANCES_CTE},
near AS (
    SELECT business_id, min(distance_km) AS distance_km FROM restaurant_rows
    WHERE distance_km < {LOCAL_RADIUS_KM!r} GROUP BY business_id
)
SELECT n.business_id, n.distance_km,
       count(rv.business_id) AS reviews,
       count(DISTINCT rv.user_id) AS users,
       avg(rv.stars) AS mean_stars
FROM near n LEFT JOIN reviews rv ON rv.business_id = n.business_id
GROUP BY n.business_id, n.distance_km
"""

TOP_RATED_NEARBY_SQL = f"""
WITH {_RESTAURANT_DISTANCES_CTE},
near AS (
    SELECT business_id, min(distance_km) AS distance_km FROM restaurant_rows
    WHERE distance_km < {LOCAL_RADIUS_KM!r} GROUP BY business_id
),
stats AS (
    SELECT business_id, count(*) AS rated_reviews, avg(stars) AS mean_stars
    FROM reviews WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM near)
    GROUP BY business_id HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY s.mean_stars DESC, s.rated_reviews DESC, s.business_id) AS INTEGER) AS rank,
       s.business_id, n.distance_km, s.rated_reviews, s.mean_stars
FROM stats s JOIN near n USING (business_id)
"""

ORIGIN_REVIEW_DEMAND_SQL = f"""
WITH {_DISTINCT_RESTAURANTS_CTE},
pairs AS (
    SELECT o.origin_id, r.business_id
    FROM origins o, r
    WHERE o.radius_km IS NOT NULL AND {_PAIR_DISTANCE_SQL} < o.radius_km
),
per_business AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id)
SELECT o.origin_id,
       count(p.business_id) AS restaurants,
       CAST(coalesce(sum(pb.n), 0) AS BIGINT) AS reviews
FROM origins o
LEFT JOIN pairs p ON p.origin_id = o.origin_id
LEFT JOIN per_business pb ON pb.business_id = p.business_id
WHERE o.radius_km IS NOT NULL
GROUP BY o.origin_id
"""
