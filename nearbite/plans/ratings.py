"""Rating tables: restaurant ratings with dense ids, samples, splits, matrices and summaries.

Ids come from distributed dictionaries (see ``nearbite.operators.encode``),
joined back on the string key. Aggregations use Spark's partial (map-side)
aggregation, so a business with a large share of all reviews is combined on
every mapper before its single reducer sees one row per mapper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.ratings import is_training
from nearbite.operators.encode import frequency_dictionary, sorted_dictionary
from nearbite.operators.joins import keyed_join
from nearbite.plans.restaurants import (
    LOCAL_RATINGS_SQL,
    NEARBY_RESTAURANTS_SQL,
    local_ratings,
    nearby_restaurants,
    restaurant_reviews,
    restaurants,
    write_table,
)
from nearbite.session import scratch_path
from nearbite.sources.profiles import profile_ratings
from nearbite.sources.tables import Tables

SAMPLE_ROWS = 10_000


def indexed_restaurant_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Restaurant reviews with sorted dense ``item_idx`` and ``user_idx`` added.

    Both dictionaries are built over the restaurant reviews themselves, so ids
    are dense.
    """
    rr = restaurant_reviews(reviews, businesses)
    items = sorted_dictionary(rr, "business_id", "item_idx")
    users = sorted_dictionary(rr, "user_id", "user_idx")
    with_items = keyed_join(rr, items, "business_id", "left")
    return keyed_join(with_items, users, "user_id", "left")


def restaurant_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ratings of restaurants with dense integer user and item ids assigned after filtering.

    The indexed ratings are written as a table under ``output_dir``.
    """
    t = Tables(spark, tables_dir)
    table = indexed_restaurant_reviews(t.reviews, t.businesses).select(
        "user_id", "business_id", "stars", "item_idx", "user_idx"
    )
    return write_table(table, f"{output_dir or scratch_path(spark, 'ratings')}/restaurant_ratings")


def restaurant_ratings_sample(
    spark: SparkSession, tables_dir: str, rows: int = SAMPLE_ROWS, output_dir: str | None = None
) -> DataFrame:
    """The ``rows`` restaurant ratings with the smallest review ids, ids kept from the full set.

    The ordered limit runs as a per-partition top-k followed by one merge.
    """
    t = Tables(spark, tables_dir)
    indexed = indexed_restaurant_reviews(t.reviews, t.businesses)
    sample = (
        indexed.select("review_id", "user_id", "business_id", "stars", "item_idx", "user_idx")
        .orderBy("review_id", "user_id", "business_id", "stars")
        .limit(rows)
    )
    return write_table(sample, f"{output_dir or scratch_path(spark, 'ratings')}/restaurant_ratings_sample")


def local_ratings_indexed(
    spark: SparkSession, tables_dir: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Nearby-restaurant ratings from the first ``rows`` reviews, with catalog and user ids.

    The sample is the ``rows`` smallest review ids; its users are numbered by
    frequency within the sample; items are numbered over the whole directory.
    """
    t = Tables(spark, tables_dir)
    sample = (
        t.reviews.select("review_id", "user_id", "business_id", "stars")
        .orderBy("review_id", "user_id", "business_id", "stars")
        .limit(rows)
    )
    users = frequency_dictionary(sample, "user_id", "user_idx")
    items = sorted_dictionary(t.businesses, "business_id", "item_idx")
    near = nearby_restaurants(t.businesses).select("business_id", "name")
    return (
        sample.join(near, "business_id", "inner")
        .join(items, "business_id", "left")
        .join(users.select("user_id", "user_idx"), "user_id", "left")
        .select("item_idx", "name", "user_idx", "stars")
    )


def combined_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local ratings plus the ratings sent in user profiles, aligned by column name."""
    t = Tables(spark, tables_dir)
    local = local_ratings(t.reviews, t.businesses)
    return union_by_name(local, profile_ratings(t.profiles))


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union any number of tables by the first one's column names, keeping duplicates.

    Extra columns of later inputs are dropped; a missing one is an error.
    """
    out = first
    for other in others:
        out = out.unionByName(other.select(*first.columns))
    return out


def with_split(ratings: DataFrame) -> DataFrame:
    """Add ``split`` = 'train' or 'test' by the hash of (user_id, business_id)."""
    return ratings.withColumn(
        "split", F.when(is_training(), F.lit("train")).otherwise(F.lit("test"))
    )


def rating_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic 80/20 train/test assignment of local ratings."""
    t = Tables(spark, tables_dir)
    return with_split(local_ratings(t.reviews, t.businesses))


def encode_users_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary of dense user ids in ascending code-point order of user_id."""
    t = Tables(spark, tables_dir)
    return sorted_dictionary(t.reviews, "user_id", "user_idx")


def encode_businesses_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary of dense business ids, most-reviewed business first."""
    t = Tables(spark, tables_dir)
    return frequency_dictionary(t.reviews, "business_id", "item_idx", count_col="review_rows")


def rating_cells(indexed: DataFrame) -> DataFrame:
    """Coordinate-form matrix cells: summed non-null stars and their count per (user, item)."""
    return (
        indexed.where(F.col("stars").isNotNull())
        .groupBy("user_idx", "item_idx")
        .agg(
            F.sum("stars").cast("long").alias("stars_sum"),
            F.count(F.lit(1)).alias("ratings"),
        )
    )


def rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse user-by-restaurant rating matrix in coordinate form, repeated ratings summed."""
    t = Tables(spark, tables_dir)
    return rating_cells(indexed_restaurant_reviews(t.reviews, t.businesses))


def rating_vectors(indexed: DataFrame) -> DataFrame:
    """One sparse vector per user as (size, ascending indices, summed values).

    Users whose stars are all null get empty lists. ``size`` is the number of
    distinct items.
    """
    cells = rating_cells(indexed)
    # A single scalar: the dimension shared by every vector.
    size = indexed.where(F.col("item_idx").isNotNull()).agg(F.count_distinct("item_idx")).first()[0]
    per_user = cells.groupBy("user_idx").agg(
        F.array_sort(F.collect_list(F.struct("item_idx", "stars_sum"))).alias("_cells")
    )
    users = indexed.select("user_idx").where(F.col("user_idx").isNotNull()).distinct()
    vectors = users.join(per_user, "user_idx", "left")
    cells_col = F.coalesce(F.col("_cells"), F.array().cast("array<struct<item_idx:int,stars_sum:bigint>>"))
    return vectors.select(
        "user_idx",
        F.lit(int(size)).alias("size"),
        F.transform(cells_col, lambda c: c["item_idx"]).alias("indices"),
        F.transform(cells_col, lambda c: c["stars_sum"].cast("double")).alias("values"),
    )


def user_rating_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse rating vector per restaurant reviewer over all restaurants."""
    t = Tables(spark, tables_dir)
    return rating_vectors(indexed_restaurant_reviews(t.reviews, t.businesses))


def ratings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of restaurant ratings."""
    t = Tables(spark, tables_dir)
    rr = restaurant_reviews(t.reviews, t.businesses)
    return rr.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("stars").alias("rated_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct("user_id", "business_id").alias("pairs"),
        F.avg("stars").alias("mean_stars"),
    )


def reviewer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of each restaurant reviewer: rows, distinct restaurants and mean stars."""
    t = Tables(spark, tables_dir)
    rr = restaurant_reviews(t.reviews, t.businesses)
    return rr.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
        F.avg("stars").alias("mean_stars"),
    )


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses that have reviews but no directory entry, with their review counts."""
    t = Tables(spark, tables_dir)
    counts = t.reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"))
    return counts.join(t.businesses.select("business_id"), "business_id", "left_anti")


def requested_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews written by users who requested recommendations (a key semi-join)."""
    t = Tables(spark, tables_dir)
    requesters = t.rec_requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return keyed_join(
        t.reviews.select("review_id", "user_id", "business_id", "stars"), requesters, "user_id", "left_semi"
    ).select("review_id", "user_id", "business_id", "stars")


def _of_restaurants(per_business: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rows of restaurants in a table already aggregated by business.

    Joining after the aggregation means that a business with a large share of
    all reviews is combined where they are read, never shuffled whole to one task.
    """
    return per_business.join(restaurants(businesses).select("business_id"), "business_id", "left_semi")


def approx_distinct_reviewers(
    spark: SparkSession, tables_dir: str, rsd: float = 0.005
) -> DataFrame:
    """Approximate number of distinct restaurant reviewers (HyperLogLog++)."""
    t = Tables(spark, tables_dir)
    rr = restaurant_reviews(t.reviews, t.businesses)
    return rr.agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate"))


def approx_reviewers_per_restaurant(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct reviewers per restaurant (HyperLogLog++ per group)."""
    t = Tables(spark, tables_dir)
    estimates = t.reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")
    )
    return _of_restaurants(estimates, t.businesses)


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and calendar month: review rows, rated rows and mean stars.

    Reviews without a date are left out.
    """
    t = Tables(spark, tables_dir)
    dated = t.reviews.where(F.col("date").isNotNull())
    months = dated.groupBy("business_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated_reviews"),
        F.avg("stars").alias("mean_stars"),
    )
    return _of_restaurants(months, t.businesses)


STAR_VALUES = (1, 2, 3, 4, 5)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed restaurant, how many reviews gave each star value 1 to 5.

    Stars outside 1..5 and nulls are not counted.
    """
    t = Tables(spark, tables_dir)
    counts = [F.count(F.when(F.col("stars") == v, 1)).alias(f"stars_{v}") for v in STAR_VALUES]
    return _of_restaurants(t.reviews.groupBy("business_id").agg(*counts), t.businesses)


PROFILED_TABLES = ("businesses", "reviews", "profiles", "rec_requests", "business_lines", "origins")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, the table's row count and the column's non-null count (one pass)."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(cols)],
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = ", ".join(
        f"'{c}', '{types[c]}', _nn_{i}" for i, c in enumerate(cols)
    )
    stacked = counts.selectExpr(
        "_rows", f"stack({len(cols)}, {entries}) as (column_name, data_type, non_null)"
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("_rows").alias("rows"),
        F.col("non_null").cast("long").alias("non_null"),
    )


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every input table: per column its type, row count and non-null count."""
    t = Tables(spark, tables_dir)
    parts = [profile_table(t.read(name), name) for name in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over views named after the input tables) stating what
# the jobs above return; the test suite compares each job with its statement.
# ---------------------------------------------------------------------------

_RESTAURANT_REVIEWS_CTE = """
rr AS (
    SELECT * FROM reviews
    WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(categories, 'Restaurants'))
),
items AS (
    SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS item_idx
    FROM (SELECT DISTINCT business_id FROM rr)
),
users AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
    FROM (SELECT DISTINCT user_id FROM rr WHERE user_id IS NOT NULL)
),
indexed AS (
    SELECT rr.*, items.item_idx, users.user_idx
    FROM rr LEFT JOIN items USING (business_id) LEFT JOIN users USING (user_id)
)"""

RESTAURANT_RATINGS_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT user_id, business_id, stars, item_idx, user_idx FROM indexed
"""

RESTAURANT_RATINGS_SAMPLE_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, item_idx, user_idx FROM indexed
ORDER BY review_id, user_id, business_id, stars LIMIT {SAMPLE_ROWS}
"""

LOCAL_RATINGS_INDEXED_SQL = f"""
WITH sample AS (
    SELECT review_id, user_id, business_id, stars FROM reviews
    ORDER BY review_id, user_id, business_id, stars LIMIT {SAMPLE_ROWS}
),
users AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_idx
    FROM sample WHERE user_id IS NOT NULL GROUP BY user_id
),
items AS (
    SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS item_idx
    FROM (SELECT DISTINCT business_id FROM businesses)
),
near AS ({NEARBY_RESTAURANTS_SQL})
SELECT items.item_idx, near.name, users.user_idx, sample.stars
FROM sample JOIN near USING (business_id)
LEFT JOIN items USING (business_id) LEFT JOIN users USING (user_id)
"""

COMBINED_RATINGS_SQL = f"""
SELECT business_id, user_id, stars FROM ({LOCAL_RATINGS_SQL})
UNION ALL
SELECT e.business_id, p.user_id, CAST(trunc(e.stars) AS INTEGER) AS stars
FROM profiles p, unnest(p.reviews) AS u(e)
WHERE p.user_id IS NOT NULL
"""

SPLIT_BUCKET_SQL = "(('0x' || substr(md5('42|' || user_id || '|' || business_id), 1, 8))::BIGINT)"

RATING_SPLIT_SQL = f"""
SELECT business_id, user_id, stars,
       CASE WHEN {SPLIT_BUCKET_SQL} % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ({LOCAL_RATINGS_SQL})
"""

ENCODE_USERS_SORTED_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
FROM (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL)
"""

ENCODE_BUSINESSES_BY_FREQUENCY_SQL = """
SELECT business_id, count(*) AS review_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) - 1 AS INTEGER) AS item_idx
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

RATING_MATRIX_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT user_idx, item_idx, CAST(sum(stars) AS BIGINT) AS stars_sum, count(*) AS ratings
FROM indexed WHERE stars IS NOT NULL GROUP BY user_idx, item_idx
"""

USER_RATING_VECTORS_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE},
cells AS (
    SELECT user_idx, item_idx, CAST(sum(stars) AS DOUBLE) AS v
    FROM indexed WHERE stars IS NOT NULL GROUP BY user_idx, item_idx
)
SELECT u.user_idx, CAST((SELECT count(*) FROM items) AS INTEGER) AS size,
       coalesce(list(c.item_idx ORDER BY c.item_idx) FILTER (WHERE c.item_idx IS NOT NULL), []) AS indices,
       coalesce(list(c.v ORDER BY c.item_idx) FILTER (WHERE c.item_idx IS NOT NULL), []) AS "values"
FROM users u LEFT JOIN cells c USING (user_idx)
GROUP BY u.user_idx
"""

RATINGS_SUMMARY_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT count(*) AS rows, count(stars) AS rated_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT business_id) AS businesses,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, business_id FROM rr
                              WHERE user_id IS NOT NULL AND business_id IS NOT NULL)) AS pairs,
       avg(stars) AS mean_stars
FROM rr
"""

REVIEWER_SUMMARY_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses, avg(stars) AS mean_stars
FROM rr GROUP BY user_id
"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*) AS review_rows FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id
"""

REQUESTED_USER_RATINGS_SQL = """
SELECT review_id, user_id, business_id, stars FROM reviews
WHERE user_id IN (SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL)
"""


RATING_HISTOGRAM_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT business_id,
       count(*) FILTER (WHERE stars = 1) AS stars_1,
       count(*) FILTER (WHERE stars = 2) AS stars_2,
       count(*) FILTER (WHERE stars = 3) AS stars_3,
       count(*) FILTER (WHERE stars = 4) AS stars_4,
       count(*) FILTER (WHERE stars = 5) AS stars_5
FROM rr GROUP BY business_id
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS reviews, count(stars) AS rated_reviews, avg(stars) AS mean_stars
FROM rr WHERE date IS NOT NULL GROUP BY business_id, month
"""
