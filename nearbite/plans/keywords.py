"""The words that set a restaurant's reviews apart from those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbite.operators.joins import join_totals, measured_bytes
from nearbite.plans.restaurants import restaurant_reviews, write_table
from nearbite.session import scratch_path
from nearbite.sources.tables import Tables


# Bytes of reviews whose words one task counts. More reviews make more tasks, not larger ones.
TASK_BYTES = 16 << 20


def word_counts(reviews: DataFrame, partitions: int) -> DataFrame:
    """``business_id, word, reviews, business_reviews``: in how many of a business's reviews each lower-case word stands.

    Words are runs of Unicode letters. The empty word stands for every review with a
    text, also one without any words. Copies of a review are left out.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    listed = reviews.where("text IS NOT NULL").select("business_id", "review_id", F.array_append(words, F.lit("")).alias("words"))
    # All that follows is done per business, so reviews are shuffled once, before their words become rows.
    single = listed.repartition(partitions, "business_id").dropDuplicates(["business_id", "review_id"])
    counts = single.select("business_id", F.explode("words").alias("word")).groupBy("business_id", "word").agg(F.count("*").alias("reviews"))
    # No word stands in more reviews than the empty one.
    return counts.withColumn("business_reviews", F.max("reviews").over(Window.partitionBy("business_id")))


def telling_words(reviews: DataFrame, top: int = 10, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``business_id, rank, word, reviews, excess``: per business up to ``top`` words, most telling first.

    A word counts once per review. ``excess`` says in how many more reviews of the
    business it stands than if all businesses used it equally often; only words with
    a positive excess are listed, equal ones in code-point order.
    """
    partitions = 1 + measured_bytes(reviews) // task_bytes
    counts = write_table(word_counts(reviews, partitions), scratch_path(reviews.sparkSession, "word-counts"))
    total = F.lit(counts.where("word = ''").agg(F.sum("reviews")).first()[0] or 0).cast("decimal(19,0)")
    compared = join_totals(counts.where("word <> ''"), "word", F.sum("reviews").alias("word_reviews"), partitions=partitions)
    # The excess times the number of all reviews is a whole number, so the order is exact.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("reviews", "word_reviews", "business_reviews")}
    scaled = whole["reviews"] * total - whole["word_reviews"] * whole["business_reviews"]
    order = Window.partitionBy("business_id").orderBy(F.desc("scaled"), "word")
    telling = compared.withColumn("scaled", scaled).where("scaled > 0").repartition(partitions, "business_id")
    ranked = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("business_id", "rank", "word", "reviews", (F.col("scaled").cast("double") / total.cast("double")).alias("excess"))


def restaurant_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reviewed restaurant the ten words that its reviews use more than others do."""
    t = Tables(spark, tables_dir)
    return telling_words(restaurant_reviews(t.reviews.select("review_id", "business_id", "text"), t.businesses))


RESTAURANT_KEYWORDS_SQL = r"""
WITH r AS (
    SELECT DISTINCT review_id, business_id, text FROM reviews
    WHERE text IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE contains(categories, 'Restaurants'))
),
w AS (SELECT DISTINCT review_id, business_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM r),
n AS (SELECT business_id, word, count(*) AS reviews FROM w GROUP BY ALL),
totals AS (SELECT word, sum(reviews) AS word_reviews FROM n GROUP BY word),
m AS (SELECT business_id, count(*) AS business_reviews FROM r GROUP BY business_id),
scored AS (
    SELECT *, reviews * (SELECT count(*) FROM r) - word_reviews * business_reviews AS scaled
    FROM n JOIN totals USING (word) JOIN m USING (business_id)
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY scaled DESC, word) AS rank, word, reviews,
       scaled::DOUBLE / (SELECT count(*) FROM r) AS excess
FROM scored WHERE scaled > 0 QUALIFY rank <= 10
"""
