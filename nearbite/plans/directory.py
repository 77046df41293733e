"""Refreshing the business directory from new export files, with numbers that never change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.encode import dense_ids, sorted_dictionary
from nearbite.plans.restaurants import restaurants, write_table
from nearbite.session import scratch_path
from nearbite.sources.csv import BUSINESS_COLUMNS, parse_business_lines
from nearbite.sources.tables import Tables


@dataclass
class Directory:
    """Directory entries, one per ``business_id``, and the number ``item_idx`` of each id ever seen."""

    entries: DataFrame
    numbers: DataFrame

    @classmethod
    def start(cls, businesses: DataFrame) -> Directory:
        """A first directory: repeated rows count once, ids are numbered in code-point order."""
        return cls(businesses.dropDuplicates(["business_id"]), sorted_dictionary(businesses, "business_id", "item_idx"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Directory:
        return cls(spark.read.parquet(f"{path}/directory"), spark.read.parquet(f"{path}/numbers"))

    def save(self, path: str) -> Directory:
        """Write both tables to new folders under ``path`` and return them as written."""
        return Directory(write_table(self.entries, f"{path}/directory"), write_table(self.numbers, f"{path}/numbers"))

    def refresh(self, records: DataFrame) -> Directory:
        """The directory with parsed export ``records`` put in.

        Of several records with one id the last counts, by file name and line. It
        replaces the entry with that id or adds one. New ids get the numbers after the
        greatest so far, in code-point order; known ones keep theirs.
        """
        place = F.struct("file_name", "line_no")
        latest = records.groupBy("business_id").agg(F.max_by(F.struct(*BUSINESS_COLUMNS), place).alias("entry")).select("entry.*")
        kept = self.entries.join(latest.select("business_id"), "business_id", "left_anti")
        new = latest.select("business_id").join(self.numbers, "business_id", "left_anti")
        greatest = self.numbers.agg(F.max("item_idx")).first()[0]
        first = 0 if greatest is None else greatest + 1
        added = dense_ids(new, [F.col("business_id")], "item_idx").withColumn("item_idx", (F.col("item_idx") + first).cast("int"))
        return Directory(kept.select(*BUSINESS_COLUMNS).unionByName(latest), self.numbers.select("business_id", "item_idx").unionByName(added))

    def catalog(self) -> DataFrame:
        """The restaurants with their numbers."""
        rows = restaurants(self.entries).join(self.numbers, "business_id")
        return rows.select("item_idx", "name", "latitude", "longitude", "business_id")


def directory_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, previous_dir: str | None = None
) -> DataFrame:
    """Load new export files into the directory and rebuild the restaurant catalog.

    Starts from the ``businesses`` table, or from the ``output_dir`` of an earlier
    refresh. Writes ``directory``, ``numbers``, ``catalog`` and ``quarantine``: records
    with a wrong field count or without a business id. Returns the catalog.
    """
    t = Tables(spark, tables_dir)
    out = output_dir or scratch_path(spark, "directory")
    before = Directory.load(spark, previous_dir) if previous_dir else Directory.start(t.businesses)
    parsed = parse_business_lines(t.business_lines)
    records = write_table(parsed.rows, f"{out}/records")
    nameless = records.where("business_id IS NULL").select("file_name", "line_no", F.lit(len(BUSINESS_COLUMNS)).cast("long").alias("field_count"))
    write_table(parsed.quarantine.select("file_name", "line_no", F.col("field_count").cast("long")).unionByName(nameless), f"{out}/quarantine")
    refreshed = before.refresh(records.where("business_id IS NOT NULL")).save(out)
    return write_table(refreshed.catalog(), f"{out}/catalog")


# The same catalog from already parsed records (view ``records``), stated in SQL.
DIRECTORY_REFRESH_SQL = """
WITH latest AS (
    SELECT * FROM records WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY file_name DESC, line_no DESC) = 1
),
known AS (SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS item_idx FROM (SELECT DISTINCT business_id FROM businesses)),
numbers AS (
    SELECT * FROM known UNION ALL
    SELECT business_id, (SELECT count(*) FROM known) + row_number() OVER (ORDER BY business_id) - 1
    FROM latest WHERE business_id NOT IN (SELECT business_id FROM known)
),
entries AS (
    SELECT business_id, name, latitude, longitude, categories FROM latest UNION ALL
    SELECT DISTINCT business_id, name, latitude, longitude, categories FROM businesses
    WHERE business_id NOT IN (SELECT business_id FROM latest)
)
SELECT item_idx, name, latitude, longitude, business_id FROM entries JOIN numbers USING (business_id)
WHERE contains(categories, 'Restaurants')
"""
