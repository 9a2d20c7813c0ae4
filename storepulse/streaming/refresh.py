"""Current reviews and KPI tables that follow the review lines as they arrive.

Each batch of lines is cleaned once and merged into the current version of each
review. The versions that came and those that they replaced change the stored counts
of values, and the KPIs of the apps and days concerned are computed from the counts
again. All tables change in one step. A batch that is repeated after a stop finds its own
reviews in the table, takes out what it puts in, and so changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators import value_counts as counts
from storepulse.operators.cleaning import attach_app_name, latest_app_titles, typed_reviews
from storepulse.operators.kpis import APP_KPIS_CTE, APP_KPIS_SQL
from storepulse.operators.versions import merge_versions, over_current_reviews
from storepulse.session import checkpoint_root
from storepulse.sources.parted import PARTS, Change, PartedTables
from storepulse.sources.review_lines import parse_all_lines

APP_KPIS, DAILY_KPIS, QUARANTINE = "app_kpis", "daily_kpis", "quarantined_lines"
VALUE_COUNTS, DAY_COUNTS = "value_counts", "day_counts"
APP_KPIS_SCHEMA = (
    "app_id string, app_name string, reviews_count long, avg_rating double, low_rating_pct double, first_review_date string, "
    "last_review_date string, total_thumbs_up long, avg_thumbs_up double, median_thumbs_up long, avg_review_length double, "
    "empty_review_pct double, rating_std_dev double, review_velocity double"
)
DAILY_KPIS_SCHEMA = "date string, daily_reviews long, daily_avg_rating double"
QUARANTINE_SCHEMA = "src_seq long, crawl_id long, appId string, page int, line string"


def _quarantine(change: Change, bad: DataFrame) -> None:
    """Adds bad lines to those set aside before, each once."""
    parts = change.tables.touched(bad, "src_seq")
    if parts:
        kept = change.tables.read(QUARANTINE, QUARANTINE_SCHEMA, parts)
        change.replace(QUARANTINE, kept.unionByName(bad).dropDuplicates(["src_seq"]), ["src_seq"], parts)


def refresh_batch(tables: PartedTables, lines: DataFrame, listings: DataFrame) -> None:
    """Takes landed review lines into all tables. ``listings`` names the apps."""
    checkpoint_root(tables.spark)
    titles = latest_app_titles(listings)
    with tables.changing() as change:
        path = f"{change.run}/typed_lines"
        typed_reviews(parse_all_lines(lines), passthrough=("fetched_at", "crawl_id", "page", "bad_line")).write.parquet(path)
        typed = tables.spark.read.parquet(path)
        bad = typed.where("bad_line is not null")
        _quarantine(change, bad.select("src_seq", "crawl_id", F.col("app_id").alias("appId"), "page", F.col("bad_line").alias("line")))

        came, went = merge_versions(change, attach_app_name(typed.where("bad_line is null"), titles))
        signed = counts.signed_measures(came, went).checkpoint()

        changes = counts.value_counts(signed).checkpoint()
        parts = tables.touched(changes, "app_id")
        stored = tables.read(VALUE_COUNTS, counts.VALUE_COUNTS_SCHEMA, parts)
        change.replace(VALUE_COUNTS, counts.summed(stored, changes), ["app_id"], parts)
        current = change.read(VALUE_COUNTS, counts.VALUE_COUNTS_SCHEMA, parts)
        change.replace(APP_KPIS, counts.app_kpis_of_counts(current, titles), ["app_id"], parts)

        changes = counts.day_counts(signed).checkpoint()
        parts = tables.touched(changes, "date")
        stored = tables.read(DAY_COUNTS, counts.DAY_COUNTS_SCHEMA, parts)
        change.replace(DAY_COUNTS, counts.summed(stored, changes), ["date"], parts)
        current = change.read(DAY_COUNTS, counts.DAY_COUNTS_SCHEMA, parts)
        change.replace(DAILY_KPIS, counts.daily_kpis_of_counts(current), ["date"], parts)


def refresh_available(
    spark: SparkSession, source: str, listings: DataFrame, out_dir: str, schema: StructType,
    max_files_per_trigger: int = 1000, parts: int = PARTS,
) -> PartedTables:
    """Takes in every review-line file at ``source`` that no earlier call has seen, and returns the
    tables below ``out_dir``. ``parts`` counts for the first call only."""
    folder = f"{out_dir.rstrip('/')}/tables"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)

    def take(lines: DataFrame, _: int) -> None:
        refresh_batch(PartedTables(lines.sparkSession, folder, parts), lines, listings)

    writer = reader.parquet(source).writeStream.foreachBatch(take).option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return PartedTables(spark, folder, parts)


# DuckDB statement over the landed tables: the KPIs of the current version of each review.
INCREMENTAL_REFRESH_SQL = APP_KPIS_SQL.replace(APP_KPIS_CTE, over_current_reviews(APP_KPIS_CTE))
