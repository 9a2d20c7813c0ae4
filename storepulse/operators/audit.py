"""Data-quality reports over the landing: apps without listings, and apps
landed in more than one listing record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.sources.review_lines import LINE_CHECKS_CTE, classify_lines


def orphan_review_apps(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Review-line app IDs that match no listing ID exactly, with their line
    count and their count of parsed reviews.

    The orphan IDs are found from the ``appId`` column alone (an anti join
    of two small ID sets); only those apps' lines are then parsed.
    """
    listed = listings.select("appId").where(F.col("appId").isNotNull()).distinct()
    orphans = lines.select("appId").distinct().join(listed, "appId", "left_anti")
    orphan_lines = lines.select("appId", "line").join(orphans, "appId", "left_semi")
    return (
        classify_lines(orphan_lines)
        .groupBy("appId")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_is_object")).alias("reviews"))
        .select(F.col("appId").alias("app_id"), "lines", "reviews")
    )


def duplicate_app_records(listings: DataFrame) -> DataFrame:
    """App IDs (exact text, '' included) landed in two or more listing
    records, with how many distinct non-null titles they carried and when
    they were first and last fetched."""
    return (
        listings.where(F.col("appId").isNotNull())
        .groupBy("appId")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("title").alias("titles"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("records") >= 2)
    )


# DuckDB statements over the landed tables, for checking the jobs above.
ORPHAN_REVIEW_APPS_SQL = (
    "WITH "
    + LINE_CHECKS_CTE
    + """
SELECT appId AS app_id, count(*) AS lines, count(*) FILTER (WHERE is_object) AS reviews
FROM classified_lines
WHERE appId NOT IN (SELECT appId FROM app_listings WHERE appId IS NOT NULL)
GROUP BY appId"""
)
DUPLICATE_APP_RECORDS_SQL = """
SELECT appId, count(*) AS records, count(DISTINCT title) AS titles,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM app_listings WHERE appId IS NOT NULL GROUP BY appId HAVING count(*) >= 2"""
