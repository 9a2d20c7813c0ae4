"""Review KPIs set beside each app's latest store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.cleaning import CLEAN_APPS_SQL
from storepulse.operators.kpis import APP_KPIS_CTE


def latest_listing(apps: DataFrame) -> DataFrame:
    """Per exact app ID, the clean listing record with the largest src_seq."""
    latest = F.max(F.struct("src_seq", "score", "ratings", "installs", "price")).alias("_l")
    return apps.where(F.col("appId").isNotNull()).groupBy("appId").agg(latest)


def app_kpis_with_listing(kpis: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per app KPI row with the store score, ratings, installs and
    price of its latest listing (null when none matches)."""
    listing = latest_listing(apps)
    joined = kpis.join(listing, kpis["app_id"] == listing["appId"], "left")
    return joined.select(
        "app_id",
        "app_name",
        "reviews_count",
        "avg_rating",
        F.col("_l.score").alias("store_score"),
        F.col("_l.ratings").alias("ratings"),
        F.col("_l.installs").alias("installs"),
        F.col("_l.price").alias("price"),
    )


# DuckDB statement over the landed tables, for checking the job above.
APP_KPIS_WITH_LISTING_SQL = (
    "WITH "
    + APP_KPIS_CTE
    + f""",
clean_apps AS ({CLEAN_APPS_SQL}),
latest_listing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY appId ORDER BY src_seq DESC) AS k
        FROM clean_apps WHERE appId IS NOT NULL
    ) WHERE k = 1
)
SELECT k.app_id, k.app_name, k.reviews_count, k.avg_rating, l.score AS store_score, l.ratings, l.installs, l.price
FROM app_kpis k LEFT JOIN latest_listing l ON k.app_id = l.appId"""
)
