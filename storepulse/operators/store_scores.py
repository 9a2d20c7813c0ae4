"""Reviews beside the store score that was shown when they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.values import float_from_json_text
from storepulse.operators.cleaning import CLEAN_REVIEWS_CTE, sql_float


def listing_periods(listings: DataFrame) -> DataFrame:
    """Each listing with the time until which it is its app's latest one. Of listings with one time
    the last to arrive counts; null and empty IDs are left out."""
    latest = F.max(F.struct("src_seq", "score")).alias("listing")
    rows = listings.where("appId <> ''").groupBy("appId", "fetched_at").agg(latest)
    until = F.lead("fetched_at").over(Window.partitionBy("appId").orderBy("fetched_at"))
    return rows.select(
        F.col("appId").alias("listed_id"), F.col("listing.src_seq").alias("listing_seq"), F.col("fetched_at").alias("listing_fetched_at"),
        until.alias("until"), float_from_json_text(F.col("listing.score")).alias("store_score"),
    )


def score_at_fetch(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Every review (``src_seq``, ``app_id``, ``fetched_at``, ``score``) with the last listing of its app fetched no
    later than itself: ``listing_seq``, ``listing_fetched_at`` and ``store_score``, all null if there is none.

    Listings are joined by app and month, each under all months in which it was the latest
    one. So a review meets the few listings of its month, and a hot app's reviews are dealt to
    as many tasks as it has months."""
    last = reviews.agg(F.max("fetched_at")).first()[0]
    month = lambda column: F.trunc(column, "month")
    periods = listing_periods(listings).where(F.col("listing_fetched_at") <= F.lit(last))
    end = F.least(F.coalesce("until", F.lit(last)), F.lit(last))
    months = F.sequence(month(F.col("listing_fetched_at")), month(end), F.expr("interval 1 month"))
    periods = periods.withColumn("listed_month", F.explode(months))
    at = F.col("fetched_at")
    current = (at >= F.col("listing_fetched_at")) & (F.col("until").isNull() | (at < F.col("until")))
    same = (F.col("app_id") == F.col("listed_id")) & (month(at) == F.col("listed_month"))
    return reviews.join(periods, same & current, "left").select(
        "src_seq", "app_id", "fetched_at", "score", "listing_seq", "listing_fetched_at", "store_score"
    )


# DuckDB statement over the landed tables, for checking the job above.
SCORE_AT_FETCH_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE
    + f""",
listed AS (
    SELECT appId, fetched_at, src_seq, {sql_float("TRY_CAST(score AS JSON)")} AS store_score FROM app_listings WHERE appId <> ''
    QUALIFY row_number() OVER (PARTITION BY appId, fetched_at ORDER BY src_seq DESC) = 1
)
SELECT r.src_seq, r.app_id, r.fetched_at, r.score, l.src_seq AS listing_seq, l.fetched_at AS listing_fetched_at, l.store_score
FROM clean_reviews r ASOF LEFT JOIN listed l ON r.app_id = l.appId AND r.fetched_at >= l.fetched_at"""
)
