"""Reading the KPI tables back for the dashboard, with its fallbacks.

Counts and measures that do not parse become 0 and ratings become null, so
a damaged value never drops a row from a panel. The rules apply equally to
typed Parquet tables and to text read from CSV exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZERO_FALLBACK_MEASURES = ["avg_thumbs_up", "avg_review_length", "rating_std_dev", "review_velocity"]


def _as_long(col: Column) -> Column:
    return col.cast("string").try_cast("long")


def _as_double(col: Column) -> Column:
    value = col.cast("string").try_cast("double")
    return F.when(~F.isnan(value), value)


def conform_app_kpis(table: DataFrame) -> DataFrame:
    """The app KPI table with the dashboard's types and fallbacks."""
    return table.select(
        F.col("app_id").cast("string").alias("app_id"),
        F.col("app_name").cast("string").alias("app_name"),
        F.coalesce(_as_long(F.col("reviews_count")), F.lit(0).cast("long")).alias("reviews_count"),
        _as_double(F.col("avg_rating")).alias("avg_rating"),
        *[F.coalesce(_as_double(F.col(m)), F.lit(0.0)).alias(m) for m in ZERO_FALLBACK_MEASURES],
    )


def conform_daily_kpis(table: DataFrame) -> DataFrame:
    """The daily KPI table with the dashboard's types and fallbacks."""
    return table.select(
        F.nullif(F.col("date").cast("string"), F.lit("")).alias("date"),
        F.coalesce(_as_long(F.col("daily_reviews")), F.lit(0).cast("long")).alias("daily_reviews"),
        _as_double(F.col("daily_avg_rating")).alias("daily_avg_rating"),
    )
