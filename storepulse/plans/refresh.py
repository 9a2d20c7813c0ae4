"""The full refresh: ingest, transform and serve in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storepulse.constants import HITS_PER_SEARCH, REVIEWS_PER_APP_CAP
from storepulse.operators.kpis import APP_KPIS_CTE
from storepulse.operators.prepare import prepare_reviews
from storepulse.operators.selection import RAW_LAYER_CTE
from storepulse.plans.ingest import RAW_APPS, RAW_REVIEWS, ingest_raw_layer
from storepulse.plans.serve import serve_kpi_tables
from storepulse.plans.transform import transform_clean_tables


def full_refresh(
    hits: DataFrame,
    listings: DataFrame,
    lines: DataFrame,
    out_dir: str,
    k: int = HITS_PER_SEARCH,
    cap: int | None = REVIEWS_PER_APP_CAP,
    pinned: str | None = None,
    single: bool = False,
) -> DataFrame:
    """Lands the raw layer of the selected apps (``out_dir/raw``), cleans it
    with names taken from the raw apps only (``out_dir/clean``) and writes
    the KPI tables (``out_dir/kpis``); returns the app KPIs as written."""
    spark = hits.sparkSession
    base = out_dir.rstrip("/")
    ingest_raw_layer(hits, listings, lines, f"{base}/raw", k=k, cap=cap, pinned=pinned, single=single)
    raw_apps = spark.read.parquet(f"{base}/raw/{RAW_APPS}")
    raw_lines = spark.read.parquet(f"{base}/raw/{RAW_REVIEWS}")
    clean = transform_clean_tables(raw_apps, raw_lines, f"{base}/clean")
    return serve_kpi_tables(prepare_reviews(clean), f"{base}/kpis", stage=False)


# DuckDB statement over the landed tables: the app KPIs of the raw layer that
# one run lands, with names taken from the raw apps only.
FULL_REFRESH_SQL = (
    "WITH "
    + RAW_LAYER_CTE
    + ","
    + APP_KPIS_CTE.replace("FROM review_lines", "FROM raw_reviews").replace("FROM app_listings", "FROM raw_apps")
    + """
SELECT app_id, app_name, reviews_count, avg_rating, low_rating_pct, first_review_date, last_review_date,
       total_thumbs_up, avg_thumbs_up, median_thumbs_up, avg_review_length, empty_review_pct,
       rating_std_dev, review_velocity
FROM app_kpis"""
)
