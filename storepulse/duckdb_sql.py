"""DuckDB statements that state what jobs return, over the landed tables
registered as views under their own names (``search_hits``,
``app_listings``, ``review_lines``).

Each statement is a constant beside the code of its job; the test suite runs
them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from storepulse.operators import audit, boards, cleaning, competitors, complaints, coverage, directory, enrich, history, kpis
from storepulse.operators import prepare, selection, store_scores, trends, versions
from storepulse.plans import refresh, serve
from storepulse.sources import review_lines
from storepulse.streaming import landing, refresh as stream_refresh


def duckdb_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {
        "quarantine_bad_lines": review_lines.QUARANTINE_BAD_LINES_SQL,
        "parse_int_values": cleaning.PARSE_INT_VALUES_SQL,
        "parse_float_values": cleaning.PARSE_FLOAT_VALUES_SQL,
        "normalize_timestamps": cleaning.NORMALIZE_TIMESTAMPS_SQL,
        "clean_apps": cleaning.CLEAN_APPS_SQL,
        "latest_app_titles": cleaning.LATEST_APP_TITLES_SQL,
        "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
        "transform_clean_tables": cleaning.CLEAN_REVIEWS_SQL,
        "prepare_reviews": prepare.PREPARE_REVIEWS_SQL,
        "low_rated_reviews": prepare.LOW_RATED_REVIEWS_SQL,
        "empty_reviews": prepare.EMPTY_REVIEWS_SQL,
        "app_kpis": kpis.APP_KPIS_SQL,
        "serve_kpi_tables": kpis.APP_KPIS_SQL,
        "serve_from_csv_export": kpis.APP_KPIS_SQL,
        "daily_kpis": kpis.DAILY_KPIS_SQL,
        "median_thumbs_up": kpis.MEDIAN_THUMBS_UP_SQL,
        "rating_std_dev": kpis.RATING_STD_DEV_SQL,
        "review_velocity": kpis.REVIEW_VELOCITY_SQL,
        "first_app_name": kpis.FIRST_APP_NAME_SQL,
        "review_date_range": kpis.REVIEW_DATE_RANGE_SQL,
        "top_by_volume": boards.TOP_BY_VOLUME_SQL,
        "top_by_engagement": boards.TOP_BY_ENGAGEMENT_SQL,
        "top_by_review_length": boards.TOP_BY_REVIEW_LENGTH_SQL,
        "top_by_polarization": boards.TOP_BY_POLARIZATION_SQL,
        "top_by_velocity": boards.TOP_BY_VELOCITY_SQL,
        "best_worst_apps": boards.BEST_WORST_APPS_SQL,
        "rating_trend": boards.RATING_TREND_SQL,
        "dashboard_tables": boards.DASHBOARD_TABLES_SQL,
        "top_search_hits": selection.TOP_SEARCH_HITS_SQL,
        "distinct_app_ids": selection.DISTINCT_APP_IDS_SQL,
        "pin_app_ids": selection.PIN_APP_IDS_SQL,
        "reviews_of_landed_apps": selection.REVIEWS_OF_LANDED_APPS_SQL,
        "cap_reviews_per_app": selection.CAP_REVIEWS_PER_APP_SQL,
        "page_progress": selection.PAGE_PROGRESS_SQL,
        "ingest_raw_layer": selection.INGEST_RAW_LAYER_SQL,
        "ingest_counts": selection.INGEST_COUNTS_SQL,
        "full_refresh": refresh.FULL_REFRESH_SQL,
        "orphan_review_apps": audit.ORPHAN_REVIEW_APPS_SQL,
        "duplicate_app_records": audit.DUPLICATE_APP_RECORDS_SQL,
        "latest_review_versions": versions.LATEST_REVIEW_VERSIONS_SQL,
        "app_kpis_with_listing": enrich.APP_KPIS_WITH_LISTING_SQL,
        "export_clean_csv": serve.EXPORT_CLEAN_CSV_SQL,
        "land_reviews_incrementally": landing.LAND_REVIEWS_INCREMENTALLY_SQL,
        "incremental_refresh": stream_refresh.INCREMENTAL_REFRESH_SQL,
        "review_history": history.REVIEW_HISTORY_SQL,
        "score_at_fetch": store_scores.SCORE_AT_FETCH_SQL,
        "complaint_words": complaints.COMPLAINT_WORDS_SQL,
        "rating_turning_points": complaints.RATING_TURNING_POINTS_SQL,
        "app_directory": directory.APP_DIRECTORY_SQL,
        "app_competitors": competitors.APP_COMPETITORS_SQL,
        "review_coverage": coverage.REVIEW_COVERAGE_SQL,
        "monthly_app_kpis": trends.MONTHLY_APP_KPIS_SQL,
        "reply_activity": trends.REPLY_ACTIVITY_SQL,
        "version_ratings": trends.VERSION_RATINGS_SQL,
    }
