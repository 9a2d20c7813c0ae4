"""The serve job: clean reviews into the per-app and per-day KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.cleaning import CLEAN_REVIEWS_CTE
from storepulse.operators.kpis import MEASURE_COLUMNS, app_kpis, daily_kpis, sort_app_kpis
from storepulse.operators.prepare import REVIEW_COLUMNS, prepare_reviews
from storepulse.sources.csv_export import read_csv_text, write_csv

APP_KPIS = "app_kpis"
DAILY_KPIS = "daily_kpis"
PREPARED = "prepared_reviews"
REVIEWS_CSV = "reviews_csv"


def serve_kpi_tables(
    prepared: DataFrame,
    out_dir: str,
    csv_dir: str | None = None,
    stage: bool = True,
    titles: DataFrame | None = None,
) -> DataFrame:
    """Writes ``app_kpis`` (ordered by name, then ID, nulls last) and
    ``daily_kpis`` (ordered by date) as Parquet under ``out_dir``, which must not
    hold them yet, and returns the app table as written. With no dated
    review the daily table is written empty with its three columns. With
    ``csv_dir`` both tables are also exported there as headed CSV files in
    the same order.

    With ``titles``, apps get their names from it as in :func:`app_kpis`.

    With ``stage`` the measures of the reviews (not their text) are first written
    once under ``out_dir``, so that the two aggregations read that table instead of
    each deriving it again from the raw lines; pass ``stage=False`` when
    ``prepared`` already comes from a written table.
    """
    spark = prepared.sparkSession
    base = out_dir.rstrip("/")
    if stage:
        prepared.select(*[c for c in MEASURE_COLUMNS if c in prepared.columns]).write.parquet(f"{base}/{PREPARED}")
        prepared = spark.read.parquet(f"{base}/{PREPARED}")
    sort_app_kpis(app_kpis(prepared, titles=titles)).write.parquet(f"{base}/{APP_KPIS}")
    daily_kpis(prepared).orderBy("date").write.parquet(f"{base}/{DAILY_KPIS}")
    if csv_dir:
        csv_base = csv_dir.rstrip("/")
        apps = spark.read.parquet(f"{base}/{APP_KPIS}")
        daily = spark.read.parquet(f"{base}/{DAILY_KPIS}")
        write_csv(sort_app_kpis(apps), f"{csv_base}/{APP_KPIS}", apps.columns)
        write_csv(daily.orderBy("date"), f"{csv_base}/{DAILY_KPIS}", daily.columns)
    return spark.read.parquet(f"{base}/{APP_KPIS}")


def export_reviews_csv(clean: DataFrame, path: str) -> None:
    """Exports the clean reviews as CSV at ``path``, in arrival order."""
    write_csv(clean.orderBy("src_seq"), path, REVIEW_COLUMNS)


def read_reviews_csv(spark: SparkSession, path: str, place: str | None = None) -> DataFrame:
    """The exported reviews read back by column name as text, with their place
    in the export if ``place`` names a column for it."""
    return read_csv_text(spark, path, REVIEW_COLUMNS, place)


def serve_from_csv_export(clean: DataFrame, out_dir: str) -> DataFrame:
    """Exports the clean reviews as CSV, reads them back as text (missing
    review columns are added as nulls, extra ones ignored) and computes the
    app KPIs from that text. The hand-off keeps everything the KPIs use, so
    the result equals the KPIs computed from the table itself."""
    spark = clean.sparkSession
    path = f"{out_dir.rstrip('/')}/{REVIEWS_CSV}"
    export_reviews_csv(clean, path)
    return app_kpis(prepare_reviews(read_reviews_csv(spark, path, place="src_seq")))


# DuckDB statement over the landed tables: the exported values as text, where
# null and the empty string both read back as null.
EXPORT_CLEAN_CSV_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE
    + """
SELECT nullif(app_id, '') AS app_id, nullif(app_name, '') AS app_name, nullif(reviewId, '') AS reviewId,
       nullif(userName, '') AS userName, CAST(score AS VARCHAR) AS score, nullif(content, '') AS content,
       CAST(thumbsUpCount AS VARCHAR) AS thumbsUpCount, nullif("at", '') AS "at"
FROM clean_reviews"""
)
