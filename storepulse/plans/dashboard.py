"""The dashboard job: the KPI tables into the rows of the six panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.boards import dashboard_panels
from storepulse.plans.serve import APP_KPIS, DAILY_KPIS
from storepulse.sources.csv_export import read_csv_text
from storepulse.sources.kpi_tables import conform_app_kpis, conform_daily_kpis


def read_kpi_tables(spark: SparkSession, kpi_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Both KPI tables with the dashboard's fallbacks (unparseable counts and
    measures as 0, ratings as null), from Parquet or CSV."""
    base = kpi_dir.rstrip("/")
    if fmt == "csv":
        apps, daily = read_csv_text(spark, f"{base}/{APP_KPIS}"), read_csv_text(spark, f"{base}/{DAILY_KPIS}")
    else:
        apps, daily = spark.read.parquet(f"{base}/{APP_KPIS}"), spark.read.parquet(f"{base}/{DAILY_KPIS}")
    return conform_app_kpis(apps), conform_daily_kpis(daily)


def dashboard_tables(spark: SparkSession, kpi_dir: str, fmt: str = "parquet") -> DataFrame:
    """The panel rows over the KPI tables stored under ``kpi_dir``."""
    apps, daily = read_kpi_tables(spark, kpi_dir, fmt)
    return dashboard_panels(apps, daily)
