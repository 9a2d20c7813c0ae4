"""The landed crawl tables: searches, listing records and review lines.

A landing folder holds one Parquet table per name (``search_hits``,
``app_listings``, ``review_lines``). Readers select only the columns a job
needs so that Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEARCH_HITS = "search_hits"
APP_LISTINGS = "app_listings"
REVIEW_LINES = "review_lines"


def table_path(landing_dir: str, name: str) -> str:
    """Location of one landed table."""
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One landed table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(landing_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A large landing already scans as many splits; a small file with one
    Parquet row group scans as one task, which would then do all the
    per-line parsing alone. Only in that case the rows are redistributed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def search_hits(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, SEARCH_HITS)


def app_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, APP_LISTINGS)


def review_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, REVIEW_LINES)
