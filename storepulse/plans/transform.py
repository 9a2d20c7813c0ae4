"""The transform job: raw landing into the clean apps and reviews tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.cleaning import CLEAN_REVIEW_COLUMNS, attach_app_name, clean_apps, latest_app_titles, typed_reviews
from storepulse.sources.review_lines import parse_all_lines

log = logging.getLogger(__name__)

CLEAN_APPS = "clean_apps"
CLEAN_REVIEWS = "clean_reviews"
QUARANTINE = "quarantined_lines"
TYPED_LINES = "typed_lines"


def transform_clean_tables(listings: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``clean_apps``, ``clean_reviews``, ``quarantined_lines`` and ``typed_lines``, which both
    come from, under ``out_dir``, which must not hold them yet, and returns the clean
    reviews as written.

    Every listing record and every review object is kept; blank lines are
    skipped and each non-blank line that is not one JSON object is written
    to the quarantine table instead of being dropped silently.
    """
    spark = listings.sparkSession
    base = out_dir.rstrip("/")
    clean_apps(listings).write.parquet(f"{base}/{CLEAN_APPS}")
    # Lines are parsed once, into one table that the others are read from.
    typed_reviews(parse_all_lines(lines), passthrough=("crawl_id", "page", "bad_line")).write.parquet(f"{base}/{TYPED_LINES}")
    typed = spark.read.parquet(f"{base}/{TYPED_LINES}")
    bad = typed.where("bad_line is not null")
    bad.select("src_seq", "crawl_id", F.col("app_id").alias("appId"), "page", F.col("bad_line").alias("line")).write.parquet(f"{base}/{QUARANTINE}")
    reviews = attach_app_name(typed.where("bad_line is null"), latest_app_titles(listings))
    reviews.select(*CLEAN_REVIEW_COLUMNS).write.parquet(f"{base}/{CLEAN_REVIEWS}")
    quarantined = spark.read.parquet(f"{base}/{QUARANTINE}").agg(F.count(F.lit(1))).first()[0]
    if quarantined:
        log.warning("quarantined %d review lines that are not JSON objects", quarantined)
    return spark.read.parquet(f"{base}/{CLEAN_REVIEWS}")
