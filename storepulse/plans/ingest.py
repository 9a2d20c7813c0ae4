"""The ingest job: one run's raw layer from landed searches, listings and
review lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storepulse.constants import HITS_PER_SEARCH, REVIEWS_PER_APP_CAP
from storepulse.operators.selection import ingest_counts, number_per_app, selected_app_ids

log = logging.getLogger(__name__)

RAW_APPS = "raw_apps"
RAW_REVIEWS = "raw_reviews"
INGEST_COUNTS = "ingest_counts"


def ingest_raw_layer(
    hits: DataFrame,
    listings: DataFrame,
    lines: DataFrame,
    out_dir: str,
    k: int = HITS_PER_SEARCH,
    cap: int | None = REVIEWS_PER_APP_CAP,
    pinned: str | None = None,
    single: bool = False,
) -> DataFrame:
    """Lands the raw layer under ``out_dir``, which must not hold one yet:
    ``raw_apps`` (every listing record of a selected app), ``raw_reviews``
    (the first ``cap`` lines per app, in arrival order, of selected apps
    with at least one raw listing record) and ``ingest_counts`` (records
    and lines per landed app). Returns the raw reviews as written.

    Selected IDs are those of the top ``k`` hits of every search plus
    ``pinned``; ``single`` keeps only ``pinned``. IDs match as exact text.
    The run's totals are logged from observed metrics of the writes.
    """
    spark = hits.sparkSession
    base = out_dir.rstrip("/")
    ids = selected_app_ids(hits, k, pinned, single)

    app_metrics = Observation("raw_apps")
    raw_apps = listings.join(ids, "appId", "left_semi")
    raw_apps.observe(app_metrics, F.count(F.lit(1)).alias("records")).write.parquet(
        f"{base}/{RAW_APPS}"
    )
    landed_apps = spark.read.parquet(f"{base}/{RAW_APPS}")

    review_metrics = Observation("raw_reviews")
    landed_ids = landed_apps.select("appId").distinct()
    raw_reviews = number_per_app(lines.join(landed_ids, "appId", "left_semi"), cap).drop("position")
    raw_reviews.observe(review_metrics, F.count(F.lit(1)).alias("reviews")).write.parquet(
        f"{base}/{RAW_REVIEWS}"
    )
    written = spark.read.parquet(f"{base}/{RAW_REVIEWS}")

    ingest_counts(landed_apps, written).write.parquet(f"{base}/{INGEST_COUNTS}")
    log.info(
        "landed %s listing records and %s review lines",
        app_metrics.get.get("records"),
        review_metrics.get.get("reviews"),
    )
    return written
