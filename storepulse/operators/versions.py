"""One current version per review, kept as an upsert into a keyed table.

Re-crawls land the same ``reviewId`` again, sometimes edited. The current
version is the one from the latest fetch, ties going to the latest arrival;
a later fetch wins even where its fields are null, and a late-landing older
fetch never replaces a newer one. Because the choice is a maximum over an
order that only depends on the rows, merging the same rows again, or the
input in several increments, always gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.cleaning import CLEAN_REVIEW_COLUMNS, CLEAN_REVIEWS_CTE
from storepulse.session import checkpoint_root
from storepulse.sources.parted import Change, PartedTables

VERSION_COLUMNS = ["fetched_at", *CLEAN_REVIEW_COLUMNS]
CURRENT_REVIEWS = "current_reviews"
CURRENT_SCHEMA = (
    "fetched_at timestamp, src_seq long, app_id string, app_name string, reviewId string, userName string, "
    "score long, content string, thumbsUpCount long, at string, came boolean"
)


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """One row per non-null reviewId: the clean row of its latest fetch.

    ``reviews`` holds the clean review columns plus ``fetched_at``. The
    maximum is combined map-side, so a review landed many times costs one
    partial row per task.
    """
    others = [c for c in CLEAN_REVIEW_COLUMNS if c != "src_seq"]
    latest = F.max(F.struct("fetched_at", "src_seq", *others)).alias("_v")
    return (
        reviews.where(F.col("reviewId").isNotNull())
        .groupBy("reviewId")
        .agg(latest)
        .select(*[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS])
    )


def merge_versions(change: Change, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges clean ``reviews`` with their ``fetched_at`` into the stored current ones. Only the parts
    that their IDs fall into are read and written. Returns the versions that came, and
    those that they replaced."""
    tables = change.tables
    checkpoint_root(tables.spark)
    latest = latest_review_versions(reviews).withColumn("came", F.lit(True)).checkpoint()
    parts = tables.touched(latest, "reviewId")
    stored = tables.read(CURRENT_REVIEWS, CURRENT_SCHEMA, parts).withColumn("came", F.lit(False))
    newest = F.max(F.struct(*VERSION_COLUMNS, "came")).alias("v")
    merged = stored.unionByName(latest).groupBy("reviewId").agg(newest).select("v.*")
    change.replace(CURRENT_REVIEWS, merged, ["reviewId"], parts)
    came = change.read(CURRENT_REVIEWS, CURRENT_SCHEMA, parts).where("came")
    return came.select(*VERSION_COLUMNS), stored.join(came.select("reviewId"), "reviewId", "left_semi").select(*VERSION_COLUMNS)


def upsert_review_versions(spark: SparkSession, table_path: str, increment: DataFrame) -> DataFrame:
    """Merges ``increment`` into the keyed table at ``table_path`` and
    returns the new table.

    The stored table stays as it is until the merged parts are complete, and after a
    failure it is still current.
    """
    tables = PartedTables(spark, table_path)
    with tables.changing() as change:
        merge_versions(change, increment)
    return stored_versions(spark, table_path)


def stored_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table at ``table_path`` as the last finished upsert left it."""
    return PartedTables(spark, table_path).read(CURRENT_REVIEWS, CURRENT_SCHEMA).select(*VERSION_COLUMNS)


# DuckDB statement over the landed tables, for checking the jobs above.
LATEST_REVIEW_VERSIONS_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE
    + """
SELECT src_seq, app_id, app_name, reviewId, userName, score, content, thumbsUpCount, "at" FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY fetched_at DESC, src_seq DESC) AS k
    FROM clean_reviews WHERE reviewId IS NOT NULL
) WHERE k = 1"""
)


def over_current_reviews(later: str) -> str:
    """CTEs that start with the clean reviews, changed so that those after them see the
    current version of each review only."""
    current = """,
current_reviews AS (
    SELECT * FROM clean_reviews WHERE reviewId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewId ORDER BY fetched_at DESC, src_seq DESC) = 1
)"""
    return CLEAN_REVIEWS_CTE + current + later.removeprefix(CLEAN_REVIEWS_CTE).replace("FROM clean_reviews", "FROM current_reviews")
