"""Every version of each review with the period in which it was current.

A version is a run of fetches, in the order of their times, that found the same values. The
table keeps the times of those fetches with the version, so a fetch that lands late can
split a stored period in two, or join two of them, without the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.operators.cleaning import CLEAN_REVIEWS_CTE
from storepulse.session import checkpoint_root
from storepulse.sources.parted import PartedTables

VALUES = ["app_id", "userName", "score", "content", "thumbsUpCount", "at"]
HISTORY_COLUMNS = ["reviewId", "version", "valid_from", "valid_to", *VALUES]
REVIEW_HISTORY = "review_history"
HISTORY_SCHEMA = (
    "reviewId string, version int, valid_from timestamp, valid_to timestamp, app_id string, userName string, score long, "
    "content string, thumbsUpCount long, at string, fetches array<struct<fetched_at: timestamp, src_seq: long>>"
)


def review_periods(fetched: DataFrame) -> DataFrame:
    """Versions and their periods from fetched reviews (``reviewId``, ``fetched_at``, ``src_seq`` and the
    six values). Of several rows with one ID and time the last to arrive counts; rows without
    an ID are left out."""
    rows = fetched.where("reviewId is not null").groupBy("reviewId", "fetched_at").agg(F.max(F.struct("src_seq", F.struct(*VALUES).alias("values"))).alias("row"))
    order = Window.partitionBy("reviewId").orderBy("fetched_at")
    values = F.col("row.values")
    before = F.lag(values).over(order)
    rows = rows.select("reviewId", "fetched_at", F.col("row.src_seq").alias("src_seq"), values.alias("values"), F.when(before.eqNullSafe(values), 0).otherwise(1).alias("new"))
    numbered = rows.withColumn("version", F.sum("new").over(order).cast("int"))
    versions = numbered.groupBy("reviewId", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.min("values").alias("values"), F.sort_array(F.collect_list(F.struct("fetched_at", "src_seq"))).alias("fetches")
    )
    until = F.lead("valid_from").over(Window.partitionBy("reviewId").orderBy("version"))
    return versions.select("reviewId", "version", "valid_from", until.alias("valid_to"), "values.*", "fetches")


def merge_history(spark: SparkSession, folder: str, fetched: DataFrame) -> DataFrame:
    """Merges fetched reviews into the history stored at ``folder`` and returns it. Only the parts
    of the table that their IDs fall into are written anew."""
    checkpoint_root(spark)
    columns = ["reviewId", "fetched_at", "src_seq", *VALUES]
    fetched = fetched.where("reviewId is not null").select(*columns).checkpoint()
    tables = PartedTables(spark, folder)
    parts = tables.touched(fetched, "reviewId")
    if parts:
        stored = tables.read(REVIEW_HISTORY, HISTORY_SCHEMA, parts).select("reviewId", *VALUES, F.inline("fetches")).select(*columns)
        with tables.changing() as change:
            change.replace(REVIEW_HISTORY, review_periods(stored.unionByName(fetched)), ["reviewId"], parts)
    return tables.read(REVIEW_HISTORY, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


# DuckDB statement over the landed tables, for checking the job above.
REVIEW_HISTORY_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE
    + """,
fetches AS (
    SELECT * FROM clean_reviews WHERE reviewId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewId, fetched_at ORDER BY src_seq DESC) = 1
),
marked AS (
    SELECT *, row(app_id, userName, score, content, thumbsUpCount, "at") AS vals,
           row_number() OVER w > 1 AND lag(row(app_id, userName, score, content, thumbsUpCount, "at")) OVER w
               IS NOT DISTINCT FROM row(app_id, userName, score, content, thumbsUpCount, "at") AS same
    FROM fetches WINDOW w AS (PARTITION BY reviewId ORDER BY fetched_at)
)
SELECT reviewId, (row_number() OVER w)::INT AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       app_id, userName, score, content, thumbsUpCount, "at"
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY reviewId ORDER BY fetched_at)"""
)
