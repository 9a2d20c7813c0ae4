"""Incremental landing of review lines into the raw log.

A Structured Streaming query reads new review-line files as they arrive,
drops blank lines and appends the rest, untouched, to the raw log (a
Parquet file sink). The checkpoint records which files were taken and which
batches were committed, and the file sink only exposes committed batches,
so a stop at any point keeps what was landed and a restart picks up only
new files: no line is lost or landed twice.

No watermark is used: apps are fetched one after another with years of
history each, so event time says nothing about lateness here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storepulse.functions.text import is_blank
from storepulse.sources.review_lines import LINE_CHECKS_CTE


def start_landing(
    spark: SparkSession,
    source: str,
    raw_log: str,
    checkpoint: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the landing query from the Parquet files at ``source`` (a
    folder or a glob) into ``raw_log``. With ``available_now`` it processes
    what is there, in as many batches as the file limit makes, and stops."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).where(~is_blank(F.col("line")))
    writer = (
        lines.writeStream.format("parquet")
        .option("path", raw_log)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def land_available(
    spark: SparkSession,
    source: str,
    raw_log: str,
    checkpoint: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> None:
    """Lands everything new at ``source`` and waits until it is committed."""
    query = start_landing(spark, source, raw_log, checkpoint, schema, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"landing failed: {query.exception()}")


def read_raw_log(spark: SparkSession, raw_log: str) -> DataFrame:
    """The committed contents of the raw log."""
    return spark.read.parquet(raw_log)


# DuckDB statement over the landed table: what the raw log holds once the
# whole stream has been landed.
LAND_REVIEWS_INCREMENTALLY_SQL = (
    "WITH "
    + LINE_CHECKS_CTE
    + "\nSELECT src_seq, crawl_id, appId, page, fetched_at, line FROM classified_lines WHERE NOT is_blank"
)
