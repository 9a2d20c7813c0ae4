"""Raw JSON Lines files: reading landed record files and appending records.

Landed files are read as text, one row per line. A line's arrival order is
its file, then its position in that file: Spark reads each split of a file
in order, so (file path, split start, row id within the task) orders the
lines, and a distributed numbering turns that order into ``src_seq``. The
lines are then parsed by :mod:`storepulse.sources.review_lines` like any
landed line. The writer appends records with all fields (nulls included),
keeping non-ASCII text and writing timestamps as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.ranking import number_rows
from storepulse.sources.runs import new_run


def read_jsonl_lines(spark: SparkSession, path: str, app_id: str | None = None) -> DataFrame:
    """The lines of the JSON Lines files at ``path`` as ``src_seq, appId,
    line``, blank and malformed lines included. ``app_id`` stamps every line
    with the app the files were fetched for."""
    text = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = number_rows(text, [F.col("_file"), F.col("_split"), F.col("_row")], name="src_seq")
    return numbered.select(
        F.col("src_seq").cast("long").alias("src_seq"), F.lit(app_id).cast("string").alias("appId"), "line"
    )


def append_jsonl(df: DataFrame, path: str) -> None:
    """Appends ``df`` to the JSON Lines files at ``path``: every field is
    written, nulls included, and timestamps as ``yyyy-MM-dd HH:mm:ss``. Each call
    adds a numbered folder, so that its lines come after all earlier ones."""
    times = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    with new_run(df.sparkSession, path) as batch:
        df.write.options(ignoreNullFields="false", **times).json(batch)
