"""The CSV hand-off of the clean reviews table.

Files are written with a header line and a fixed column order; a null and
the empty string both become an empty field; quotes inside text are doubled
and fields holding the delimiter, quotes or line breaks are quoted; nothing
is trimmed, so padding, embedded newlines and Unicode survive. Reading back
honours quoted multi-line fields and yields text columns selected by name.

A multi-line CSV file cannot be split, so each written file is read by one
task; ``max_records_per_file`` keeps files, and so those tasks, bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "inferSchema": "false",
}


def write_csv(df: DataFrame, path: str, columns: list[str], max_records_per_file: int = 1_000_000) -> None:
    """Writes ``columns`` of ``df`` as a new CSV file set at ``path``, every value rendered as text (integers without a decimal point)."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    text.write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", max_records_per_file).csv(path)


def _written_place() -> Column:
    """A row's place in a file set as a long that grows in written order: the
    task that wrote its file (20 bits), the file's number within that task (10)
    and the row's place in the file (33), which one task reads from top to bottom."""
    def number(pattern: str) -> Column:
        found = F.regexp_extract(F.col("_metadata.file_name"), pattern, 1)
        return F.coalesce(found.try_cast("long"), F.lit(0))

    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(number(r"^part-(\d+)"), 43) + F.shiftleft(number(r"-c(\d+)"), 33) + row


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str] | None = None, place: str | None = None
) -> DataFrame:
    """The CSV file set at ``path`` as text columns, optionally selecting
    ``columns`` by name (absent ones are left to the caller). ``place`` names a
    column to add that puts the rows in the order in which they were written."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    kept = [F.col(c) for c in (df.columns if columns is None else columns) if c in df.columns]
    return df.select(*kept, *([_written_place().alias(place)] if place else []))
