"""Median thumbs-up counts of any period, from small summaries per app and day.

Reviews are read once, as they arrive. What is stored of them is one mergeable quantile sketch
per app and date and batch, from which the median of any span of dates follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators.cleaning import typed_reviews
from storepulse.operators.prepare import prepare_reviews
from storepulse.sources.parted import PartedTables
from storepulse.sources.review_lines import parse_review_lines

SUMMARIES, SUMMARIES_SCHEMA = "day_summaries", "app_id string, date string, sketch binary"
# Size of a sketch: ranks are off by about 0.2 % of the reviews, and exact for up to this many.
SKETCH_SIZE = 2000


def day_summaries(prepared: DataFrame) -> DataFrame:
    """One sketch of the thumbs-up counts per app and date; undated reviews are left out."""
    date = F.col("at_dt").cast("date").cast("string").alias("date")
    found = prepared.groupBy("app_id", date).agg(F.kll_sketch_agg_bigint("thumbsUpCount", SKETCH_SIZE).alias("sketch"))
    return found.where("date is not null")


def medians(summaries: DataFrame, period: str = "period") -> DataFrame:
    """Review count and median thumbs-up count per app and ``period``, a column of the summaries."""
    merged = summaries.groupBy("app_id", period).agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(
        "app_id", period, F.kll_sketch_get_n_bigint("sketch").alias("reviews_count"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median_thumbs_up"),
    )


def period_medians(summaries: DataFrame) -> DataFrame:
    """The medians of every month (``yyyy-MM``), every year (``yyyy``) and all dates (``all``)."""
    periods = F.array(F.left("date", F.lit(7)), F.left("date", F.lit(4)), F.lit("all"))
    return medians(summaries.withColumn("period", F.explode(periods)))


def summarize_available(spark: SparkSession, source: str, out_dir: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """Summarizes every review-line file at ``source`` that no earlier call has seen, and returns all
    summaries below ``out_dir``. A batch that is repeated after a stop replaces its own summaries."""
    folder = f"{out_dir.rstrip('/')}/tables"

    def take(lines: DataFrame, number: int) -> None:
        with PartedTables(lines.sparkSession, folder).changing() as change:
            change.put(SUMMARIES, number, day_summaries(prepare_reviews(typed_reviews(parse_review_lines(lines)))))

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = reader.writeStream.foreachBatch(take).option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return PartedTables(spark, folder).read(SUMMARIES, SUMMARIES_SCHEMA)
