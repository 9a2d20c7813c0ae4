"""Consecutive row numbers over a global order, without one task seeing all
rows.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. :func:`number_rows` instead sorts with range partitioning (many
ordered partitions), freezes that layout with a checkpoint, counts rows per
partition (and group), turns the counts into offsets with a window over the
small count table, and adds each row's offset to its index inside its
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import checkpoint_root


def number_rows(
    df: DataFrame,
    order: list[Column],
    partition_by: list[str] | None = None,
    name: str = "row_number",
) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ``order``, restarting for each group of
    ``partition_by`` (null keys form one group). ``order`` should be a total
    order; tied rows are numbered in an arbitrary but consistent way."""
    keys = list(partition_by or [])
    checkpoint_root(df.sparkSession)
    staged = (
        df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = staged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_start")
    )
    span_window = (Window.partitionBy(*keys) if keys else Window).orderBy("_part")
    before = F.sum("_cnt").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_before", F.coalesce(before, F.lit(0))).select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], "_part", "_start", "_before"
    )
    if not keys:
        # One row per partition of the sorted data: bounded, safe to broadcast.
        spans = F.broadcast(spans)
    condition = reduce(
        lambda acc, c: acc & c,
        [staged[k].eqNullSafe(spans[f"_key_{i}"]) for i, k in enumerate(keys)],
        staged["_part"] == spans["_part"],
    )
    numbered = staged.join(spans, condition, "inner").withColumn(
        name, F.col("_before") + (F.col("_mono") - F.col("_start")) + F.lit(1)
    )
    return numbered.drop("_part", "_mono", "_start", "_before", "_cnt", *[f"_key_{i}" for i in range(len(keys))])


def number_by_sequence(
    df: DataFrame,
    group: str,
    sequence: str,
    name: str = "row_number",
    bucket_width: int = 1 << 16,
    limit: int | None = None,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ascending ``sequence`` (a unique long)
    within each ``group``, for groups of any size, and keeps numbers up to
    ``limit`` (all when it is None).

    Sequence values are cut into fixed-width ranges. Rows are counted per
    (group, range) with hash aggregation; a window over that small count table
    gives each range the number of earlier rows of its group, and ranges that
    start beyond the limit go before any row is numbered. The others are numbered
    within their (group, range), a window partition that holds at most
    ``bucket_width`` rows however large the group is and however many tasks
    read it.
    """
    staged = df.withColumn("_range", F.floor(F.col(sequence) / F.lit(bucket_width)).cast("long"))
    counts = staged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_group"), F.col("_range").alias("_start"), F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before")
    )
    if limit is not None:
        offsets = offsets.where(F.col("_before") < limit)
    met = staged.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(sequence))
    numbered = met.withColumn(name, (F.col("_before") + within).cast("long"))
    if limit is not None:
        numbered = numbered.where(F.col(name) <= limit)
    return numbered.drop("_range", "_group", "_start", "_before")
