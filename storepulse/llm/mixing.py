"""Mixing document sources to target weights by weighted fair queueing.

Each source's documents stand in a queue in shuffled order. A document's virtual
finish time is its source's running size up to it, divided by the source's
target. All queues are merged by finish time and cut where the mix reaches its
total size, so every source gets its share at any point of the mix. A source
whose target exceeds its size is queued again. As documents stay whole, a long one at
the cut can leave a small source off its target; one document of each source is then
taken once more or once less to make up for it.

Texts are never shuffled: the queues hold sizes only, and as a queue's order is
that of hashed ids, what a source gives is told by the last hash taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents that one ordered piece of a queue holds on average.
PIECE = 4096
# Tasks that share a source's documents where they are joined with its rest.
SHARES = 64


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: list[float], total: float, passes: int) -> DataFrame:
    """Per source: its ``source_size`` and ``target``. Sources in code-point order,
    null last, take ``weights`` in turn. Targets share ``total`` times the size of
    all sources by weight; none exceeds ``passes`` times its source's size, and
    what is over goes to the others by weight."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = sizes.withColumn("source_no", turn).withColumn(
        "_weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("source_no") % len(weights)]
    )
    # With the sources in the order in which a rising level fills them, the level
    # is the highest that any split into full and unfilled sources gives.
    most = passes * F.col("source_size")
    order = Window.orderBy(most / F.col("_weight"), "source_no")
    full = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    unfilled = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = F.max("_level").over(everything)
    return (
        sizes.withColumn("_level", (F.sum("source_size").over(everything) * F.lit(total) - full) / unfilled)
        .withColumn("target", F.least(most.cast("double"), level * F.col("_weight")))
        .select("source", "source_no", "source_size", "target")
    )


def running_total(rows: DataFrame, groups: list[str], piece: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and with each row of its group.
    ``piece`` must rise with ``order``; a task orders one piece at a time."""
    sums = rows.groupBy(*groups, piece).agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*groups or [F.lit(0)]).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(*groups, piece, F.coalesce(earlier, F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(*groups, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_within", within).join(sums, [*groups, piece]).withColumn(name, F.col("_before") + F.col("_within")).drop("_within", "_before")


def last_change(taken: DataFrame, passes: int) -> DataFrame:
    """Per ``source_no``, the one document (``_change._hash``) to take once more or once less
    (``step``) so that the source comes nearest to its target; none where that doesn't help."""
    rest = taken.groupBy("source_no").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_rest"))
    more = F.when(F.col("copies") < passes, F.abs(F.col("_rest") - F.col("size"))).otherwise(float("inf"))
    less = F.when(F.col("copies") > 0, F.abs(F.col("_rest") + F.col("size"))).otherwise(float("inf"))
    change = F.struct(F.least(more, less).alias("left"), "_hash", F.when(more <= less, 1).otherwise(-1).alias("step"))
    rest = rest.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    taken = taken.withColumn("_share", F.pmod("_hash", F.lit(SHARES)).cast("int"))
    tried = taken.join(rest, ["source_no", "_share"]).select("source_no", "_rest", change.alias("_change"))
    return tried.where(F.col("_change.left") < F.abs("_rest")).groupBy("source_no").agg(F.min("_change").alias("_change"))


def mix(docs: DataFrame, weights: list[float], total: float = 1.0, passes: int = 1, seed: int = 17) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``copies`` to every row:
    how often the mix holds the document, 0 to ``passes``.

    Documents that share a doc_id are taken together. Null ids, sources and texts
    are allowed: a null text has no words. Columns of these names are replaced.
    """
    added = ["size", "source_size", "target", "copies", "source_no", "_hash"]
    docs = docs.drop(*added).withColumn("size", n_words(F.col("text"))).withColumn("_hash", F.xxhash64("doc_id", F.lit(seed)))
    sizes = docs.groupBy("source", "_hash").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, total, passes).withColumnRenamed("source", "_source").checkpoint()
    n, budget = sizes.count(), targets.agg(F.sum("target")).first()[0] or 0.0
    pieces = max(1, n // PIECE)
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    queue = sizes.join(targets, of_source).select(
        "source_no", "source_size", "target", "size", "_hash",
        F.floor((F.col("_hash") / 2.0**64 + 0.5) * pieces).alias("_piece"),
    )
    queue = running_total(queue, ["source_no"], "_piece", ["_hash"], "size", "_upto")
    queue = queue.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).withColumn(
        "finish", (F.col("_upto") - F.col("size") / 2 + F.col("copy") * F.col("source_size")) / F.col("target")
    )
    # Everything up to a finish time of 1 is about the whole mix; a little more is merged.
    merged = queue.where("finish <= 2 and size > 0").withColumn("_slot", F.floor(F.col("finish") * pieces))
    merged = running_total(merged, [], "_slot", ["finish", "source_no", "_hash"], "size", "_mixed")
    last = merged.where(F.col("_mixed") - F.col("size") / 2 <= F.lit(budget)).groupBy("source_no", "copy").agg(F.max("_hash").alias("_last"))
    last = last.groupBy("source_no").agg(F.collect_list("_last").alias("_lasts"))
    ends = targets.join(last, "source_no", "left").withColumn("_lasts", F.coalesce("_lasts", F.array().cast("array<long>"))).checkpoint()
    copies = F.size(F.filter("_lasts", lambda x: x >= F.col("_hash")))
    ends = ends.join(last_change(sizes.join(ends, of_source).withColumn("copies", copies), passes), "source_no", "left")
    changed = F.when(F.col("_hash") == F.col("_change._hash"), F.col("_change.step")).otherwise(0)
    return docs.join(ends, of_source, "left").withColumn("copies", copies + changed).drop("_source", "source_no", "_lasts", "_hash", "_change")
