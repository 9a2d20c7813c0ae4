"""Lines that many documents share, and documents without them.

What is known of each line is kept in sorted runs on disk: its key, in how many
documents it stands, and the largest doc_id among them. A new batch of documents is
merge-joined with the runs. Lines that no run holds become the batch's own run; for the
others only a small change is noted, so each line stands in one run. Once enough runs
of one level have gathered, they are merged into one of the next level, so that a
line is rewritten a number of times that grows with the logarithm of the input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.text_arrays import BYTE_CODES, LOWER, SPACE, mix, prefix_hashes, span_hashes, text_slices
from storepulse.session import work_dir

# Runs of one level that are merged into one.
FAN = 4
KEY = ["key_high", "key_low"]
_FIRST = -(1 << 63)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (without their line feed), and each text's first line."""
    feeds = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    counts = np.diff(np.searchsorted(feeds, offsets)) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[first[1:] - 1] = offsets[1:]
    return starts, ends, first


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each line, stripped of white space and with A-Z as a-z, and whether it
    has at least ``shortest`` characters then."""
    solid = np.flatnonzero(~SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = b > a
    begin, stop = np.zeros_like(starts), np.zeros_like(starts)
    begin[some], stop[some] = solid[a[some]], solid[b[some] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[stop] - characters[begin] >= shortest
    lower = LOWER[data]
    high = span_hashes(prefix_hashes(lower), begin, stop)
    low = span_hashes(prefix_hashes(lower, mix(BYTE_CODES)), begin, stop)
    return high.view(np.int64), low.view(np.int64), long


def line_entries(docs: DataFrame, shortest: int) -> DataFrame:
    """Key, ``doc`` and ``version`` for every different line of at least ``shortest`` characters
    of each row, which has these two columns and a ``text``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            starts, ends, first = line_spans(data, offsets)
            high, low, long = line_keys(data, starts, ends, shortest)
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))[long]
            high, low = high[long], low[long]
            order = np.lexsort((low, high, row))
            row, high, low = row[order], high[order], low[order]
            new = np.append(True, (row[1:] != row[:-1]) | (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(row)]
            of = pa.array(row[new])
            yield pa.RecordBatch.from_arrays([pa.array(high[new]), pa.array(low[new]), rows.column(0).take(of), rows.column(1).take(of)], [*KEY, "doc", "version"])

    return docs.select("doc", "version", "text").mapInArrow(apply, "key_high long, key_low long, doc long, version long")


class LineRuns:
    """Levelled sorted runs of lines, written below ``folder``.

    Each written table holds new lines and, marked ``known``, changes of lines that an
    earlier run holds. A merge takes up the new lines only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: dict[int, list[str]] = defaultdict(list)
        self.batches: list[str] = []
        self.merges = 0

    def _lines(self) -> DataFrame:
        """Every line once, as it was when it first came."""
        return self._read([path for level in self.levels.values() for path in level]).where("not known")

    def _read(self, paths: list[str]) -> DataFrame:
        schema = "key_high long, key_low long, n long, last long, n_before long, last_before long, known boolean"
        return self.spark.read.schema(schema).parquet(*paths)

    def add(self, entries: DataFrame) -> None:
        """Takes in the entries of one batch of documents."""
        counts = entries.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("last"))
        none = F.lit(None).cast("long")
        if self.batches:
            before = self._lines().select(*KEY, F.col("n").alias("n_before"), F.col("last").alias("last_before"))
            counts = counts.join(before, KEY, "left")
        else:
            counts = counts.withColumns({"n_before": none, "last_before": none})
        path = f"{self.folder}/batch-{len(self.batches)}"
        counts.withColumn("known", F.col("n_before").isNotNull()).sortWithinPartitions("known", *KEY).write.parquet(path)
        self.batches.append(path)
        self.levels[0].append(path)
        self._compact()

    def _compact(self) -> None:
        """Merges the runs of each level that is full into one of the next."""
        level = 0
        while len(self.levels[level]) >= FAN:
            path = f"{self.folder}/merged-{self.merges}"
            merged = self._read(self.levels[level]).where("not known").repartition(*KEY)
            merged.sortWithinPartitions(*KEY).write.parquet(path)
            self.merges += 1
            self.levels[level + 1].append(path)
            self.levels[level], level = [], level + 1

    def common(self, least: int) -> DataFrame:
        """Keys of lines that stand in at least ``least`` documents, with the ``last`` of them."""
        changed = self._read(self.batches).where("known").groupBy(*KEY).agg(
            (F.sum("n") + F.max("n_before")).alias("n"), F.greatest(F.max("last"), F.max("last_before")).alias("last")
        )
        unchanged = self._lines().where(F.col("n") >= least).join(changed.select(*KEY), KEY, "left_anti")
        return changed.where(F.col("n") >= least).unionByName(unchanged.select(*KEY, "n", "last")).select(*KEY, "last")


def without_repeated_lines(docs: DataFrame, shortest: int = 20, least: int = 3, batches: int = 4) -> DataFrame:
    """Every row of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept``, the text that is left.

    Lines end at a line feed and are equal if they are so without white space at both ends
    and with A-Z as a-z. Lines of at least ``shortest`` characters that ``least`` documents or more
    hold stay only in the one with the largest doc_id. Each row is a document, and rows that
    share the largest doc_id all keep the line; a null doc_id comes before all others. Null and
    empty texts have one empty line. Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-lines")
    docs = docs.drop("n_lines", "n_dropped", "kept")
    keyed = docs.select(
        F.struct("*").alias("row"), "text", F.coalesce("doc_id", F.lit(_FIRST)).alias("doc"), F.xxhash64("text").alias("version")
    )
    part = F.pmod(F.xxhash64("doc", "version"), F.lit(batches)).cast("int")
    line_entries(keyed, shortest).withColumn("batch", part).write.partitionBy("batch").parquet(f"{folder}/entries")
    entries = spark.read.schema("key_high long, key_low long, doc long, version long, batch int").parquet(f"{folder}/entries")
    runs = LineRuns(spark, folder)
    for number in range(batches):
        runs.add(entries.where(F.col("batch") == number))

    dropped = entries.join(runs.common(least), KEY).where(F.col("doc") < F.col("last"))
    gone = dropped.groupBy("doc", "version").agg(F.collect_set(F.struct(*KEY)).alias("gone"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(parts):
            starts, ends, first = line_spans(data, offsets)
            known = rows.column(2)
            keys = line_keys(data, starts, ends, shortest) if known.null_count < len(known) else None
            lost, kept = np.zeros(len(known), np.int64), []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                if not known[row].is_valid:
                    kept.append(data[a:b].tobytes().decode())
                    continue
                high, low = (known[row].values.field(i).to_numpy() for i in (0, 1))
                own = slice(first[row], first[row + 1])
                goes = keys[2][own] & np.isin(keys[0][own], high) & np.isin(keys[1][own], low)
                lost[row] = goes.sum()
                stay = zip(starts[own][~goes].tolist(), ends[own][~goes].tolist(), strict=True)
                kept.append(b"\n".join(data[x:y].tobytes() for x, y in stay).decode())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(first), pa.int64()), pa.array(lost), pa.array(kept, pa.string())], schema.names)

    none = F.lit(0).cast("long")
    schema = keyed.select("row", none.alias("n_lines"), none.alias("n_dropped"), F.lit("").alias("kept")).schema
    joined = keyed.join(gone, ["doc", "version"], "left").select("row", "text", "gone")
    return joined.mapInArrow(cut, schema).select("row.*", "n_lines", "n_dropped", "kept")
