"""Keyed tables that change part by part.

The rows of a table are dealt to a fixed number of parts by a hash of its key. A
change names the parts it touches, reads those alone and writes them anew; all other parts
stay where an earlier run wrote them. The list of current parts is written last, and
only then does the run count (see :mod:`storepulse.sources.runs`). So several
tables change in one step, and a run that fails changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.runs import folders, last_run, new_run

# Parts of each table. Take about one for every 128 MB that the largest table will have.
PARTS = 16
_CURRENT, _CURRENT_SCHEMA = "current_parts", "name string, part int, path string"


class PartedTables:
    """The tables below ``folder`` as the last finished run left them."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = PARTS):
        self.spark, self.folder, self.parts = spark, folder, parts
        self.paths: dict[str, dict[int, str]] = {}
        run = last_run(spark, folder)
        if run:
            for row in spark.read.schema(_CURRENT_SCHEMA).json(f"{run}/{_CURRENT}").collect():
                if row["name"] is None:
                    self.parts = row["part"]
                else:
                    self.paths.setdefault(row["name"], {})[row["part"]] = row["path"]

    def part(self, *key: str) -> Column:
        """The part that a row with this key belongs to."""
        return F.pmod(F.xxhash64(*key), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame, *key: str) -> list[int]:
        """The parts that rows belong to."""
        return sorted(row[0] for row in rows.select(self.part(*key)).distinct().collect())

    def read(self, name: str, schema: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table, or some parts of it; empty if it has none yet."""
        return _read(self.spark, self.paths, name, schema, parts)

    @contextmanager
    def changing(self) -> Iterator[Change]:
        """A change of one or more tables, which counts once the block ends well."""
        paths = {name: dict(parts) for name, parts in self.paths.items()}
        with new_run(self.spark, self.folder) as run:
            yield Change(self, run, paths)
            rows = [(name, part, path) for name, parts in paths.items() for part, path in parts.items()]
            listed = self.spark.createDataFrame([(None, self.parts, None), *rows], _CURRENT_SCHEMA)
            listed.coalesce(1).write.json(f"{run}/{_CURRENT}")
        self.paths = paths


def _read(spark: SparkSession, held: dict[str, dict[int, str]], name: str, schema: str, parts: Iterable[int] | None) -> DataFrame:
    own = held.get(name, {})
    paths = [own[part] for part in (own if parts is None else parts) if part in own]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class Change:
    """New contents for some parts of the tables."""

    def __init__(self, tables: PartedTables, run: str, paths: dict[str, dict[int, str]]):
        self.tables, self.run, self.paths = tables, run, paths

    def replace(self, name: str, rows: DataFrame, key: list[str], parts: Iterable[int]) -> None:
        """Puts ``rows`` in the place of all that the given parts of a table hold. Large
        parts are written by several tasks."""
        folder = f"{self.run}/{name}"
        parts = list(parts)
        if not parts:
            return
        rows.withColumn("part", self.tables.part(*key)).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        held = self.paths.setdefault(name, {})
        for part in parts:
            held.pop(part, None)
        for found in folders(self.tables.spark, f"{folder}/part=*"):
            held[int(found.removeprefix("part="))] = f"{folder}/{found}"

    def put(self, name: str, number: int, rows: DataFrame) -> None:
        """Stores ``rows`` as one part of a table whose parts the caller numbers, in the place of
        what that part held."""
        path = f"{self.run}/{name}"
        rows.write.parquet(path)
        self.paths.setdefault(name, {})[number] = path

    def read(self, name: str, schema: str, parts: Iterable[int] | None = None) -> DataFrame:
        """As :meth:`PartedTables.read`, with the new contents."""
        return _read(self.tables.spark, self.paths, name, schema, parts)
