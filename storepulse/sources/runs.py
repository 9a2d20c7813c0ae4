"""Lasting output folders that keep every finished run.

Each run writes into a numbered folder of its own, which counts only once the
run has ended without an error. Readers take the newest one that counts, so new
output takes the place of the old in one step, a failed run changes nothing, and
nothing that an earlier run wrote is removed. Delete old runs by hand when no
reader needs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

FINISHED = "_FINISHED"


def _path(spark: SparkSession, name: str):
    """A Hadoop path and its file system, which may be any store Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _runs(spark: SparkSession, folder: str, inside: str = "") -> list[str]:
    """Names of the run folders that hold ``inside``, oldest first."""
    pattern, files = _path(spark, f"{folder.rstrip('/')}/run-*{inside}")
    found = [status.getPath() for status in files.globStatus(pattern) or []]
    return sorted((path.getParent() if inside else path).getName() for path in found)


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that a path pattern finds."""
    path, files = _path(spark, pattern)
    return sorted(status.getPath().getName() for status in files.globStatus(path) or [])


def last_run(spark: SparkSession, folder: str) -> str | None:
    """The newest finished run under ``folder``, or None before the first."""
    finished = _runs(spark, folder, f"/{FINISHED}")
    return f"{folder.rstrip('/')}/{finished[-1]}" if finished else None


@contextmanager
def new_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """The folder for one new run, which counts once the block ends well."""
    runs = _runs(spark, folder)
    number = int(runs[-1].removeprefix("run-")) + 1 if runs else 1
    run = f"{folder.rstrip('/')}/run-{number:08d}"
    yield run
    mark, files = _path(spark, f"{run}/{FINISHED}")
    files.create(mark, False).close()
