from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 landings."""
    return os.environ["TEST_DATA_DIR"]


def landing(name: str) -> str:
    return f"{data_dir()}/{name}"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storepulse-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("storepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="storepulse-out-")


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toPython"):
        return normalize(v.toPython())
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(normalize(x) for x in v)
    return v


def as_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(normalize(r[c]) for c in columns) for r in df.collect()]


def model_rows(rows, columns):
    return [tuple(normalize(r[c]) for c in columns) for r in rows]


def assert_same_rows(actual, expected, show=5):
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:show]
    extra = list((a - e).elements())[:show]
    raise AssertionError(
        f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nunexpected: {extra}"
    )
