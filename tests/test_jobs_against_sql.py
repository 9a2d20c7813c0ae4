"""Each job that has a DuckDB statement, compared with it on whole small
landings."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from conftest import landing

from storepulse import jobs
from storepulse.duckdb_sql import duckdb_statements

duckdb = pytest.importorskip("duckdb")

STATEMENTS = duckdb_statements()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "toPython"):
        v = v.toPython()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request):
    path = landing(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("search_hits", "app_listings", "review_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, duck, name):
    path, con = duck
    cur = con.execute(STATEMENTS[name])
    columns = [d[0] for d in cur.description]
    expected = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    df = getattr(jobs, name)(spark, path)
    assert df.columns == columns
    got = Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())
    assert got == expected
