"""Shared fixtures: a local Spark session and a DuckDB view of the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = [
    "draw_sheets",
    "location_weekly_sales",
    "player_transactions",
    "retailer_claims",
    "forecast_requests",
    "allocation_requests",
    "score_requests",
]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ticketlake-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ticketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    yield session
    session.stop()


def duck(dir_name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir(dir_name), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(sdf, sql: str, dir_name: str, rel: float = 1e-9, abs_: float = 1e-6):
    """Spark result equals the SQL result as a multiset of rows, up to float tolerance."""
    cols = sdf.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in sdf.collect()), key=repr)
    con = duck(dir_name)
    rel_ = con.sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    want = sorted((tuple(_norm(v) for v in r) for r in rel_.fetchall()), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    key = lambda r: tuple("" if v is None else (round(v, 4) if isinstance(v, float) else v) for v in r)
    got.sort(key=lambda r: repr(key(r)))
    want.sort(key=lambda r: repr(key(r)))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel, abs_)]
    assert not bad, bad[:5]
