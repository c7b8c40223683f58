"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The input tables are read from ``$TEST_DATA_DIR/sf0.001`` (and the other
scale folders beside it).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["bid_requests", "log_lines", "stream_records", "agent_days", "card_orders", "card_charges",
          "card_transfers", "agent_groups", "group_activity", "ratings", "titles", "ad_impressions",
          "store_entries", "events", "documents", "embeddings", "labels", "lineitem", "orders", "customer"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="quarry-tests-")
    session = (SparkSession.builder.master("local[4]").appName("quarry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


def assert_same(df, tables_dir: str, sql: str, rel: float = 1e-6):
    got = rows_of(df)
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=rel, abs=1e-9), (g, w)
            else:
                assert a == b, (g, w)
