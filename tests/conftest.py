"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "sales_extract", "stock_extract", "upload_requests", "dim_brand", "dim_store",
    "fact_sales", "fact_stock", "upload_log",
)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gudang-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gudang-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((k, "" if v is None else str(v)) for k, v in row)


def assert_same_rows(df, tables_dir: str, sql: str, columns=None):
    """The Spark result equals the SQL result as a multiset of rows."""
    cols, expected = duck_rows(tables_dir, sql)
    columns = columns or cols
    assert df.columns == list(columns) or set(df.columns) >= set(columns), (df.columns, columns)
    got = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    exp_idx = [cols.index(c) for c in columns]
    exp = [tuple(r[i] for i in exp_idx) for r in expected]
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in exp), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert all(_close(x, y) for x, y in zip(a, b)), f"\n got {a}\n exp {b}"


def sql_file(module, name: str) -> str:
    path = os.path.join(os.path.dirname(module.__file__), f"{name}.sql")
    with open(path) as f:
        return f.read()
