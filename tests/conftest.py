"""Shared fixtures: one local Spark session, the data folders, and a DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerline.session import build_session
from ledgerline.sources.tables import TABLES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session("local[4]", app_name="ledgerline-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g",
                                  "spark.local.dir": f"{scratch}/local"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="ledgerline-test-")


@pytest.fixture(scope="session")
def sf_dir():
    """The smallest scale of the shared test tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_dirs():
    """The smallest scale and the copy with nulls, repeated rows and repeated keys."""
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "odd")}


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, (
        f"{label}: {len(actual)} rows vs {len(expected)} expected; "
        f"missing {missing}; unexpected {extra}")


def assert_matches_sql(df, root, sql, label=""):
    con = duck_connection(root)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert cols == df.columns, f"{label}: columns {df.columns} vs {cols}"
    assert_same_rows(rows_of_spark(df), expected, label)
