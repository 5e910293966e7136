"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = ("market_records", "market_csv_lines", "exchange_profiles")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("coinframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Copy of the tables with nulls, repeated rows and repeated keys."""
    path = DATA_DIR / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared folder."""
    from coinframe.sources.workspace import fresh_dir

    return fresh_dir(spark, "test")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    return con


def canon(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("f", value)
    if value is None:
        return ("null",)
    return ("v", value)


def _sort_key(row):
    return repr([("f", float(f"{c[1]:.9g}")) if c[0] == "f" else c for c in row])


def assert_rows_equal(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """Row lists equal as multisets (or in order), doubles within ``rel``."""
    a = [tuple(canon(v) for v in r) for r in actual]
    b = [tuple(canon(v) for v in r) for r in expected]
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for p, q in zip(x, y):
            if p[0] == "f" and q[0] == "f":
                assert math.isclose(p[1], q[1], rel_tol=rel, abs_tol=rel), (x, y)
            else:
                assert p == q, (x, y)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def final_plan(df) -> str:
    """The physical plan after running ``df``, with adaptive re-planning applied."""
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]
