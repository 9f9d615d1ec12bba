"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shelfwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_rows(base: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the Parquet tables in ``base``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (Decimal, date, datetime, str, int, bool)) or value is None:
        return value
    return value


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    """Order-independent equality with doubles compared to 9 decimals."""
    key = repr
    a = sorted((tuple(_norm(v) for v in row) for row in actual), key=key)
    b = sorted((tuple(_norm(v) for v in row) for row in expected), key=key)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]
