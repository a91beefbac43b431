"""Shared fixtures: one local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row

from pricedocs.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="pricedocs-test-")
    session = build_session("local[4]", "pricedocs-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoint})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Python value of either engine in one comparable form."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def spark_rows(df) -> list:
    return sorted((normalize(r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((normalize(r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
