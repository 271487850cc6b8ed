"""Shared fixtures: one local session, the test-data folder, and a DuckDB comparer."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from starloom.session import build_session
from starloom.sources.tables import SOURCE_SCHEMAS, Sources

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[8]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": scratch + "/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(spark):
    return Sources(spark, data_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    return Sources(spark, data_dir("sf0.01"))


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    result = duck(source_dir).execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in result), key=repr)


def assert_same_rows(spark_df, source_dir: str, sql: str) -> None:
    got = rows_of(spark_df)
    want = duck_rows(source_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    missing = [r for r in want if r not in set(got)]
    assert got == want, f"first differences: {missing[:3]} vs {[r for r in got if r not in set(want)][:3]}"
