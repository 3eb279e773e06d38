"""Shared fixtures: one local Spark session, data folders, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from redd.sources.tables import TABLE_SCHEMAS, table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="redd-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("redd-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _sort_key(row: tuple) -> tuple:
    # Floats are ordered on a coarse rounding first, so that last-digit
    # differences between engines do not reorder rows, then on their value to
    # break ties; equality is checked with isclose.
    return tuple(
        ("f", (1, 0.0, 0.0) if math.isnan(v) else (0, round(v, 3), v)) if isinstance(v, float) else ("v", repr(v))
        for v in row
    )


def _same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(r) for r in duck(folder).sql(sql).fetchall()), key=_sort_key)


def assert_rows_close(got: list[tuple], want: list[tuple]):
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        diff = [(i, a, b) for i, (a, b) in enumerate(zip(g, w)) if not _same_value(a, b)]
        assert not diff, (g, diff)


def assert_same_rows(df, folder: str, sql: str):
    assert_rows_close(rows_of_spark(df), rows_of_sql(folder, sql))


def canon_rows(rows, cols) -> list[tuple]:
    """Rows (dicts or Rows) projected on ``cols`` in a stable order."""
    return sorted((tuple(r[c] for c in cols) for r in rows), key=_sort_key)
