"""Shared fixtures: one local Spark session, the test table folders and a DuckDB connection."""

from __future__ import annotations

import datetime

import os

import duckdb
import pytest

from linesmith.session import build_session

TABLES = ("access_lines", "weather_lines", "int_lines", "edge_lines", "mixed_lines",
          "delay_items", "queue_deadlines", "timer_schedules")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", app_name="linesmith-tests", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        return ("~null",) if v != v else ("n", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", v)
    return ("s", str(v))


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def rows_of(df) -> list:
    return [tuple(r) for r in df.collect()]
