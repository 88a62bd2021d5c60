"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from registrar.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="registrar-tests-")
    session = build_session(
        "local[4]",
        app_name="registrar-tests",
        shuffle_partitions=4,
        conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoint,
            "spark.driver.memory": "6g",
        },
    )
    yield session
    session.stop()


def duck(folder: str, tables) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of ``folder``."""
    con = duckdb.connect()
    for table in tables:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
