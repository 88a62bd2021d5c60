"""The records schema as catalog tables: create it, drop it, query it.

Only the known table names are ever created or dropped.

A set of tables is replaced as one: new tables are filled under names of their
own, the earlier ones are set aside by renaming, the new ones renamed into
place, and the earlier ones dropped last. If that stops half-way, the earlier
tables come back.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from registrar.schemas import TABLES, UNIVERSITY_TABLES

_EARLIER = "__earlier"
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def create_tables(
    spark: SparkSession, namespace: str, location: str | None = None, tables=UNIVERSITY_TABLES
) -> list[str]:
    """Create the namespace and the empty university tables (Parquet) if missing.

    With ``location`` each table lives in ``<location>/<table>``.
    """
    ns = _check(namespace)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    created = []
    for table in tables:
        where = f" LOCATION '{location.rstrip('/')}/{table}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{_check(table)} ({_columns(table)}) USING parquet{where}")
        created.append(f"{ns}.{table}")
    return created


def _columns(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table].fields)


def stage_tables(spark: SparkSession, namespace: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write ``tables`` into ``namespace`` under temporary names, with their declared columns.

    Returns the temporary name of each. If one can't be written, none stays.
    Each table has a folder of its own that renaming it doesn't move, so its
    final name never meets files that another table has left.
    """
    ns, run = _check(namespace), uuid.uuid4().hex[:12]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    parent = spark.catalog.getDatabase(ns).locationUri.rstrip("/").replace("'", "\\'")
    staged = {name: f"{ns}.{_check(name)}__new_{run}" for name in tables}
    try:
        for name, place in staged.items():
            spark.sql(f"CREATE TABLE {place} ({_columns(name)}) USING parquet LOCATION '{parent}/{name}-{run}'")
            tables[name].select(*TABLES[name].fieldNames()).write.insertInto(place)
    except BaseException:
        drop_staged(spark, staged)
        raise
    return staged


def drop_staged(spark: SparkSession, staged: dict[str, str]) -> None:
    """Drop what ``stage_tables`` has made and ``replace_tables`` not put into place."""
    for place in staged.values():
        spark.sql(f"DROP TABLE IF EXISTS {place}")


def replace_tables(spark: SparkSession, namespace: str, staged: dict[str, str]) -> None:
    """Put the staged tables into the places of the earlier ones, all of them or none."""
    ns = _check(namespace)
    placed = []
    try:
        for name in staged:
            if spark.catalog.tableExists(f"{ns}.{name}"):
                spark.sql(f"ALTER TABLE {ns}.{name} RENAME TO {ns}.{name}{_EARLIER}")
        for name, place in staged.items():
            spark.sql(f"ALTER TABLE {place} RENAME TO {ns}.{name}")
            placed.append(name)
    except BaseException:
        for name in placed:
            spark.sql(f"DROP TABLE IF EXISTS {ns}.{name}")
        finish_replacement(spark, ns, staged)
        raise
    finish_replacement(spark, ns, staged)


def finish_replacement(spark: SparkSession, namespace: str, tables: Iterable[str]) -> None:
    """Complete or undo a replacement of ``tables`` that may have stopped half-way.

    Earlier tables are dropped only once all new ones are in place. If one is
    missing, every earlier table takes its place again.
    """
    ns, tables = _check(namespace), list(tables)
    aside = [name for name in tables if spark.catalog.tableExists(f"{ns}.{name}{_EARLIER}")]
    complete = all(spark.catalog.tableExists(f"{ns}.{name}") for name in tables)
    for name in aside:
        if complete:
            spark.sql(f"DROP TABLE {ns}.{name}{_EARLIER}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {ns}.{name}")
            spark.sql(f"ALTER TABLE {ns}.{name}{_EARLIER} RENAME TO {ns}.{name}")


def drop_tables(spark: SparkSession, namespace: str, tables=UNIVERSITY_TABLES) -> DataFrame:
    """Drop every known table of ``namespace``; report what existed."""
    ns = _check(namespace)
    report = []
    for table in tables:
        existed = spark.catalog.tableExists(f"{ns}.{_check(table)}")
        spark.sql(f"DROP TABLE IF EXISTS {ns}.{table}")
        report.append((table, existed))
    return spark.createDataFrame(report, "table_name string, dropped boolean")


def run_select(
    spark: SparkSession, tables: dict[str, DataFrame], sql: str, params: list | None = None
) -> DataFrame:
    """Run a caller's SELECT (or WITH ... SELECT) with positional ``?`` parameters.

    ``tables`` are registered as temporary views under their names first.
    Statements other than queries are refused.
    """
    head = re.sub(r"(--[^\n]*\n|/\*.*?\*/|\s)+", " ", " " + sql, flags=re.S).strip().split(" ", 1)[0].upper()
    if head not in ("SELECT", "WITH", "VALUES", "TABLE", "FROM"):
        raise ValueError("only queries can be run")
    for name, df in tables.items():
        df.createOrReplaceTempView(_check(name))
    return spark.sql(sql, args=list(params or []))
