"""Workload reports over an exported database telemetry snapshot.

The inputs are plain tables (index catalogue, index usage counters, active
requests, statement texts, wait statistics); "the current database" and "my
session" are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import simple_lower, statement_shape, utf16_statement, utf16_trimmed_bytes, utf16_units

_COUNTERS = ("user_seeks", "user_scans", "user_lookups", "user_updates")
_INDEX_KEY = ["database_id", "object_id", "index_id"]


def _reads(prefix: str = "") -> F.Column:
    return F.col(f"{prefix}user_seeks") + F.col(f"{prefix}user_scans") + F.col(f"{prefix}user_lookups")


def _usage_with_names(usage: DataFrame, catalog: DataFrame, db_names: DataFrame) -> DataFrame:
    # Object ids repeat across databases, so the catalogue join uses all three ids.
    named = usage.join(
        catalog.select(*_INDEX_KEY, "table_name", "index_name"), _INDEX_KEY
    )
    return named.join(db_names.select("database_id", "db_name"), "database_id", "left")


def index_usage_report(
    usage: DataFrame, catalog: DataFrame, db_names: DataFrame, database_id: int = 5
) -> DataFrame:
    """Seeks, scans, lookups and updates per index of one database, most read first.

    Usage rows without a catalogue entry, and indexes never used, are absent.
    """
    report = _usage_with_names(
        usage.where(F.col("database_id") == F.lit(database_id)), catalog, db_names
    )
    return report.orderBy(_reads().desc()).select("db_name", "table_name", "index_name", *_COUNTERS)


def index_usage_fleet_report(usage: DataFrame, catalog: DataFrame, db_names: DataFrame) -> DataFrame:
    """Index usage of every database at once, with total reads per index."""
    return _usage_with_names(usage, catalog, db_names).select(
        *_INDEX_KEY,
        "db_name",
        "table_name",
        "index_name",
        *_COUNTERS,
        _reads().alias("total_reads"),
    )


def unused_indexes(usage: DataFrame, catalog: DataFrame, db_names: DataFrame) -> DataFrame:
    """Indexes of all databases that were never read, most updated first.

    Index ids 0 and 1 are the tables themselves and don't count. An index
    without a usage row was neither read nor updated.
    """
    return (
        catalog.where("index_id >= 2")
        .join(usage, _INDEX_KEY, "left")
        .where(F.coalesce(_reads(), F.lit(0)) == 0)
        .join(db_names.select("database_id", "db_name"), "database_id", "left")
        .select(
            *_INDEX_KEY,
            "db_name",
            "table_name",
            "index_name",
            F.coalesce("user_updates", F.lit(0)).cast("long").alias("user_updates"),
        )
        .orderBy(F.desc("user_updates"))
    )


def active_requests_report(
    requests: DataFrame,
    sql_texts: DataFrame,
    db_names: DataFrame,
    database_id: int = 5,
    own_session: int = 51,
) -> DataFrame:
    """Other sessions' requests on one database with their running statement.

    Requests whose statement handle has no text drop out. The statement is cut
    from the batch text by the request's UTF-16 byte offsets. Longest running
    first.
    """
    mine = requests.where(
        (F.col("database_id") == F.lit(database_id)) & (F.col("session_id") != F.lit(own_session))
    )
    # Encode each batch text once, before it meets its (possibly many) requests.
    encoded = sql_texts.select(
        "sql_handle",
        utf16_units(F.col("text")).alias("_units"),
        utf16_trimmed_bytes(F.col("text")).alias("_trimmed_bytes"),
    )
    with_text = mine.join(encoded, "sql_handle")
    named = with_text.join(db_names.select("database_id", "db_name"), "database_id", "left")
    return named.select(
        "session_id",
        "login_name",
        "host_name",
        "status",
        "command",
        "cpu_time",
        "total_elapsed_time",
        "db_name",
        utf16_statement(
            F.col("_units"),
            F.col("_trimmed_bytes"),
            F.col("statement_start_offset"),
            F.col("statement_end_offset"),
        ).alias("running_query"),
    ).orderBy(F.col("total_elapsed_time").desc())


def statement_load_report(requests: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """How much load each shape of statement puts on the server, over all running requests.

    Requests whose statement handle has no text drop out. Many requests run one
    statement, so they are summed up before they meet its text.
    """
    place = ["sql_handle", "statement_start_offset", "statement_end_offset"]
    running = requests.groupBy(*place).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("cpu_time").alias("cpu"),
        F.sum("total_elapsed_time").alias("elapsed"),
        F.max("total_elapsed_time").alias("longest"),
    )
    cut = utf16_statement(
        utf16_units(F.col("text")),
        utf16_trimmed_bytes(F.col("text")),
        F.col("statement_start_offset"),
        F.col("statement_end_offset"),
    )
    return (
        running.join(sql_texts, "sql_handle")
        .withColumn("statement", statement_shape(cut))
        .where(F.col("statement").isNotNull())
        .groupBy("statement")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("cpu").alias("sum_cpu_time"),
            F.sum("elapsed").alias("sum_elapsed_time"),
            F.max("longest").alias("max_elapsed_time"),
        )
    )


def top_waits_report(wait_stats: DataFrame, k: int = 20) -> DataFrame:
    """The k wait types with the most wait time, sleeps excluded.

    A sleep is a type that starts with SLEEP in any letter case; ties are
    broken by wait_type in binary order.
    """
    awake = wait_stats.where(
        simple_lower(F.substr(F.col("wait_type"), F.lit(1), F.lit(5))) != F.lit("sleep")
    )
    return (
        awake.select(
            "wait_type",
            "wait_time_ms",
            "signal_wait_time_ms",
            (F.col("wait_time_ms") - F.col("signal_wait_time_ms")).alias("resource_wait_ms"),
        )
        .orderBy(F.col("wait_time_ms").desc(), F.col("wait_type").asc())
        .limit(k)
    )


# Reference SQL (DuckDB) over the telemetry tables, used to test the reports.
INDEX_USAGE_REPORT_SQL = """
SELECT n.db_name, c.table_name, c.index_name,
       u.user_seeks, u.user_scans, u.user_lookups, u.user_updates
FROM index_usage u
JOIN index_catalog c
  ON c.database_id = u.database_id AND c.object_id = u.object_id AND c.index_id = u.index_id
LEFT JOIN db_names n ON n.database_id = u.database_id
WHERE u.database_id = 5
ORDER BY u.user_seeks + u.user_scans + u.user_lookups DESC
"""

INDEX_USAGE_FLEET_REPORT_SQL = """
SELECT u.database_id, u.object_id, u.index_id, n.db_name, c.table_name, c.index_name,
       u.user_seeks, u.user_scans, u.user_lookups, u.user_updates,
       u.user_seeks + u.user_scans + u.user_lookups AS total_reads
FROM index_usage u
JOIN index_catalog c
  ON c.database_id = u.database_id AND c.object_id = u.object_id AND c.index_id = u.index_id
LEFT JOIN db_names n ON n.database_id = u.database_id
"""

TOP_WAITS_REPORT_SQL = """
SELECT wait_type, wait_time_ms, signal_wait_time_ms,
       wait_time_ms - signal_wait_time_ms AS resource_wait_ms
FROM wait_stats
WHERE lower(substr(wait_type, 1, 5)) <> 'sleep'
ORDER BY wait_time_ms DESC, wait_type
LIMIT 20
"""

UNUSED_INDEXES_SQL = """
SELECT c.database_id, c.object_id, c.index_id, n.db_name, c.table_name, c.index_name,
       COALESCE((SELECT MAX(u.user_updates) FROM index_usage u
                 WHERE u.database_id = c.database_id AND u.object_id = c.object_id
                   AND u.index_id = c.index_id), 0) AS user_updates
FROM index_catalog c
LEFT JOIN db_names n ON n.database_id = c.database_id
WHERE c.index_id > 1
  AND NOT EXISTS (SELECT 1 FROM index_usage u
                  WHERE u.database_id = c.database_id AND u.object_id = c.object_id
                    AND u.index_id = c.index_id
                    AND (u.user_seeks > 0 OR u.user_scans > 0 OR u.user_lookups > 0))
"""
