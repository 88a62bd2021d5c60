"""Loading raw files, exporting tables, and ad-hoc queries.

``load_raw_tables`` reads the six raw files with their declared schemas
(columns bound by position), refuses the whole load if any file does not
match, and publishes the tables unchanged in a fresh folder (marker last).
``export_tables_csv`` writes one CSV folder per record table that reads back
to exactly the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from registrar.plans.cleaning import table_counts
from registrar.schemas import RECORD_TABLES, TABLES
from registrar.session import fresh_dir
from registrar.sources import csv_tables, storage
from registrar.sources.catalog import run_select as run_select_on
from registrar.sources.tables import bind_by_position, read_tables, table_path

RAW_TABLES = (*RECORD_TABLES, "enrollment_requests")


def run_raw_load(
    spark: SparkSession, in_dir: str, out_dir: str, tables=RAW_TABLES, file_format: str = "parquet"
) -> str:
    """Validate every raw file, then write them all unchanged; return the folder.

    ``file_format`` is 'parquet' (``<name>.parquet`` files) or 'csv'
    (``<name>`` folders or ``<name>.csv`` files with a header). A Parquet file
    whose column count or types differ raises before anything is written; a
    malformed CSV row fails the job while writing. Either way the commit
    marker is never written, so nothing is published.
    """
    if file_format == "parquet":
        loaded = {
            name: bind_by_position(spark.read.parquet(table_path(in_dir, name)), TABLES[name], name)
            for name in tables
        }
    elif file_format == "csv":
        loaded = csv_tables.load_csv(spark, in_dir, {name: TABLES[name] for name in tables})
    else:
        raise ValueError(f"unknown raw format {file_format!r}")
    run = storage.new_run(out_dir)
    for name, df in loaded.items():
        storage.write_table(df, f"{run}/{name}")
    storage.write_marker(spark, run, {"committed_at": datetime.now(timezone.utc).isoformat(), "tables": list(tables)})
    return run


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables of ``data_dir``; rows read per table."""
    run = run_raw_load(spark, data_dir, fresh_dir(spark, "raw-load"))
    return table_counts({name: spark.read.parquet(f"{run}/{name}") for name in RAW_TABLES}, "rows")


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the record tables of ``data_dir`` as CSV; rows written per table."""
    tables = read_tables(spark, data_dir, RECORD_TABLES)
    csv_tables.export_csv(tables, out_dir or fresh_dir(spark, "csv-export"))
    return table_counts(tables, "rows_written")


# An example of a parameterised ad-hoc query: the graded enrollments of one
# semester above a bound, with the student's stored name.
EXAMPLE_SELECT = """
SELECT e.enrollment_id, e.student_id, s.name, e.course_id, e.grade
FROM enrollments e JOIN students s ON s.student_id = e.student_id
WHERE e.grade > ? AND e.semester = ?
"""


def run_select(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_SELECT, params=(80, 2)) -> DataFrame:
    """Run a SELECT with positional parameters over the stored record tables."""
    return run_select_on(spark, read_tables(spark, data_dir, RECORD_TABLES), sql, list(params))
