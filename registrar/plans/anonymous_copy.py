"""A copy of the cleaned university tables for people who may not see personal data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators.anonymous import anonymous_tables, key_from_data
from registrar.plans.cleaning import clean_tables, survivor_maps
from registrar.schemas import UNIVERSITY_TABLES
from registrar.session import fresh_dir
from registrar.sources import storage
from registrar.sources.tables import read_tables


def write_anonymous_copy(spark: SparkSession, db: dict[str, DataFrame], key: str, out_dir: str) -> str:
    """Clean the seven tables ``db`` and publish them under ``out_dir`` without personal data.

    Returns the new folder. Its commit marker is written last, so ``read_cleaned``
    finds either all tables or none. The key isn't stored.
    """
    if not key:
        raise ValueError("an anonymous copy needs a secret key")
    run = storage.new_run(out_dir)
    cleaned = clean_tables(db, survivor_maps(db, keep=True))
    for name, df in anonymous_tables(cleaned, key).items():
        storage.write_table(df, f"{run}/{name}")
    written = {"committed_at": datetime.now(timezone.utc).isoformat(), "tables": list(UNIVERSITY_TABLES)}
    storage.write_marker(spark, run, written)
    return run


def anonymous_university_copy(
    spark: SparkSession, data_dir: str, key: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the copy of the tables in ``data_dir``; return its enrollments with the students' birth years.

    Without a ``key``, one is worked out from the students and enrollments
    themselves: it changes with them, and nobody without these rows can find it.
    """
    db = read_tables(spark, data_dir, UNIVERSITY_TABLES)
    key = key or key_from_data([db["students"], db["enrollments"]])
    run = write_anonymous_copy(spark, db, key, out_dir or fresh_dir(spark, "anonymous-copy"))
    births = spark.read.parquet(f"{run}/students").select("student_id", F.year("dob").alias("birth_year"))
    enrollments = spark.read.parquet(f"{run}/enrollments")
    return enrollments.join(births, "student_id", "left").select(
        "student_id", "birth_year", "course_id", "semester", "grade"
    )
