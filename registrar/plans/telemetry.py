"""Telemetry report jobs over a folder of exported tables: (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import telemetry
from registrar.sources.tables import read_table, read_tables


def index_usage_report(spark: SparkSession, data_dir: str, database_id: int = 5) -> DataFrame:
    t = read_tables(spark, data_dir, ("index_usage", "index_catalog", "db_names"))
    return telemetry.index_usage_report(t["index_usage"], t["index_catalog"], t["db_names"], database_id)


def index_usage_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("index_usage", "index_catalog", "db_names"))
    return telemetry.index_usage_fleet_report(t["index_usage"], t["index_catalog"], t["db_names"])


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("index_usage", "index_catalog", "db_names"))
    return telemetry.unused_indexes(t["index_usage"], t["index_catalog"], t["db_names"])


def active_requests_report(
    spark: SparkSession, data_dir: str, database_id: int = 5, own_session: int = 51
) -> DataFrame:
    t = read_tables(spark, data_dir, ("active_requests", "sql_texts", "db_names"))
    return telemetry.active_requests_report(
        t["active_requests"], t["sql_texts"], t["db_names"], database_id, own_session
    )


def statement_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("active_requests", "sql_texts"))
    return telemetry.statement_load_report(t["active_requests"], t["sql_texts"])


def top_waits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.top_waits_report(read_table(spark, data_dir, "wait_stats"))
