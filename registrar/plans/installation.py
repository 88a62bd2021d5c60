"""Installing the university database: all seven tables, from raw files to a catalog namespace.

Everything that can fail happens on staged tables: the raw files are checked
against their declared schemas, cleaned, written beside the installed tables
and exported. Only then do the staged tables take the places of the earlier
ones, so a failed step leaves those as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.plans.cleaning import clean_tables, survivor_maps, table_counts
from registrar.schemas import UNIVERSITY_TABLES
from registrar.session import fresh_dir
from registrar.sources import catalog, csv_tables
from registrar.sources.tables import read_tables


def install(spark: SparkSession, raw_dir: str, namespace: str, export_dir: str) -> DataFrame:
    """Load, clean, install and export the seven university tables.

    ``raw_dir`` holds one Parquet file per table. Earlier tables of these names
    in ``namespace`` are replaced, as is an earlier export at ``export_dir``;
    anything else there stays. Returns the raw and the installed row count of
    each table.
    """
    catalog.finish_replacement(spark, namespace, UNIVERSITY_TABLES)
    raw = read_tables(spark, raw_dir, UNIVERSITY_TABLES)
    loaded = table_counts(raw, "rows_loaded").collect()
    cleaned = clean_tables(raw, survivor_maps(raw, keep=True))
    staged = catalog.stage_tables(spark, namespace, cleaned)
    try:
        csv_tables.export_csv({name: spark.table(place) for name, place in staged.items()}, export_dir)
        catalog.replace_tables(spark, namespace, staged)
    except BaseException:
        catalog.drop_staged(spark, staged)
        raise
    installed = table_counts({name: spark.table(f"{namespace}.{name}") for name in UNIVERSITY_TABLES}, "rows_installed")
    return spark.createDataFrame(loaded, "table_name string, rows_loaded long").join(F.broadcast(installed), "table_name")


def install_university_database(
    spark: SparkSession, data_dir: str, namespace: str = "university", export_dir: str | None = None
) -> DataFrame:
    """Install the tables stored in ``data_dir``; one row per installed table."""
    return install(spark, data_dir, namespace, export_dir or fresh_dir(spark, "university-export"))
