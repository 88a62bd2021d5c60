"""Comma-separated interchange files: export and load with declared schemas.

The export keeps values exactly: padding (Spark's writer trims by default),
quotes and commas inside values (doubled-quote escaping), line breaks
(multi-line reading), dates as yyyy-MM-dd, decimals with their scale, and the
difference between NULL (an empty field) and an empty string (``""``).

Spark's CSV reader turns both an empty field and ``""`` into NULL when the
NULL marker is the empty string, so the loader reads ``""`` as a private
sentinel and maps it back to the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from registrar.sources.storage import exists

_EMPTY_SENTINEL = "\u0000\u0001empty\u0001\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": _EMPTY_SENTINEL,
    "mode": "FAILFAST",
    "enforceSchema": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one folder of CSV files with a header, replacing any earlier export."""
    df.write.options(**WRITE_OPTIONS).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder or file with ``schema``; columns bind by position.

    A malformed row (wrong type, wrong number of fields) fails the read.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    restored = [
        F.when(F.col(f.name) == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*restored)


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> None:
    """One CSV folder per table under ``out_dir``."""
    for name, df in tables.items():
        write_csv(df, f"{out_dir.rstrip('/')}/{name}")


def _table_location(spark: SparkSession, in_dir: str, name: str) -> str:
    folder = f"{in_dir.rstrip('/')}/{name}"
    return folder if exists(spark, folder) else f"{folder}.csv"


def load_csv(spark: SparkSession, in_dir: str, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Read the CSV folder ``<name>`` or file ``<name>.csv`` of every table in ``schemas``.

    The header line is skipped whatever its column names (a UTF-8 byte-order
    mark before it is accepted); columns bind by position.
    """
    return {
        name: read_csv(spark, _table_location(spark, in_dir, name), schema) for name, schema in schemas.items()
    }
