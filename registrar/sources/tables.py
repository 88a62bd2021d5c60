"""Reading the stored tables with their declared schemas.

Columns bind by position, as in a bulk load of exported files; a file whose column
count or types differ from the declaration is refused.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from registrar.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def bind_by_position(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Rename ``df``'s columns to ``schema``'s names after checking the types."""
    found = df.schema.fields
    if len(found) != len(schema.fields):
        raise SchemaMismatch(
            f"{label}: {len(found)} columns found, {len(schema.fields)} declared"
        )
    for position, (have, want) in enumerate(zip(found, schema.fields)):
        if have.dataType != want.dataType:
            raise SchemaMismatch(
                f"{label}: column {position + 1} ({have.name}) is {have.dataType.simpleString()},"
                f" declared {want.name} {want.dataType.simpleString()}"
            )
    return df.toDF(*schema.fieldNames())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    path = table_path(data_dir, name)
    return bind_by_position(spark.read.parquet(path), TABLES[name], path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
