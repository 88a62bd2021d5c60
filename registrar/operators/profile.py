"""A description of every column of a table, as it is stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PADDING = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"
BLANK = r"\A\p{IsWhite_Space}*\z"


def _describe(df: DataFrame, name: str) -> Column:
    """One aggregated struct with what a single pass over the rows tells about a column."""
    value = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        blanks = F.count_if(value.rlike(BLANK))
        padded = F.count_if(value.rlike(PADDING) & ~value.rlike(BLANK))
    else:
        blanks = padded = F.lit(0).cast("long")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        blanks.alias("blanks"),
        padded.alias("padded"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: row, NULL, distinct, blank and padded counts, least and greatest value.

    Different values are counted exactly. All columns are counted in one
    grouping by column and value, which tasks combine before the shuffle, so a
    value that most rows share costs no more than any other.
    """
    described = df.agg(F.array(*[_describe(df, c) for c in df.columns]).alias("columns")).select(F.inline("columns"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    different = (
        df.select(F.inline(values))
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return described.join(different, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        "nulls",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "blanks",
        "padded",
        "min_value",
        "max_value",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (profile_table(df, name) for name, df in tables.items()))
