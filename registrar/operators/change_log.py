"""What cleaning did to a table: every changed value and every merged row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.operators.cleaning import repoint

TRIPLE = ["student_id", "course_id", "semester"]


def enrollment_survivors(raw: DataFrame, cleaned: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """(enrollment_id, survivor_id): the cleaned row that stands for each enrollment that was merged away."""
    moved = repoint(raw.select("enrollment_id", *TRIPLE), "student_id", maps["students"], "student_id")
    moved = repoint(moved, "course_id", maps["courses"], "course_id")
    kept = cleaned.select(*TRIPLE, F.col("enrollment_id").alias("survivor_id"))
    merged = moved.join(kept, TRIPLE).where("enrollment_id <> survivor_id")
    return merged.select("enrollment_id", "survivor_id").distinct()


def table_changes(
    table_name: str, raw: DataFrame, cleaned: DataFrame, key: str, survivors: DataFrame | None = None
) -> DataFrame:
    """One row per changed value and per merged row of a table.

    Rows are matched by ``key``; exact repeats of a raw row count once. A row
    that ``survivors`` (``key``, survivor_id) maps to another one was merged: its
    only entry names the row that stands for it. Values are written as text.
    """
    others = [c for c in raw.columns if c != key]
    # Placed by key, rows need no second shuffle to meet their cleaned versions.
    before = raw.repartition(key).distinct().select(F.col(key).alias("row_id"), F.struct(*others).alias("old"))
    after = cleaned.select(F.col(key).alias("row_id"), F.struct(*others).alias("new"))
    joined = before.join(after, "row_id", "left")
    merged = F.lit(None).cast("long")
    if survivors is not None:
        gone = survivors.where(F.col(key) != F.col("survivor_id")).select(F.col(key).alias("row_id"), "survivor_id")
        joined, merged = joined.join(gone, "row_id", "left"), F.col("survivor_id")

    def entry(column: str, old: Column, new: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")
        )

    values = F.array(*[entry(c, F.col(f"old.{c}"), F.col(f"new.{c}")) for c in others])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    entries = F.when(merged.isNotNull(), F.array(entry(key, F.col("row_id"), merged))).otherwise(changed)
    return joined.select(F.lit(table_name).alias("table_name"), "row_id", F.inline(entries))
