"""Distributed numbering and ranking without single-partition windows.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
These helpers keep the heavy work partitioned:

* ``dense_number`` numbers rows 1..N in a total order. Rows are bucketed on a
  monotone prefix of the order; only the per-bucket counts (one row per
  bucket) are ordered globally, and each bucket is numbered on its own.
* ``range_bucket`` finds such a bucket from the values that are there, for ids
  with large gaps.
* ``top_k_per_group`` keeps the first k rows of every group; tasks cut their own
  rows first, so a group holding a large share of the rows is never moved whole.
* ``dense_rank_by_value`` ranks the *distinct* values of each group, spread
  over value-range buckets, and joins the rank back, so no window sorts a
  whole large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket: Column,
    out_col: str,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order_by``.

    ``bucket`` must be non-decreasing along ``order_by`` (for example
    ``request_id div 2^20`` when ordering by ``request_id``), and ``order_by``
    must be a total order. Each bucket should hold a bounded number of rows;
    the number of buckets is what gets ordered in one task.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = df.withColumn("_nb_bucket", bucket)
    counts = tagged.groupBy("_nb_bucket").agg(F.count(F.lit(1)).alias("_nb_count"))
    running = Window.orderBy("_nb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_nb_bucket",
        F.coalesce(F.sum("_nb_count").over(running), F.lit(0)).alias("_nb_offset"),
    )
    within = Window.partitionBy("_nb_bucket").orderBy(*order_by)
    return (
        tagged.join(offsets, "_nb_bucket")
        .withColumn(out_col, (start_col + F.col("_nb_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_nb_bucket", "_nb_offset")
    )


def range_bucket(df: DataFrame, key: str, rows: int = 1 << 20) -> Column:
    """A bucket for ``dense_number`` that spreads rows evenly, however sparse the values of ``key``.

    The borders are approximate quantiles of the number ``key``, so each bucket
    holds about ``rows`` rows, or a 256th of all if that is more. Reads ``key`` of
    all rows twice.
    """
    parts = min(-(-df.count() // rows), 256)
    if parts <= 1:
        # Always 0, but no constant: joining on one would give a nested-loop join.
        return F.coalesce(F.pmod(F.col(key), F.lit(1)), F.lit(0))
    borders = sorted(set(df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts)))
    value = F.col(key).cast("double")

    def search(low: int, high: int) -> Column:
        """The number of borders up to the value, which lies between ``low`` and ``high``."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= borders[middle], search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(borders))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group (total order ``order_by``).

    ``rank_col`` gets the 1-based position inside the group. Spark cuts every
    group to ``k`` rows in each task before it shuffles them.
    """
    order = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= k)


def dense_rank_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    bucket: Column | None = None,
    descending: bool = True,
) -> DataFrame:
    """Dense rank of ``value_col`` inside each group, equal values sharing a rank.

    Only distinct (group, value) pairs are ranked. They are spread over
    ``bucket`` (a non-decreasing function of the value, for example
    ``floor(value)``): each bucket counts its distinct values, a window per
    group over the bucket counts (one row per bucket) gives every bucket the
    number of values ranked before it, and values are numbered inside their
    (group, bucket). A group with many distinct values is thereby split over
    its buckets instead of being sorted in one task.
    """
    values = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull()).distinct()
    bucket = bucket if bucket is not None else F.floor(F.col(value_col))
    values = values.withColumn("_dr_bucket", bucket)
    per_bucket = values.groupBy(*group_cols, "_dr_bucket").agg(F.count(F.lit(1)).alias("_dr_n"))
    bucket_order = F.col("_dr_bucket").desc() if descending else F.col("_dr_bucket").asc()
    before = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group_cols, "_dr_bucket", F.coalesce(F.sum("_dr_n").over(before), F.lit(0)).alias("_dr_offset")
    )
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    within = Window.partitionBy(*group_cols, "_dr_bucket").orderBy(order)
    ranked = (
        values.join(offsets, [*group_cols, "_dr_bucket"])
        .withColumn(rank_col, F.col("_dr_offset") + F.row_number().over(within))
        .drop("_dr_bucket", "_dr_offset")
    )
    return df.join(ranked, [*group_cols, value_col], "left")
