"""Deliberate, seeded dirt for generated tables: padding, case changes and
broken e-mails, each applied to an exact seeded sample of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.keyed_random import uniform
from registrar.functions.text import WHITE_SPACE_RUN, simple_lower, simple_upper
from registrar.operators.generate import exact_count_for
from registrar.operators.numbering import dense_number, range_bucket

_BUCKETS = 1 << 20


def mark_sample(df: DataFrame, key: str, frac: float, seed: int, tag: str = "sample") -> DataFrame:
    """Add ``_picked``: exactly round(frac * n) rows (halves to even) are picked.

    Rows are ranked by a keyed uniform draw (ties by key) with the bucketed
    global numbering, so the pick is the same for any partitioning or order
    of the input and every row is equally likely to be picked.
    """
    if frac >= 1:
        return df.withColumn("_picked", F.lit(True))
    n = df.agg(F.count(F.lit(1))).scalar()
    wanted = exact_count_for(frac, n)
    drawn = df.withColumn("_u", uniform(seed, tag, F.col(key)))
    ranked = dense_number(drawn, [F.col("_u"), F.col(key)], F.floor(F.col("_u") * _BUCKETS), "_rank")
    return ranked.withColumn("_picked", F.col("_rank") <= wanted).drop("_u", "_rank")


def sample_exact(df: DataFrame, key: str, frac: float = 0.10, seed: int = 1, tag: str = "sample") -> DataFrame:
    """The ``key`` values of an exact, seeded fraction of the rows."""
    return mark_sample(df, key, frac, seed, tag).where("_picked").select(key)


def inject_padding(
    df: DataFrame, key: str, col: str, frac: float = 0.10, width: int = 2, seed: int = 1
) -> DataFrame:
    """Pad both ends of ``col`` with ``width`` spaces on an exact sample of rows."""
    pad = F.lit(" " * width)
    marked = mark_sample(df, key, frac, seed, "padding")
    padded = F.when(F.col("_picked") & F.col(col).isNotNull(), F.concat(pad, F.col(col), pad)).otherwise(F.col(col))
    return marked.withColumn(col, padded).drop("_picked")


def inject_case(df: DataFrame, key: str, col: str, frac: float = 1.0, seed: int = 1) -> DataFrame:
    """Upper- or lower-case ``col`` entirely (fair seeded coin) on an exact sample."""
    marked = mark_sample(df, key, frac, seed, "case")
    coin = uniform(seed, "case:coin", F.col(key)) < F.lit(0.5)
    changed = F.when(coin, simple_upper(F.col(col))).otherwise(simple_lower(F.col(col)))
    return marked.withColumn(col, F.when(F.col("_picked"), changed).otherwise(F.col(col))).drop("_picked")


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WHITE_SPACE_RUN}|{WHITE_SPACE_RUN}$", "")


def inject_emails(
    df: DataFrame,
    key: str,
    name_col: str = "name",
    email_col: str = "email",
    frac: float = 0.5,
    p_no_at: float = 0.6,
    p_leading_space: float = 0.0,
    domain: str = "uni.example",
    blank_prefix: str = "student",
    seed: int = 1,
) -> DataFrame:
    """Give an exact sample of rows an address built from the name, some broken.

    The local part is the trimmed, lower-cased name with spaces turned into
    dots; a blank or NULL name uses ``blank_prefix`` and the row's 0-based
    position in key order. One seeded draw per row then removes the '@' with
    probability ``p_no_at`` or, next, adds a leading space with probability
    ``p_leading_space``. Rows not picked get NULL.
    """
    marked = mark_sample(df, key, frac, seed, "email")
    positioned = dense_number(
        marked, [F.col(key)], range_bucket(df, key), "_position", start=0
    )
    cleaned = F.replace(simple_lower(_strip(F.col(name_col))), F.lit(" "), F.lit("."))
    local = F.when(F.coalesce(cleaned, F.lit("")) == "", F.concat(F.lit(blank_prefix), F.col("_position").cast("string"))).otherwise(cleaned)
    draw = uniform(seed, "email:break", F.col(key))
    address = (
        F.when(draw < F.lit(p_no_at), F.concat(local, F.lit(domain)))
        .when(draw < F.lit(p_no_at + p_leading_space), F.concat(F.lit(" "), local, F.lit("@"), F.lit(domain)))
        .otherwise(F.concat(local, F.lit("@"), F.lit(domain)))
    )
    return positioned.withColumn(email_col, F.when(F.col("_picked"), address)).drop("_picked", "_position")
