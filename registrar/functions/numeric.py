"""Exact arithmetic helpers.

Grades are DECIMAL(5,2). Means are computed as an exact integer sum of
hundredths divided once, so a mean is the exact rational rounded once to a
double: {10.10, 20.20} and {15.15} give the same value under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The credit values a course may carry after harmonisation.
ALLOWED_CREDITS = (1, 3, 6, 8)


def hundredths(grade: Column) -> Column:
    """A DECIMAL(5,2) grade as an exact whole number of hundredths."""
    return (grade * F.lit(100)).cast("long")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator of two integers, rounded once; NULL for 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean_of_hundredths(sum_hundredths: Column, count: Column) -> Column:
    """Mean grade from a sum of hundredths and a row count (NULL if empty)."""
    return F.try_divide(sum_hundredths.cast("double"), (count * F.lit(100)).cast("double"))


def harmonized_credits(credits: Column) -> Column:
    """Nearest of 1, 3, 6 and 8, the lower value on a tie; NULL stays NULL.

    1-2 give 1, 3-4 give 3, 5-7 give 6, 8 and above give 8; below 1 gives 1.
    """
    return (
        F.when(credits.isNull(), F.lit(None).cast("int"))
        .when(credits <= 2, F.lit(1))
        .when(credits <= 4, F.lit(3))
        .when(credits <= 7, F.lit(6))
        .otherwise(F.lit(8))
    )
