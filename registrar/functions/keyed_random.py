"""Reproducible random draws keyed by row identity.

``rand(seed)`` depends on how rows are partitioned, so a generator built on it
changes with the cluster layout. Here every draw is a hash of
(seed, purpose tag, row key): the same inputs give the same value on any
partitioning, any retry and any executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) determined by (seed, tag, keys)."""
    hashed = F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)
    return F.pmod(hashed, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))
