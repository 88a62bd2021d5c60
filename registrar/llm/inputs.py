"""Reading the text collection's tables and spreading a bounded sample over them."""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.session import fresh_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as stored, all columns and rows."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; null ids count as empty text.

    Training folds are cut by this value, so a document stays in its fold
    wherever and whenever it is read.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor


def draw(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, chosen by a hash of ``key``; never more than twice as many."""
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.col(key), F.lit("draw")), F.lit(1 << 30))
    return df.where(share < int((1 << 30) * rows / total)).limit(2 * rows)


def to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows, made as the rows come."""
    for part in batched(rows, size):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*part), schema)]
        yield pa.record_batch(columns, schema=schema)


# What tasks hold at once: rows sent to Python together, and shuffled bytes, which
# take several times their size once they are in a hash table.
SMALL_TASKS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

DROP_SHUFFLED = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use other session settings for what runs inside."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the folder that all executors share, and read it from there.

    What follows is not tied to the steps before, and Spark knows the true size,
    so it joins small tables by broadcast and others by a shuffle. Shuffled
    files are removed as soon as the table is written.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    with settings(df.sparkSession, SMALL_TASKS | DROP_SHUFFLED):
        df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
