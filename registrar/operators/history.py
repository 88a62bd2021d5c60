"""Versions of the enrollments: what was on record, and which requests changed it.

The changed rows of the request engine begin and end versions. A row changed
very often may hold a large share of all changes, so no window takes a whole
row's changes: each looks at one range of request ids, and what lies in the
ranges before and after comes from a summary with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.requests import DEFAULT_CHUNK, TRIPLE

HISTORY_COLUMNS = (
    "enrollment_id",
    "version",
    *TRIPLE,
    "grade",
    "from_request_id",
    "to_request_id",
    "valid_from",
    "valid_to",
)


def version_history(before: DataFrame, events: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per version of each enrollment row.

    ``before`` is the state before the requests, without repeats, and
    ``events`` the rows they changed (``RequestResult.events``). Versions count
    from 1 per enrollment; request and time are NULL where no request began or
    ended a version.
    """
    change = F.struct("request_id", "changed_at")
    chunked = events.withColumn("chunk", F.floor(F.col("request_id") / F.lit(chunk_size)))
    chunks = chunked.groupBy("enrollment_id", "chunk").agg(
        F.count(F.lit(1)).alias("changes"), F.min(change).alias("first")
    )
    by_chunk = Window.partitionBy("enrollment_id").orderBy("chunk")
    around = chunks.select(
        "enrollment_id",
        "chunk",
        F.coalesce(F.sum("changes").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(by_chunk).alias("following"),
    )
    in_chunk = Window.partitionBy("enrollment_id", "chunk").orderBy("request_id")
    place = F.col("earlier") + F.row_number().over(in_chunk)
    begun = (
        chunked.join(around, ["enrollment_id", "chunk"])
        # An initial row's first version comes before any change.
        .withColumn("version", place + F.when(F.col("added"), 0).otherwise(1))
        .withColumn("end", F.coalesce(F.lead(change).over(in_chunk), F.col("following")))
        .where(F.col("action") != "DELETE")
        .withColumnsRenamed({"new_grade": "grade", "request_id": "from_request_id", "changed_at": "valid_from"})
    )
    ends = chunks.groupBy("enrollment_id").agg(F.min("first").alias("end"))
    initial = (
        before.join(ends, "enrollment_id", "left")
        .withColumn("version", F.lit(1))
        .withColumn("from_request_id", F.lit(None).cast("long"))
        .withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    )
    columns = ["enrollment_id", "version", *TRIPLE, "grade", "from_request_id", "valid_from", "end"]
    return (
        initial.select(*columns)
        .unionByName(begun.select(*columns))
        .withColumn("version", F.col("version").cast("int"))
        .withColumn("to_request_id", F.col("end.request_id"))
        .withColumn("valid_to", F.col("end.changed_at"))
        .select(*HISTORY_COLUMNS)
    )
