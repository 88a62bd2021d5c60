"""Continuous application of enrollment change requests.

Requests are read with Structured Streaming (file source, declared schema).
Everything that has arrived since the last micro-batch makes up the next one,
which ``foreachBatch`` hands to the engine of the batch job. Request ids grow
from one delivery to the next, so the final outcomes, state and audit equal
those of applying all requests at once. The files of one delivery may come in
any order; they are never spread over several batches.

The enrollment state is spread over buckets by student. A batch reads the
buckets of the students it names and writes new versions of these alone; its
commit marker lists the folder that holds each bucket's newest version.

Exactly-once behaviour on top of the at-least-once ``foreachBatch``:

* every batch publishes into its own folder, marked committed last;
* a batch id that already has a committed folder is skipped when replayed;
* the marker carries the highest request id applied; a request at or below it
  is checked against the request ids already applied and dropped when it is a
  resent copy, so it is applied once;
* the streaming checkpoint records the source offsets, so a restarted query
  resumes after the last batch Spark completed.

``ts`` plays no part in ordering, so no watermark or state store is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registrar.operators.requests import STATE_COLUMNS
from registrar.plans.requests import run_request_batch
from registrar.schemas import ENROLLMENT_REQUESTS, ENROLLMENT_STATE
from registrar.sources import storage

AUDIT_LOG_COLUMNS = (
    "changed_at",
    "action",
    "enrollment_id",
    "student_id",
    "course_id",
    "semester",
    "old_grade",
    "new_grade",
)


def _batches_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/batches"


def committed_batches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(batch_id, folder) of every committed batch, in batch order."""
    names = storage.committed_names(spark, _batches_dir(out_dir))
    return sorted((int(n.split("-")[1]), f"{_batches_dir(out_dir)}/{n}") for n in names if n.startswith("batch-"))


def _last_marker(spark: SparkSession, out_dir: str) -> dict | None:
    """What the last batch, or else the published initial state, says about where to continue."""
    names = storage.committed_names(spark, _batches_dir(out_dir))
    if not names:
        return None
    # Batches sort by number and before the initial state.
    last = max((n for n in names if n.startswith("batch-")), default=names[-1])
    return storage.read_marker(spark, f"{_batches_dir(out_dir)}/{last}")


def bucket_of(student_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(student_id), F.lit(buckets)).cast("int")


def write_buckets(spark: SparkSession, state: DataFrame, folder: str, buckets: int) -> dict[str, str]:
    """Write ``state`` below ``folder`` by bucket; the folder of each bucket that has rows."""
    placed = state.select(*STATE_COLUMNS, bucket_of(F.col("student_id"), buckets).alias("bucket"))
    # Small buckets share a task's output and large ones are split over several tasks.
    placed.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder)
    return {name.partition("=")[2]: f"{folder}/{name}" for name in storage.list_dirs(spark, folder) if "=" in name}


def read_buckets(spark: SparkSession, marker: dict, wanted: Iterable[int] | None = None) -> DataFrame:
    """The newest state of the ``wanted`` buckets (default: all); no other file is listed or read."""
    names = marker["state"].keys() if wanted is None else {str(b) for b in wanted} & marker["state"].keys()
    if not names:
        return spark.createDataFrame([], ENROLLMENT_STATE)
    return spark.read.schema(ENROLLMENT_STATE).parquet(*[marker["state"][name] for name in sorted(names)])


class EnrollmentBatchWriter:
    """The ``foreachBatch`` handler: apply one micro-batch and publish it.

    ``students`` and ``courses`` are called for each batch, so that people and
    courses added while the stream runs are known to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        initial_state: DataFrame,
        students: Callable[[], DataFrame],
        courses: Callable[[], DataFrame],
        out_dir: str,
        buckets: int = 64,
    ):
        self.spark = spark
        self.initial_state = initial_state
        self.students = students
        self.courses = courses
        self.out_dir = out_dir
        self.buckets = buckets

    def _start(self) -> dict:
        """Publish the initial state by bucket, where the first batch continues."""
        state = self.initial_state.select(*STATE_COLUMNS)
        folder = f"{_batches_dir(self.out_dir)}/initial-{uuid.uuid4().hex[:12]}"
        marker = {
            "buckets": self.buckets,
            "state": write_buckets(self.spark, state.distinct(), f"{folder}/state", self.buckets),
            "next_id": (state.agg(F.max("enrollment_id")).first()[0] or 0) + 1,
            "next_audit_id": 1,
            "max_request_id": None,
        }
        storage.write_marker(self.spark, folder, marker)
        return marker

    def _without_resent(self, batch: DataFrame, high_water: int | None) -> DataFrame:
        """``batch`` without requests that an earlier batch has applied."""
        if high_water is None:
            return batch
        late = batch.where(F.col("request_id") <= F.lit(high_water))
        first, last = late.agg(F.min("request_id"), F.max("request_id")).first()
        if first is None:
            return batch
        # Outcomes are written by batch, so most files lie outside this range.
        applied = stream_outcomes(self.spark, self.out_dir).select("request_id")
        applied = applied.where(F.col("request_id").between(first, last))
        fresh = batch.where(F.col("request_id") > F.lit(high_water))
        return fresh.unionByName(late.join(applied, "request_id", "left_anti"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if any(done == batch_id for done, _ in committed_batches(self.spark, self.out_dir)):
            return
        last = _last_marker(self.spark, self.out_dir) or self._start()
        buckets = last["buckets"]
        batch = self._without_resent(batch, last["max_request_id"])
        named = batch.where("student_id IS NOT NULL").select(bucket_of(F.col("student_id"), buckets)).distinct()
        touched = [row[0] for row in named.collect()]
        folder = f"{_batches_dir(self.out_dir)}/batch-{batch_id:010d}-{uuid.uuid4().hex[:12]}"

        def write_state(state: DataFrame) -> dict:
            older = {b: place for b, place in last["state"].items() if int(b) not in set(touched)}
            return {"buckets": buckets, "state": older | write_buckets(self.spark, state, f"{folder}/state", buckets)}

        run_request_batch(
            self.spark,
            read_buckets(self.spark, last, touched),
            batch,
            self.students(),
            self.courses(),
            self.out_dir,
            batch_id=batch_id,
            next_id=last["next_id"],
            first_audit_id=last["next_audit_id"],
            folder=folder,
            previous_max_request_id=last["max_request_id"],
            write_state=write_state,
        )


def start_enrollment_stream(
    spark: SparkSession,
    source: str,
    initial_state: DataFrame,
    students: Callable[[], DataFrame],
    courses: Callable[[], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Start the request stream over ``source``, a Parquet file or a folder that gains files.

    With ``available_now`` the query processes what is there and stops, which
    suits scheduled runs; otherwise it keeps running. ``buckets`` is the number
    of parts that the state is kept in; a stream keeps the number it began with.
    """
    # A stream can't be started on a single file, but on a pattern that only it matches.
    path = source.rstrip("/")
    pattern = f"{storage.literal_path(path[:-1])}[{storage.literal_path(path[-1])}]"
    requests = spark.readStream.schema(ENROLLMENT_REQUESTS).parquet(pattern)
    writer = EnrollmentBatchWriter(spark, initial_state, students, courses, out_dir, buckets)
    stream = requests.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="10 seconds")
    return stream.start()


def _union(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    folders = [f"{folder}/{name}" for _, folder in committed_batches(spark, out_dir)]
    if not folders:
        raise FileNotFoundError(f"no committed stream batch under {out_dir}")
    return spark.read.parquet(*folders)


def stream_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcome rows of every committed batch."""
    return _union(spark, out_dir, "outcomes")


def stream_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit journal of every committed batch (partitioned by batch)."""
    return _union(spark, out_dir, "audit")


def recent_stream_audit(spark: SparkSession, out_dir: str, n: int = 50) -> DataFrame:
    """The last ``n`` rows of the audit journal, newest first.

    Batches are read backwards, and only until they hold ``n`` rows: their
    markers tell how many each has written.
    """
    found, rows = [], 0
    for _, folder in reversed(committed_batches(spark, out_dir)):
        marker = storage.read_marker(spark, folder)
        found.append(f"{folder}/audit")
        rows += marker["audit_rows"]
        if rows >= n:
            break
    if not found:
        raise FileNotFoundError(f"no committed stream batch under {out_dir}")
    return spark.read.parquet(*found).orderBy(F.col("audit_id").desc()).limit(n)


def stream_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enrollment state after every committed batch of the stream."""
    marker = _last_marker(spark, out_dir)
    if marker is None:
        raise FileNotFoundError(f"no committed stream batch under {out_dir}")
    return read_buckets(spark, marker)


def stream_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running outcome counts per reason over all committed batches."""
    return (
        _union(spark, out_dir, "counts")
        .groupBy("reason")
        .agg(F.sum("requests").cast("long").alias("requests"))
    )
