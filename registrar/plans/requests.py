"""Enrollment request jobs.

``run_request_batch`` is the production entry point: it takes the current
state, a batch of requests and an output location, and publishes the new
state, the outcomes, the audit rows and the quarantined requests of the batch
together in a fresh folder (commit marker last). The state being read is
never overwritten; the next batch reads the state of the last published one.

The remaining functions are queries over a folder of stored tables, each
taking (spark, data_dir).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import requests as rq
from registrar.operators.history import version_history
from registrar.session import fresh_dir, materialize
from registrar.sources import storage
from registrar.sources.tables import read_table, read_tables, table_path

BATCH_OUTPUTS = ("state", "outcomes", "audit", "quarantine", "counts")


def run_request_batch(
    spark: SparkSession,
    state: DataFrame,
    requests: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    out_dir: str,
    batch_id: int = 0,
    next_id: int | None = None,
    first_audit_id: int = 1,
    atomic: bool = False,
    folder: str | None = None,
    previous_max_request_id: int | None = None,
    write_state: Callable[[DataFrame], dict] | None = None,
) -> str:
    """Apply one batch and publish its outputs under ``out_dir``; return the folder.

    Outputs: ``state`` (the new enrollments), ``outcomes`` (one row per
    request), ``audit`` (one row per changed enrollment row, with the batch
    id), ``quarantine`` (requests malformed on their own) and ``counts``
    (outcomes per reason). The marker records where the next batch continues:
    the next enrollment id, the next audit id and the highest request id seen.

    With ``atomic`` any failing request rejects the whole batch: the outcomes
    say so, the published state is the input state and the audit is empty.
    ``write_state`` replaces how the new state is written; what it returns
    goes into the marker.
    """
    folder = folder or storage.new_run(out_dir)
    if next_id is None:
        next_id = (state.agg(F.max("enrollment_id")).first()[0] or 0) + 1
    # The decisions feed every output; cut the lineage once instead of
    # recomputing the scans for each write.
    resolved = materialize(rq.resolve(state, requests, students, courses))
    result = rq.apply_requests(
        state,
        requests,
        students,
        courses,
        next_id=next_id,
        first_audit_id=first_audit_id,
        resolved=resolved,
    )
    totals = resolved.agg(
        F.count_if(~F.col("accepted")).alias("failed"),
        F.count_if(F.col("accepted") & (F.col("op") == "ADD")).alias("adds"),
        F.max("request_id").alias("max_request_id"),
    ).first()
    rejected = atomic and totals["failed"] > 0
    outcomes, new_state, audit = result.outcomes, result.state, result.audit
    if rejected:
        outcomes = resolved.select(
            "request_id",
            F.lit(False).alias("accepted"),
            F.coalesce(F.col("reason"), F.lit("BATCH_REJECTED")).alias("reason"),
            F.lit(None).cast("long").alias("enrollment_id"),
        )
        new_state = state.select(*rq.STATE_COLUMNS).distinct()
        audit = audit.limit(0)
    storage.write_table(outcomes, f"{folder}/outcomes")
    written_state = {}
    if write_state:
        written_state = write_state(new_state)
    else:
        storage.write_table(new_state, f"{folder}/state")
    storage.write_table(audit.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{folder}/audit")
    storage.write_table(rq.quarantine(requests), f"{folder}/quarantine")
    written = spark.read.parquet(f"{folder}/outcomes")
    counts = written.groupBy(F.coalesce(F.col("reason"), F.lit("ACCEPTED")).alias("reason")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    storage.write_table(counts, f"{folder}/counts")
    audit_rows = spark.read.parquet(f"{folder}/audit").count()
    storage.write_marker(
        spark,
        folder,
        {
            "committed_at": datetime.now(timezone.utc).isoformat(),
            "batch_id": batch_id,
            "rejected": bool(rejected),
            "next_id": int(next_id) + (0 if rejected else int(totals["adds"])),
            "audit_rows": int(audit_rows),
            "next_audit_id": int(first_audit_id) + int(audit_rows),
            "max_request_id": max(
                (v for v in (totals["max_request_id"], previous_max_request_id) if v is not None),
                default=None,
            ),
        }
        | written_state,
    )
    return folder


def read_batch(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.parquet(f"{folder}/{name}")
        for name in BATCH_OUTPUTS
        if storage.exists(spark, f"{folder}/{name}")
    }


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    t = read_tables(spark, data_dir, ("enrollments", "enrollment_requests", "students", "courses"))
    return t["enrollments"], t["enrollment_requests"], t["students"], t["courses"]


def _apply(spark: SparkSession, data_dir: str, op: str | None = None, atomic: bool = False) -> rq.RequestResult:
    state, requests, students, courses = _inputs(spark, data_dir)
    if op is not None:
        requests = requests.where(rq.normalized_op(F.col("op")) == op)
    return rq.apply_requests(state, requests, students, courses, atomic=atomic)


def _state_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir)[0].select(*rq.STATE_COLUMNS).distinct()


def apply_enrollment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over the stored tables and return its published outcomes."""
    folder = run_request_batch(spark, *_inputs(spark, data_dir), fresh_dir(spark, "requests"))
    return read_batch(spark, folder)["outcomes"]


def apply_enrollment_requests_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, atomic=True).outcomes


def add_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, op="ADD").outcomes


def remove_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, op="REMOVE").outcomes


def update_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, op="UPDATE").outcomes


def enrollment_state_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir).state


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each enrollment, with the requests that began and ended it."""
    return version_history(_state_before(spark, data_dir), _apply(spark, data_dir).events)


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.audit_changes(_state_before(spark, data_dir), _apply(spark, data_dir).state)


def recent_audit(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return rq.latest_audit(_apply(spark, data_dir).events, n)


def quarantine_invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.quarantine(_inputs(spark, data_dir)[1])


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    state, requests, students, courses = _inputs(spark, data_dir)
    return rq.outcome_summary(rq.resolve(state, requests, students, courses))


def rebuild_state_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.rebuild_state(_state_before(spark, data_dir), _apply(spark, data_dir).audit)


# Reference SQL (DuckDB) for the request checks that need no ordering.
QUARANTINE_INVALID_REQUESTS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, upper(trim(op)) AS op, student_id, course_id, semester, grade
    FROM enrollment_requests
)
SELECT request_id,
       CASE WHEN op IS NULL OR op NOT IN ('ADD', 'REMOVE', 'UPDATE') THEN 'BAD_OP'
            WHEN student_id IS NULL OR course_id IS NULL THEN 'MISSING_ID'
            WHEN semester IS NULL OR semester NOT BETWEEN 1 AND 4 THEN 'BAD_SEMESTER'
            WHEN op = 'UPDATE' AND (grade IS NULL OR grade NOT BETWEEN 0 AND 100) THEN 'BAD_GRADE'
       END AS problem
FROM r
WHERE (op IS NULL OR op NOT IN ('ADD', 'REMOVE', 'UPDATE'))
   OR student_id IS NULL OR course_id IS NULL
   OR semester IS NULL OR semester NOT BETWEEN 1 AND 4
   OR (op = 'UPDATE' AND (grade IS NULL OR grade NOT BETWEEN 0 AND 100))
"""


def _stream_run(spark: SparkSession, data_dir: str) -> str:
    """Run the request stream over the stored requests table; return its output folder."""
    from registrar.streaming.enrollment_stream import start_enrollment_stream

    out_dir = fresh_dir(spark, "request-stream")
    query = start_enrollment_stream(
        spark,
        table_path(data_dir, "enrollment_requests"),
        read_table(spark, data_dir, "enrollments"),
        lambda: read_table(spark, data_dir, "students"),
        lambda: read_table(spark, data_dir, "courses"),
        out_dir,
        f"{out_dir}/_checkpoint",
    )
    query.awaitTermination()
    return out_dir


def enrollment_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from registrar.streaming.enrollment_stream import stream_outcomes

    return stream_outcomes(spark, _stream_run(spark, data_dir))


def stream_enrollment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from registrar.streaming.enrollment_stream import stream_state

    return stream_state(spark, _stream_run(spark, data_dir))


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    from registrar.streaming.enrollment_stream import AUDIT_LOG_COLUMNS, stream_audit

    return stream_audit(spark, _stream_run(spark, data_dir)).select(*AUDIT_LOG_COLUMNS)


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from registrar.streaming.enrollment_stream import stream_counts

    return stream_counts(spark, _stream_run(spark, data_dir))
