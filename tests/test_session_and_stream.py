"""Sessions without any Spark settings, and the request stream over stored tables."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import data_dir, rows_of
from registrar.plans import requests as request_jobs
from registrar.sources.tables import read_tables
from registrar.streaming.enrollment_stream import start_enrollment_stream, stream_outcomes, stream_state

QUICK_START = """
import sys
from registrar.plans import reports
from registrar.session import build_session
print("rows", reports.student_ranking(build_session("local[2]"), sys.argv[1]).count())
"""


def test_first_report_runs_without_settings(tmp_path):
    """A fresh process with no Spark defaults: the working folder is made on demand."""
    env = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    env |= {"PYTHONPATH": os.getcwd(), "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run(
        [sys.executable, "-c", QUICK_START, data_dir("sf0.001")], env=env, capture_output=True, text=True
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("rows")[1]) > 0


def test_stream_reads_tables_of_several_files(spark, tmp_path):
    """The stream equals the batch job, also below a folder whose name starts with run-."""
    names = ("enrollments", "students", "courses", "enrollment_requests")
    stored = read_tables(spark, data_dir("sf0.001"), names)
    source = str(tmp_path / "enrollment_requests.parquet")
    stored["enrollment_requests"].repartitionByRange(3, "request_id").write.parquet(source)
    out = str(tmp_path / "run-7" / "stream")
    query = start_enrollment_stream(
        spark, source, stored["enrollments"], lambda: stored["students"], lambda: stored["courses"], out, f"{out}/_checkpoint"
    )
    query.awaitTermination()
    assert (tmp_path / "run-7" / "stream" / "batches").is_dir()
    expected = request_jobs.enrollment_state_after_requests(spark, data_dir("sf0.001"))
    columns = ["student_id", "course_id", "semester", "grade"]
    assert rows_of(stream_state(spark, out).select(columns)) == rows_of(expected.select(columns))
    ids = stored["enrollment_requests"].select("request_id").distinct()
    assert stream_outcomes(spark, out).count() == ids.count()


def test_stream_reads_a_single_file(spark):
    found = request_jobs.enrollment_request_stream(spark, data_dir("sf0.001"))
    assert rows_of(found) == rows_of(request_jobs.apply_enrollment_requests(spark, data_dir("sf0.001")))
