"""Club memberships, transcripts, unused indexes and request delays against SQL or plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import data_dir, duck, rows_of, sql_rows
from registrar.operators import reports, telemetry
from registrar.operators.latency import request_latency
from registrar.plans import cleaning as cleaning_jobs
from registrar.plans import reports as report_jobs
from registrar.plans import telemetry as telemetry_jobs
from registrar.schemas import ENROLLMENT_REQUESTS, REQUEST_RECEIPTS
from registrar.sources.tables import read_table

TABLES = (
    "students", "courses", "departments", "enrollments", "clubs", "index_catalog", "index_usage", "db_names",
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (report_jobs.preview_clubs, reports.PREVIEW_CLUBS_SQL),
        (report_jobs.student_transcript, reports.STUDENT_TRANSCRIPT_SQL),
        (telemetry_jobs.unused_indexes, telemetry.UNUSED_INDEXES_SQL),
    ],
)
def test_equals_reference_sql(spark, folder, job, sql):
    found = rows_of(job(spark, data_dir(folder)))
    assert found and found == sql_rows(duck(data_dir(folder), TABLES), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_membership_per_surviving_student_and_club(spark, folder):
    path = data_dir(folder)
    survivor = dict(cleaning_jobs.deduplicate_students(spark, path).collect())
    stored = read_table(spark, path, "student_clubs").collect()
    expected = {(survivor.get(r.student_id, r.student_id), r.club_id) for r in stored}
    found = [tuple(r) for r in cleaning_jobs.deduplicate_memberships(spark, path).collect()]
    assert len(found) == len(expected) < len(stored) and set(found) == expected


def plain_latency(requests, receipts):
    sent = {r.request_id: r.ts for r in requests}
    arrived = {}
    for r in receipts:
        arrived[r.request_id] = min(r.received_at, arrived.get(r.request_id, r.received_at))
    hours = defaultdict(list)
    for request, at in arrived.items():
        if request in sent:
            delay = (at - sent[request]) / timedelta(microseconds=1)
            hours[at.replace(minute=0, second=0, microsecond=0)].append(delay / 1e6)
    for hour, delays in hours.items():
        delays.sort()
        n = len(delays)
        median, high = delays[(n + 1) // 2 - 1], delays[(95 * n + 99) // 100 - 1]
        yield hour, n, pytest.approx(sum(delays) / n), median, high, delays[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latency_equals_sorted_delays(spark, folder):
    path = data_dir(folder)
    expected = plain_latency(
        read_table(spark, path, "enrollment_requests").collect(),
        read_table(spark, path, "request_receipts").collect(),
    )
    found = report_jobs.enrollment_request_latency(spark, path).collect()
    assert [tuple(r) for r in found] == sorted(expected, key=lambda row: row[0])


def test_latency_of_a_few_requests(spark):
    start = datetime(2024, 3, 10, 2, 15)
    delays = [1, 2, 3, 10]
    requests = [(i, start, "ADD", 1, 1, 1, None) for i in range(5)]
    receipts = [(i, i, start + timedelta(seconds=d)) for i, d in enumerate(delays)]
    receipts += [(8, 0, start + timedelta(hours=1)), (9, 77, start)]
    found = request_latency(
        spark.createDataFrame(requests, ENROLLMENT_REQUESTS), spark.createDataFrame(receipts, REQUEST_RECEIPTS)
    ).collect()
    assert [tuple(r) for r in found] == [(datetime(2024, 3, 10, 2), 4, 4.0, 2.0, 10.0, 10.0)]
