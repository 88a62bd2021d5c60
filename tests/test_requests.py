"""Enrollment requests: the distributed engine against a one-by-one replay on
stored tables and on small hand-built bursts, including chunked scans."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from registrar import schemas
from registrar.operators import requests as rq
from registrar.operators.history import version_history
from registrar.plans import requests as request_jobs
from registrar.sources.tables import read_tables
from replay import replay

TABLES = ("enrollments", "enrollment_requests", "students", "courses")


def _inputs(spark, folder):
    t = read_tables(spark, data_dir(folder), TABLES)
    state = t["enrollments"].dropDuplicates(["enrollment_id"]).select(*rq.STATE_COLUMNS)
    return state, t["enrollment_requests"], t["students"], t["courses"]


def _reference(state, requests, students, courses, ops=None, request_ids=False):
    return replay(
        [tuple(r) for r in state.collect()],
        [tuple(r) for r in requests.collect()],
        {r[0] for r in students.select("student_id").collect()},
        {r[0] for r in courses.select("course_id").collect()},
        ops=ops,
        request_ids=request_ids,
    )


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [rq.DEFAULT_CHUNK, 7])
def test_engine_equals_replay(spark, folder, chunk):
    state, requests, students, courses = _inputs(spark, folder)
    result = rq.apply_requests(state, requests, students, courses, chunk_size=chunk)
    outcomes, final, audit = _reference(state, requests, students, courses)
    assert _sorted(result.outcomes) == outcomes
    assert _sorted(result.state) == final
    assert _sorted(result.audit) == audit
    latest = [tuple(r) for r in rq.latest_audit(result.events, 50).collect()]
    assert latest == audit[:-51:-1]


def python_history(state, audit):
    """Versions built one by one from a replay's audit rows."""
    versions = {r[0]: [[*r[1:5], None, None]] for r in state}
    for _, rid, at, action, eid, s, c, sem, _, new in audit:
        if eid in versions:
            versions[eid][-1][5] = (rid, at)
        if action != "DELETE":
            versions.setdefault(eid, []).append([s, c, sem, new, (rid, at), None])
    return sorted(
        (eid, n, *v[:4], (v[4] or (None,))[0], (v[5] or (None,))[0], (v[4] or (None, None))[1], (v[5] or (None, None))[1])
        for eid, rows in versions.items()
        for n, v in enumerate(rows, start=1)
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [rq.DEFAULT_CHUNK, 7])
def test_history_equals_replay(spark, folder, chunk):
    state, requests, students, courses = _inputs(spark, folder)
    result = rq.apply_requests(state, requests, students, courses)
    found = _sorted(version_history(state, result.events, chunk))
    _, final, _ = _reference(state, requests, students, courses)
    keyed = _reference(state, requests, students, courses, request_ids=True)[2]
    assert found == python_history(_sorted(state), keyed)
    open_versions = sorted((v[0], *v[2:6]) for v in found if v[7] is None)
    assert open_versions == final


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcome_summary_counts_the_replay(spark, folder):
    inputs = _inputs(spark, folder)
    ops = {r.request_id: r.op and r.op.strip(" ").upper() for r in inputs[1].collect()}
    expected = Counter((ops[rid], accepted, reason) for rid, accepted, reason, _ in _reference(*inputs)[0])
    found = request_jobs.request_outcome_summary(spark, data_dir(folder)).collect()
    assert {r[:3]: r[3] for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("op", ["ADD", "REMOVE", "UPDATE"])
def test_single_operation_batches(spark, op):
    state, requests, students, courses = _inputs(spark, "sf0.001")
    only = requests.where(F.upper(F.trim("op")) == op)
    result = rq.apply_requests(state, only, students, courses)
    outcomes, _, _ = _reference(state, requests, students, courses, ops={op})
    assert _sorted(result.outcomes) == outcomes


def _burst(spark, ops, initially_present, grades=None):
    ts = datetime(2026, 1, 5)
    state_rows = [(7, 1, 1, 1, Decimal("40.00"))] if initially_present else []
    state = spark.createDataFrame(state_rows, schemas.ENROLLMENT_STATE)
    grades = grades or [None] * len(ops)
    req = spark.createDataFrame(
        [(i + 1, ts, op, 1, 1, 1, g) for i, (op, g) in enumerate(zip(ops, grades))],
        schemas.ENROLLMENT_REQUESTS,
    )
    students = spark.createDataFrame([(1, "A", None, None, "x")], schemas.STUDENTS)
    courses = spark.createDataFrame([(1, "C", 3, 1, "x")], schemas.COURSES)
    return state, req, students, courses


def test_add_add_remove_remove_add(spark):
    state, req, students, courses = _burst(spark, ["ADD", "ADD", "REMOVE", "REMOVE", "ADD"], False)
    result = rq.apply_requests(state, req, students, courses)
    got = [(r.accepted, r.reason) for r in result.outcomes.orderBy("request_id").collect()]
    assert got == [
        (True, None),
        (False, "ALREADY_ENROLLED"),
        (True, None),
        (False, "NOT_ENROLLED"),
        (True, None),
    ]
    assert result.audit.count() == 3


def test_every_burst_of_four_matches_replay(spark):
    # Every sequence of four operations, on a triple present or absent at the
    # start; each case gets its own student, so all run as one batch.
    ts = datetime(2026, 1, 5)
    grades = [Decimal("50.00"), Decimal("40.00"), None, Decimal("50.00")]
    state_rows, request_rows, student = [], [], 0
    for present in (False, True):
        for seq in itertools.product(["ADD", "REMOVE", "UPDATE"], repeat=4):
            student += 1
            if present:
                state_rows.append((student, student, 1, 1, Decimal("40.00")))
                state_rows.append((1000 + student, student, 1, 1, None))
            for op, grade in zip(seq, grades):
                request_rows.append((len(request_rows) + 1, ts, op, student, 1, 1, grade))
    state = spark.createDataFrame(state_rows, schemas.ENROLLMENT_STATE)
    req = spark.createDataFrame(request_rows, schemas.ENROLLMENT_REQUESTS)
    students = spark.createDataFrame([(s, "A", None, None, "x") for s in range(1, student + 1)], schemas.STUDENTS)
    courses = spark.createDataFrame([(1, "C", 3, 1, "x")], schemas.COURSES)
    for chunk in (3, rq.DEFAULT_CHUNK):
        result = rq.apply_requests(state, req, students, courses, chunk_size=chunk)
        expected = _reference(state, req, students, courses)
        assert (_sorted(result.outcomes), _sorted(result.state), _sorted(result.audit)) == expected


def test_atomic_batch_rejects_everything(spark):
    state, req, students, courses = _burst(spark, ["ADD", "ADD"], False)
    result = rq.apply_requests(state, req, students, courses, atomic=True)
    got = [(r.accepted, r.reason, r.enrollment_id) for r in result.outcomes.orderBy("request_id").collect()]
    assert got == [(False, "BATCH_REJECTED", None), (False, "ALREADY_ENROLLED", None)]
    assert result.audit.count() == 0
    assert _sorted(result.state) == _sorted(state)


def test_atomic_batch_without_failures_applies(spark):
    state, req, students, courses = _burst(spark, ["ADD", "REMOVE"], False)
    atomic = rq.apply_requests(state, req, students, courses, atomic=True)
    plain = rq.apply_requests(state, req, students, courses)
    assert _sorted(atomic.outcomes) == _sorted(plain.outcomes)
    assert _sorted(atomic.audit) == _sorted(plain.audit)


def test_quarantine_problems(spark):
    ts = datetime(2026, 1, 5)
    # made up for the test: one malformed request of each kind
    rows = [
        (1, ts, " add ", 1, 1, 1, None),
        (2, ts, "MOVE", 1, 1, 1, None),
        (3, ts, "ADD", None, 1, 1, None),
        (4, ts, "REMOVE", 1, 1, 9, None),
        (5, ts, "UPDATE", 1, 1, 2, Decimal("120.00")),
        (6, ts, None, 1, 1, 1, None),
        (7, ts, "remove", 1, 1, 1, Decimal("-5.00")),
    ]
    req = spark.createDataFrame(rows, schemas.ENROLLMENT_REQUESTS)
    got = sorted(tuple(r) for r in rq.quarantine(req).collect())
    assert got == [(2, "BAD_OP"), (3, "MISSING_ID"), (4, "BAD_SEMESTER"), (5, "BAD_GRADE"), (6, "BAD_OP")]


def test_audit_replay_rebuilds_state(spark):
    state, requests, students, courses = _inputs(spark, "odd")
    result = rq.apply_requests(state, requests, students, courses)
    rebuilt = rq.rebuild_state(state, result.audit)
    assert _sorted(rebuilt) == _sorted(result.state)


def test_audit_changes_diff(spark):
    before = spark.createDataFrame(
        [(1, 1, 1, 1, None), (2, 1, 2, 1, None), (3, 1, 3, 1, Decimal("10.00")), (4, 1, 4, 1, None)],
        schemas.ENROLLMENT_STATE,
    )
    after = spark.createDataFrame(
        [(1, 1, 1, 1, Decimal("50.00")), (2, 1, 2, 1, None), (4, 2, 4, 1, None), (5, 1, 5, 1, None)],
        schemas.ENROLLMENT_STATE,
    )
    got = sorted((r.action, r.enrollment_id, r.student_id, r.old_grade, r.new_grade)
                 for r in rq.audit_changes(before, after).collect())
    assert got == [
        ("DELETE", 3, 1, Decimal("10.00"), None),
        ("DELETE", 4, 1, None, None),
        ("INSERT", 4, 2, None, None),
        ("INSERT", 5, 1, None, None),
        ("UPDATE", 1, 1, None, Decimal("50.00")),
    ]
