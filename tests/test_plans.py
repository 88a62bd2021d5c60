"""Plan checks: every job stays inside the JVM (no Python UDF), joins are
equi-joins (no Cartesian or nested-loop joins), and filters and column
pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from conftest import data_dir
from registrar.plans import cleaning, generation, loading, reports, requests, telemetry

JOBS = {
    "department_stats": reports.department_stats,
    "department_stats_approx": reports.department_stats_approx,
    "student_ranking": reports.student_ranking,
    "credit_pivot": reports.credit_pivot,
    "top_courses": reports.top_courses,
    "high_grades": reports.high_grades,
    "index_usage_report": telemetry.index_usage_report,
    "active_requests_report": telemetry.active_requests_report,
    "top_waits_report": telemetry.top_waits_report,
    "deduplicate_enrollments": cleaning.deduplicate_enrollments,
    "validate_integrity": cleaning.validate_integrity,
    "orphan_enrollments": cleaning.orphan_enrollments,
    "regenerate_student_emails": cleaning.regenerate_student_emails,
    "cleaned_department_stats": cleaning.cleaned_department_stats,
    "enrollment_state_after_requests": requests.enrollment_state_after_requests,
    "recent_audit": requests.recent_audit,
    "audit_changes": requests.audit_changes,
    "gen_courses": generation.gen_courses,
    "gen_enrollments": generation.gen_enrollments,
    "sample_exact": generation.sample_exact,
    "run_select": loading.run_select,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_cartesian(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(reports.high_grades(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(grade), GreaterThan(grade,80.00)]" in plan
    top = _plan(reports.top_courses(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<course_id:bigint,grade:decimal(5,2)>" in top
    assert "IsNotNull(grade)" in top


def test_approximate_counts_are_close(spark):
    exact = {r.department_id: r for r in reports.department_stats(spark, data_dir("sf0.1")).collect()}
    approx = {r.department_id: r for r in reports.department_stats_approx(spark, data_dir("sf0.1")).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.avg_credits, a.avg_grade) == (e.avg_credits, e.avg_grade)
        for col in ("nb_students", "nb_professors", "nb_courses"):
            want, got = getattr(e, col), getattr(a, col)
            if want < 100:
                assert got == want, (key, col)
            else:
                assert abs(got - want) <= 0.05 * want, (key, col)
