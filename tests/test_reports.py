"""University reports: compared with DuckDB reference SQL on the stored
tables, plus small hand-built cases for each documented rule."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from conftest import data_dir, duck, rows_of, sql_rows
from registrar import schemas
from registrar.operators import reports
from registrar.plans import reports as report_jobs

RECORDS = ("departments", "professors", "students", "courses", "enrollments")

CASES = [
    ("credit_pivot", report_jobs.credit_pivot, reports.CREDIT_PIVOT_SQL),
    ("high_grades", report_jobs.high_grades, reports.HIGH_GRADES_SQL),
    ("semester_grade_summary", report_jobs.semester_grade_summary, reports.SEMESTER_GRADE_SUMMARY_SQL),
    ("preview_students", report_jobs.preview_students, reports.PREVIEW_STUDENTS_SQL),
    ("preview_professors", report_jobs.preview_professors, reports.PREVIEW_PROFESSORS_SQL),
    ("preview_departments", report_jobs.preview_departments, reports.PREVIEW_DEPARTMENTS_SQL),
    ("preview_courses", report_jobs.preview_courses, reports.PREVIEW_COURSES_SQL),
    (
        "preview_latest_enrollments",
        report_jobs.preview_latest_enrollments,
        reports.PREVIEW_LATEST_ENROLLMENTS_SQL,
    ),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert rows_of(job(spark, path)) == sql_rows(duck(path, RECORDS), sql)


def _tables(folder):
    con = duck(folder, RECORDS)
    return {
        name: con.sql(f"SELECT * FROM {name}").to_arrow_table().to_pylist() for name in RECORDS
    }


def _mean(grades):
    return float(sum(grades) / len(grades)) if grades else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_reports_match_plain_python(spark, folder):
    """Student ranking, top courses and department means, worked out row by row."""
    path = data_dir(folder)
    t = _tables(path)
    names = {s["student_id"]: s["name"] for s in t["students"]}
    course_of = {c["course_id"]: c for c in t["courses"]}
    departments = {d["department_id"]: d["name"] for d in t["departments"]}
    of_student, of_course, of_department = {}, {}, {}
    for e in t["enrollments"]:
        course = course_of.get(e["course_id"])
        if course is None or e["grade"] is None:
            continue
        of_course.setdefault(e["course_id"], []).append(e["grade"])
        of_department.setdefault(course["department_id"], []).append(e["grade"])
        if e["student_id"] in names:
            key = course["department_id"], e["student_id"]
            of_student.setdefault(key, []).append((e["grade"], e["course_id"]))

    means = {key: _mean([g for g, _ in rows]) for key, rows in of_student.items()}
    levels = {}
    for (department, _), mean in means.items():
        levels.setdefault(department, set()).add(mean)
    ranking = {
        (d, s, names[s], round(mean, 9), len({c for _, c in of_student[d, s]}),
         1 + sum(other > mean for other in levels[d]))
        for (d, s), mean in means.items()
    }
    assert set(rows_of(report_jobs.student_ranking(spark, path))) == ranking

    best = sorted(
        (-_mean(grades), course, len(grades))
        for course, grades in of_course.items()
        if len(grades) >= 3 and course_of[course]["department_id"] in departments
    )[:5]
    top = report_jobs.top_courses(spark, path).collect()
    assert [(r.course_id, r.nb_enrollments) for r in top] == [(c, n) for _, c, n in best]
    assert [r.avg_grade for r in top] == pytest.approx([-mean for mean, _, _ in best])

    known = {
        (course_of[e["course_id"]]["department_id"], e["student_id"])
        for e in t["enrollments"]
        if e["course_id"] in course_of and e["student_id"] in names
    }
    for r in report_jobs.department_stats(spark, path).collect():
        own = r.department_id
        assert r.avg_grade == pytest.approx(_mean(of_department.get(own)))
        assert r.nb_students == sum(d == own for d, _ in known)
        assert r.nb_courses == len({c for c, x in course_of.items() if x["department_id"] == own})
        staff = {p["professor_id"] for p in t["professors"] if p["department_id"] == own}
        assert r.nb_professors == len(staff)


def _db(spark, departments=(), professors=(), students=(), courses=(), enrollments=()):
    stamp = "test"
    return {
        "departments": spark.createDataFrame(
            [(*r, stamp) for r in departments], schemas.DEPARTMENTS
        ),
        "professors": spark.createDataFrame([(*r, stamp) for r in professors], schemas.PROFESSORS),
        "students": spark.createDataFrame([(*r, stamp) for r in students], schemas.STUDENTS),
        "courses": spark.createDataFrame([(*r, stamp) for r in courses], schemas.COURSES),
        "enrollments": spark.createDataFrame(
            [(*r, stamp) for r in enrollments], schemas.ENROLLMENTS
        ),
    }


def _stats(db):
    return {
        r.department_id: r
        for r in reports.department_stats(
            db["departments"], db["professors"], db["students"], db["courses"], db["enrollments"]
        ).collect()
    }


def test_department_stats_weights_credits_by_enrollments(spark):
    dob = date(2001, 1, 1)
    db = _db(
        spark,
        departments=[(1, "Math", None), (2, "Empty", None)],
        professors=[(1, "A B", 1, None), (2, "C D", 1, None)],
        students=[(1, "S1", None, dob), (2, "S2", None, dob)],
        courses=[(10, "Algebra", 1, 1), (11, "Topology", 8, 1)],
        enrollments=[
            (1, 1, 10, 1, Decimal("50.00")),
            (2, 2, 10, 1, None),
            (3, 1, 10, 2, Decimal("70.00")),
            # made up for the test: an enrollment whose student does not exist
            (4, 99, 11, 1, Decimal("40.00")),
        ],
    )
    stats = _stats(db)
    # Algebra: 1 credit, 3 rows; Topology: 8 credits, 1 row (unknown student).
    assert stats[1].avg_credits == pytest.approx((1 * 3 + 8 * 1) / 4)
    assert (stats[1].nb_students, stats[1].nb_professors, stats[1].nb_courses) == (2, 2, 2)
    assert stats[1].avg_grade == pytest.approx((50 + 70 + 40) / 3)
    assert (stats[2].nb_students, stats[2].nb_professors, stats[2].nb_courses) == (0, 0, 0)
    assert stats[2].avg_credits is None and stats[2].avg_grade is None


def test_department_stats_course_without_enrollments_weighs_one(spark):
    dob = date(2001, 1, 1)
    db = _db(
        spark,
        departments=[(1, "Math", None)],
        students=[(s, f"S{s}", None, dob) for s in (1, 2, 3)],
        courses=[(10, "One", 1, 1), (11, "Eight", 8, 1)],
        enrollments=[(i, i, 10, 1, None) for i in (1, 2, 3)],
    )
    assert _stats(db)[1].avg_credits == 2.75


def test_student_ranking_ties_exact_means(spark):
    dob = date(2001, 1, 1)
    db = _db(
        spark,
        students=[(1, "A", None, dob), (2, "B", None, dob), (3, "C", None, dob)],
        courses=[(10, "X", 1, 1), (11, "Y", 1, 1)],
        enrollments=[
            (1, 1, 10, 1, Decimal("10.10")),
            (2, 1, 11, 1, Decimal("20.20")),
            (3, 2, 10, 1, Decimal("15.15")),
            (4, 3, 10, 1, Decimal("9.00")),
            (5, 3, 10, 2, None),
        ],
    )
    ranked = {
        r.student_id: r
        for r in reports.student_ranking(db["students"], db["courses"], db["enrollments"]).collect()
    }
    assert [ranked[s].rank_in_dept for s in (1, 2, 3)] == [1, 1, 2]
    assert ranked[1].avg_grade == ranked[2].avg_grade
    assert ranked[1].nb_courses == 2


def test_student_ranking_retake_counts_twice_in_mean_once_in_courses(spark):
    dob = date(2001, 1, 1)
    db = _db(
        spark,
        students=[(1, "A", None, dob)],
        courses=[(10, "X", 1, 1)],
        enrollments=[(1, 1, 10, 1, Decimal("60.00")), (2, 1, 10, 2, Decimal("80.00"))],
    )
    (row,) = reports.student_ranking(db["students"], db["courses"], db["enrollments"]).collect()
    assert (row.avg_grade, row.nb_courses, row.rank_in_dept) == (70.0, 1, 1)


def test_credit_pivot_merges_names_and_counts_zeros(spark):
    db = _db(
        spark,
        departments=[(1, "Art", None), (2, "Art", None), (3, "Bio", None), (4, "Nothing", None)],
        courses=[(1, "a", 1, 1), (2, "b", 3, 2), (3, "c", 5, 3), (4, "d", None, 3)],
    )
    rows = {r.department_name: tuple(r)[1:] for r in reports.credit_pivot(db["departments"], db["courses"]).collect()}
    assert rows == {"Art": (1, 1, 0, 0), "Bio": (0, 0, 0, 0)}


def test_top_courses_support_and_ties(spark):
    dob = date(2001, 1, 1)
    enrollments = []
    eid = 0
    for course in range(1, 8):
        for _ in range(3):
            eid += 1
            enrollments.append((eid, 1, course, 1, Decimal("90.00")))
    # course 8: two grades and two NULLs, left out
    for grade in (Decimal("99.00"), Decimal("99.00"), None, None):
        eid += 1
        enrollments.append((eid, 1, 8, 1, grade))
    db = _db(
        spark,
        departments=[(1, "D", None)],
        students=[(1, "A", None, dob)],
        courses=[(c, f"C{c}", 1, 1) for c in range(1, 9)],
        enrollments=enrollments,
    )
    top = reports.top_courses(db["departments"], db["courses"], db["enrollments"]).collect()
    assert [r.course_id for r in top] == [1, 2, 3, 4, 5]
