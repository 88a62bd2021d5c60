"""Fair course grades against the solution of all equations at once."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from conftest import data_dir
from registrar.operators.fair_grades import PENALTY, fair_course_grades
from registrar.plans import cleaning as jobs
from registrar.schemas import RECORD_TABLES
from registrar.sources.tables import read_tables


def solved(rows):
    """fair grade per course of (student, course, grade) rows, by dense linear algebra."""
    students = sorted({s for s, _, _ in rows})
    courses = sorted({c for _, c, _ in rows})
    design = np.zeros((len(rows), 1 + len(students) + len(courses)))
    for number, (student, course, _) in enumerate(rows):
        design[number, [0, 1 + students.index(student), 1 + len(students) + courses.index(course)]] = 1
    penalty = np.full(design.shape[1], PENALTY)
    penalty[0] = 0
    found = np.linalg.solve(design.T @ design + np.diag(penalty), design.T @ [float(g) for _, _, g in rows])
    return dict(zip(courses, found[0] + found[1 + len(students) :]))


def test_cleaned_tables(spark):
    tables = jobs.clean_tables(read_tables(spark, data_dir("odd"), RECORD_TABLES))
    students = {r.student_id for r in tables["students"].collect()}
    names = {r.course_id: r.course_name for r in tables["courses"].collect()}
    rows = [
        (r.student_id, r.course_id, r.grade)
        for r in tables["enrollments"].collect()
        if r.grade is not None and r.student_id in students and r.course_id in names
    ]
    expected = solved(rows)
    found = {r.course_id: r for r in jobs.fair_course_grades(spark, data_dir("odd")).collect()}
    assert found.keys() == expected.keys()
    for course, row in found.items():
        grades = [float(g) for _, c, g in rows if c == course]
        assert (row.course_name, row.graded) == (names[course], len(grades))
        assert row.mean_grade == pytest.approx(np.mean(grades), rel=1e-12)
        assert row.fair_grade == pytest.approx(expected[course], rel=1e-6)


def test_strong_students_do_not_make_a_course_easy(spark):
    """Made-up grades: strong students take courses 1 and 2, weak ones 2 and 3, one course has all of them."""
    rows = [(s, c, Decimal(80 if s < 40 else 50)) for s in range(80) for c in ((1, 2) if s < 40 else (2, 3))]
    rows += [(99, 1, None), (None, 1, Decimal(1)), (500, 2, Decimal(1)), (1, 77, Decimal(1))]
    students = spark.createDataFrame([(s,) for s in range(100)], "student_id long")
    courses = spark.createDataFrame([(c, f"c{c}") for c in range(1, 5)], "course_id long, course_name string")
    grades = spark.createDataFrame(rows, "student_id long, course_id long, grade decimal(5,2)")
    found = {r.course_id: r for r in fair_course_grades(students, courses, grades).collect()}
    expected = solved(rows[:-4])
    assert {c: r.fair_grade for c, r in found.items()} == pytest.approx(expected, rel=1e-6)
    assert found[1].mean_grade - found[3].mean_grade == 30
    assert found[1].fair_grade - found[3].fair_grade < 30
    assert fair_course_grades(students, courses, grades.where("false")).count() == 0
