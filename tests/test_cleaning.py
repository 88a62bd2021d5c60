"""Cleaning rules: hand-built cases for each rule, reference SQL for the
integrity checks, plain-Python versions of the text rules on the stored
tables, and idempotence of the whole cleaning job."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of, sql_rows
from registrar import schemas
from registrar.operators import cleaning, integrity
from registrar.plans import cleaning as cleaning_jobs
from registrar.schemas import RECORD_TABLES
from registrar.sources.tables import read_tables

WS = re.compile(r"[\s\u0085   -     　]+")


def _simple_upper(char):
    up = char.upper()
    if len(up) == 1:
        return up
    title = char.title()
    return title if len(title) == 1 else char


def python_normalize(name):
    if name is None:
        return None
    collapsed = WS.sub(" ", name).strip(" ")
    if not collapsed:
        return None
    lowered = "".join("i" if c == "İ" else ("σ" if c == "Σ" else c) for c in collapsed)
    lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in lowered)
    return " ".join(_simple_upper(w[:1]) + w[1:] for w in lowered.split(" "))


EMAIL = re.compile(r"[a-z0-9_%+-]+(\.[a-z0-9_%+-]+)*@[a-z0-9-]+(\.[a-z0-9-]+)+")


def python_email(email):
    if email is None:
        return None
    candidate = "".join("i" if c == "İ" else c for c in email.strip(" "))
    candidate = "".join(c.lower() if len(c.lower()) == 1 else c for c in candidate)
    return candidate if EMAIL.fullmatch(candidate) else None


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_normalize_examples(spark):
    rows = [(1, "  aDA   ames ", None, None, "x"), (2, "  ", None, None, "x"),
            (3, "  kel-DORA  o'NEIL ", None, None, "x"), (4, "straße\tİSTANBUL", None, None, "x"),
            (5, None, None, None, "x")]
    out = dict(cleaning.normalize_names(_frame(spark, rows, schemas.STUDENTS)).select("student_id", "name").collect())
    assert out == {1: "Ada Ames", 2: None, 3: "Kel-dora O'neil", 4: "Straße Istanbul", 5: None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_matches_python_on_stored_names(spark, folder):
    for table, key in (("students", "student_id"), ("professors", "professor_id")):
        df = read_tables(spark, data_dir(folder), [table])[table]
        got = dict(cleaning.normalize_names(df).select(key, "name").collect())
        expected = {r[0]: python_normalize(r[1]) for r in df.select(key, "name").collect()}
        assert got == expected


def test_normalize_is_idempotent(spark):
    df = read_tables(spark, data_dir("odd"), ["students"])["students"]
    once = cleaning.normalize_names(df)
    assert once.select("student_id", "name").exceptAll(cleaning.normalize_names(once).select("student_id", "name")).count() == 0


def test_email_examples(spark):
    # made up for the test: addresses with the usual defects
    rows = [(1, "n", " a.b@x.org", None, "x"), (2, "n", "a.bx.org", None, "x"), (3, "n", "a..b@x.org", None, "x"),
            (4, "n", "a.@x.org", None, "x"), (5, "n", " A.B@X.ORG", None, "x"), (6, "n", None, None, "x"),
            (7, "n", "a.b@x.org.", None, "x"), (8, "n", "é@x.org", None, "x")]
    out = dict(cleaning.nullify_invalid_emails(_frame(spark, rows, schemas.STUDENTS)).select("student_id", "email").collect())
    assert out == {1: "a.b@x.org", 2: None, 3: None, 4: None, 5: "a.b@x.org", 6: None, 7: None, 8: None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_emails_match_python_on_stored_rows(spark, folder):
    df = read_tables(spark, data_dir(folder), ["students"])["students"]
    got = dict(cleaning.nullify_invalid_emails(df).select("student_id", "email").collect())
    assert got == {r[0]: python_email(r[1]) for r in df.select("student_id", "email").collect()}


def test_regenerated_emails_resolve_collisions(spark):
    rows = [(4, "Ada Ames", None, None, "x"), (9, "Ada Ames", None, None, "x"),
            (2, "Ben Boone", "ada.ames@uni.example", None, "x"), (5, None, None, None, "x"),
            (6, "Éli ?", None, None, "x")]
    out = dict(cleaning.regenerate_emails(_frame(spark, rows, schemas.STUDENTS), "student_id", "uni.example")
               .select("student_id", "email").collect())
    assert out == {
        2: "ada.ames@uni.example",
        4: "ada.ames_4@uni.example",
        9: "ada.ames_9@uni.example",
        5: "user5@uni.example",
        6: "li@uni.example",
    }


def test_names_are_cleaned_once_to_build_emails(spark):
    df = cleaning.normalize_names(_frame(spark, [(1, " ada  AMES", None, None, "x")], schemas.STUDENTS))
    out = cleaning.regenerate_emails(df, "student_id", "uni.example")
    assert "transform(" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.select("name", "email").collect() == [("Ada Ames", "ada.ames@uni.example")]


def test_regenerated_emails_pass_over_taken_suffixes(spark):
    """Made-up rows whose kept addresses look like built ones, some of them repeated."""
    rows = [(4, "Ada Ames", None), (9, "Ada Ames", None), (12, "Someone", "ada.ames_9@uni.example"),
            (13, "Else", "ada.ames_9@uni.example"), (14, "X", "ada.ames_9_9_9@uni.example"),
            (15, "X", "ada.ames_9_9@other.example"), (16, "Ada Ames", None), (17, "X", "ada.ames_4@uni.example"),
            (18, "X", "ada.ames_16_17@uni.example"), (20, "Bo", None), (21, "Y", "bo@uni.example"),
            (22, "Y", "bo_20@uni.example"), (23, "Y", "bo_20_20@uni.example"), (30, "User31", None), (31, None, None)]
    df = _frame(spark, [(i, n, e, None, "x") for i, n, e in rows], schemas.STUDENTS)
    out = dict(cleaning.regenerate_emails(df, "student_id", "uni.example").select("student_id", "email").collect())
    assert out == {i: e for i, _, e in rows if e} | {
        4: "ada.ames@uni.example",
        9: "ada.ames_9_9@uni.example",
        16: "ada.ames_16@uni.example",
        20: "bo_20_20_20@uni.example",
        30: "user31@uni.example",
        31: "user31_31@uni.example",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["students", "professors"])
def test_regenerated_emails_keep_valid_ones(spark, folder, table):
    """Every address is valid, kept ones stay, and a built one occurs in no other row."""
    job = getattr(cleaning_jobs, f"regenerate_{table[:-1]}_emails")
    stored = read_tables(spark, data_dir(folder), [table])[table].collect()
    kept = {r[0]: python_email(r["email"]) for r in stored}
    found = job(spark, data_dir(folder)).collect()
    uses = Counter(email for _, email in found)
    assert len(found) == len(stored)
    for row_id, email in found:
        assert EMAIL.fullmatch(email)
        assert email == kept[row_id] if kept[row_id] else uses[email] == 1


def test_harmonize_credits(spark):
    rows = [(i, "c", credits, 1, "x") for i, credits in enumerate([2, 4, 5, 7, 10, None, 0, 12, 1, 3, 6, 8])]
    out = [r.credits for r in cleaning.harmonize_credits(_frame(spark, rows, schemas.COURSES)).orderBy("course_id").collect()]
    assert out == [1, 3, 6, 6, 8, None, 1, 8, 1, 3, 6, 8]


def test_deduplicate_students_and_enrollments(spark):
    dob = date(2001, 1, 1)
    students = _frame(spark, [(1, "ada ames", None, dob, "x"), (2, "  ADA  AMES ", "a@b.cd", dob, "x"),
                              (3, "Ada Ames", None, None, "x"), (4, None, None, dob, "x"), (5, None, None, dob, "x")],
                      schemas.STUDENTS)
    survivors = dict(cleaning.student_survivors(students).collect())
    assert survivors == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    courses = _frame(spark, [(10, "Algebra", 3, 1, "x"), (11, "ALGEBRA ", 3, 1, "x"), (12, "Algebra", 3, 2, "x")],
                     schemas.COURSES)
    assert dict(cleaning.course_survivors(courses).collect()) == {10: 10, 11: 10, 12: 12}
    enrollments = _frame(spark, [(100, 1, 10, 1, None, "x"), (101, 2, 11, 1, Decimal("50.00"), "x"),
                                 (101, 2, 11, 1, Decimal("50.00"), "x"), (102, 2, 10, 2, None, "x"),
                                 (103, 99, 10, 1, None, "x")], schemas.ENROLLMENTS)
    merged = sorted(tuple(r)[:5] for r in cleaning.deduplicate_enrollments(
        enrollments, cleaning.student_survivors(students), cleaning.course_survivors(courses)).collect())
    assert merged == [(100, 1, 10, 1, None), (102, 1, 10, 2, None), (103, 99, 10, 1, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_professor_survivors_equal_python(spark, folder):
    rows = read_tables(spark, data_dir(folder), ["professors"])["professors"].collect()
    lowest = {}
    keys = {r.professor_id: (name.lower(), r.department_id) for r in rows if (name := python_normalize(r.name))}
    for professor_id, key in keys.items():
        lowest[key] = min(professor_id, lowest.get(key, professor_id))
    expected = {r.professor_id: lowest[keys[r.professor_id]] if r.professor_id in keys else r.professor_id for r in rows}
    found = dict(cleaning_jobs.deduplicate_professors(spark, data_dir(folder)).collect())
    assert found == expected and any(a != b for a, b in found.items())


CHECKS = [
    ("harmonize_credits", cleaning_jobs.harmonize_credits, cleaning.HARMONIZE_CREDITS_SQL),
    ("validate_integrity", cleaning_jobs.validate_integrity, integrity.VALIDATE_INTEGRITY_SQL),
    ("orphan_enrollments", cleaning_jobs.orphan_enrollments, integrity.ORPHAN_ENROLLMENTS_SQL),
    ("department_head_check", cleaning_jobs.department_head_check, integrity.DEPARTMENT_HEAD_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_checks_match_reference_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert rows_of(job(spark, path)) == sql_rows(duck(path, RECORD_TABLES), sql)


def test_cleaning_is_idempotent_and_clean(spark):
    raw = read_tables(spark, data_dir("odd"), RECORD_TABLES)
    once = {k: v.cache() for k, v in cleaning_jobs.clean_tables(raw).items()}
    twice = cleaning_jobs.clean_tables(once)
    for name in RECORD_TABLES:
        assert once[name].exceptAll(twice[name]).count() == 0, name
        assert twice[name].exceptAll(once[name]).count() == 0, name
    report = {(r.table_name, r.rule): r.violations for r in integrity.validate_integrity(once).collect()}
    for rule in ("pk_unique", "triple_unique", "credits_domain"):
        for (table, r), n in report.items():
            if r == rule:
                assert n == 0, (table, rule)


def test_published_cleaning_run(spark, tmp_path):
    raw = read_tables(spark, data_dir("sf0.001"), RECORD_TABLES)
    run = cleaning_jobs.run_cleaning(spark, raw, str(tmp_path / "cleaned"))
    published = cleaning_jobs.read_cleaned(spark, str(tmp_path / "cleaned"))
    assert published["students"].count() <= raw["students"].count()
    assert spark.read.parquet(f"{run}/integrity").count() == len(integrity.INTEGRITY_RULES)


def test_cleaned_reports_equal_reports_on_published_tables(spark, tmp_path):
    from registrar.operators import reports

    path = data_dir("odd")
    cleaning_jobs.run_cleaning(spark, read_tables(spark, path, RECORD_TABLES), str(tmp_path / "c"))
    c = cleaning_jobs.read_cleaned(spark, str(tmp_path / "c"))
    pairs = [
        (cleaning_jobs.cleaned_department_stats(spark, path),
         reports.department_stats(c["departments"], c["professors"], c["students"], c["courses"], c["enrollments"])),
        (cleaning_jobs.cleaned_student_ranking(spark, path),
         reports.student_ranking(c["students"], c["courses"], c["enrollments"])),
        (cleaning_jobs.cleaned_credit_pivot(spark, path), reports.credit_pivot(c["departments"], c["courses"])),
        (cleaning_jobs.cleaned_top_courses(spark, path),
         reports.top_courses(c["departments"], c["courses"], c["enrollments"])),
    ]
    for lazy, published in pairs:
        assert rows_of(lazy) == rows_of(published)


def test_enrollments_are_shuffled_before_they_are_merged(spark):
    """Merging first would hold each task's whole part of the table in memory."""
    enrollments = spark.createDataFrame([], schemas.ENROLLMENTS)
    ids = "id long, survivor_id long"
    people = spark.createDataFrame([], ids).withColumnRenamed("id", "student_id")
    courses = spark.createDataFrame([], ids).withColumnRenamed("id", "course_id")
    merged = cleaning.deduplicate_enrollments(enrollments, people, courses)
    plan = merged._jdf.queryExecution().analyzed().toString()
    assert "Repartition" in plan[plan.index("Aggregate") :]
