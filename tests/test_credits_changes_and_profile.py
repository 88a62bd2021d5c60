"""Credits, the log of what cleaning changed, column profiles and name matching, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest

from conftest import data_dir
from registrar.operators.change_log import table_changes
from registrar.operators.matching import _keyed, match_registrations
from registrar.operators.profile import profile_table
from registrar.plans import cleaning as jobs
from registrar.schemas import PRIMARY_KEYS, RECORD_TABLES, STUDENTS, UNIVERSITY_TABLES
from registrar.sources.tables import read_tables


@pytest.fixture(scope="module")
def cleaned(spark):
    return {name: df.collect() for name, df in jobs.clean_tables(read_tables(spark, data_dir("odd"), RECORD_TABLES)).items()}


def test_student_credits(spark, cleaned):
    credits = {r.course_id: r.credits for r in cleaned["courses"] if r.credits is not None}
    grades = defaultdict(lambda: defaultdict(list))
    for r in cleaned["enrollments"]:
        if r.course_id in credits:
            grades[r.student_id][r.course_id].append(r.grade)
    expected = {}
    for s in cleaned["students"]:
        earned = still_open = weighted = weights = 0
        for course, found in grades[s.student_id].items():
            known = [g for g in found if g is not None]
            if any(g >= 50 for g in known):
                earned += credits[course]
            elif len(known) < len(found):
                still_open += credits[course]
            weighted += credits[course] * sum(map(Fraction, known))
            weights += credits[course] * len(known)
        expected[s.student_id] = (s.name, earned, still_open, float(weighted / weights) if weights else None)
    found = {r[0]: r[1:] for r in jobs.student_credits(spark, data_dir("odd")).collect()}
    assert found.keys() == expected.keys()
    for student, (*same, mean) in expected.items():
        assert list(found[student][:3]) == same
        assert found[student][3] == (pytest.approx(mean, rel=1e-12) if mean is not None else None)


def text(value):
    return None if value is None else str(value)


def test_change_log_turns_raw_tables_into_cleaned_ones(spark, cleaned):
    """Dropping merged rows and making the logged changes gives exactly the cleaned tables."""
    log = jobs.cleaning_change_log(spark, data_dir("odd")).collect()
    assert len({r[:3] for r in log}) == len(log)
    assert all(r.old_value != r.new_value for r in log)
    by_table = defaultdict(dict)
    for r in log:
        by_table[r.table_name][r.row_id, r.column_name] = (r.old_value, r.new_value)
    for name, df in read_tables(spark, data_dir("odd"), RECORD_TABLES).items():
        key, changes, rebuilt = PRIMARY_KEYS[name], by_table[name], set()
        kept = {r[key] for r in cleaned[name]}
        for row in {tuple(r): r for r in df.collect()}.values():
            values = {c: text(v) for c, v in row.asDict().items()}
            if (row[key], key) in changes:
                assert int(changes[row[key], key][1]) in kept
                continue
            for column, value in values.items():
                if (row[key], column) in changes:
                    old, values[column] = changes[row[key], column]
                    assert old == value
            rebuilt.add(tuple(values.values()))
        assert rebuilt == {tuple(map(text, r)) for r in cleaned[name]}, name


def test_profile_of_stored_tables(spark):
    found = {r[:2]: r[2:] for r in jobs.profile_university_tables(spark, data_dir("odd")).collect()}
    expected = {}
    for name, df in read_tables(spark, data_dir("odd"), UNIVERSITY_TABLES).items():
        rows = df.collect()
        for place, column in enumerate(df.columns):
            values = [r[place] for r in rows if r[place] is not None]
            words = [v for v in values if isinstance(v, str)]
            order = (lambda v: v.encode()) if words else None
            expected[name, column] = (
                len(rows), len(rows) - len(values), len(set(values)), sum(not w.strip() for w in words),
                sum(bool(w.strip()) and w != w.strip() for w in words),
                text(min(values, key=order, default=None)), text(max(values, key=order, default=None)),
            )
    assert found == expected


def test_profile_of_blank_and_missing_values(spark):
    rows = [(1, "", None, None, "a\n"), (2, " \t", None, None, "　a"), (2, None, None, None, "a b")]
    found = {r.column_name: r[2:] for r in profile_table(spark.createDataFrame(rows, STUDENTS), "s").collect()}
    assert found["name"] == (3, 1, 2, 2, 0, "", " \t")
    assert found["student_fullname"] == (3, 0, 3, 0, 2, "a\n", "　a")
    assert found["dob"] == (3, 3, 0, 0, 0, None, None)
    empty = profile_table(spark.createDataFrame([], STUDENTS), "s").collect()
    assert [r[2:] for r in empty] == [(0, 0, 0, 0, 0, None, None)] * 5


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_registrations_match_names_one_edit_apart(spark):
    """Made-up people, some of them twice."""
    day = date(2001, 2, 3)
    names = [" ADA AMES ", "ada ame", "Ida Ame", "Ada Maes", "", None, "Zoë", "Zo", "😀b", "b", "aab", "aba", "x" * 300, "x" * 299]
    students = [(i, n, None, day, "x") for i, n in enumerate(names)] + [(50, "ada ame", None, None, "x"), (51, "ada ame", None, date(2000, 1, 1), "x")]
    new = [(100 + i, n, day) for i, n in enumerate(["Ada Ame", *names])] + [(200, "Ada Ame", None)]
    found = match_registrations(
        spark.createDataFrame(new, "registration_id long, name string, dob date"), spark.createDataFrame(students, STUDENTS)
    ).collect()
    expected = Counter()
    for i, n, born in new:
        for j, m, _, other, _ in students:
            a, b = (" ".join((v or "").lower().split()) for v in (n, m))
            if a and b and born and born == other and (a == b or one_edit(a, b)):
                expected[i, j, int(a != b)] += 1
    assert Counter(tuple(r) for r in found) == expected
    assert {(j, e) for i, j, e in expected if i == 100} == {(0, 1), (1, 0), (2, 1)}


def test_long_names_are_looked_up_as_often_as_short_ones(spark):
    people = [(1, "Ada", date(2001, 2, 3)), (2, "x" * 300, date(2001, 2, 3))]
    keyed = _keyed(spark.createDataFrame(people, "student_id long, name string, dob date"), "student_id", "old")
    assert {r.student_id: r["count"] for r in keyed.groupBy("student_id").count().collect()} == {1: 6, 2: 6}


def test_change_log_moves_each_table_once(spark):
    """Neither the stored rows nor their cleaned versions are shuffled twice to be compared."""
    raw = spark.createDataFrame([(1, "a "), (1, "a "), (2, "b"), (3, "b")], "id long, name string")
    cleaned = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    survivors = spark.createDataFrame([(3, 2)], "id long, survivor_id long")
    changes = table_changes("people", *(df.hint("merge") for df in (raw, cleaned)), "id", survivors.hint("merge"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
    assert sorted(tuple(r) for r in changes.collect()) == [("people", 1, "name", "a ", "a"), ("people", 3, "id", "3", "2")]
