"""Generators and noise: exact sizes, laws, distributions within three
standard errors, and the same rows under any partitioning."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from conftest import data_dir
from registrar.operators import generate as gen
from registrar.operators import noise
from registrar.operators.numbering import dense_number, range_bucket
from registrar.plans import generation as jobs
from registrar.sources.tables import read_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_exact_size_and_partitioning(spark):
    students = read_tables(spark, data_dir("sf0.01"), ["students"])["students"]
    n = students.count()
    one = noise.sample_exact(students.coalesce(1), "student_id", 0.10, seed=3)
    many = noise.sample_exact(students.repartition(7), "student_id", 0.10, seed=3)
    assert one.count() == round(0.10 * n)
    assert _rows(one) == _rows(many)
    assert noise.sample_exact(students, "student_id", 0.0).count() == 0
    assert noise.sample_exact(students, "student_id", 1.0).count() == n


def test_sample_exact_rounds_halves_to_even(spark):
    df = spark.range(1, 26).withColumnRenamed("id", "k")
    assert noise.sample_exact(df, "k", 0.1).count() == 2
    assert noise.sample_exact(spark.range(1, 36).withColumnRenamed("id", "k"), "k", 0.1).count() == 4


def test_padding_and_case_laws(spark):
    students = read_tables(spark, data_dir("sf0.01"), ["students"])["students"]
    padded = noise.inject_padding(students, "student_id", "name", 0.10, 2, seed=1)
    joined = padded.alias("p").join(students.alias("s"), "student_id")
    changed = joined.where(F.col("p.name") != F.col("s.name"))
    assert changed.count() == round(0.10 * students.count()) - joined.where(F.col("s.name").isNull() & F.col("p.name").isNull()).where("false").count()
    assert changed.where(F.col("p.name") != F.concat(F.lit("  "), F.col("s.name"), F.lit("  "))).count() == 0
    cased = noise.inject_case(students, "student_id", "name", 1.0, seed=1).alias("c").join(students.alias("s"), "student_id")
    rows = cased.select("c.name", "s.name").collect()
    uppers = sum(1 for c, s in rows if s is not None and c == s.upper() and c != s.lower())
    assert all(s is None or c in (s.upper(), s.lower()) or len(s.upper()) != len(s) for c, s in rows)
    n = sum(1 for _, s in rows if s is not None and s.upper() != s.lower())
    assert abs(uppers / n - 0.5) <= 3 * math.sqrt(0.25 / n)


def test_emails_share_without_at(spark):
    students = read_tables(spark, data_dir("sf0.01"), ["students"])["students"]
    emails = noise.inject_emails(students, "student_id", frac=0.5, p_no_at=0.6, seed=2)
    picked = emails.where(F.col("email").isNotNull())
    n = picked.count()
    assert n == round(0.5 * students.count())
    share = picked.where(~F.col("email").contains("@")).count() / n
    assert abs(share - 0.6) <= 3 * math.sqrt(0.24 / n)


def test_generators_are_partition_independent(spark):
    t = read_tables(spark, data_dir("sf0.001"), ["departments", "courses", "students"])
    a = gen.gen_courses(t["departments"].coalesce(1), t["courses"].coalesce(1), 20, seed=5)
    b = gen.gen_courses(t["departments"].repartition(5), t["courses"].repartition(3), 20, seed=5)
    assert _rows(a) == _rows(b)
    given, family = gen.name_vocabulary(t["students"])
    s1 = gen.gen_students(spark, given, family, 50, date(2026, 9, 1), seed=5)
    given2, family2 = gen.name_vocabulary(t["students"].repartition(6))
    s2 = gen.gen_students(spark, given2, family2, 50, date(2026, 9, 1), seed=5)
    assert _rows(s1) == _rows(s2)


def test_generated_tables_follow_their_laws(spark):
    path = data_dir("sf0.01")
    departments = jobs.gen_departments(spark, path).collect()
    assert [r.department_id for r in departments] == list(range(1, len(departments) + 1))
    assert len({r.name for r in departments}) == len(departments) == 20
    courses = jobs.gen_courses(spark, path)
    ids = sorted(r.course_id for r in courses.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert courses.where(~F.col("credits").between(1, 10)).count() == 0
    students = jobs.gen_students(spark, path).collect()
    assert len(students) == 200
    assert all(date(2000, 9, 1) < r.dob <= date(2008, 9, 1) for r in students)
    assert all(len(r.name.split(" ")) == 2 for r in students)
    enrollments = jobs.gen_enrollments(spark, path)
    rows = enrollments.collect()
    assert len({(r.student_id, r.course_id, r.semester) for r in rows}) == len(rows) <= 500
    assert sorted(r.enrollment_id for r in rows) == list(range(1, len(rows) + 1))
    heads = jobs.assign_heads(spark, path)
    t = read_tables(spark, path, ["professors"])
    bad = heads.where(F.col("head_of_department").isNotNull()).join(
        t["professors"], (F.col("head_of_department") == F.col("professor_id")), "left"
    ).where(F.col("professor_id").isNull() | (heads["department_id"] != t["professors"]["department_id"]))
    assert bad.count() == 0
    memberships = jobs.gen_student_clubs(spark, path).collect()
    assert len({(r.student_id, r.club_id) for r in memberships}) == len(memberships) <= 70
    assert all(1 <= r.club_id <= 15 for r in memberships)


def test_generated_professors_and_clubs(spark):
    path = data_dir("sf0.01")
    t = read_tables(spark, path, ["departments", "students", "courses", "clubs"])
    given, family = gen.name_vocabulary(t["students"])
    words = {r.word for side in (given, family) for r in side.collect()}
    professors = gen.gen_professors(spark, t["departments"], given, family, 3000, seed=4, label="x").collect()
    assert sorted(r.professor_id for r in professors) == list(range(1, 3001))
    assert all(set(r.name.split(" ")) <= words and (r.email, r.student_fullname) == (None, "x") for r in professors)
    share = 1 / t["departments"].count()
    uses = Counter(r.department_id for r in professors)
    assert uses.keys() == {r.department_id for r in t["departments"].collect()}
    assert all(abs(n / 3000 - share) <= 4 * math.sqrt(share * (1 - share) / 3000) for n in uses.values())

    vocabulary = t["courses"].select(F.explode(F.split("course_name", " ")).alias("word")).where("word <> ''")
    known = {r.word.lower() for r in vocabulary.collect()}
    names = {r.club_name for r in t["clubs"].collect()}
    clubs = gen.gen_clubs(t["clubs"].repartition(5), vocabulary, 15, seed=4).collect()
    assert sorted(r.club_id for r in clubs) == list(range(1, 16))
    assert len({r.club_name for r in clubs} & names) == 15
    for r in clubs:
        found = r.description.removesuffix(".").lower().split(" ")
        assert 6 <= len(found) <= 14 and set(found) <= known and r.description[-1] == "."
    assert _rows(gen.gen_clubs(t["clubs"].coalesce(1), vocabulary, 15, seed=4)) == sorted(map(tuple, clubs))


def test_injected_addresses_come_from_names(spark):
    students = read_tables(spark, data_dir("odd"), ["students"])["students"]
    ids = sorted(r.student_id for r in students.collect())
    names = {r.student_id: r.name for r in students.collect()}
    found = noise.inject_emails(students, "student_id", frac=1.0, seed=2).collect()
    assert len(found) == len(ids)
    for r in found:
        local = r.email.replace("@", "").removesuffix("uni.example")
        name = (names[r.student_id] or "").strip()
        expected = name.replace(" ", ".") if name else f"student{ids.index(r.student_id)}"
        assert local == expected or local.lower() == expected.lower() or not expected.isascii()


def test_ranges_of_sparse_ids_hold_similar_numbers(spark):
    """Ids in two far clusters: buckets of a fixed width would be nearly all empty or one."""
    ids = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.col("id") * 10**12).alias("id"))
    placed = ids.withColumn("bucket", range_bucket(ids, "id", rows=300))
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 2 * min(sizes)
    numbered = dense_number(ids, [F.col("id")], range_bucket(ids, "id", rows=300), "n").orderBy("id").collect()
    assert [r.n for r in numbered] == list(range(1, 3001))
