"""Generation jobs.

``generate_noisy_dataset`` builds a complete seeded university dataset of any
size from a vocabulary, dirties professor and student names and e-mails the
way raw exports are dirty, and publishes one table per entity.

The other functions are queries over a folder of stored tables, each taking
(spark, data_dir): the stored tables serve as the vocabulary (department
names, the course names each department offers, the words of student names).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import generate as gen
from registrar.operators import noise
from registrar.plans.cleaning import table_counts
from registrar.session import materialize
from registrar.sources import storage
from registrar.sources.tables import read_table, read_tables

SEED = 1

# Default table sizes of a generated dataset.
DEFAULT_SIZES = {
    "departments": 20,
    "professors": 30,
    "students": 200,
    "courses_per_department": 20,
    "clubs": 15,
    "enrollments": 500,
    "student_clubs": 70,
}


@dataclass
class Vocabulary:
    """Names a generated dataset draws from, as DataFrames.

    departments_courses: (department_name, course_name) - the courses each
    department may offer; club_names: (club_name); people: (name) - whose
    words give the given and family names; words: (word) - for descriptions.
    """

    departments_courses: DataFrame
    club_names: DataFrame
    people: DataFrame
    words: DataFrame
    sizes: dict = field(default_factory=lambda: dict(DEFAULT_SIZES))


def noisy_dataset(
    spark: SparkSession,
    vocab: Vocabulary,
    seed: int = SEED,
    as_of: dt.date = dt.date(2026, 9, 1),
    label: str = gen.DEFAULT_LABEL,
) -> dict[str, DataFrame]:
    """All seven tables of a generated dataset, with noise on people."""
    sizes = {**DEFAULT_SIZES, **vocab.sizes}
    # Each step reads its input several times (counts, numbering, joins), so
    # every table is checkpointed once built instead of growing one plan.
    names = vocab.departments_courses.select(F.col("department_name").alias("name"))
    departments = materialize(gen.gen_departments(names, sizes["departments"], seed, label))
    catalogue = vocab.departments_courses.join(
        departments.select("department_id", F.col("name").alias("department_name")), "department_name"
    )
    courses = materialize(gen.gen_courses(departments, catalogue, sizes["courses_per_department"], seed, label))
    given, family = (materialize(v) for v in gen.name_vocabulary(vocab.people))
    professors = materialize(
        gen.gen_professors(spark, departments, given, family, sizes["professors"], seed, label)
    )
    heads = gen.assign_heads(departments, professors, 0.8, seed)
    departments = departments.drop("head_of_department").join(heads, "department_id").select(
        "department_id", "name", "head_of_department", "student_fullname"
    )
    students = materialize(gen.gen_students(spark, given, family, sizes["students"], as_of, seed, label))
    enrollments = gen.gen_enrollments(spark, students, courses, sizes["enrollments"], seed, label)
    clubs = materialize(gen.gen_clubs(vocab.club_names, vocab.words, sizes["clubs"], seed, label))
    # A small vocabulary gives fewer clubs than asked for.
    memberships = gen.gen_student_clubs(spark, students, sizes["student_clubs"], clubs.count(), seed, label)

    professors = materialize(noise.inject_padding(professors, "professor_id", "name", 0.10, 1, seed + 5))
    professors = materialize(noise.inject_case(professors, "professor_id", "name", 0.20, seed + 6))
    professors = noise.inject_emails(
        professors, "professor_id", frac=0.5, p_no_at=0.33, p_leading_space=0.33,
        domain="staff.uni.example", blank_prefix="prof", seed=seed + 7,
    )
    noisy_students = materialize(noise.inject_padding(students, "student_id", "name", 0.10, 2, seed + 1))
    noisy_students = materialize(noise.inject_case(noisy_students, "student_id", "name", 1.0, seed + 2))
    noisy_students = noise.inject_emails(noisy_students, "student_id", frac=0.5, p_no_at=0.6, seed=seed + 4)
    students = noisy_students
    return {
        "departments": departments,
        "professors": professors.select("professor_id", "name", "department_id", "email", "student_fullname"),
        "students": students.select("student_id", "name", "email", "dob", "student_fullname"),
        "courses": courses,
        "enrollments": enrollments,
        "clubs": clubs,
        "student_clubs": memberships,
    }


def generate_noisy_dataset(
    spark: SparkSession, vocab: Vocabulary, out_dir: str, seed: int = SEED
) -> tuple[str, DataFrame]:
    """Write a generated dataset into a fresh folder and publish it.

    Returns the folder and the row count of each written table. Parents are
    written first and read back, so children draw from stored rows.
    """
    run = storage.new_run(out_dir)
    tables = noisy_dataset(spark, vocab, seed)
    written = {}
    for name in ("departments", "courses", "professors", "students", "clubs", "enrollments", "student_clubs"):
        storage.write_table(tables[name], f"{run}/{name}")
        written[name] = spark.read.parquet(f"{run}/{name}")
    storage.write_marker(spark, run, {"committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "seed": seed})
    return run, table_counts(written, "rows")


def gen_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return gen.gen_departments(read_table(spark, data_dir, "departments"), 20, SEED)


def gen_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("departments", "courses"))
    return gen.gen_courses(t["departments"], t["courses"], 20, SEED)


def gen_professors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("departments", "students"))
    given, family = gen.name_vocabulary(t["students"])
    return gen.gen_professors(spark, t["departments"], given, family, 30, SEED)


def assign_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("departments", "professors"))
    return gen.assign_heads(t["departments"], t["professors"], 0.8, SEED)


def gen_students(spark: SparkSession, data_dir: str) -> DataFrame:
    given, family = gen.name_vocabulary(read_table(spark, data_dir, "students"))
    return gen.gen_students(spark, given, family, 200, dt.date(2026, 9, 1), SEED)


def gen_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("students", "courses"))
    return gen.gen_enrollments(spark, t["students"], t["courses"], 500, SEED)


def gen_student_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return gen.gen_student_clubs(spark, read_table(spark, data_dir, "students"), 70, 15, SEED)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return noise.sample_exact(read_table(spark, data_dir, "students"), "student_id", 0.10, SEED)


def inject_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    students = read_table(spark, data_dir, "students")
    return noise.inject_padding(students, "student_id", "name", 0.10, 2, SEED).select("student_id", "name")


def inject_case(spark: SparkSession, data_dir: str) -> DataFrame:
    students = read_table(spark, data_dir, "students")
    return noise.inject_case(students, "student_id", "name", 1.0, SEED).select("student_id", "name")


def inject_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    students = read_table(spark, data_dir, "students")
    return noise.inject_emails(students, "student_id", frac=0.5, p_no_at=0.6, seed=SEED).select(
        "student_id", "email"
    )
