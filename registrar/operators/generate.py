"""Seeded synthetic university tables of any size.

Every random choice is a keyed hash of (seed, purpose, row key), so the same
seed gives the same rows under any partitioning, any number of executors and
any retry. Picking "a uniform element of a table" means numbering the table
0..N-1 (``dense_number``, bucketed) and joining on a drawn index, so no
vocabulary is ever collected to the driver or into one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions.keyed_random import uniform
from registrar.functions.text import normalize_name
from registrar.operators.numbering import dense_number, range_bucket, top_k_per_group

DEFAULT_LABEL = "registrar export"
_BUCKET = 1 << 20
_DRAW_BUCKETS = 1 << 10


def numbered(df: DataFrame, value_col: str, index_col: str = "idx") -> DataFrame:
    """Distinct values of ``value_col`` numbered 0..N-1 in a hash order.

    The hash order spreads values evenly over numbering buckets.
    """
    values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    values = values.withColumn("_h", F.pmod(F.xxhash64(F.col(value_col)), F.lit(1 << 40)))
    return dense_number(
        values, [F.col("_h"), F.col(value_col)], F.floor(F.col("_h") / F.lit(1 << 24)), index_col, start=0
    ).drop("_h")


def numbered_ids(df: DataFrame, id_col: str, index_col: str = "idx") -> DataFrame:
    """Distinct ids numbered 0..N-1 in id order."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return dense_number(ids, [F.col(id_col)], range_bucket(df, id_col), index_col, start=0)


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def draw_from(
    draws: DataFrame, table: DataFrame, value_col: str, seed: int, tag: str, key: Column, out_col: str
) -> DataFrame:
    """Give each draw a uniformly chosen ``value_col`` of ``table`` (numbered by ``numbered``)."""
    size = _count(table)
    picked = draws.withColumn("_pick", F.floor(uniform(seed, tag, key) * size).cast("long"))
    return (
        picked.join(table.select(F.col("idx").alias("_pick"), F.col(value_col).alias(out_col)), "_pick")
        .drop("_pick")
    )


def name_vocabulary(students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Given names and family names taken from the words of students' names.

    Given names are first words and family names last words of the
    normalized names. Each is numbered 0..N-1 for uniform draws.
    """
    words = students.select(F.split(normalize_name(F.col("name")), " ").alias("w")).where(
        F.size("w") >= 2
    )
    given = numbered(words.select(F.element_at("w", 1).alias("word")), "word")
    family = numbered(words.select(F.element_at("w", -1).alias("word")), "word")
    return given, family


def _names(draws: DataFrame, key: str, given: DataFrame, family: DataFrame, seed: int, tag: str) -> DataFrame:
    with_given = draw_from(draws, given, "word", seed, f"{tag}:given", F.col(key), "_given")
    with_both = draw_from(with_given, family, "word", seed, f"{tag}:family", F.col(key), "_family")
    return with_both.withColumn("name", F.concat_ws(" ", "_given", "_family")).drop("_given", "_family")


def gen_departments(
    names: DataFrame, n: int = 20, seed: int = 1, label: str = DEFAULT_LABEL
) -> DataFrame:
    """min(n, V) departments drawn without replacement from the names in ``names``.

    Ids 1..n with no gap, no head yet.
    """
    vocab = names.select("name").where(F.col("name").isNotNull()).distinct()
    drawn = vocab.withColumn("_u", uniform(seed, "department", F.col("name")))
    ranked = dense_number(drawn, [F.col("_u"), F.col("name")], F.floor(F.col("_u") * _DRAW_BUCKETS), "department_id")
    return ranked.where(F.col("department_id") <= n).select(
        "department_id",
        "name",
        F.lit(None).cast("long").alias("head_of_department"),
        F.lit(label).alias("student_fullname"),
    )


def gen_courses(
    departments: DataFrame,
    catalogue: DataFrame,
    k: int = 20,
    seed: int = 1,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Up to k course names per department, drawn without replacement.

    ``catalogue`` has (department_id, course_name): the names a department
    may offer. Course ids run 1, 2, ... over all rows (department order, then
    draw order); credits are uniform in 1..10 as deliberate noise.
    """
    offered = (
        catalogue.select("department_id", "course_name")
        .where(F.col("course_name").isNotNull())
        .distinct()
        .join(departments.select("department_id"), "department_id", "left_semi")
        .withColumn("_u", uniform(seed, "course", F.col("department_id"), F.col("course_name")))
    )
    drawn = top_k_per_group(offered, ["department_id"], [F.col("_u"), F.col("course_name")], k, "_rank")
    numbered_courses = dense_number(
        drawn, [F.col("department_id"), F.col("_rank")], F.col("department_id"), "course_id"
    )
    credits = (F.floor(uniform(seed, "credits", F.col("department_id"), F.col("course_name")) * 10) + 1).cast("int")
    return numbered_courses.select(
        "course_id",
        "course_name",
        credits.alias("credits"),
        "department_id",
        F.lit(label).alias("student_fullname"),
    )


def gen_professors(
    spark: SparkSession,
    departments: DataFrame,
    given: DataFrame,
    family: DataFrame,
    n: int = 30,
    seed: int = 1,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Exactly n professors with random names and a uniform department; no email."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("professor_id"))
    named = _names(ids, "professor_id", given, family, seed, "professor")
    with_dept = draw_from(
        named,
        numbered_ids(departments, "department_id").withColumnRenamed("department_id", "v"),
        "v",
        seed,
        "professor:department",
        F.col("professor_id"),
        "department_id",
    )
    return with_dept.select(
        "professor_id",
        "name",
        "department_id",
        F.lit(None).cast("string").alias("email"),
        F.lit(label).alias("student_fullname"),
    )


def assign_heads(
    departments: DataFrame, professors: DataFrame, p: float = 0.8, seed: int = 1
) -> DataFrame:
    """(department_id, head_of_department): with probability p one of its own professors.

    Each professor of the department is equally likely; a department without
    professors gets NULL. One aggregate per department, no per-department scan.
    """
    pick = professors.groupBy("department_id").agg(
        F.min_by(
            F.col("professor_id"),
            F.struct(uniform(seed, "head", F.col("professor_id")), F.col("professor_id")),
        ).alias("_pick")
    )
    headed = uniform(seed, "headed", F.col("department_id")) < F.lit(p)
    return departments.select("department_id").join(pick, "department_id", "left").select(
        "department_id", F.when(headed, F.col("_pick")).cast("long").alias("head_of_department")
    )


def gen_students(
    spark: SparkSession,
    given: DataFrame,
    family: DataFrame,
    n: int = 200,
    as_of: dt.date = dt.date(2026, 9, 1),
    seed: int = 1,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Exactly n students with random names and an age of 18 to 25 on ``as_of``.

    The birth date is uniform over the days after as_of minus 26 years and no
    later than as_of minus 18 years. Emails are empty.
    """
    ids = spark.range(1, n + 1).select(F.col("id").alias("student_id"))
    named = _names(ids, "student_id", given, family, seed, "student")
    as_of_col = F.lit(as_of)
    earliest = F.date_add(F.add_months(as_of_col, -26 * 12), 1)
    latest = F.add_months(as_of_col, -18 * 12)
    span = F.datediff(latest, earliest) + 1
    offset = F.floor(uniform(seed, "dob", F.col("student_id")) * span).cast("int")
    return named.select(
        "student_id",
        "name",
        F.lit(None).cast("string").alias("email"),
        F.date_add(earliest, offset).alias("dob"),
        F.lit(label).alias("student_fullname"),
    )


def gen_enrollments(
    spark: SparkSession,
    students: DataFrame,
    courses: DataFrame,
    draws: int = 500,
    seed: int = 1,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Random (student, course, semester) draws; a repeated triple keeps its first draw.

    Kept draws are numbered 1, 2, ... in draw order. 30% have no grade; the
    others are uniform over 0.00-100.00 in hundredths.
    """
    draw = spark.range(draws).select(F.col("id").alias("draw"))
    with_student = draw_from(
        draw,
        numbered_ids(students, "student_id").withColumnRenamed("student_id", "v"),
        "v",
        seed,
        "enrollment:student",
        F.col("draw"),
        "student_id",
    )
    with_course = draw_from(
        with_student,
        numbered_ids(courses, "course_id").withColumnRenamed("course_id", "v"),
        "v",
        seed,
        "enrollment:course",
        F.col("draw"),
        "course_id",
    )
    semester = (F.floor(uniform(seed, "enrollment:semester", F.col("draw")) * 4) + 1).cast("int")
    first = (
        with_course.withColumn("semester", semester)
        .groupBy("student_id", "course_id", "semester")
        .agg(F.min("draw").alias("draw"))
    )
    ids = dense_number(first, [F.col("draw")], F.floor(F.col("draw") / F.lit(_BUCKET)), "enrollment_id")
    hundredths = F.floor(uniform(seed, "enrollment:grade", F.col("draw")) * 10001)
    grade = F.when(
        uniform(seed, "enrollment:graded", F.col("draw")) < F.lit(0.3), F.lit(None)
    ).otherwise((hundredths / F.lit(100)).cast("decimal(5,2)"))
    return ids.select(
        "enrollment_id",
        "student_id",
        "course_id",
        "semester",
        grade.cast("decimal(5,2)").alias("grade"),
        F.lit(label).alias("student_fullname"),
    )


def gen_clubs(
    club_names: DataFrame,
    words: DataFrame,
    n: int = 15,
    seed: int = 1,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """min(n, V) clubs drawn from ``club_names`` (club_name), each with a sentence.

    The description has 6 to 14 words (about ten) drawn from ``words`` (word),
    starting with a capital and ending with a full stop.
    """
    vocab = club_names.select("club_name").where(F.col("club_name").isNotNull()).distinct()
    drawn = vocab.withColumn("_u", uniform(seed, "club", F.col("club_name")))
    ranked = dense_number(drawn, [F.col("_u"), F.col("club_name")], F.floor(F.col("_u") * _DRAW_BUCKETS), "club_id")
    clubs = ranked.where(F.col("club_id") <= n).drop("_u")
    length = F.floor(uniform(seed, "club:length", F.col("club_id")) * 9).cast("int") + 6
    positions = clubs.select("club_id", F.explode(F.sequence(F.lit(1), length)).alias("pos"))
    vocab_words = numbered(words, "word")
    chosen = draw_from(
        positions, vocab_words, "word", seed, "club:word", F.concat_ws(":", "club_id", "pos"), "word"
    )
    sentence = chosen.groupBy("club_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "word"))), lambda s: s["word"]), " ")
        .alias("_text")
    )
    description = F.concat(
        F.upper(F.substr(F.col("_text"), F.lit(1), F.lit(1))), F.lower(F.substr(F.col("_text"), F.lit(2))), F.lit(".")
    )
    return clubs.join(sentence, "club_id", "left").select(
        "club_id", "club_name", description.alias("description"), F.lit(label).alias("student_fullname")
    )


def gen_student_clubs(
    spark: SparkSession,
    students: DataFrame,
    draws: int = 70,
    clubs: int = 15,
    seed: int = 1,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Random (student, club) memberships; a repeated pair is dropped."""
    draw = spark.range(draws).select(F.col("id").alias("draw"))
    with_student = draw_from(
        draw,
        numbered_ids(students, "student_id").withColumnRenamed("student_id", "v"),
        "v",
        seed,
        "membership:student",
        F.col("draw"),
        "student_id",
    )
    club = (F.floor(uniform(seed, "membership:club", F.col("draw")) * clubs) + 1).cast("long")
    return (
        with_student.withColumn("club_id", club)
        .select("student_id", "club_id")
        .distinct()
        .withColumn("student_fullname", F.lit(label))
    )


def exact_count_for(fraction: float, n: Column) -> Column:
    """round(fraction * n) with halves to even, computed exactly in decimal."""
    return F.bround(F.lit(Decimal(repr(float(fraction)))) * n.cast("decimal(38,0)"), 0).cast("long")
