"""The university reports: department statistics, student ranking, credit
pivot and top courses, plus table previews and the high-grade listing.

Every function takes DataFrames and returns a DataFrame. All are lazy but
``student_ranking``, which computes its means when called.

Design notes for large inputs:

* Department statistics are pre-aggregated per branch (courses, enrollments,
  professors) before meeting the departments table, instead of the five-way
  fan-out join followed by distinct counts. Each branch shrinks to one row per
  course or department before any join, so no join multiplies rows and no
  ``Expand`` of several distinct counts is needed.
* Means are exact: integer sums of hundredths divided once.
* The student ranking aggregates to one row per (department, student) first
  (checkpointed, as the ranking reads it three times) and ranks distinct mean
  values in value-range buckets, so no sorted window holds a whole large
  department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import (
    ALLOWED_CREDITS,
    exact_mean_of_hundredths,
    exact_ratio,
    hundredths,
)
from registrar.operators.numbering import dense_rank_by_value
from registrar.session import materialize

DEPARTMENT_STATS_COLUMNS = (
    "department_id",
    "department_name",
    "nb_students",
    "nb_professors",
    "nb_courses",
    "avg_credits",
    "avg_grade",
)


def _course_enrollment_totals(enrollments: DataFrame) -> DataFrame:
    """Per course: all rows, graded rows and the sum of grade hundredths."""
    return enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("grade").alias("n_graded"),
        F.sum(hundredths(F.col("grade"))).alias("grade_hundredths"),
    )


def _department_course_totals(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    per_course = courses.select("course_id", "credits", "department_id").join(
        _course_enrollment_totals(enrollments), "course_id", "left"
    )
    weight = F.greatest(F.coalesce(F.col("n_rows"), F.lit(0)), F.lit(1))
    has_credits = F.col("credits").isNotNull()
    return per_course.groupBy("department_id").agg(
        F.count_distinct("course_id").alias("nb_courses"),
        F.sum(F.when(has_credits, F.col("credits") * weight)).alias("credit_weighted"),
        F.sum(F.when(has_credits, weight)).alias("credit_weight"),
        F.sum("grade_hundredths").alias("grade_hundredths"),
        F.sum("n_graded").alias("n_graded"),
    )


def _department_student_counts(
    courses: DataFrame, enrollments: DataFrame, students: DataFrame, approximate: bool
) -> DataFrame:
    pairs = (
        enrollments.select("student_id", "course_id")
        .join(courses.select("course_id", "department_id"), "course_id")
        .select("department_id", "student_id")
    )
    known = pairs.join(students.select("student_id"), "student_id", "left_semi")
    if approximate:
        return known.groupBy("department_id").agg(_approx_distinct("student_id").alias("nb_students"))
    return (
        known.distinct()
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("nb_students"))
    )


def _approx_distinct(col: str):
    # HLL sketch in exact (list/set) mode for small counts, ~0.8% error above.
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, 14))).cast("long")


def department_stats(
    departments: DataFrame,
    professors: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    enrollments: DataFrame,
    approximate: bool = False,
) -> DataFrame:
    """One row per department, empty ones included.

    nb_students counts distinct known students enrolled in the department's
    courses; nb_professors and nb_courses count distinct ids; avg_credits
    weights each course by max(1, its enrollment rows); avg_grade averages
    every non-NULL grade of the department's courses. With ``approximate``
    the three counts come from HyperLogLog sketches.
    """
    course_totals = _department_course_totals(courses, enrollments)
    if approximate:
        course_totals = course_totals.drop("nb_courses").join(
            courses.groupBy("department_id").agg(_approx_distinct("course_id").alias("nb_courses")),
            "department_id",
            "left",
        )
        professor_counts = professors.groupBy("department_id").agg(
            _approx_distinct("professor_id").alias("nb_professors")
        )
    else:
        professor_counts = professors.groupBy("department_id").agg(
            F.count_distinct("professor_id").alias("nb_professors")
        )
    student_counts = _department_student_counts(courses, enrollments, students, approximate)
    joined = (
        departments.select("department_id", F.col("name").alias("department_name"))
        .join(course_totals, "department_id", "left")
        .join(professor_counts, "department_id", "left")
        .join(student_counts, "department_id", "left")
    )
    return joined.select(
        "department_id",
        "department_name",
        F.coalesce("nb_students", F.lit(0)).cast("long").alias("nb_students"),
        F.coalesce("nb_professors", F.lit(0)).cast("long").alias("nb_professors"),
        F.coalesce("nb_courses", F.lit(0)).cast("long").alias("nb_courses"),
        exact_ratio(F.col("credit_weighted"), F.col("credit_weight")).alias("avg_credits"),
        exact_mean_of_hundredths(F.col("grade_hundredths"), F.col("n_graded")).alias("avg_grade"),
    )


def student_ranking(students: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Mean grade per (department, student) with a dense rank in the department.

    Only graded enrollments of known students and known courses count; every
    such row counts in the mean (repeats and retakes too), while nb_courses
    counts distinct courses. Equal means share a rank, without gaps.
    """
    per_course = (
        enrollments.where(F.col("grade").isNotNull())
        .groupBy("student_id", "course_id")
        .agg(
            F.sum(hundredths(F.col("grade"))).alias("grade_hundredths"),
            F.count(F.lit(1)).alias("n_graded"),
        )
    )
    per_department = (
        per_course.join(courses.select("course_id", "department_id"), "course_id")
        .groupBy("department_id", "student_id")
        .agg(
            F.sum("grade_hundredths").alias("grade_hundredths"),
            F.sum("n_graded").alias("n_graded"),
            F.count(F.lit(1)).alias("nb_courses"),
        )
        .withColumn("avg_grade", exact_mean_of_hundredths(F.col("grade_hundredths"), F.col("n_graded")))
    )
    # One row per (department, student); the ranking reads it three times, so
    # it is computed once and checkpointed.
    named = materialize(
        per_department.join(students.select("student_id", F.col("name").alias("student_name")), "student_id")
    )
    # Means lie in 0..100: buckets of a tenth of a grade point.
    ranked = dense_rank_by_value(
        named, ["department_id"], "avg_grade", "rank_in_dept", bucket=F.floor(F.col("avg_grade") * 10)
    )
    return ranked.select(
        "department_id",
        "student_id",
        "student_name",
        "avg_grade",
        F.col("nb_courses").cast("long").alias("nb_courses"),
        F.col("rank_in_dept").cast("int").alias("rank_in_dept"),
    )


def credit_pivot(departments: DataFrame, courses: DataFrame, credits=ALLOWED_CREDITS) -> DataFrame:
    """Course counts per department name (merged by exact name) and credit value.

    Courses of unknown departments drop out; other credit values and NULL
    credits are not counted; a department without courses has no row.
    """
    named = courses.select("department_id", "credits").join(
        departments.select("department_id", F.col("name").alias("department_name")), "department_id"
    )
    pivoted = named.groupBy("department_name").pivot("credits", list(credits)).count()
    return pivoted.select(
        "department_name",
        *[F.coalesce(F.col(str(c)), F.lit(0)).cast("long").alias(f"credits_{c}") for c in credits],
    )


def top_courses(
    departments: DataFrame,
    courses: DataFrame,
    enrollments: DataFrame,
    k: int = 5,
    min_graded: int = 3,
) -> DataFrame:
    """The k courses with the best exact mean grade, at least ``min_graded`` graded rows.

    Equal means are broken by the lower course_id. Courses of unknown
    departments are left out.
    """
    per_course = (
        enrollments.where(F.col("grade").isNotNull())
        .groupBy("course_id")
        .agg(
            F.sum(hundredths(F.col("grade"))).alias("grade_hundredths"),
            F.count(F.lit(1)).alias("nb_enrollments"),
        )
        .where(F.col("nb_enrollments") >= min_graded)
    )
    described = per_course.join(
        courses.select("course_id", "course_name", "department_id"), "course_id"
    ).join(
        departments.select("department_id", F.col("name").alias("department_name")), "department_id"
    )
    return (
        described.select(
            "course_id",
            "course_name",
            "department_name",
            exact_mean_of_hundredths(F.col("grade_hundredths"), F.col("nb_enrollments")).alias("avg_grade"),
            F.col("nb_enrollments").cast("long").alias("nb_enrollments"),
        )
        .orderBy(F.col("avg_grade").desc(), F.col("course_id").asc())
        .limit(k)
    )


def semester_grade_summary(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Grading progress per (department, semester).

    Counts enrollment rows of the department's courses, graded and not yet
    graded, and the exact mean of the graded ones. Enrollments of unknown
    courses are left out; exact repeats count, as in the other reports.
    """
    per_course = enrollments.groupBy("course_id", "semester").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("grade").alias("n_graded"),
        F.sum(hundredths(F.col("grade"))).alias("grade_hundredths"),
    )
    per_department = (
        per_course.join(courses.select("course_id", "department_id"), "course_id")
        .groupBy("department_id", "semester")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_graded").alias("n_graded"),
            F.sum("grade_hundredths").alias("grade_hundredths"),
        )
    )
    return per_department.select(
        "department_id",
        "semester",
        F.col("n_graded").cast("long").alias("graded"),
        (F.col("n_rows") - F.col("n_graded")).cast("long").alias("ungraded"),
        exact_mean_of_hundredths(F.col("grade_hundredths"), F.col("n_graded")).alias("avg_grade"),
    )


def preview(df: DataFrame, key: str, n: int = 50, newest_first: bool = False) -> DataFrame:
    """The first ``n`` rows by ``key`` (the last ``n`` with ``newest_first``)."""
    order = F.col(key).desc() if newest_first else F.col(key).asc()
    return df.orderBy(order).limit(n)


def student_transcript(
    students: DataFrame, enrollments: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """Every enrollment of a known student, with the names of its course and department.

    Repeated rows of one enrollment count once. Unknown courses and
    departments leave their names NULL.
    """
    named_courses = courses.join(
        departments.select("department_id", F.col("name").alias("department_name")), "department_id", "left"
    ).select("course_id", "course_name", "department_name")
    return (
        enrollments.select("enrollment_id", "student_id", "course_id", "semester", "grade")
        .distinct()
        .join(students.select("student_id", F.col("name").alias("student_name")), "student_id")
        .join(named_courses, "course_id", "left")
        .select(
            "student_id",
            "student_name",
            "enrollment_id",
            "semester",
            "course_id",
            "course_name",
            "department_name",
            "grade",
        )
    )


def student_credits(students: DataFrame, courses: DataFrame, enrollments: DataFrame, pass_mark: int = 50) -> DataFrame:
    """Credits each student has earned and still has open, and the mean grade weighted by credits.

    A course is passed with a grade of at least ``pass_mark`` in any semester,
    and open if it isn't passed and some enrollment in it has no grade yet. Each
    counts once, but every graded enrollment counts in the mean. Enrollments in
    unknown courses, or in courses without credits, play no part.
    """
    taken = enrollments.groupBy("student_id", "course_id").agg(
        F.coalesce(F.max("grade") >= pass_mark, F.lit(False)).alias("passed"),
        F.count("grade").alias("graded"),
        F.count_if(F.col("grade").isNull()).alias("ungraded"),
        F.coalesce(F.sum((F.col("grade") * 100).cast("long")), F.lit(0)).alias("hundredths"),
    )
    credits = courses.where(F.col("credits").isNotNull()).select("course_id", F.col("credits").cast("long").alias("credits"))
    per_student = (
        taken.join(credits, "course_id")
        .groupBy("student_id")
        .agg(
            F.sum(F.when(F.col("passed"), F.col("credits"))).alias("earned"),
            F.sum(F.when(~F.col("passed") & (F.col("ungraded") > 0), F.col("credits"))).alias("open"),
            F.sum(F.col("credits") * F.col("hundredths")).alias("weighted"),
            F.sum(F.col("credits") * F.col("graded")).alias("weights"),
        )
    )
    return students.join(per_student, "student_id", "left").select(
        "student_id",
        F.col("name").alias("student_name"),
        F.coalesce("earned", F.lit(0)).alias("credits_earned"),
        F.coalesce("open", F.lit(0)).alias("credits_open"),
        F.when(F.col("weights") > 0, F.col("weighted") / (F.col("weights") * 100)).alias("weighted_mean"),
    )


def high_grades(enrollments: DataFrame, above: float = 80) -> DataFrame:
    """Enrollment rows graded strictly above ``above``; NULL grades drop out."""
    return enrollments.where(F.col("grade") > F.lit(above).cast("decimal(5,2)"))


# Reference SQL (DuckDB) over the raw tables, used to test the reports above.
CREDIT_PIVOT_SQL = """
SELECT d.name AS department_name,
       COUNT(*) FILTER (WHERE c.credits = 1) AS credits_1,
       COUNT(*) FILTER (WHERE c.credits = 3) AS credits_3,
       COUNT(*) FILTER (WHERE c.credits = 6) AS credits_6,
       COUNT(*) FILTER (WHERE c.credits = 8) AS credits_8
FROM departments d
JOIN courses c ON c.department_id = d.department_id
GROUP BY d.name
"""

HIGH_GRADES_SQL = "SELECT * FROM enrollments WHERE grade > 80"

SEMESTER_GRADE_SUMMARY_SQL = """
SELECT c.department_id, e.semester,
       COUNT(e.grade) AS graded,
       COUNT(*) - COUNT(e.grade) AS ungraded,
       CAST(CAST(SUM(CAST(e.grade * 100 AS BIGINT)) AS BIGINT) AS DOUBLE)
           / CAST(COUNT(e.grade) * 100 AS DOUBLE) AS avg_grade
FROM enrollments e
JOIN courses c ON c.course_id = e.course_id
GROUP BY c.department_id, e.semester
"""

PREVIEW_STUDENTS_SQL = "SELECT * FROM students ORDER BY student_id LIMIT 50"
PREVIEW_PROFESSORS_SQL = "SELECT * FROM professors ORDER BY professor_id LIMIT 50"
PREVIEW_DEPARTMENTS_SQL = "SELECT * FROM departments ORDER BY department_id LIMIT 50"
PREVIEW_COURSES_SQL = "SELECT * FROM courses ORDER BY course_id LIMIT 50"
PREVIEW_CLUBS_SQL = "SELECT * FROM clubs ORDER BY club_id LIMIT 50"
PREVIEW_LATEST_ENROLLMENTS_SQL = "SELECT * FROM enrollments ORDER BY enrollment_id DESC LIMIT 50"

STUDENT_TRANSCRIPT_SQL = """
SELECT DISTINCT s.student_id, s.name AS student_name, e.enrollment_id, e.semester, e.course_id,
       c.course_name, d.name AS department_name, e.grade
FROM students s
JOIN enrollments e ON e.student_id = s.student_id
LEFT JOIN courses c ON c.course_id = e.course_id
LEFT JOIN departments d ON d.department_id = c.department_id
"""
