"""Course grades as an average student would get them.

A grade is explained as m + a + b, where m is common to all, a belongs to the
student and b to the course: the values with the least squared error, plus
``PENALTY`` times the squares of all a and b, which keeps the effects of
students and courses with few grades small.

For given course effects the best student effects follow at once, so only m
and one number per course are searched for, by conjugate gradients. A step
sends the current direction along the (student, course) pairs to the students
and back, as two joins and two aggregations; what reaches the driver is a few
sums. The steps needed depend on how students mix courses, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import exact_mean_of_hundredths, hundredths
from registrar.session import materialize

PENALTY = 5.0
PRECISION = 1e-9  # of the remaining error, as a share of the first one
STEPS = 500


def fair_course_grades(students: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per course with grades of known students: their number, mean and fair grade.

    Rows without a grade and rows of unknown students or courses don't count.
    """
    pairs = (
        enrollments.where("grade IS NOT NULL")
        .groupBy("student_id", "course_id")
        .agg(F.count("*").alias("n"), F.sum(hundredths(F.col("grade"))).alias("total"))
        .join(students.select("student_id"), "student_id", "left_semi")
        .join(courses.select("course_id"), "course_id", "left_semi")
    )
    pairs = materialize(pairs)
    rows, total = pairs.agg(F.sum("n"), F.sum("total")).first()
    mean = total / rows / 100 if rows else 0.0
    # Grades count from their mean on, which leaves less to round.
    per_student = pairs.groupBy("student_id").agg(
        F.sum("n").alias("of_student"), (F.sum("total") / 100 - F.sum("n") * mean).alias("above")
    )
    weight = F.lit(1.0) / (F.col("of_student") + PENALTY)
    start = materialize(
        pairs.join(per_student, "student_id")
        .groupBy("course_id")
        .agg(
            F.sum("n").alias("graded"),
            F.sum("total").alias("total"),
            (F.sum("total") / 100 - F.sum("n") * mean - F.sum(F.col("n") * F.col("above") * weight)).alias("error"),
            (F.sum("n") + PENALTY - F.sum(F.col("n") * F.col("n") * weight)).alias("scale"),
        )
    )
    effects, common = _solve(pairs, start)
    return effects.join(courses.select("course_id", "course_name"), "course_id").select(
        "course_id",
        "course_name",
        "graded",
        exact_mean_of_hundredths(F.col("total"), F.col("graded")).alias("mean_grade"),
        (F.col("effect") + mean + common).alias("fair_grade"),
    )


def _along_pairs(pairs: DataFrame, state: DataFrame, common: float) -> DataFrame:
    """``state`` with ``left``: what a course's ``way`` leaves after students have taken their part."""
    step = F.col("way") + common
    taken = (
        pairs.join(state.select("course_id", "way"), "course_id")
        .groupBy("student_id")
        .agg((F.sum(F.col("n") * step) / (F.sum("n") + PENALTY)).alias("taken"))
    )
    back = pairs.join(taken, "student_id").groupBy("course_id").agg(F.sum(F.col("n") * F.col("taken")).alias("back"))
    return state.join(back, "course_id").withColumn("left", F.col("graded") * step - F.col("back")).drop("back")


def _solve(pairs: DataFrame, start: DataFrame) -> tuple[DataFrame, float]:
    """The courses' effects as column ``effect`` of ``start``, and the correction of the common mean."""
    remaining = F.col("error") * F.col("error") / F.col("scale")
    error, size, scale = start.agg(F.sum("error"), F.sum(remaining), F.sum("graded")).first()
    state = start.withColumn("effect", F.lit(0.0)).withColumn("way", F.col("error") / F.col("scale"))
    if not scale:
        return state, 0.0
    common, way = 0.0, error / scale
    size = first = size + error * error / scale
    for _ in range(STEPS):
        if size <= PRECISION**2 * first:
            return state, common
        turned = F.col("left") + PENALTY * F.col("way")
        state = materialize(_along_pairs(pairs, state, way).withColumn("turned", turned))
        left, along = state.agg(F.sum("left"), F.sum(F.col("way") * F.col("turned"))).first()
        length = size / (along + way * left)
        common, error = common + length * way, error - length * left
        rest = F.col("error") - length * F.col("turned")
        state = state.withColumn("effect", F.col("effect") + length * F.col("way")).withColumn("error", rest)
        before, size = size, error * error / scale + state.agg(F.sum(remaining)).first()[0]
        way = error / scale + size / before * way
        onwards = F.col("error") / F.col("scale") + size / before * F.col("way")
        state = state.withColumn("way", onwards).drop("left", "turned")
    raise RuntimeError(f"fair grades did not settle in {STEPS} steps")
