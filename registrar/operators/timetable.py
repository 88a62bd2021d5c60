"""Exam slots without clashes.

Two courses of a semester clash if a student has both. Courses are placed in a
fixed order, those with most clashes first, each in the first slot that no
clashing course before it has taken. So no exam could move to an earlier slot,
and the timetable depends on the enrollments alone, not on how they are stored.

Placing is done in blocks of courses, all semesters side by side. What the
earlier blocks mean for a course comes down to the set of slots they deny it,
so one step holds a block's courses and the clashes among them, never a whole
semester's clashes. A student's courses become pairs before they are merged:
the clashes themselves are the largest thing here, and equal sets of courses
count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import fresh_dir, materialize

BLOCK = 10_000  # courses of a semester placed in one step, at most
CLASHES = 2_000_000  # clashes of these courses, at most, unless one course alone has more


def course_clashes(enrollments: DataFrame) -> DataFrame:
    """Each (``semester``, ``course_id``) with every ``other`` course that shares a student with it."""
    sets = (
        enrollments.groupBy("semester", "student_id")
        .agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
        .where(F.size("courses") > 1)
        .select("semester", "courses")
        .distinct()
    )
    return (
        sets.select("semester", F.explode("courses").alias("course_id"), "courses")
        .select("semester", "course_id", F.explode("courses").alias("other"))
        .where("course_id <> other")
        .distinct()
    )


def _first_free(taken: Column) -> Column:
    """The smallest number from 1 that is not in the array ``taken``."""
    return F.array_min(F.array_except(F.sequence(F.lit(1), F.size(taken) + 1), taken))


def _place(slots: Column, course: Column) -> Column:
    """``slots`` of a block's earlier courses, and the slot of the next ``course``."""
    beside = F.transform(course["beside"], lambda seat: F.element_at(slots, seat))
    return F.concat(slots, F.array(_first_free(F.array_union(course["denied"], beside))))


def exam_timetable(enrollments: DataFrame, block: int = BLOCK, most_clashes: int = CLASHES) -> DataFrame:
    """The exam ``slot`` of each course with enrollments in a semester.

    Also gives its number of ``students`` and of ``clashes``. Rows without a
    student, course or semester don't count; repeated rows count once.
    """
    rows = enrollments.select("semester", "student_id", "course_id").dropna().distinct()
    clashes = materialize(course_clashes(rows))
    sizes = rows.groupBy("semester", "course_id").agg(F.count("*").alias("students"))
    degrees = clashes.groupBy("semester", "course_id").agg(F.count("*").alias("clashes"))
    order = Window.partitionBy("semester").orderBy(F.desc("clashes"), "course_id")
    # A full block is worth block * most_clashes, by its courses or by their clashes.
    worth = F.greatest(F.lit(most_clashes).cast("long"), F.col("clashes") * block)
    before = F.coalesce(F.sum(worth).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    courses = materialize(
        sizes.join(degrees, ["semester", "course_id"], "left")
        .fillna(0, ["clashes"])
        .withColumn("block", F.floor(before / (block * most_clashes)).cast("int"))
        .withColumn("seat", F.row_number().over(Window.partitionBy("semester", "block").orderBy(F.desc("clashes"), "course_id")))
    )
    spots = courses.select("semester", "course_id", "block", "seat")
    others = courses.select(
        "semester", F.col("course_id").alias("other"), F.col("block").alias("other_block"), F.col("seat").alias("other_seat")
    )
    # Each clash is needed once: when the later of its two courses is placed.
    # Stored by block, so that a step reads no other block's clashes.
    folder = fresh_dir(enrollments.sparkSession, "exam-clashes")
    pairs = (
        clashes.join(spots, ["semester", "course_id"])
        .join(others, ["semester", "other"])
        .where("other_block < block OR (other_block = block AND other_seat < seat)")
    )
    pairs.repartition("block", "semester").write.partitionBy("block").parquet(folder)
    earlier = enrollments.sparkSession.read.schema(pairs.schema).parquet(folder)
    placed = []
    for number in sorted(row[0] for row in courses.select("block").distinct().collect()):
        placed.append(materialize(_place_block(spots, earlier, placed, number)))
    if not placed:
        return courses.withColumn("slot", F.lit(0)).select("semester", "course_id", "students", "clashes", "slot")
    slots = reduce(DataFrame.unionByName, placed)
    return courses.join(slots, ["semester", "course_id"]).select("semester", "course_id", "students", "clashes", "slot")


def _place_block(spots: DataFrame, earlier: DataFrame, placed: list[DataFrame], number: int) -> DataFrame:
    """The slots of block ``number``, given those of all blocks before it."""
    key = ["semester", "seat"]
    ahead = earlier.where(F.col("block") == number)
    beside = ahead.where(F.col("other_block") == number).groupBy(*key).agg(F.collect_list("other_seat").alias("beside"))
    rows = spots.where(F.col("block") == number).join(beside, key, "left")
    none = F.array().cast("array<int>")
    denied = none
    if placed:
        known = reduce(DataFrame.unionByName, placed).withColumnRenamed("course_id", "other")
        taken = ahead.where(F.col("other_block") < number).join(known, ["semester", "other"])
        rows = rows.join(taken.groupBy(*key).agg(F.collect_set("slot").alias("denied")), key, "left")
        denied = F.coalesce("denied", none)
    course = F.struct("seat", "course_id", denied.alias("denied"), F.coalesce("beside", none).alias("beside"))
    together = rows.groupBy("semester").agg(F.sort_array(F.collect_list(course)).alias("courses"))
    slots = F.aggregate("courses", none, _place)
    return together.select("semester", F.inline(F.arrays_zip(F.col("courses.course_id").alias("course_id"), slots.alias("slot"))))
