"""Cleaning rules for the raw university tables.

* names: white space collapsed, trimmed, each word capitalised;
* e-mails: trimmed, lower-cased, kept only when well formed, and missing ones
  rebuilt from the name with a collision-free suffix;
* duplicates: rows describing the same person or course are mapped to the
  lowest id, children are repointed, then merged;
* credits: mapped to the nearest allowed value.

Grouping by a key is always an aggregate followed by a join back, never a
window partitioned by that key: partial aggregation keeps a very common key
(one name shared by many rows) from landing whole in one task, and adaptive
execution splits the skewed side of the join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import harmonized_credits
from registrar.functions.text import (
    clean_email,
    collapse_spaces,
    email_slug,
    name_key,
    normalize_name,
    simple_lower,
)
from registrar.session import materialize

STUDENT_DOMAIN = "uni.example"
PROFESSOR_DOMAIN = "staff.uni.example"
# A slug, and an id after an underscore that may be repeated.
_SUFFIXED = r"^([a-z0-9.]+)(?:_(-?[0-9]+)(?:_\2)*)?$"


def normalize_names(df: DataFrame, col: str = "name") -> DataFrame:
    """Replace ``col`` with its normalized form (blank becomes NULL)."""
    return df.withColumn(col, normalize_name(F.col(col)))


def nullify_invalid_emails(df: DataFrame, col: str = "email") -> DataFrame:
    """Trim and lower-case ``col``; malformed addresses become NULL."""
    return df.withColumn(col, clean_email(F.col(col)))


def regenerate_emails(
    df: DataFrame,
    id_col: str,
    domain: str,
    name_col: str = "name",
    email_col: str = "email",
) -> DataFrame:
    """Give every row without an address one built from its (normalized) name.

    Addresses that are there already never change. The local part of a built
    one is the name's slug, or ``user<id>`` when the slug is empty. If another
    row keeps that address, or a lower id is built to it, ``_<id>`` goes before
    the ``@``, as often as it takes to find an address that no row keeps.
    """
    row_id = F.col(id_col).cast("string")
    slug = F.coalesce(email_slug(F.col(name_col)), F.concat(F.lit("user"), row_id))
    rows = df.withColumn("_slug", F.when(F.col(email_col).isNull(), slug)).withColumn("_suffix", row_id)
    # Read three times below, and cleaning names and addresses costs more than reading them.
    rows = materialize(rows)
    local, at_domain = F.substring_index(F.col(email_col), "@", 1), F.lit(f"@{domain}")
    # A slug holds no underscore, so a kept address can only be in the way if it
    # is a slug followed by one id, repeated.
    kept = (
        rows.where(F.col(email_col).isNotNull() & (F.concat(local, at_domain) == F.col(email_col)))
        .where(local.rlike(_SUFFIXED))
        .select(
            F.regexp_extract(local, _SUFFIXED, 1).alias("_slug"),
            F.regexp_extract(local, _SUFFIXED, 2).alias("_suffix"),
            F.length(local).alias("_length"),
        )
        .withColumn(
            "_times",
            F.when(F.col("_suffix") == "", 0).otherwise(
                ((F.col("_length") - F.length("_slug")) / (F.length("_suffix") + 1)).cast("int")
            ),
        )
    )
    first = (
        rows.where(F.col("_slug").isNotNull())
        .select("_slug", F.col(id_col).alias("_id"), F.lit(False).alias("_kept"))
        .unionByName(kept.where("_times = 0").select("_slug", F.lit(None).alias("_id"), F.lit(True).alias("_kept")))
        .groupBy("_slug")
        .agg(F.when(~F.max("_kept"), F.min("_id")).alias("_first"))
    )
    taken = kept.where("_times > 0").groupBy("_slug", "_suffix").agg(F.collect_set("_times").alias("_taken"))
    free = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("_taken") + 1), F.col("_taken")))
    times = F.when(F.col(id_col) == F.col("_first"), 0).otherwise(F.coalesce(free, F.lit(1)))
    suffix = F.repeat(F.concat(F.lit("_"), F.col("_suffix")), times)
    return (
        rows.join(first, "_slug", "left")
        .join(taken, ["_slug", "_suffix"], "left")
        .withColumn(email_col, F.coalesce(F.col(email_col), F.concat("_slug", suffix, at_domain)))
        .select(*df.columns)
    )


def harmonize_credits(courses: DataFrame) -> DataFrame:
    """Map credits to the nearest of 1, 3, 6, 8 (ties down); NULL stays NULL."""
    return courses.withColumn("credits", harmonized_credits(F.col("credits")))


def _survivors(df: DataFrame, id_col: str, key: list[Column]) -> DataFrame:
    """(id, survivor_id): the lowest id among rows with equal, non-NULL keys."""
    keyed = df.select(F.col(id_col), *[k.alias(f"_k{i}") for i, k in enumerate(key)])
    key_cols = [f"_k{i}" for i in range(len(key))]
    complete = F.lit(True)
    for c in key_cols:
        complete = complete & F.col(c).isNotNull()
    groups = (
        keyed.where(complete)
        .groupBy(*key_cols)
        .agg(F.min(id_col).alias("survivor_id"))
    )
    return keyed.join(groups, key_cols, "left").select(
        F.col(id_col), F.coalesce(F.col("survivor_id"), F.col(id_col)).alias("survivor_id")
    )


def student_survivors(students: DataFrame) -> DataFrame:
    """Students with the same normalized name (any case) and birth date are one."""
    return _survivors(students, "student_id", [name_key(F.col("name")), F.col("dob")])


def professor_survivors(professors: DataFrame) -> DataFrame:
    """Professors with the same normalized name (any case) in one department are one."""
    return _survivors(professors, "professor_id", [name_key(F.col("name")), F.col("department_id")])


def course_key(name: Column) -> Column:
    """Course-name comparison key: spaces collapsed, trimmed, lower-cased."""
    return F.nullif(simple_lower(collapse_spaces(name)), F.lit(""))


def course_survivors(courses: DataFrame) -> DataFrame:
    """Courses with the same name (case and padding aside) in one department are one."""
    return _survivors(courses, "course_id", [course_key(F.col("course_name")), F.col("department_id")])


def _moved(survivors: DataFrame, id_col: str, new_col: str) -> DataFrame:
    # Only the ids that change; usually a small share of the table.
    return survivors.where(F.col(id_col) != F.col("survivor_id")).select(
        F.col(id_col), F.col("survivor_id").alias(new_col)
    )


def repoint(df: DataFrame, ref_col: str, survivors: DataFrame, survivor_id_col: str) -> DataFrame:
    """Replace ``df[ref_col]`` by its survivor; ids absent from the map stay."""
    moved = _moved(survivors, survivor_id_col, "_new_ref").withColumnRenamed(survivor_id_col, ref_col)
    return (
        df.join(moved, ref_col, "left")
        .withColumn(ref_col, F.coalesce(F.col("_new_ref"), F.col(ref_col)))
        .drop("_new_ref")
        .select(*df.columns)
    )


def keep_survivors(df: DataFrame, id_col: str, survivors: DataFrame) -> DataFrame:
    """Drop the rows whose id maps to another survivor."""
    gone = survivors.where(F.col(id_col) != F.col("survivor_id")).select(id_col)
    return df.join(gone, id_col, "left_anti")


def deduplicate_enrollments(
    enrollments: DataFrame, students_map: DataFrame, courses_map: DataFrame
) -> DataFrame:
    """Repoint enrollments to surviving students and courses, then merge.

    Rows with the same (student, course, semester) after repointing are one
    enrollment: the lowest enrollment_id survives with its own grade. Rows
    sharing an enrollment_id are exact copies, so they merge by the same rule.
    The result keeps every input column.
    """
    columns = enrollments.columns
    repointed = repoint(enrollments, "student_id", students_map, "student_id")
    repointed = repoint(repointed, "course_id", courses_map, "course_id")
    triple = ["student_id", "course_id", "semester"]
    rest = [c for c in columns if c not in triple]
    # Hardly any rows merge, so adding them up before the shuffle would only hold a
    # task's whole part of the table in memory.
    placed = repointed.repartition(*triple)
    # One aggregate per column, so that unread columns are pruned.
    first = placed.groupBy(*triple).agg(*[F.min_by(c, "enrollment_id").alias(c) for c in rest])
    return first.select(*columns)


def deduplicate_memberships(memberships: DataFrame, students_map: DataFrame) -> DataFrame:
    """One row per (student, club) of surviving students, with every input column.

    Ids without an entry in the map, and clubs that don't exist, stay.
    """
    repointed = repoint(memberships, "student_id", students_map, "student_id")
    pair = ["student_id", "club_id"]
    rest = [F.min(c).alias(c) for c in memberships.columns if c not in pair]
    merged = repointed.groupBy(*pair).agg(*rest) if rest else repointed.distinct()
    return merged.select(*memberships.columns)


# Reference SQL (DuckDB) for the credit rule, used to test harmonize_credits.
HARMONIZE_CREDITS_SQL = """
SELECT course_id,
       CASE WHEN credits IS NULL THEN NULL
            WHEN credits <= 2 THEN 1
            WHEN credits <= 4 THEN 3
            WHEN credits <= 7 THEN 6
            ELSE 8 END AS credits
FROM courses
"""
