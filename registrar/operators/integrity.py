"""Integrity checks that stand in for the database's constraints.

Reference checks aggregate the referencing side per key first, so the
join against the referenced table sees one row per distinct key, not one per
referencing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import ALLOWED_CREDITS

# (table, rule) pairs reported by validate_integrity, in report order.
INTEGRITY_RULES = (
    ("departments", "pk_unique"),
    ("departments", "head_fk"),
    ("departments", "head_department"),
    ("professors", "pk_unique"),
    ("professors", "department_fk"),
    ("students", "pk_unique"),
    ("courses", "pk_unique"),
    ("courses", "department_fk"),
    ("courses", "credits_domain"),
    ("enrollments", "pk_unique"),
    ("enrollments", "student_fk"),
    ("enrollments", "course_fk"),
    ("enrollments", "semester_domain"),
    ("enrollments", "grade_domain"),
    ("enrollments", "triple_unique"),
)


def _repeated_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: how many rows share their ``cols`` value with another row."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
    )


def _dangling(df: DataFrame, ref_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: rows of ``df`` whose non-NULL ``ref_col`` has no parent row."""
    per_key = df.where(F.col(ref_col).isNotNull()).groupBy(ref_col).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias(ref_col)).distinct()
    missing = per_key.join(keys, ref_col, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def _count_where(df: DataFrame, condition) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("violations"))


def _counts_where(df: DataFrame, table: str, rules: dict[str, object]) -> DataFrame:
    """Several counted rules of one table in a single pass, one row per rule."""
    counted = df.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules.items()]
    )
    pairs = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
    return counted.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long").alias("violations")
    )


def _labelled(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.col("violations").cast("long").alias("violations"),
    )


def department_head_problems(departments: DataFrame, professors: DataFrame) -> DataFrame:
    """Departments whose head is no professor, or a professor of another department."""
    heads = professors.select(
        F.col("professor_id").alias("head_of_department"), F.col("department_id").alias("_head_dept")
    ).dropDuplicates(["head_of_department"])
    joined = departments.where(F.col("head_of_department").isNotNull()).join(
        heads, "head_of_department", "left"
    )
    problem = (
        F.when(F.col("_head_dept").isNull(), F.lit("no_such_professor"))
        .when(F.col("_head_dept") != F.col("department_id"), F.lit("other_department"))
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("department_id", "head_of_department", "problem")
    )


def validate_integrity(db: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule): all 15 rules, zeros included."""
    departments, professors = db["departments"], db["professors"]
    students, courses, enrollments = db["students"], db["courses"], db["enrollments"]
    head_problems = department_head_problems(departments, professors)
    parts = [
        _labelled(_repeated_rows(departments, ["department_id"]), "departments", "pk_unique"),
        _counts_where(
            head_problems,
            "departments",
            {
                "head_fk": F.col("problem") == "no_such_professor",
                "head_department": F.col("problem") == "other_department",
            },
        ),
        _labelled(_repeated_rows(professors, ["professor_id"]), "professors", "pk_unique"),
        _labelled(
            _dangling(professors, "department_id", departments, "department_id"), "professors", "department_fk"
        ),
        _labelled(_repeated_rows(students, ["student_id"]), "students", "pk_unique"),
        _labelled(_repeated_rows(courses, ["course_id"]), "courses", "pk_unique"),
        _labelled(_dangling(courses, "department_id", departments, "department_id"), "courses", "department_fk"),
        _labelled(
            _count_where(courses, ~F.col("credits").isin(*ALLOWED_CREDITS)), "courses", "credits_domain"
        ),
        _labelled(_repeated_rows(enrollments, ["enrollment_id"]), "enrollments", "pk_unique"),
        _labelled(_dangling(enrollments, "student_id", students, "student_id"), "enrollments", "student_fk"),
        _labelled(_dangling(enrollments, "course_id", courses, "course_id"), "enrollments", "course_fk"),
        _counts_where(
            enrollments,
            "enrollments",
            {
                "semester_domain": ~F.col("semester").between(1, 4),
                "grade_domain": ~F.col("grade").between(0, 100),
            },
        ),
        _labelled(
            _repeated_rows(enrollments, ["student_id", "course_id", "semester"]),
            "enrollments",
            "triple_unique",
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def orphan_enrollments(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct enrollments whose student or course does not exist.

    ``missing`` is 'student', 'course' or 'both'. The sets of unknown ids are
    computed on distinct ids first; they are small, so the final joins are
    cheap (adaptive execution broadcasts them when they are).
    """
    # Rows sharing an enrollment_id are exact copies.
    rows = enrollments.select("enrollment_id", "student_id", "course_id").distinct()
    unknown_students = (
        rows.select("student_id").distinct().join(students.select("student_id"), "student_id", "left_anti")
        .withColumn("_no_student", F.lit(True))
    )
    unknown_courses = (
        rows.select("course_id").distinct().join(courses.select("course_id"), "course_id", "left_anti")
        .withColumn("_no_course", F.lit(True))
    )
    flagged = rows.join(unknown_students, "student_id", "left").join(unknown_courses, "course_id", "left")
    no_student = F.coalesce(F.col("_no_student"), F.lit(False))
    no_course = F.coalesce(F.col("_no_course"), F.lit(False))
    missing = (
        F.when(no_student & no_course, F.lit("both"))
        .when(no_student, F.lit("student"))
        .when(no_course, F.lit("course"))
    )
    return (
        flagged.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("enrollment_id", "student_id", "course_id", "missing")
    )


# Reference SQL (DuckDB), used to test the checks above.
ORPHAN_ENROLLMENTS_SQL = """
SELECT DISTINCT e.enrollment_id, e.student_id, e.course_id,
       CASE WHEN s.student_id IS NULL AND c.course_id IS NULL THEN 'both'
            WHEN s.student_id IS NULL THEN 'student'
            ELSE 'course' END AS missing
FROM enrollments e
LEFT JOIN (SELECT DISTINCT student_id FROM students) s ON s.student_id = e.student_id
LEFT JOIN (SELECT DISTINCT course_id FROM courses) c ON c.course_id = e.course_id
WHERE s.student_id IS NULL OR c.course_id IS NULL
"""

DEPARTMENT_HEAD_CHECK_SQL = """
SELECT d.department_id, d.head_of_department,
       CASE WHEN p.professor_id IS NULL THEN 'no_such_professor' ELSE 'other_department' END AS problem
FROM departments d
LEFT JOIN professors p ON p.professor_id = d.head_of_department
WHERE d.head_of_department IS NOT NULL
  AND (p.professor_id IS NULL OR p.department_id <> d.department_id)
"""

VALIDATE_INTEGRITY_SQL = """
WITH dup AS (
    SELECT 'departments' AS t, 'pk_unique' AS r, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS v
    FROM (SELECT COUNT(*) AS n FROM departments GROUP BY department_id)
    UNION ALL
    SELECT 'professors', 'pk_unique', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM professors GROUP BY professor_id)
    UNION ALL
    SELECT 'students', 'pk_unique', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM students GROUP BY student_id)
    UNION ALL
    SELECT 'courses', 'pk_unique', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM courses GROUP BY course_id)
    UNION ALL
    SELECT 'enrollments', 'pk_unique', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM enrollments GROUP BY enrollment_id)
    UNION ALL
    SELECT 'enrollments', 'triple_unique', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT COUNT(*) AS n FROM enrollments GROUP BY student_id, course_id, semester)
),
refs AS (
    SELECT 'departments' AS t, 'head_fk' AS r,
           COUNT(*) FILTER (WHERE d.head_of_department IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM professors p WHERE p.professor_id = d.head_of_department)) AS v
    FROM departments d
    UNION ALL
    SELECT 'departments', 'head_department',
           COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM professors p
               WHERE p.professor_id = d.head_of_department AND p.department_id <> d.department_id))
    FROM departments d
    UNION ALL
    SELECT 'professors', 'department_fk',
           COUNT(*) FILTER (WHERE p.department_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id))
    FROM professors p
    UNION ALL
    SELECT 'courses', 'department_fk',
           COUNT(*) FILTER (WHERE c.department_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = c.department_id))
    FROM courses c
    UNION ALL
    SELECT 'courses', 'credits_domain', COUNT(*) FILTER (WHERE credits NOT IN (1, 3, 6, 8)) FROM courses
    UNION ALL
    SELECT 'enrollments', 'student_fk',
           COUNT(*) FILTER (WHERE e.student_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id))
    FROM enrollments e
    UNION ALL
    SELECT 'enrollments', 'course_fk',
           COUNT(*) FILTER (WHERE e.course_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id))
    FROM enrollments e
    UNION ALL
    SELECT 'enrollments', 'semester_domain', COUNT(*) FILTER (WHERE semester NOT BETWEEN 1 AND 4)
    FROM enrollments
    UNION ALL
    SELECT 'enrollments', 'grade_domain', COUNT(*) FILTER (WHERE grade NOT BETWEEN 0 AND 100)
    FROM enrollments
)
SELECT t AS table_name, r AS rule, CAST(v AS BIGINT) AS violations FROM dup
UNION ALL
SELECT t, r, CAST(v AS BIGINT) FROM refs
"""
