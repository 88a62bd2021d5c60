"""The cleaning job and the queries built on its rules.

``clean_tables`` composes the rules lazily, in this order: names, e-mail
validity, deduplication (students, professors, courses; department heads and
enrollments repointed, then enrollments merged), e-mail regeneration over the
surviving rows, credit harmonisation. Departments keep every row and orphans
are kept.

``clean_university_tables`` runs the same rules as one job that publishes all
cleaned tables together: everything is written into a fresh run folder, the
integrity report beside them, and the commit marker last. A failed run leaves
no marker, and readers only use marked runs, so a rerun simply starts over in
a new folder.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import change_log, cleaning, integrity, reports
from registrar.operators.fair_grades import fair_course_grades as fair_grades
from registrar.operators.profile import profile_tables
from registrar.operators.timetable import exam_timetable as exam_slots
from registrar.schemas import PRIMARY_KEYS, RECORD_TABLES, UNIVERSITY_TABLES
from registrar.session import fresh_dir, materialize
from registrar.sources import storage
from registrar.sources.tables import read_table, read_tables


def survivor_maps(db: dict[str, DataFrame], keep: bool = False) -> dict[str, DataFrame]:
    """Duplicate maps (id -> survivor_id) of students, professors and courses.

    Names are compared normalized, so padding and case do not matter. Each map
    is used twice (dropping duplicates, repointing children); within one plan
    the two uses share their exchanges, and with ``keep`` each map is
    computed once and checkpointed for use across several jobs.
    """
    maps = {
        "students": cleaning.student_survivors(db["students"]),
        "professors": cleaning.professor_survivors(db["professors"]),
        "courses": cleaning.course_survivors(db["courses"]),
    }
    return {name: materialize(df) for name, df in maps.items()} if keep else maps


def clean_tables(
    db: dict[str, DataFrame], maps: dict[str, DataFrame] | None = None, with_emails: bool = True
) -> dict[str, DataFrame]:
    """The cleaned tables of ``db``, as lazy DataFrames.

    ``db`` holds the record tables, and clubs and memberships if they are to be
    cleaned too. Clubs stay as they are: different clubs may share a name.

    ``with_emails=False`` leaves out e-mail regeneration (the e-mail columns
    then hold the validated addresses only); reports that never read e-mails
    use it, because the optimizer cannot prune the regeneration join itself.
    With e-mails, the names and addresses they depend on are computed at once.
    """
    maps = maps or survivor_maps(db)
    students = cleaning.nullify_invalid_emails(cleaning.normalize_names(db["students"]))
    professors = cleaning.nullify_invalid_emails(cleaning.normalize_names(db["professors"]))
    students = cleaning.keep_survivors(students, "student_id", maps["students"])
    professors = cleaning.keep_survivors(professors, "professor_id", maps["professors"])
    courses = cleaning.keep_survivors(db["courses"], "course_id", maps["courses"])
    professor_map = maps["professors"].withColumnRenamed("professor_id", "head_of_department")
    departments = cleaning.repoint(
        db["departments"], "head_of_department", professor_map, "head_of_department"
    )
    enrollments = cleaning.deduplicate_enrollments(db["enrollments"], maps["students"], maps["courses"])
    if with_emails:
        students = cleaning.regenerate_emails(students, "student_id", cleaning.STUDENT_DOMAIN)
        professors = cleaning.regenerate_emails(professors, "professor_id", cleaning.PROFESSOR_DOMAIN)
    courses = cleaning.harmonize_credits(courses)
    cleaned = {
        "departments": departments.select(*db["departments"].columns),
        "professors": professors.select(*db["professors"].columns),
        "students": students.select(*db["students"].columns),
        "courses": courses.select(*db["courses"].columns),
        "enrollments": enrollments.select(*db["enrollments"].columns),
    }
    if "clubs" in db:
        cleaned["clubs"] = db["clubs"]
    if "student_clubs" in db:
        cleaned["student_clubs"] = cleaning.deduplicate_memberships(db["student_clubs"], maps["students"])
    return cleaned


def run_cleaning(spark: SparkSession, db: dict[str, DataFrame], out_dir: str) -> str:
    """Clean ``db`` into a fresh run folder under ``out_dir`` and publish it.

    Returns the run folder. The duplicate maps are written first and read
    back, so the five table writes share them instead of recomputing them.
    """
    run = storage.new_run(out_dir)
    maps = {}
    for name, df in survivor_maps(db).items():
        storage.write_table(df, f"{run}/maps/{name}")
        maps[name] = spark.read.parquet(f"{run}/maps/{name}")
    cleaned = clean_tables(db, maps)
    for name, df in cleaned.items():
        storage.write_table(df, f"{run}/{name}")
    written = {name: spark.read.parquet(f"{run}/{name}") for name in cleaned}
    storage.write_table(integrity.validate_integrity(written), f"{run}/integrity")
    storage.write_marker(
        spark,
        run,
        {"committed_at": datetime.now(timezone.utc).isoformat(), "tables": list(cleaned)},
    )
    return run


def read_cleaned(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The cleaned tables of the latest published run under ``out_dir``."""
    run = storage.latest_committed_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no published cleaning run under {out_dir}")
    tables = storage.read_marker(spark, run)["tables"]
    return {name: spark.read.parquet(f"{run}/{name}") for name in tables}


def table_counts(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
    """(table_name, ``count_col``): the row count of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias("table_name"), count_col)
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _row_counts(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    return table_counts(raw, "rows_in").join(table_counts(cleaned, "rows_out"), "table_name")


def clean_university_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw tables of ``data_dir`` as one published job.

    Returns rows_in and rows_out per cleaned table.
    """
    out_dir = out_dir or fresh_dir(spark, "cleaned")
    raw = read_tables(spark, data_dir, RECORD_TABLES)
    run_cleaning(spark, raw, out_dir)
    return _row_counts(raw, read_cleaned(spark, out_dir))


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, RECORD_TABLES)


def normalize_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    students = read_table(spark, data_dir, "students")
    return cleaning.normalize_names(students).select("student_id", "name")


def normalize_professor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    professors = read_table(spark, data_dir, "professors")
    return cleaning.normalize_names(professors).select("professor_id", "name")


def nullify_invalid_student_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    students = read_table(spark, data_dir, "students")
    return cleaning.nullify_invalid_emails(students).select("student_id", "email")


def nullify_invalid_professor_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    professors = read_table(spark, data_dir, "professors")
    return cleaning.nullify_invalid_emails(professors).select("professor_id", "email")


def regenerate_student_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    students = cleaning.nullify_invalid_emails(cleaning.normalize_names(read_table(spark, data_dir, "students")))
    return cleaning.regenerate_emails(students, "student_id", cleaning.STUDENT_DOMAIN).select("student_id", "email")


def regenerate_professor_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    professors = cleaning.nullify_invalid_emails(
        cleaning.normalize_names(read_table(spark, data_dir, "professors"))
    )
    return cleaning.regenerate_emails(professors, "professor_id", cleaning.PROFESSOR_DOMAIN).select(
        "professor_id", "email"
    )


def harmonize_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.harmonize_credits(read_table(spark, data_dir, "courses")).select("course_id", "credits")


def deduplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.student_survivors(read_table(spark, data_dir, "students"))


def deduplicate_professors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.professor_survivors(read_table(spark, data_dir, "professors"))


def deduplicate_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.course_survivors(read_table(spark, data_dir, "courses"))


def deduplicate_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("students", "courses", "enrollments"))
    merged = cleaning.deduplicate_enrollments(
        t["enrollments"],
        cleaning.student_survivors(t["students"]),
        cleaning.course_survivors(t["courses"]),
    )
    return merged.select("enrollment_id", "student_id", "course_id", "semester", "grade")


def deduplicate_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("students", "student_clubs"))
    memberships = t["student_clubs"].select("student_id", "club_id")
    return cleaning.deduplicate_memberships(memberships, cleaning.student_survivors(t["students"]))


def validate_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.validate_integrity(_raw(spark, data_dir))


def orphan_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("students", "courses", "enrollments"))
    return integrity.orphan_enrollments(t["enrollments"], t["students"], t["courses"])


def department_head_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("departments", "professors"))
    return integrity.department_head_problems(t["departments"], t["professors"])


def cleaned_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(_raw(spark, data_dir), with_emails=False)
    return reports.department_stats(
        c["departments"], c["professors"], c["students"], c["courses"], c["enrollments"]
    ).orderBy("department_name", "department_id")


def cleaned_student_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(_raw(spark, data_dir), with_emails=False)
    return reports.student_ranking(c["students"], c["courses"], c["enrollments"]).orderBy(
        "department_id", "rank_in_dept", "student_name", "student_id"
    )


def cleaned_credit_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(_raw(spark, data_dir), with_emails=False)
    return reports.credit_pivot(c["departments"], c["courses"]).orderBy("department_name")


def cleaned_top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(_raw(spark, data_dir), with_emails=False)
    return reports.top_courses(c["departments"], c["courses"], c["enrollments"])


def student_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits earned and open per student, on the cleaned tables."""
    db = read_tables(spark, data_dir, RECORD_TABLES)
    c = clean_tables(db, with_emails=False)
    return reports.student_credits(c["students"], c["courses"], c["enrollments"])


def fair_course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses compared by the grade an average student would get, on the cleaned tables."""
    c = clean_tables(_raw(spark, data_dir), with_emails=False)
    return fair_grades(c["students"], c["courses"], c["enrollments"]).orderBy("course_id")


def exam_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exam slot per course and semester so that nobody has two exams at once."""
    return exam_slots(deduplicate_enrollments(spark, data_dir))


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that cleaning changes and every row it merges, over the record tables."""
    raw = _raw(spark, data_dir)
    maps = survivor_maps(raw, keep=True)
    cleaned = clean_tables(raw, maps)
    cleaned["enrollments"] = materialize(cleaned["enrollments"])
    survivors = maps | {"enrollments": change_log.enrollment_survivors(raw["enrollments"], cleaned["enrollments"], maps)}
    changes = [
        change_log.table_changes(name, raw[name], cleaned[name], PRIMARY_KEYS[name], survivors.get(name))
        for name in RECORD_TABLES
    ]
    return reduce(DataFrame.unionByName, changes)


def profile_university_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the seven stored tables described."""
    return profile_tables(read_tables(spark, data_dir, UNIVERSITY_TABLES))


REPORTS = ("department_stats", "student_ranking", "credit_pivot", "top_courses")


def run_university_reports(spark: SparkSession, db: dict[str, DataFrame], out_dir: str) -> str:
    """Clean ``db``, publish the cleaned tables, then compute and publish the four reports.

    The reports read the published cleaned tables, not the cleaning plan, so
    each report job starts from stored data. Returns the reports folder.
    """
    cleaned_run = run_cleaning(spark, db, f"{out_dir.rstrip('/')}/cleaned")
    c = {name: spark.read.parquet(f"{cleaned_run}/{name}") for name in RECORD_TABLES}
    outputs = {
        "department_stats": reports.department_stats(
            c["departments"], c["professors"], c["students"], c["courses"], c["enrollments"]
        ),
        "student_ranking": reports.student_ranking(c["students"], c["courses"], c["enrollments"]),
        "credit_pivot": reports.credit_pivot(c["departments"], c["courses"]),
        "top_courses": reports.top_courses(c["departments"], c["courses"], c["enrollments"]),
    }
    run = storage.new_run(f"{out_dir.rstrip('/')}/reports")
    for name in REPORTS:
        storage.write_table(outputs[name], f"{run}/{name}")
    storage.write_marker(
        spark,
        run,
        {"committed_at": datetime.now(timezone.utc).isoformat(), "cleaned": cleaned_run, "reports": list(REPORTS)},
    )
    return run


def university_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled job: clean the raw tables and write the four reports; rows per report."""
    run = run_university_reports(spark, _raw(spark, data_dir), fresh_dir(spark, "university-reports"))
    return table_counts({name: spark.read.parquet(f"{run}/{name}") for name in REPORTS}, "rows")
