"""Report jobs over a folder of stored tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import reports
from registrar.operators.latency import request_latency
from registrar.sources.tables import read_table, read_tables

_RECORDS = ("departments", "professors", "students", "courses", "enrollments")


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, _RECORDS)
    return reports.department_stats(
        t["departments"], t["professors"], t["students"], t["courses"], t["enrollments"]
    ).orderBy("department_name", "department_id")


def department_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, _RECORDS)
    return reports.department_stats(
        t["departments"],
        t["professors"],
        t["students"],
        t["courses"],
        t["enrollments"],
        approximate=True,
    ).orderBy("department_name", "department_id")


def student_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("students", "courses", "enrollments"))
    return reports.student_ranking(t["students"], t["courses"], t["enrollments"]).orderBy(
        "department_id", "rank_in_dept", "student_name", "student_id"
    )


def credit_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("departments", "courses"))
    return reports.credit_pivot(t["departments"], t["courses"]).orderBy("department_name")


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("departments", "courses", "enrollments"))
    return reports.top_courses(t["departments"], t["courses"], t["enrollments"])


def semester_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("courses", "enrollments"))
    return reports.semester_grade_summary(t["courses"], t["enrollments"]).orderBy("department_id", "semester")


def high_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_grades(read_table(spark, data_dir, "enrollments"))


def preview_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(read_table(spark, data_dir, "students"), "student_id")


def preview_professors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(read_table(spark, data_dir, "professors"), "professor_id")


def preview_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(read_table(spark, data_dir, "departments"), "department_id")


def preview_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(read_table(spark, data_dir, "courses"), "course_id")


def preview_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(read_table(spark, data_dir, "clubs"), "club_id")


def student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("students", "enrollments", "courses", "departments"))
    return reports.student_transcript(
        t["students"], t["enrollments"], t["courses"], t["departments"]
    ).orderBy("student_id", F.desc("semester"))


def enrollment_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("enrollment_requests", "request_receipts"))
    return request_latency(t["enrollment_requests"], t["request_receipts"]).orderBy("arrival_hour")


def preview_latest_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(read_table(spark, data_dir, "enrollments"), "enrollment_id", newest_first=True)
