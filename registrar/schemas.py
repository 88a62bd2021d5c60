"""Declared schemas of the university records, the request feed, its outputs and
the database telemetry export.

Raw files bind to these schemas by column position; every reader and writer in
the package uses them so that types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GRADE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(
    ("department_id", LongType()),
    ("name", StringType()),
    ("head_of_department", LongType()),
    ("student_fullname", StringType()),
)

PROFESSORS = _schema(
    ("professor_id", LongType()),
    ("name", StringType()),
    ("department_id", LongType()),
    ("email", StringType()),
    ("student_fullname", StringType()),
)

STUDENTS = _schema(
    ("student_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("dob", DateType()),
    ("student_fullname", StringType()),
)

COURSES = _schema(
    ("course_id", LongType()),
    ("course_name", StringType()),
    ("credits", IntegerType()),
    ("department_id", LongType()),
    ("student_fullname", StringType()),
)

ENROLLMENTS = _schema(
    ("enrollment_id", LongType()),
    ("student_id", LongType()),
    ("course_id", LongType()),
    ("semester", IntegerType()),
    ("grade", GRADE),
    ("student_fullname", StringType()),
)

CLUBS = _schema(
    ("club_id", LongType()),
    ("club_name", StringType()),
    ("description", StringType()),
    ("student_fullname", StringType()),
)

STUDENT_CLUBS = _schema(
    ("student_id", LongType()),
    ("club_id", LongType()),
    ("student_fullname", StringType()),
)

ENROLLMENT_REQUESTS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampNTZType()),
    ("op", StringType()),
    ("student_id", LongType()),
    ("course_id", LongType()),
    ("semester", IntegerType()),
    ("grade", GRADE),
)

# When the gateway received each sending of a request.
REQUEST_RECEIPTS = _schema(
    ("receipt_id", LongType()),
    ("request_id", LongType()),
    ("received_at", TimestampNTZType()),
)

# Enrollment state without the export stamp: what request processing keeps.
ENROLLMENT_STATE = _schema(
    ("enrollment_id", LongType()),
    ("student_id", LongType()),
    ("course_id", LongType()),
    ("semester", IntegerType()),
    ("grade", GRADE),
)

OUTCOMES = _schema(
    ("request_id", LongType()),
    ("accepted", BooleanType()),
    ("reason", StringType()),
    ("enrollment_id", LongType()),
)

AUDIT = _schema(
    ("audit_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("action", StringType()),
    ("enrollment_id", LongType()),
    ("student_id", LongType()),
    ("course_id", LongType()),
    ("semester", IntegerType()),
    ("old_grade", GRADE),
    ("new_grade", GRADE),
)

DB_NAMES = _schema(("database_id", LongType()), ("db_name", StringType()))

INDEX_CATALOG = _schema(
    ("database_id", LongType()),
    ("object_id", LongType()),
    ("index_id", LongType()),
    ("table_name", StringType()),
    ("index_name", StringType()),
)

INDEX_USAGE = _schema(
    ("database_id", LongType()),
    ("object_id", LongType()),
    ("index_id", LongType()),
    ("user_seeks", LongType()),
    ("user_scans", LongType()),
    ("user_lookups", LongType()),
    ("user_updates", LongType()),
)

SQL_TEXTS = _schema(("sql_handle", LongType()), ("text", StringType()))

ACTIVE_REQUESTS = _schema(
    ("session_id", LongType()),
    ("request_id", IntegerType()),
    ("login_name", StringType()),
    ("host_name", StringType()),
    ("database_id", LongType()),
    ("status", StringType()),
    ("command", StringType()),
    ("cpu_time", LongType()),
    ("total_elapsed_time", LongType()),
    ("sql_handle", LongType()),
    ("statement_start_offset", LongType()),
    ("statement_end_offset", LongType()),
)

WAIT_STATS = _schema(
    ("wait_type", StringType()),
    ("waiting_tasks_count", LongType()),
    ("wait_time_ms", LongType()),
    ("max_wait_time_ms", LongType()),
    ("signal_wait_time_ms", LongType()),
)

# Every table the package reads or writes, by its storage name.
TABLES: dict[str, StructType] = {
    "departments": DEPARTMENTS,
    "professors": PROFESSORS,
    "students": STUDENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
    "clubs": CLUBS,
    "student_clubs": STUDENT_CLUBS,
    "enrollment_requests": ENROLLMENT_REQUESTS,
    "request_receipts": REQUEST_RECEIPTS,
    "db_names": DB_NAMES,
    "index_catalog": INDEX_CATALOG,
    "index_usage": INDEX_USAGE,
    "sql_texts": SQL_TEXTS,
    "active_requests": ACTIVE_REQUESTS,
    "wait_stats": WAIT_STATS,
}

# The university record tables, parents before children.
RECORD_TABLES = ("departments", "professors", "students", "courses", "enrollments")

# All tables of the university database, clubs and memberships included.
UNIVERSITY_TABLES = (*RECORD_TABLES, "clubs", "student_clubs")

# Primary key (first column) of each record table.
PRIMARY_KEYS = {
    "departments": "department_id",
    "professors": "professor_id",
    "students": "student_id",
    "courses": "course_id",
    "enrollments": "enrollment_id",
}
