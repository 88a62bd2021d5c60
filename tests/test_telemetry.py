"""Telemetry reports: reference SQL where it can state the result, and a
plain-Python UTF-16 cut for the running statement."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of, sql_rows
from registrar import schemas
from registrar.functions.text import statement_shape
from registrar.operators import telemetry
from registrar.plans import telemetry as telemetry_jobs
from registrar.sources.tables import read_tables

TELEMETRY = ("db_names", "index_catalog", "index_usage", "sql_texts", "active_requests", "wait_stats")

CASES = [
    ("index_usage_report", telemetry_jobs.index_usage_report, telemetry.INDEX_USAGE_REPORT_SQL),
    (
        "index_usage_fleet_report",
        telemetry_jobs.index_usage_fleet_report,
        telemetry.INDEX_USAGE_FLEET_REPORT_SQL,
    ),
    ("top_waits_report", telemetry_jobs.top_waits_report, telemetry.TOP_WAITS_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert rows_of(job(spark, path)) == sql_rows(duck(path, TELEMETRY), sql)


def test_index_usage_report_is_sorted_by_reads(spark):
    rows = telemetry_jobs.index_usage_report(spark, data_dir("sf0.01")).collect()
    reads = [r.user_seeks + r.user_scans + r.user_lookups for r in rows]
    assert reads == sorted(reads, reverse=True)


def _python_cut(text, start, end):
    if text is None or start is None or end is None:
        return None
    units = text.encode("utf-16-le", "surrogatepass")
    if end == -1:
        end = len(text.rstrip(" ").encode("utf-16-le", "surrogatepass"))
    first = start // 2
    count = max((end - start) // 2 + 1, 0)
    piece = units[2 * first : 2 * (first + count)]
    return piece.decode("utf-16-le", "replace")


def test_statement_cut_examples(spark):
    rows = [
        (1, 1, "a", "h", 5, "running", "SELECT", 1, 10, 1, 2, 6),
        (2, 1, "a", "h", 5, "running", "SELECT", 1, 9, 1, 4, -1),
    ]
    requests = spark.createDataFrame(rows, schemas.ACTIVE_REQUESTS)
    texts = spark.createDataFrame([(1, "abcdef")], schemas.SQL_TEXTS)
    names = spark.createDataFrame([(5, "main")], schemas.DB_NAMES)
    out = telemetry.active_requests_report(requests, texts, names).collect()
    assert [r.running_query for r in out] == ["bcd", "cdef"]


def test_statement_cut_matches_python_on_stored_tables(spark):
    for folder in ("sf0.01", "odd"):
        t = read_tables(spark, data_dir(folder), ("active_requests", "sql_texts", "db_names"))
        report = telemetry.active_requests_report(t["active_requests"], t["sql_texts"], t["db_names"])
        got = sorted(
            (r.session_id, r.total_elapsed_time, r.cpu_time, r.running_query) for r in report.collect()
        )
        texts = {r.sql_handle: r.text for r in t["sql_texts"].collect()}
        expected = sorted(
            (r.session_id, r.total_elapsed_time, r.cpu_time,
             _python_cut(texts[r.sql_handle], r.statement_start_offset, r.statement_end_offset))
            for r in t["active_requests"].collect()
            if r.database_id == 5 and r.session_id != 51 and r.sql_handle in texts
        )
        assert got == expected


def test_statement_cut_splits_surrogate_pairs(spark):
    text = "ab\U0001F600cd  "
    cases = [(0, 4), (0, 5), (6, 8), (4, -1), (40, 60), (0, -1)]
    rows = [
        (i, 1, "a", "h", 5, "running", "SELECT", 1, 100 - i, 1, s, e)
        for i, (s, e) in enumerate(cases, start=100)
    ]
    requests = spark.createDataFrame(rows, schemas.ACTIVE_REQUESTS)
    texts = spark.createDataFrame([(1, text)], schemas.SQL_TEXTS)
    names = spark.createDataFrame([(5, "main")], schemas.DB_NAMES)
    got = {r.session_id: r.running_query for r in telemetry.active_requests_report(requests, texts, names).collect()}
    for i, (s, e) in enumerate(cases, start=100):
        assert got[i] == _python_cut(text, s, e), (s, e)


def test_top_waits_excludes_only_leading_sleep(spark):
    rows = [("SLEEP_X", 1, 100, 1, 10), ("Sleep_y", 1, 90, 1, 0), ("X_SLEEP", 1, 80, 1, 30)]
    waits = spark.createDataFrame(rows, schemas.WAIT_STATS)
    out = telemetry.top_waits_report(waits).collect()
    assert [(r.wait_type, r.resource_wait_ms) for r in out] == [("X_SLEEP", 50)]


def python_shape(text):
    """A statement's shape, read one character after the other."""
    out, i = [], 0
    while i < len(text):
        before = text[i - 1] if i else " "
        prefix = text[i : i + 2] == "N'" and not (before.isalnum() or before == "_")
        if text[i] == "'" or prefix:
            i += 2 if prefix else 1
            while i < len(text) and (text[i] != "'" or text[i + 1 : i + 2] == "'"):
                i += 2 if text[i] == "'" else 1
            i += 1
            out.append("?")
        elif text[i : i + 2] == "--":
            while i < len(text) and text[i] != "\n":
                i += 1
            out.append(" ")
        else:
            out.append(text[i])
            i += 1
    numbers = re.sub(r"(?<!\w)[0-9]+(?!\w)", "?", "".join(out))
    return re.sub(r"\?( ?, ?\?)+", "?", " ".join(numbers.split()))


SHAPES = [
    ("SELECT a FROM t1 WHERE b IN (1, 22) AND c = N'x' -- hi", "SELECT a FROM t1 WHERE b IN (?) AND c = ?"),
    ("a -- it's\r\n= 'no -- comment' + '''' -- 'x\n, 1", "a = ? + ?"),
    ("IN'a' , 'b' n2 _3 4e 5.6 -7 --", "IN? n2 _3 4e ?.? -?"),
    ("x = 'open '' -- \n 1", "x = ?"),
    ("(" + ", ".join(f"'{i}''{i}'" for i in range(20000)) + ")", "(?)"),
    ("", ""),
]


def test_statement_shapes(spark):
    """Made-up statements: quotes inside comments, comments inside strings, very long lists."""
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(SHAPES)], "i int, text string")
    found = dict(df.select("i", statement_shape(F.col("text"))).collect())
    assert found == {i: shape for i, (_, shape) in enumerate(SHAPES)}
    assert [python_shape(text) for text, _ in SHAPES] == [shape for _, shape in SHAPES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_load_equals_python(spark, folder):
    t = read_tables(spark, data_dir(folder), ["active_requests", "sql_texts"])
    texts = dict(t["sql_texts"].collect())
    expected = {}
    for r in t["active_requests"].collect():
        cut = _python_cut(texts.get(r.sql_handle), r.statement_start_offset, r.statement_end_offset)
        if cut is not None:
            n, cpu, elapsed, longest = expected.get(shape := python_shape(cut), (0, 0, 0, 0))
            longest = max(longest, r.total_elapsed_time)
            expected[shape] = (n + 1, cpu + r.cpu_time, elapsed + r.total_elapsed_time, longest)
    found = {r[0]: r[1:] for r in telemetry_jobs.statement_load_report(spark, data_dir(folder)).collect()}
    assert found and found == expected
