"""Sources and sinks: exact CSV round trips, strict schema binding, the raw
load, the catalog, ad-hoc SELECTs, the vocabulary file and the request stream
with restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from registrar import schemas
from registrar.operators import requests as rq
from registrar.plans.loading import run_raw_load
from registrar.schemas import RECORD_TABLES, TABLES, UNIVERSITY_TABLES
from registrar.sources import csv_tables, storage
from registrar.sources.catalog import create_tables, drop_tables, run_select
from registrar.sources.tables import SchemaMismatch, bind_by_position, read_tables
from registrar.sources.vocabulary import load_vocabulary, write_vocabulary
from registrar.streaming import enrollment_stream as es


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    rows = [
        (1, "  pad  ", None, dt.date(2001, 2, 3), "x"),
        (2, "", "", None, "x"),
        (3, None, None, None, "x"),
        (4, 'a,"b"\nc', "\r\n", None, "x"),
        (5, "﻿bom ß😀", " ", None, "x"),
        (6, '"', "\\", None, "x"),
    ]
    df = spark.createDataFrame(rows, schemas.STUDENTS)
    path = str(tmp_path / "students")
    csv_tables.write_csv(df, path)
    csv_tables.write_csv(df, path)
    back = csv_tables.read_csv(spark, path, schemas.STUDENTS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    header = next(open(os.path.join(path, f), encoding="utf-8") for f in os.listdir(path) if f.endswith(".csv")).readline()
    assert header.strip() == ",".join(schemas.STUDENTS.fieldNames())


def test_csv_round_trip_of_stored_tables(spark, tmp_path):
    tables = read_tables(spark, data_dir("odd"), RECORD_TABLES)
    csv_tables.export_csv(tables, str(tmp_path))
    for name, df in tables.items():
        back = csv_tables.read_csv(spark, str(tmp_path / name), TABLES[name])
        assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0, name


def test_load_csv_files_with_bom_and_other_header_names(spark, tmp_path):
    # made up for the test: an export with a byte-order mark and CamelCase headers
    text = (
        "\ufeffDepartmentID,Name,HeadOfDepartment,student_fullname\n"
        "1,  Art  ,,stamp\n"
        '2,"Math, Pure",7,stamp\n'
        '3,"Say ""hi""",,stamp\n'
    )
    (tmp_path / "departments.csv").write_text(text, encoding="utf-8")
    loaded = csv_tables.load_csv(spark, str(tmp_path), {"departments": schemas.DEPARTMENTS})["departments"]
    assert sorted(tuple(r) for r in loaded.collect()) == [
        (1, "  Art  ", None, "stamp"),
        (2, "Math, Pure", 7, "stamp"),
        (3, 'Say "hi"', None, "stamp"),
    ]
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "departments.csv").write_text("a,b,c,d\nx,y,z,w\n", encoding="utf-8")
    with pytest.raises(Exception):
        csv_tables.load_csv(spark, str(tmp_path / "bad"), {"departments": schemas.DEPARTMENTS})["departments"].collect()


def test_schema_mismatch_is_refused(spark):
    wrong = spark.createDataFrame([(1, "a")], "department_id string, name string")
    with pytest.raises(SchemaMismatch):
        bind_by_position(wrong, schemas.DEPARTMENTS, "departments")


def test_raw_load_publishes_all_or_nothing(spark, tmp_path):
    out = str(tmp_path / "raw")
    run = run_raw_load(spark, data_dir("sf0.001"), out)
    assert storage.latest_committed_run(spark, out) == run
    for name in ("enrollments", "enrollment_requests"):
        original = read_tables(spark, data_dir("sf0.001"), [name])[name]
        assert spark.read.parquet(f"{run}/{name}").exceptAll(original).count() == 0
    bad_dir = tmp_path / "bad"
    bad_dir.mkdir()
    spark.createDataFrame([(1, "a")], "x string, y string").coalesce(1).write.parquet(str(bad_dir / "departments.parquet"))
    with pytest.raises(SchemaMismatch):
        run_raw_load(spark, str(bad_dir), str(tmp_path / "never"), tables=("departments",))
    assert not storage.exists(spark, str(tmp_path / "never"))


def test_catalog_create_drop_and_select(spark, tmp_path):
    created = create_tables(spark, "records_test", location=str(tmp_path / "wh"))
    assert len(created) == len(UNIVERSITY_TABLES)
    dropped = {r.table_name: r.dropped for r in drop_tables(spark, "records_test").collect()}
    assert dropped == {name: True for name in UNIVERSITY_TABLES}
    assert not spark.catalog.tableExists("records_test.students")
    enrollments = spark.createDataFrame([(1, 1, 1, 1, Decimal("81.00"), "x"), (2, 1, 2, 1, Decimal("80.00"), "x")], schemas.ENROLLMENTS)
    out = run_select(spark, {"enrollments": enrollments}, "SELECT enrollment_id FROM enrollments WHERE grade > ?", [80])
    assert [r[0] for r in out.collect()] == [1]
    with pytest.raises(ValueError):
        run_select(spark, {}, "DROP TABLE enrollments")


def test_vocabulary_flattens_objects(spark, tmp_path):
    path = tmp_path / "vocab.json"
    catalogue = {"departments_courses": {"Math": ["Algebra", "Topology"], "Art": ["Drawing"]}, "club_names": ["Chess", "Choir"]}
    path.write_text(json.dumps(catalogue, indent=2))
    rows = sorted(tuple(r) for r in load_vocabulary(spark, str(path)).collect())
    assert ("course", "Math", "Topology") in rows and ("club", None, "Choir") in rows
    assert ("department", "Art", "Art") in rows and len(rows) == 7


def test_vocabulary_reads_every_object(spark, tmp_path):
    """Made-up catalogues: an object per line, several indented ones, and braces inside a name."""
    courses = spark.createDataFrame([("Math", "Algebra"), ("Math", "Sets } {"), ("Art", "Drawing")], "d string, c string")
    clubs = spark.createDataFrame([("Chess",), ("Choir",)], "club_name string")
    write_vocabulary(courses.toDF("department_name", "course_name"), clubs, str(tmp_path / "lines"))
    objects = [{"departments_courses": {"Math": ["Algebra", "Sets } {"]}}, {"departments_courses": {"Art": ["Drawing"]}},
               {"club_names": ["Chess", "Choir"]}]
    mixed = tmp_path / "mixed [1] + x"
    mixed.mkdir()
    (mixed / "a b%20.json").write_text("\n".join(json.dumps(o, indent=1) for o in objects[:2]))
    (mixed / "b.json").write_text(json.dumps(objects[2]) + "\n\n")
    expected = rows_of(load_vocabulary(spark, str(tmp_path / "lines")))
    assert len(expected) == 7
    assert rows_of(load_vocabulary(spark, storage.literal_path(str(mixed)))) == expected
    (tmp_path / "broken.json").write_text('{"club_names": ["Chess"]}\n{"club_names": [')
    with pytest.raises(Exception):
        load_vocabulary(spark, str(tmp_path / "broken.json")).collect()


def _stage_request_files(spark, folder, target):
    requests = read_tables(spark, data_dir(folder), ["enrollment_requests"])["enrollment_requests"]
    ids = sorted(r[0] for r in requests.select("request_id").distinct().collect())
    cut = [ids[len(ids) * i // 4] for i in range(1, 4)]
    bounds = [None, *cut, None]
    for i in range(4):
        part = requests
        if bounds[i] is not None:
            part = part.where(F.col("request_id") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("request_id") < bounds[i + 1])
        if i == 3:
            # resent copies of early requests arriving with the last file
            part = part.unionByName(requests.where(F.col("request_id") < cut[0]).limit(20))
        part.coalesce(1).write.parquet(f"{target}/part-{i}")
    return requests


def test_stream_equals_batch_across_restarts(spark, tmp_path):
    folder = "sf0.001"
    t = read_tables(spark, data_dir(folder), ["enrollments", "students", "courses"])
    state, people, courses = t["enrollments"], (lambda: t["students"]), (lambda: t["courses"])
    staged = tmp_path / "landing"
    requests = _stage_request_files(spark, folder, str(staged))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    source = tmp_path / "source [1]"
    source.mkdir()

    def deliver(*parts):
        for i in parts:
            for f in (staged / f"part-{i}").glob("*.parquet"):
                shutil.copy(f, source / f"part-{i}.parquet")
        es.start_enrollment_stream(spark, str(source), state, people, courses, out, checkpoint, buckets=7).awaitTermination()

    deliver(1, 0)
    assert [b for b, _ in es.committed_batches(spark, out)] == [0]
    deliver(2)
    deliver(3)
    assert [b for b, _ in es.committed_batches(spark, out)] == [0, 1, 2]
    # A replayed batch writes nothing new.
    writer = es.EnrollmentBatchWriter(spark, state, people, courses, out)
    writer(requests, 2)
    assert len(es.committed_batches(spark, out)) == 3

    batch = rq.apply_requests(state, requests, t["students"], t["courses"])
    assert rows_of(es.stream_outcomes(spark, out)) == rows_of(batch.outcomes)
    assert rows_of(es.stream_state(spark, out)) == rows_of(batch.state)
    audit = rows_of(batch.audit)
    assert rows_of(es.stream_audit(spark, out).select(*rq.AUDIT_COLUMNS)) == audit
    recent = es.recent_stream_audit(spark, out, 5)
    assert sorted(tuple(r)[:9] for r in recent.collect()) == sorted(audit)[-5:]
    assert all("batch-0000000002" in f for f in recent.inputFiles())
    counts = {r.reason: r.requests for r in es.stream_counts(spark, out).collect()}
    assert sum(counts.values()) == batch.outcomes.count()


def test_batch_reads_and_writes_only_its_students(spark, tmp_path):
    """A request for a new student, added while the stream runs, leaves other buckets alone."""
    state = spark.createDataFrame([(i, i, 1, 1, None) for i in range(1, 41)], schemas.ENROLLMENT_STATE)
    courses = spark.createDataFrame([(1, "C", 3, 1, "x")], schemas.COURSES)
    known = [1]
    writer = es.EnrollmentBatchWriter(
        spark, state, lambda: spark.createDataFrame([(s,) for s in known], "student_id long"), lambda: courses,
        str(tmp_path), buckets=8,
    )
    ts = datetime(2026, 1, 5)
    writer(spark.createDataFrame([(1, ts, "REMOVE", 1, 1, 1, None), (2, ts, "ADD", 50, 1, 1, None)], schemas.ENROLLMENT_REQUESTS), 0)
    known.append(50)
    writer(spark.createDataFrame([(3, ts, "ADD", 50, 1, 1, None)], schemas.ENROLLMENT_REQUESTS), 1)
    assert [r.reason for r in es.stream_outcomes(spark, str(tmp_path)).orderBy("request_id").collect()] == [None, "UNKNOWN_STUDENT", None]
    bucket = spark.range(50, 51).select(es.bucket_of(F.col("id"), 8)).first()[0]
    marker = storage.read_marker(spark, es.committed_batches(spark, str(tmp_path))[-1][1])
    newest = [b for b, place in marker["state"].items() if "batch-0000000001" in place]
    assert newest == [str(bucket)]
    assert all(f"bucket={bucket}/" in f for f in es.read_buckets(spark, marker, [bucket]).inputFiles())
    assert sorted(r.student_id for r in es.stream_state(spark, str(tmp_path)).collect()) == [*range(2, 41), 50]
