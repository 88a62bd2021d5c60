"""The copy without personal data: same structure, nothing of the people in it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from registrar.operators.anonymous import ROUNDS, key_from_data, new_id, with_new_ids
from registrar.plans.anonymous_copy import anonymous_university_copy, write_anonymous_copy
from registrar.plans.cleaning import clean_tables, read_cleaned
from registrar.schemas import TABLES, UNIVERSITY_TABLES
from registrar.sources.tables import read_tables

# A key made up for the tests.
KEY = "made-up key"


def test_new_ids_are_unique_keyed_and_in_no_order(spark):
    old = [None, 0, -1, 2**63 - 1, -(2**63), 2**32, *range(1, 2000)]
    ids = spark.createDataFrame([(i,) for i in old], "id long")
    found = ids.select("id", *(new_id(F.col("id"), k, t) for k, t in [(KEY, "a"), ("other", "a"), (KEY, "b")])).collect()
    by_old = {r[0]: tuple(r[1:]) for r in found}
    assert by_old.pop(None) == (None, None, None)
    for column in zip(*by_old.values()):
        assert len(set(column)) == len(by_old)
    assert all(len({i, *new}) == 4 for i, new in by_old.items())
    rising = sum(by_old[i][0] < by_old[i + 1][0] for i in range(1, 1999))
    assert 900 < rising < 1100


def test_large_tables_hash_each_id_once_a_round(spark):
    old = [None, 0, 7, -1, 2**63 - 1, -(2**63)]
    ids = spark.createDataFrame([(i, i) for i in old], "id long, new long").groupBy("id").agg(F.min("new").alias("new"))
    replaced = with_new_ids(ids, "new", KEY, "student")
    assert rows_of(replaced) == rows_of(ids.withColumn("new", new_id(F.col("new"), KEY, "student")))
    assert replaced._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == ROUNDS


def test_ids_and_keys_stay_those_of_earlier_copies(spark):
    ids = spark.createDataFrame([(7,), (-1,)], "id long").select(new_id(F.col("id"), KEY, "student"))
    assert [r[0] for r in ids.collect()] == [2178636267856786139, 4128556600528278840]
    rows = spark.createDataFrame([(7, "a"), (8, None)], "i long, s string")
    assert key_from_data([rows]) == "930982211556304289 1007328521255678582 739854157677836313 618830929282401341"
    assert key_from_data([rows.limit(0)]) == "None None None None"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_copy_keeps_structure_and_hides_people(spark, tmp_path, folder):
    raw = read_tables(spark, data_dir(folder), UNIVERSITY_TABLES)
    installed = {name: df.cache() for name, df in clean_tables(raw).items()}
    write_anonymous_copy(spark, raw, KEY, str(tmp_path))
    copy = read_cleaned(spark, str(tmp_path))
    assert {name: df.schema.simpleString() for name, df in copy.items()} == {
        name: TABLES[name].simpleString() for name in UNIVERSITY_TABLES
    }
    ids = installed["enrollments"].select("student_id").union(installed["students"].select("student_id"))
    ids = ids.union(installed["student_clubs"].select("student_id")).distinct()
    back = {r[1]: r[0] for r in ids.select("student_id", new_id(F.col("student_id"), KEY, "student")).collect()}

    def put_back(name, *rest):
        return Counter((back[r[0]], *r[1:]) for r in copy[name].select("student_id", *rest).collect())

    def original(name, *rest):
        return Counter(map(tuple, installed[name].select("student_id", *rest).collect()))

    assert put_back("enrollments", "course_id", "semester", "grade") == original(
        "enrollments", "course_id", "semester", "grade"
    )
    assert put_back("student_clubs", "club_id") == original("student_clubs", "club_id")
    year = F.trunc("dob", "year")
    assert put_back("students", year) == original("students", year)
    heads = "SELECT d.department_id, p.department_id FROM {d} d JOIN {p} p ON p.professor_id = d.head_of_department"
    assert rows_of(spark.sql(heads, d=copy["departments"], p=copy["professors"])) == rows_of(
        spark.sql(heads, d=installed["departments"], p=installed["professors"])
    )
    for name in ("students", "professors"):
        for column in ("name", "email"):
            real = {r[0] for r in installed[name].select(column).collect()} - {None}
            invented = [r[0] for r in copy[name].select(column).collect()]
            assert not real & set(invented)
        addresses = [address for address in invented if address]
        assert len(addresses) == len(set(addresses)) == installed[name].where("email IS NOT NULL").count()
    for df in installed.values():
        df.unpersist()


def test_same_rows_give_the_same_copy(spark):
    students = read_tables(spark, data_dir("odd"), UNIVERSITY_TABLES)["students"]
    assert key_from_data([students]) == key_from_data([students.repartition(7)])
    assert key_from_data([students]) != key_from_data([students.where("student_id <> 1")])
    first = anonymous_university_copy(spark, data_dir("odd"))
    assert rows_of(first) == rows_of(anonymous_university_copy(spark, data_dir("odd")))
    assert rows_of(first) != rows_of(anonymous_university_copy(spark, data_dir("odd"), KEY))
