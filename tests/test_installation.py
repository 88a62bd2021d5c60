"""Installing the university database: counts, repeats, and jobs that stop half-way."""

from __future__ import annotations

import shutil
import uuid

import pytest

from conftest import data_dir, rows_of
from registrar.operators import cleaning
from registrar.plans.cleaning import clean_tables
from registrar.plans.installation import install
from registrar.schemas import TABLES, UNIVERSITY_TABLES
from registrar.sources import catalog, csv_tables
from registrar.sources.tables import read_tables


@pytest.fixture
def namespace(spark):
    name = f"university_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP NAMESPACE IF EXISTS {name} CASCADE")


def installed(spark, namespace):
    return {name: rows_of(spark.table(f"{namespace}.{name}")) for name in UNIVERSITY_TABLES}


def test_installs_cleans_and_exports_all_tables(spark, namespace, tmp_path):
    path, export = data_dir("odd"), str(tmp_path / "export")
    counts = {r[0]: r[1:] for r in install(spark, path, namespace, export).collect()}
    raw = read_tables(spark, path, UNIVERSITY_TABLES)
    expected = {name: rows_of(df) for name, df in clean_tables(raw).items()}
    assert installed(spark, namespace) == expected
    assert counts == {name: (raw[name].count(), len(expected[name])) for name in UNIVERSITY_TABLES}
    for name, df in csv_tables.load_csv(spark, export, {n: TABLES[n] for n in UNIVERSITY_TABLES}).items():
        assert spark.table(f"{namespace}.{name}").schema.simpleString() == TABLES[name].simpleString()
        assert rows_of(df) == expected[name]
    pairs = [r[:2] for r in expected["student_clubs"]]
    survivors = dict(cleaning.student_survivors(raw["students"]).collect())
    assert len(pairs) == len(set(pairs)) and all(survivors.get(s, s) == s for s, _ in pairs)
    # Again: the same tables, and other tables stay.
    spark.sql(f"CREATE TABLE {namespace}.other (x INT) USING parquet")
    again = {r[0]: r[1:] for r in install(spark, path, namespace, export).collect()}
    assert again == counts and installed(spark, namespace) == expected
    assert {t.name for t in spark.catalog.listTables(namespace)} == {*UNIVERSITY_TABLES, "other"}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("statement", [1, 3, 8, 12])
@pytest.mark.parametrize("tidy", [True, False])
def test_stopped_replacement_brings_earlier_tables_back(spark, namespace, monkeypatch, statement, tidy):
    """Stop at a chosen statement, with or without the chance to tidy up afterwards."""
    tables = {name: spark.createDataFrame([], TABLES[name]) for name in UNIVERSITY_TABLES}
    old = spark.createDataFrame([(1, "Old", None, "x")], TABLES["departments"])
    catalog.replace_tables(spark, namespace, catalog.stage_tables(spark, namespace, tables | {"departments": old}))
    new = catalog.stage_tables(spark, namespace, tables)
    run, seen = spark.sql, []

    def stop(query):
        seen.append(query)
        if len(seen) == statement or (len(seen) > statement and not tidy):
            raise Stopped
        return run(query)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(spark, "sql", stop)
        catalog.replace_tables(spark, namespace, new)
    if not tidy:
        catalog.finish_replacement(spark, namespace, UNIVERSITY_TABLES)
    assert installed(spark, namespace)["departments"] == [(1, "Old", None, "x")]


def test_failed_step_leaves_earlier_tables(spark, namespace, tmp_path, monkeypatch):
    install(spark, data_dir("sf0.001"), namespace, str(tmp_path / "export"))
    before = installed(spark, namespace)

    def fail(*_):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(csv_tables, "export_csv", fail)
        install(spark, data_dir("odd"), namespace, str(tmp_path / "export"))
    raw = tmp_path / "raw"
    raw.mkdir()
    for name in UNIVERSITY_TABLES:
        shutil.copy(f"{data_dir('odd')}/{name if name != 'clubs' else 'db_names'}.parquet", raw / f"{name}.parquet")
    with pytest.raises(ValueError):
        install(spark, str(raw), namespace, str(tmp_path / "export"))
    assert installed(spark, namespace) == before
    assert {t.name for t in spark.catalog.listTables(namespace)} == set(UNIVERSITY_TABLES)
