"""Cutting SQL files into statements, running them as one job, and retries of publications that stop half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from blotter.sources import versions

WHEN = dt.datetime(2025, 12, 15)


@pytest.mark.parametrize(
    ("script", "statements"),
    [
        ("SELECT/* c */1", ["SELECT/* c */1"]),
        ("SELECT /*+ BROADCAST(t) */ * FROM t;", ["SELECT /*+ BROADCAST(t) */ * FROM t"]),
        ("/* a /* b; */ c; */ SELECT 1; -- end;\n;", ["SELECT 1"]),
        (r"SELECT 'a\';b', r'\', `x;``y`, ""\";\" ; SELECT 2", [r"SELECT 'a\';b', r'\', `x;``y`, ""\";\"", "SELECT 2"]),
        ("SELECT 1 -- it's one; of two\n + 1; ; /* ; */ \n", ["SELECT 1 -- it's one; of two\n + 1"]),
        ("SELECT 'never closed; SELECT 2", ["SELECT 'never closed; SELECT 2"]),
        ("SELECT 4 / 2 * 3 - 1; /* never closed; SELECT 2", ["SELECT 4 / 2 * 3 - 1"]),
        ("", []),
    ],
)
def test_semicolons_cut_only_between_statements(script, statements):
    assert versions.split_statements(script) == statements


def test_statements_reach_spark_with_hints_and_comments(spark):
    script = "SELECT/* c */1 AS a; SELECT /* x /* y; */ z */ /*+ COALESCE(1) */ id FROM range(3); SELECT 'it''s;' -- ;"
    assert [row.row_count for row in versions.run_statements(spark, versions.split_statements(script)).collect()] == [1, 3, 1]


def test_an_analysis_file_fails_its_caller_or_lists_versions(spark, tmp_path):
    database = "analysis_file_test"
    log = versions.create_log(spark, database, spark.createDataFrame([(i, "old", 1, WHEN, None) for i in range(12)], versions.LOG_SCHEMA))
    before = spark.catalog.currentDatabase()
    good = tmp_path / "good.sql"
    good.write_text(f"USE {database};\nINSERT INTO analysis_version VALUES (12, 'new', 0, TIMESTAMP_NTZ '2025-12-15', 'a;b')")
    assert [row.version_id for row in versions.run_analysis_file(spark, str(good), database).collect()] == list(range(12, 2, -1))
    bad = tmp_path / "bad.sql"
    bad.write_text(f"USE {database}; DELETE_ME; INSERT INTO {log} SELECT * FROM {log}")
    with pytest.raises(RuntimeError, match="statement 2"):
        versions.run_analysis_file(spark, str(bad), database)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        versions.run_analysis_file(spark, str(tmp_path / "missing.sql"), database)
    assert spark.catalog.currentDatabase() == before and spark.table(log).count() == 13


@pytest.mark.parametrize("stops_at", range(1, 6))
def test_a_retry_that_stops_anywhere_loses_no_log_row(spark, monkeypatch, stops_at):
    database = f"stopped_retry_{stops_at}"
    versions.create_log(spark, database)
    old, new = (spark.createDataFrame([(k,)] * n, "k string") for k, n in (("old", 1), ("new", 2)))
    versions.publish(spark, old, database, "counts", WHEN)
    versions.publish(spark, old, database, "counts", WHEN)

    class Stopped(Exception):
        pass

    steps = iter(range(1, 99))
    run_sql = type(spark).sql

    def stopping(session, statement, *args, **kwargs):
        if next(steps) == stops_at:
            raise Stopped
        return run_sql(session, statement, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopping)
        try:
            versions.publish(spark, new, database, "counts", WHEN, version=1)
        except Stopped:
            pass
    log = spark.table(versions.log_table(database))
    assert sorted(row.version_id for row in log.collect()) == [1, 2]
    rows = sorted((row.version_id, row.k) for row in versions.published(spark, database, "counts").collect())
    assert rows in ([(1, "old"), (2, "old")], [(1, "new"), (1, "new"), (2, "old")])
    versions.publish(spark, new, database, "counts", WHEN, version=1)
    assert sorted((row.version_id, row.row_count) for row in spark.table(versions.log_table(database)).collect()) == [(1, 2), (2, 1)]
    assert versions.published(spark, database, "counts").count() == 3
