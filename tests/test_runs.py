"""Laws of versioned publishing, SQL scripts, incremental updates and row keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.plans import runs
from blotter.plans.common import clean_reports
from blotter.session import run_dir
from blotter.sources import versions, warehouse
from blotter.sources.tables import read_table
from blotter.sources.warehouse import write_month_partitioned

WHEN = dt.datetime(2025, 12, 15, 8, 0, 0)


def test_latest_versions_of_a_shuffled_log(spark):
    ids = list(range(1, 13))
    random.Random(7).shuffle(ids)
    log = spark.createDataFrame([(i, f"a{i}", i, WHEN, None) for i in ids], versions.LOG_SCHEMA)
    assert [r.version_id for r in versions.latest_versions(log).collect()] == list(range(12, 2, -1))


def test_publish_retry_replaces_only_its_version(spark, sf0001):
    db = "publish_retry_test"
    versions.create_log(spark, db, read_table(spark, sf0001, "analysis_versions"))
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    assert versions.publish(spark, first, db, "demo_result", WHEN) == 31
    # A failed attempt at version 32 wrote rows but never logged them.
    table = versions.create_result_table(spark, db, "demo_result", first)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (version_id = 32) SELECT 'stale', 9")
    again = spark.createDataFrame([("c", 3)], "k string, n bigint")
    assert versions.publish(spark, again, db, "demo_result", WHEN, version=32) == 32
    log = spark.table(versions.log_table(db)).where(F.col("version_id") >= 31).orderBy("version_id").collect()
    assert [(r.version_id, r.row_count) for r in log] == [(31, 2), (32, 1)]
    stored = versions.published(spark, db, "demo_result").orderBy("k").collect()
    assert [(r.k, r.n, r.version_id) for r in stored] == [("a", 1, 31), ("b", 2, 31), ("c", 3, 32)]
    # A retry of a logged version replaces its rows and leaves one log entry with their count.
    assert versions.publish(spark, again, db, "demo_result", WHEN, version=31) == 31
    log = spark.table(versions.log_table(db)).where(F.col("version_id") == 31).collect()
    assert [r.row_count for r in log] == [1]
    stored = versions.published(spark, db, "demo_result").where("version_id = 31").collect()
    assert [(r.k, r.n) for r in stored] == [("c", 3)]


def test_unlogged_results_are_invisible(spark):
    db = "unlogged_test"
    versions.create_log(spark, db)
    result = spark.createDataFrame([("x", 1)], "k string, n bigint")
    table = versions.create_result_table(spark, db, "half_done", result)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (version_id = 5) SELECT 'x', 1")
    assert versions.published(spark, db, "half_done").count() == 0


def test_script_stops_at_first_failure(spark):
    db = "script_failure_test"
    versions.create_log(spark, db)
    log = versions.log_table(db)
    report = versions.run_script(
        spark,
        [
            f"INSERT INTO {log} VALUES (1, 'a', 1, TIMESTAMP_NTZ '2025-01-01 00:00:00', NULL)",
            "INSERT INTO no_such_table_anywhere VALUES (1)",
            f"INSERT INTO {log} VALUES (2, 'b', 1, TIMESTAMP_NTZ '2025-01-01 00:00:00', NULL)",
        ],
    ).first()
    assert report.status == "failed" and report.failed_statement == 2
    assert [r.version_id for r in spark.table(log).collect()] == [1]


def test_statistics_batch_logs_five_new_versions(spark, sf0001):
    out = runs.run_statistics_batch(spark, sf0001, created_at=WHEN).collect()
    assert [r.version_id for r in out] == list(range(35, 25, -1))
    new = {r.analysis_name: r.row_count for r in out if r.version_id > 30}
    assert list(new) == list(reversed(runs.BATCH_ANALYSES))
    assert all(r.created_at == WHEN and r.note is None for r in out if r.version_id > 30)
    assert new["severe_hotspots"] <= 10


def _stored(spark, data_dir):
    path = run_dir(spark, "stored-test")
    written = write_month_partitioned(clean_reports(spark, data_dir), path)
    return path, written.schema


def _rows(df):
    return sorted(map(str, df.select(*cleaning.CLEAN_COLUMNS).collect()))


def test_row_key_laws_and_range_scan(spark, sf0001):
    clean = clean_reports(spark, sf0001)
    keyed = clean.select(warehouse.row_key().alias("row_key"), *cleaning.CLEAN_COLUMNS)
    rows = keyed.collect()
    keys = [r.row_key for r in rows]
    assert len(keys) == len(set(keys))
    by_prefix = {}
    for r in sorted(rows, key=lambda r: r.row_key):
        salt, city = r.row_key.split("|")[:2]
        if r.start_date_time is not None:
            by_prefix.setdefault((salt, city), []).append(r.start_date_time)
    assert all(v == sorted(v) for v in by_prefix.values())
    city = "Harlow Creek"
    lo, hi = dt.datetime(2016, 1, 1), dt.datetime(2030, 1, 1)
    scanned = warehouse.scan_key_ranges(keyed, warehouse.key_ranges(city, lo, hi))
    plain = keyed.where(
        (F.col("city") == city)
        & F.col("incident_id").isNotNull()
        & (F.col("start_date_time") >= F.lit(lo))
        & (F.col("start_date_time") < F.lit(hi))
    )
    assert sorted(r.row_key for r in scanned.collect()) == sorted(r.row_key for r in plain.collect())


@pytest.mark.parametrize("job", ["approx_dispatch_delay_percentiles", "approx_median_duration"])
def test_quantiles_within_rank_error(spark, sf001, job):
    from blotter.operators.statistics import delay_seconds
    from blotter.plans import approx

    clean = clean_reports(spark, sf001)
    if job == "approx_dispatch_delay_percentiles":
        key, values = "police_district_name", delay_seconds(clean).select(
            "police_district_name", (F.col("delay_seconds") / 60.0).alias("v")
        )
        result = {r[key]: [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)] for r in approx.approx_dispatch_delay_percentiles(spark, sf001).collect()}
    else:
        key = "crime_name1"
        values = clean.where("date_valid").select(
            "crime_name1", (F.timestamp_diff("SECOND", "start_date_time", "end_date_time") / 60.0).alias("v")
        )
        result = {r[key]: [(0.5, r.median_minutes)] for r in approx.approx_median_duration(spark, sf001).collect()}
    groups = {}
    for r in values.collect():
        groups.setdefault(r[key], []).append(r.v)
    assert set(groups) == set(result)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        for q, est in result[g]:
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_distinct_estimates_within_five_percent(spark, sf001):
    from blotter.plans import approx

    clean = clean_reports(spark, sf001)
    exact = {
        r.city: (r.o, r.b)
        for r in clean.groupBy("city")
        .agg(F.count_distinct("crime_name1").alias("o"), F.count_distinct("block_address").alias("b"))
        .collect()
    }
    for r in approx.approx_distinct_by_city(spark, sf001).collect():
        o, b = exact[r.city]
        assert abs(r.distinct_offences - o) <= round(0.05 * o)
        assert abs(r.distinct_blocks - b) <= round(0.05 * b)


def test_hot_blocks_meet_thresholds(spark, sf001):
    from blotter.plans import approx

    clean = clean_reports(spark, sf001)
    n = clean.count()
    true = {r.block_address: r["count"] for r in clean.where("block_address IS NOT NULL").groupBy("block_address").count().collect()}
    got = {r.block_address: r.estimated_incidents for r in approx.approx_hot_blocks(spark, sf001).collect()}
    assert {b for b, c in true.items() if c >= 0.001 * n} <= set(got)
    assert all(true[b] >= 0.0009 * n and abs(got[b] - true[b]) <= 0.0001 * n for b in got)


def test_sql_file_reports_the_statement_that_fails_at_run_time(spark, tmp_path):
    script = tmp_path / "batch.sql"
    script.write_text("SELECT ';' AS a; -- first; of three\nSELECT CAST('x' AS INT);\nSELECT 3")
    row = versions.run_file(spark, str(script)).first()
    assert (row.status, row.failed_statement, row.statement) == ("failed", 2, "SELECT CAST('x' AS INT)")
