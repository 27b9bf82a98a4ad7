"""Physical plan shapes that the jobs rely on for scale."""

from __future__ import annotations

import re

from blotter.plans import patterns, records, runs, statistics, warehouse


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_one_exchange_and_no_python(spark, sf0001):
    plan = planned(records.clean_incident_reports(spark, sf0001))
    assert len(re.findall(r"Exchange ", plan)) == 1
    assert "Python" not in plan
    # Keep-first limits each key to one row before the exchange.
    assert "WindowGroupLimit" in plan


def id_shuffles(df) -> int:
    """How often the executed plan really shuffles records by incident id."""
    df.collect()
    made = re.findall(
        r"ShuffleQueryStage \d+\n[^\n]*\+- Exchange hashpartitioning\(incident_id[^\n]*plan_id=(\d+)", planned(df)
    )
    return len(set(made))


def test_subqueries_and_calendar_clean_once(spark, sf0001):
    assert id_shuffles(statistics.busy_severe_cities(spark, sf0001)) == 1
    assert id_shuffles(statistics.daily_counts_calendar(spark, sf0001)) == 1


def test_corrections_read_the_records_twice_at_most(spark, sf0001):
    from blotter.plans import quality

    plan = planned(quality.correction_field_diffs(spark, sf0001))
    assert plan.count("FileScan parquet") == 2


def test_statistics_read_only_needed_columns(spark, sf0001):
    plan = planned(statistics.severity_mix_by_city(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "incident_reports" in line]
    assert scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan[0]).group(1)
    assert "notes" not in read_schema and "beat" not in read_schema


def test_selected_months_prune_partitions(spark, sf0001):
    plan = planned(warehouse.partitioned_incident_table(spark, sf0001))
    assert re.search(r"PartitionFilters: \[[^\]]*start_month", plan)


def test_bucketed_join_has_no_exchange(spark, sf0001):
    df = warehouse.bucketed_incident_tables(spark, sf0001)
    plan = executed(df)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert "Bucketed: true" in plan


def test_hotspots_join_buckets_without_exchange(spark, sf0001):
    plan = planned(warehouse.severe_hotspots(spark, sf0001))
    join_part = plan.split("SortMergeJoin", 1)[1]
    assert "Exchange hashpartitioning(incident_id" not in join_part


def test_row_key_scan_pushes_key_ranges(spark, sf0001):
    plan = planned(warehouse.row_key_range_stats(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\n]*Or\(Or\(", plan)
    assert re.search(r"DataFilters: \[[^\n]*row_key", plan)


def test_latest_versions_is_a_top_k(spark, sf0001):
    df = runs.latest_versions(spark, sf0001)
    assert "TakeOrderedAndProject" in planned(df)
    assert [r.version_id for r in df.collect()] == list(range(30, 20, -1))


def test_hot_blocks_total_shares_the_count_shuffle(spark, sf0001):
    from blotter.plans import approx

    df = approx.approx_hot_blocks(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final
    assert "BroadcastNestedLoopJoin" in final


def test_column_profile_copies_no_rows_per_column(spark, sf0001):
    plan = planned(warehouse.data_dictionary(spark, sf0001))
    assert "HashAggregate" in plan and "Expand" not in plan


def test_near_repeats_clean_once_and_broadcast_nothing(spark, sf0001):
    plan = planned(patterns.near_repeat_offences(spark, sf0001))
    assert "SortMergeJoin" in plan
    assert "incident_id" not in plan and "BroadcastHashJoin" not in plan


def test_durations_are_never_broadcast(spark, sf001):
    df = statistics.offence_duration(spark, sf001)
    df.collect()
    assert "SortMergeJoin" in planned(df) and "BroadcastHashJoin" not in planned(df)
