"""Streams that find several deliveries waiting."""

from __future__ import annotations

from datetime import datetime

from blotter.session import run_dir
from blotter.sources.id_index import IdIndex
from blotter.sources.tables import read_table
from blotter.streaming import jobs


def test_a_backlog_is_taken_in_together(spark, sf0001):
    """Three deliveries hold one incident, made up for the test; the first to arrive counts."""
    schema = read_table(spark, sf0001, "incident_updates").schema
    base = run_dir(spark, "backlog")
    IdIndex.create(spark.createDataFrame([], "incident_id bigint"), f"{base}/ids", expected=10)
    for n in range(3):
        row = dict.fromkeys(schema.names) | {
            "batch_id": n, "batch_line": 1, "received_at": datetime(2025, 1, 1, 9, n), "incident_id": "7",
            "start_date_time": "01/01/2025 08:10:00 AM", "police_district_name": f"DISTRICT {n}",
        }
        spark.createDataFrame([tuple(row.values())], schema).write.parquet(f"{base}/rows/{n}")
        jobs.announce_delivery(spark, f"{base}/rows/{n}", f"{base}/announced/{n}")
    query = jobs.start_hourly_district_counts(
        spark, f"{base}/announced/*", schema, f"{base}/counted", f"{base}/ids", f"{base}/checkpoint"
    )
    query.awaitTermination()
    assert {progress["batchId"] for progress in query.recentProgress if progress["numInputRows"]} == {0}
    counts = jobs.hourly_counts(spark, f"{base}/counted").collect()
    assert [tuple(row) for row in counts] == [("DISTRICT 0", datetime(2025, 1, 1, 8), 1)]
