"""Looking up rows by key, and how much of the stored table that reads."""

from __future__ import annotations

import pyarrow.parquet as pq

from blotter.sources import warehouse


def test_lookups_skip_most_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "LOOKUP_GROUP_BYTES", 1 << 16)
    rows = spark.range(0, 400_000, 2).selectExpr("id AS k", "sha2(string(id), 256) AS v").union(spark.sql("SELECT NULL, 'none'"))
    warehouse.write_lookup_table(rows, str(tmp_path / "t"), "k")
    groups = sum(pq.ParquetFile(file).num_row_groups for file in (tmp_path / "t").glob("*.parquet"))
    assert groups >= 20
    stored = spark.read.parquet(str(tmp_path / "t"))
    wanted = [0, 399_998, 399_998, 400_000, 7, None, *range(1001, 1041, 2)]
    assert {row.k for row in warehouse.find_by_key(stored, "k", wanted).collect()} == {0, 399_998}
    assert warehouse.find_by_key(stored, "k", [None]).isEmpty() and warehouse.find_by_key(stored, "k", []).isEmpty()

    def rows_read(key):
        found = warehouse.find_by_key(stored, "k", [key])
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return scan.metrics().apply("numOutputRows").value()

    # A stored id costs one row group; one between stored ids is mostly ruled out by the Bloom filter.
    assert 0 < rows_read(200_000) <= 3 * 200_001 / groups
    assert min(rows_read(key) for key in (200_001, 100_001, 50_001)) == 0
