"""The id index against plain sets, and what a delivery reads of it."""

from __future__ import annotations

import pytest
from blotter.session import run_dir
from blotter.sources import id_index
from blotter.sources.id_index import IdIndex
from blotter.sources.tables import read_table
from blotter.sources.warehouse import write_month_partitioned


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(id_index, "IDS_PER_BUCKET", 500)
    monkeypatch.setattr(id_index, "BUCKETS_PER_PART", 2)


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "incident_id bigint")


def _held(found):
    return sorted((row[0] for row in found.collect()), key=lambda i: (i is not None, i))


def test_index_finds_what_is_stored(spark, small_parts):
    index = IdIndex.create(spark.range(0, 20_000, 2).selectExpr("id AS incident_id").union(_ids(spark, None)), run_dir(spark, "ids"))
    assert _held(index.held(_ids(spark, 4, 4, 5, None, -1, 19_998, 2**60))) == [None, 4, 19_998]
    absent = spark.range(1, 20_000, 2).selectExpr("id AS incident_id")
    assert index.held(absent).isEmpty()
    # One stored id takes one part of the 11, and ids that aren't stored hardly any.
    assert sum(map(len, index.parts_with(_ids(spark, 4)).values())) == 1
    assert sum(map(len, index.parts_with(_ids(spark, 1, 3, 5)).values())) <= 1


def test_a_batch_added_again_changes_nothing(spark, small_parts):
    index = IdIndex.create(_ids(spark), run_dir(spark, "ids"), expected=5_000)
    for _ in range(2):
        index.add(_ids(spark, 1, 2), 0)
    index.add(_ids(spark, 3), 1)
    assert IdIndex.open(spark, index.path) == index
    assert _held(index.held(_ids(spark, 1, 2, 3, 4))) == [1, 2, 3]
    assert _held(index.held(_ids(spark, 1, 2, 3, 4), before=1)) == [1, 2]
    assert index._rows(spark).where("batch = 0").selectExpr("inline(ids)").count() == 2


def test_the_index_is_never_broadcast(spark):
    """Its ids look small in packed files, but all of them would fill the driver's memory."""
    index = IdIndex.create(spark.range(50_000).selectExpr("id AS incident_id"), run_dir(spark, "ids"))
    found = index.held(_ids(spark, 4, -1))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert _held(found) == [4]
