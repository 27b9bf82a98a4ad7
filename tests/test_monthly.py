"""Analyses from monthly counts against the same analyses of all incidents."""

from __future__ import annotations

import pytest

from blotter.functions.timestamps import month_label
from blotter.operators import monthly
from blotter.operators import statistics as stats
from blotter.plans import warehouse


def _results(spark, data_dir, clean):
    return {
        "severity_mix_by_city": stats.severity_mix_by_city(clean),
        "monthly_change": stats.monthly_change(clean),
        "slow_dispatch_cities": stats.slow_dispatch_cities(clean),
        "severe_hotspots": warehouse.severe_hotspots(spark, data_dir, clean=clean),
        "offence_duration": stats.offence_duration(clean),
    }


def test_differences_by_null_text_and_fraction(spark):
    schema = "k string, t string, d double"
    before = spark.createDataFrame([("a", None, 1.0), ("b", "x", None), (None, "x", 3.0), ("gone", "x", 1.0)], schema)
    after = spark.createDataFrame([("a", None, 1.0 + 1e-12), ("b", "x", 0.0), (None, "X", 3.0), ("new", None, None)], schema)
    assert tuple(monthly.version_differences(before, after, ("k",)).first()) == (4, 4, 1, 1, 2)
