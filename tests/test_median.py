"""Exact medians by prefix sums against Python's statistics.median."""

from __future__ import annotations

import random
import statistics

from blotter.operators.statistics import exact_median_by_group


def test_median_matches_brute_force_across_buckets(spark):
    rng = random.Random(11)
    rows = []
    # Made-up groups: one hot key, a null key, small groups, repeated values.
    for _ in range(5000):
        rows.append(("hot", rng.randint(0, 50000)))
    for _ in range(301):
        rows.append((None, rng.choice([5, 5, 3600, 7200, 7201, 99999])))
    for key in ("a", "b", "c"):
        for _ in range(rng.randint(1, 6)):
            rows.append((key, rng.randint(-100, 10000)))
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: (r.n, r.median) for r in exact_median_by_group(df, "k", "v", bucket_width=600).collect()}
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k][0] == len(vals)
        assert got[k][1] == statistics.median(vals)
