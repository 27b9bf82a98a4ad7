"""Clusters of severe incidents against a plain search over all pairs."""

from __future__ import annotations

import random

import pytest

from blotter.operators.clusters import severe_incident_clusters
from tests.test_patterns import _metres


def _plain(rows, metres, minimum):
    near = {i: [j for j, q in enumerate(rows) if _metres(p[1:], q[1:]) <= metres] for i, p in enumerate(rows)}
    dense = {i for i, others in near.items() if len(others) >= minimum}
    clusters, seen = set(), set()
    for start in dense:
        if start in seen:
            continue
        members, open_ = {start}, [start]
        while open_:
            found = {j for j in near[open_.pop()] if j in dense} - members
            members |= found
            open_.extend(found)
        seen |= members
        border = {i for i in near if i not in dense and members & set(near[i])}
        means = [round(sum(rows[i][k] for i in members) / len(members), 6) for k in (1, 2)]
        clusters.add((min(rows[i][0] for i in members), len(members), len(members) + len(border), *means))
    return clusters


@pytest.mark.parametrize("metres, minimum", [(1000, 5), (300, 3), (150, 1), (2500, 12)])
def test_clusters_match_all_pairs(spark, metres, minimum):
    # Made-up incidents: a town with chains and gaps, repeated places, and groups at the date line and a pole.
    pick = random.Random(metres)
    centres = [(39 + pick.random() / 10, -77 + pick.random() / 10) for _ in range(12)] + [(0.0, 180.0), (0.0, -180.0), (90.0, 7.0), (89.998, 180.0)]
    places = [
        (max(-90.0, min(90.0, lat + pick.randint(-6, 6) / 1000)), max(-180.0, min(180.0, lon + pick.randint(-6, 6) / 1000)))
        for lat, lon in centres for _ in range(25)
    ]
    places += [(38.5, -77 + i * metres * 0.98 / 87_000) for i in range(20)]
    rows = [(1000 - i, *p) for i, p in enumerate(places)]
    odd = [(None, 39.0, -77.0, "Robbery"), (2001, None, -77.0, "Robbery"), (2002, 91.0, 0.0, "Robbery"), (2003, 39.05, -76.95, "Trespass"), (2004, 39.0, -77.0, None)]
    df = spark.createDataFrame([(*r, "ROBBERY") for r in rows] + odd, "incident_id bigint, latitude double, longitude double, crime_name1 string")
    found = severe_incident_clusters(df, metres, minimum).collect()
    assert {(r[0], r[1], r[2], round(r[3], 6), round(r[4], 6)) for r in found} == _plain(rows, metres, minimum)
    assert len(found) > 1


def test_no_incidents_give_no_clusters(spark):
    df = spark.createDataFrame([], "incident_id bigint, latitude double, longitude double, crime_name1 string")
    assert severe_incident_clusters(df).isEmpty()
