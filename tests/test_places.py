"""Quiet blocks, episodes, open incidents and offences found together against plain Python, ties and nulls included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from blotter.operators import places, workload

SCHEMA = (
    "incident_id bigint, city string, block_address string, offence_code string, crime_name1 string, "
    "police_district_name string, start_date_time timestamp_ntz, end_date_time timestamp_ntz, date_valid boolean"
)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def incidents():
    # Made-up incidents at few blocks, with starts often exactly a day or 30 days apart.
    pick = random.Random(12)
    rows = []
    for i in range(400):
        start = dt.datetime(1969, 12, 1) + DAY * pick.choice([0, 1, 2, 30, 31, 60, pick.randint(0, 200)]) + dt.timedelta(seconds=pick.choice([0, 0, 1]))
        end = start + dt.timedelta(seconds=pick.choice([0, 1, 3600, 86400 * 3]))
        rows.append((i or None, pick.choice("XY"), pick.choice([None, "1 A", "2 B", "3 C"]), pick.choice([None, "a1", "a2", "b", "zz"]),
                     pick.choice(["Murder", "Theft", "Other"]), pick.choice([None, "N"]), None if i % 50 == 9 else start, end, i % 50 != 9))
    return rows


@pytest.fixture(scope="module")
def clean(spark, incidents):
    return spark.createDataFrame(incidents, SCHEMA)


def _by_place(incidents):
    found = defaultdict(list)
    for row in incidents:
        if row[2] is not None and row[6] is not None:
            found[row[1], row[2]].append(row)
    return found


def test_quiet_blocks_match_all_pairs(spark, clean, incidents):
    found = places.incidents_at_quiet_blocks(spark, clean)
    want = {
        row[0] for rows in _by_place(incidents).values() for row in rows
        if not any(row[6] - 30 * DAY <= other[6] < row[6] for other in rows)
    }
    rows = found.collect()
    assert {row.incident_id for row in rows} == want and len(rows) == len(want)
    plan = found._jdf.queryExecution().toString()
    assert "LeftAnti" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_episodes_match_a_loop(clean, incidents):
    want = Counter()
    for place, rows in _by_place(incidents).items():
        episode = []
        for start in [*sorted(row[6] for row in rows), dt.datetime.max]:
            if episode and start - episode[-1] >= DAY:
                want[(*place, episode[0], episode[-1], len(episode))] += 1
                episode = []
            episode.append(start)
    found = places.address_episodes(clean)
    assert Counter(tuple(row)[:5] for row in found.collect()) == want


def test_open_incidents_match_every_moment(clean, incidents):
    for row in workload.peak_open_incidents(clean).collect():
        spans = [(r[6], r[7]) for r in incidents if r[8] and r[5] == row.police_district_name]
        at_start = {start: sum(a <= start <= b for a, b in spans) for start, _ in spans}
        peak = max(at_start.values())
        assert tuple(row)[1:] == (len(spans), peak, min(t for t, n in at_start.items() if n == peak))


@pytest.mark.parametrize("share", ["0.5", "0.34", "0.0001"])
def test_offence_sets_match_plain_counts(spark, clean, incidents, share):
    names = {"a1": "Assault", "a2": "Assault", "b": "Burglary", "c": "Cheating"}
    codes = spark.createDataFrame(list(names.items()), "offence_code string, offence_name string")
    few = [row for row in incidents if row[0] and row[0] < 14]
    at = defaultdict(set)
    for row in few:
        if row[2] and row[3] in names:
            at[row[1], row[2]].add(names[row[3]])
    want = Counter(" + ".join(group) for found in at.values() for n in (1, 2) for group in combinations(sorted(found), n))
    want = {(k, k.count("+") + 1, n, n / len(at)) for k, n in want.items() if n >= float(share) * len(at)}
    assert {tuple(row) for row in places.offences_found_together(clean.where("incident_id < 14"), codes, share).collect()} == want
