"""Near repeats, unusual weeks and recovered cities against plain Python; histories and refreshed results on their laws."""

from __future__ import annotations

import random
from collections import Counter
from math import asin, cos, radians, sin, sqrt
from statistics import mean, pstdev

from pyspark.sql import functions as F

from blotter.operators import patterns
from blotter.plans import records
from blotter.sources.tables import read_table
from blotter.sources.versions import run_statements


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[radians(x) for x in p] for p in (a, b)]
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * asin(min(1, sqrt(h)))


def test_near_repeats_match_all_pairs(spark):
    # Made-up incidents around a town, the date line and a pole, with equal places and starts.
    pick = random.Random(5)
    centres = [(39.0, -77.0), (0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (89.999, 180.0)]
    rows = [
        (code, max(-90.0, min(90.0, lat + pick.randint(-4, 4) / 1000)), max(-180.0, min(180.0, lon + pick.randint(-4, 4) / 1000)), pick.randint(0, 200) * 86400)
        for code in ("A", "B") for lat, lon in centres for _ in range(60)
    ]
    df = spark.createDataFrame(rows, "offence_code string, latitude double, longitude double, s bigint")
    df = df.withColumn("start_date_time", F.expr("TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, 0, s)"))
    for metres, days in ((400, 28), (150, 3)):
        want = Counter()
        for code, lat, lon, start in rows:
            want[code] += any(
                c == code and start - days * 86400 <= s < start and _metres((lat, lon), (a, o)) <= metres for c, a, o, s in rows
            )
        found = {r.offence_code: (r.incidents, r.near_repeats) for r in patterns.near_repeat_offences(df, metres, days).collect()}
        assert found == {code: (300, n) for code, n in want.items()}


def test_spikes_match_the_plain_baseline(spark):
    # One district with noise and a high week, one whose only incidents come late, and a null district.
    pick = random.Random(3)
    weekly = {("N", w): pick.randint(0, 3) for w in range(70)} | {("N", 60): 9, ("N", 0): 1, ("S", 65): 1, (None, 69): 2}
    rows = [(d, w) for (d, w), n in weekly.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "police_district_name string, w int").selectExpr(
        "police_district_name", "CAST(date_add(DATE '2020-01-06', w * 7 + 6) AS timestamp_ntz) AS start_date_time"
    )
    want = set()
    for district in ("N", "S", None):
        counts = [weekly.get((district, w), 0) for w in range(70)]
        for w in range(52, 70):
            if counts[w] > mean(counts[w - 52 : w]) + 2 * pstdev(counts[w - 52 : w]):
                want.add((district, w, counts[w]))
    found = patterns.weekly_district_spikes(df).selectExpr("police_district_name", "datediff(week, DATE '2020-01-06') div 7", "incidents")
    assert {tuple(r) for r in found.collect()} == want


def test_city_comes_from_the_most_frequent_of_the_postal_code(spark):
    rows = [(1, "Ash", "20001"), (2, "Elm", "20001.0"), (3, "Unknown", "20001"), (4, "", "20002"), (5, "Unknown", "2000\n"), (6, "Unknown", None)]
    df = spark.createDataFrame(rows, "incident_id bigint, city string, zip_code string")
    found = {tuple(r) for r in patterns.recover_missing_city(df).collect()}
    assert found == {(3, "20001", "Ash", 0.5), (4, "20002", None, None), (5, None, None, None), (6, None, None, None)}


def test_further_layouts_change_nulls_only(spark, odd):
    usual = records.parse_timestamps(spark, odd)
    assert records.parse_timestamps_by_layout(spark, odd, records.MIXED_LAYOUTS[:1]).exceptAll(usual).isEmpty()
    times = "2/3/2020 04:05", "12/31/2020 23:59", "2020-02-03 04:05:06", "2/30/2020 04:05", "2/3/2020 04:05\n", "2/3/2020 24:05"
    df = spark.createDataFrame([(t,) for t in times], "t string")
    found = df.select(records.parse_first_layout("t", records.MIXED_LAYOUTS).cast("string")).collect()
    assert [r[0] for r in found] == ["2020-02-03 04:05:00", "2020-12-31 23:59:00", "2020-02-03 04:05:06", None, None, None]


def test_each_statement_is_reported(spark):
    report = run_statements(spark, ["SELECT 1 AS a, 2 AS a", "SELECT id FROM range(5) WHERE id > 9", "SELECT CAST('x' AS INT)", "SELECT 1"])
    assert [(r.status, r.row_count) for r in report.collect()] == [("succeeded", 1), ("succeeded", 0), ("failed", None), ("not_run", None)]
