"""Severity mix per place category against a count in plain Python."""

from __future__ import annotations

from collections import Counter

from blotter.functions.severity import SEVERITY_TIERS, UNKNOWN
from blotter.operators.statistics import place_severity_mix


def _severity(name):
    lowered = (name or "").lower()
    for label, words in SEVERITY_TIERS:
        if name is not None and any(w in lowered for w in words):
            return label
    return UNKNOWN


def test_place_mix_matches_brute_force(spark):
    # Made-up places: no separator, several separators, a null place, non-ASCII text.
    rows = [
        ("Street - In vehicle", "Robbery"),
        ("Street - Residential", "Theft From Auto"),
        ("Street", "robbery"),
        ("Residence - Single Family - Rear", "Burglary"),
        ("Residence - Apartment", None),
        (None, "Homicide"),
        (None, "Loitering"),
        ("Café - Terrasse", "Vandalism"),
        ("Street-Alley", "Trespassing"),
    ]
    df = spark.createDataFrame(rows, "place STRING, crime_name1 STRING")
    got = {(r.place_category, r.severity): (r.incidents, r.category_total, r.share) for r in place_severity_mix(df).collect()}

    pairs = Counter((None if p is None else p.split(" - ")[0], _severity(n)) for p, n in rows)
    totals = Counter(None if p is None else p.split(" - ")[0] for p, _ in rows)
    want = {(c, s): (n, totals[c], n / totals[c]) for (c, s), n in pairs.items()}
    assert got == want
