"""Edge cases of the cleaning rules on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.numbers import to_number
from blotter.functions.text import null_tokens, strip_unicode, title_case
from blotter.functions.timestamps import parse_raw_timestamp
from blotter.operators import cleaning

HEADER = [
    "incident_id",
    "dispatch_date_time",
    "start_date_time",
    "end_date_time",
    "latitude",
    "longitude",
    "city",
    "state",
]
# Raw records in file order; ids, times, coordinates and places are made up for the test.
RAW = [
    ("101", "08/21/2018 09:52:08 PM", "08/21/2018 09:00:00 PM", "08/21/2018 10:00:00 PM", "39.01", "-77.02", "SILVER SPRING", "MD"),
    ("101", "08/22/2018 09:52:08 PM", "08/22/2018 09:00:00 PM", "08/22/2018 10:00:00 PM", "39.5", "-77.5", "BETHESDA", "MD"),
    ("102", "", "01/05/2019 12:00:00 AM", "01/05/2019 12:00:00 AM", "0", "0", "", ""),
    ("103", "not a date", "03/01/2019 12:30:00 PM", "03/01/2019 11:00:00 AM", "0", "-77.1", "  o'neil-park ", "va"),
    ("104", "2019-04-01 08:00:00", "04/01/2019 07:00:00 AM", "", "bad", "0", "NA", "N/A"),
    ("", "05/01/2019 01:00:00 AM", "02/30/2019 01:00:00 AM", "05/01/2019 02:00:00 AM", "-0.0", "0.0", "   ", "DC"),
    ("", "06/01/2019 01:00:00 AM", "06/01/2019 01:00:00 AM", "06/01/2019 02:00:00 AM", "39.2", "-77.2", "OLNEY", "MD"),
    ("105", "03/11/2018 03:05:00 AM", "03/11/2018 02:30:00 AM", "03/11/2018 03:00:00 AM", "999", "-999", '1st ave, "east"', "MD"),
]


def T(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


EXPECTED = {
    101: (T("2018-08-21 21:52:08"), T("2018-08-21 21:00:00"), T("2018-08-21 22:00:00"), 39.01, -77.02, "Silver Spring", "MD", True),
    102: (None, T("2019-01-05 00:00:00"), T("2019-01-05 00:00:00"), None, None, "Unknown", "MD", True),
    103: (None, T("2019-03-01 12:30:00"), T("2019-03-01 11:00:00"), 0.0, -77.1, "O'Neil-Park", "va", False),
    104: (None, T("2019-04-01 07:00:00"), None, None, 0.0, "Unknown", "MD", False),
    None: (T("2019-05-01 01:00:00"), None, T("2019-05-01 02:00:00"), None, None, "", "DC", False),
    105: (T("2018-03-11 03:05:00"), T("2018-03-11 02:30:00"), T("2018-03-11 03:00:00"), 999.0, -999.0, '1St Ave, "East"', "MD", True),
}


def raw_frame(spark, rows=RAW):
    data = [("export_a.csv", i + 2, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ["source_file", "source_line", *HEADER])


def test_clean_incidents_edge_cases(spark):
    out = cleaning.clean_incidents(raw_frame(spark)).collect()
    got = {
        r.incident_id: (
            r.dispatch_date_time,
            r.start_date_time,
            r.end_date_time,
            r.latitude,
            r.longitude,
            r.city,
            r.state,
            r.date_valid,
        )
        for r in out
    }
    assert got == EXPECTED
    assert [f.dataType.simpleString() for f in cleaning.clean_incidents(raw_frame(spark)).schema.fields][:6] == [
        "bigint",
        "string",
        "string",
        "timestamp_ntz",
        "timestamp_ntz",
        "timestamp_ntz",
    ]


def test_keep_first_ignores_partitioning(spark):
    raw = raw_frame(spark)
    one = cleaning.clean_incidents(raw.coalesce(1)).collect()
    many = cleaning.clean_incidents(raw.repartition(7).orderBy(F.rand(3))).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_malformed_id_raises(spark):
    rows = [("x1", "", "", "", "", "", "A", "MD")]
    with pytest.raises(Exception):
        cleaning.clean_incidents(raw_frame(spark, rows)).collect()


def test_time_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/11/2018 02:30:00 AM",), ("12/31/2019 12:00:00 AM",), ("12/31/2019 12:00:00 PM",)], "s string")
        got = [r.t for r in df.select(parse_raw_timestamp("s").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [T("2018-03-11 02:30:00"), T("2019-12-31 00:00:00"), T("2019-12-31 12:00:00")]


@pytest.mark.parametrize(
    "text",
    ["2019-04-01 08:00:00", "02/30/2019 01:00:00 AM", "1/5/2019 01:00:00 AM", "01/05/2019 00:30:00 AM", "01/05/2019 13:00:00 PM", "01/05/2019 01:00:00 am", " 01/05/2019 01:00:00 AM"],
)
def test_time_layout_is_strict(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_raw_timestamp("s").alias("t")).first().t is None


@pytest.mark.parametrize(
    "text,value",
    [(" 40.5 ", 40.5), ("4.05e1", 40.5), ("+1", 1.0), ("-0.0", -0.0), ("999", 999.0), (".5", 0.5), ("\t7\n", 7.0),
     ("inf", None), ("NaN", None), ("1d", None), ("0x1p3", None), ("40,123", None), ("40.1.2", None), ("", None)],
)
def test_numbers(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(to_number("s").alias("v")).first().v == value


@pytest.mark.parametrize(
    "token",
    ["", *"#N/A #NA -1.#IND -1.#QNAN -NaN -nan 1.#IND 1.#QNAN <NA> N/A NA NULL NaN None n/a nan null".split(), "#N/A N/A"],
)
def test_each_missing_token_is_null(spark, token):
    df = spark.createDataFrame([(token,)], "s string")
    assert df.select(null_tokens("s").alias("v")).first().v is None


@pytest.mark.parametrize("text", [" NA", "Na", "none", "  ", "NA ", "nil"])
def test_other_values_are_kept(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(null_tokens("s").alias("v")).first().v == text


@pytest.mark.parametrize(
    "text,expected",
    [("o'rane landing", "O'Rane Landing"), ("mt.calder", "Mt.Calder"), ("1st ave", "1St Ave"), ("fox-hollow", "Fox-Hollow"), ("UNKNOWN", "Unknown"), ("HARLOW  CREEK", "Harlow  Creek")],
)
def test_title_case_examples(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(title_case("s").alias("v")).first().v == expected


latin = st.text(alphabet=st.sampled_from(list("abcXYZ éÉ'-.1 9\t 　")), max_size=20)


@settings(max_examples=30, deadline=None)
@given(st.lists(latin, min_size=1, max_size=20))
def test_strip_and_title_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", strip_unicode("s").alias("stripped"), title_case(strip_unicode("s")).alias("titled")).collect()
    for r in rows:
        assert r.stripped == r.s.strip()
        assert r.titled == r.s.strip().title()
