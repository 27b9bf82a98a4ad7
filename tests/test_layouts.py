"""Time layouts and tables that follow their data dictionary."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions.timestamps import parse_raw_timestamp
from blotter.sources.warehouse import load_typed_table


@pytest.mark.parametrize(
    ("layout", "text", "expected"),
    [
        ("MM/dd/yyyy hh:mm:ss a", "03/11/2018 12:30:05 AM", datetime(2018, 3, 11, 0, 30, 5)),
        ("MM/dd/yyyy hh:mm:ss a", "03/11/2018 02:30:00 PM", datetime(2018, 3, 11, 14, 30)),
        ("MM/dd/yyyy hh:mm:ss a", "03/11/2018 02:30:00 PM\n", None),
        ("MM/dd/yyyy hh:mm:ss a", "02/30/2018 02:30:00 PM", None),
        ("yyyy-MM-dd HH:mm", "2018-03-11 02:30", datetime(2018, 3, 11, 2, 30)),
        ("yyyy-MM-dd HH:mm", "2018-03-11 24:30", None),
        ("dd.MM.yyyy HH:mm:ss", "11.03.2018 23:59:59", datetime(2018, 3, 11, 23, 59, 59)),
        ("dd.MM.yyyy HH:mm:ss", "11/03/2018 23:59:59", None),
        ("dd.MM.yyyy HH:mm:ss", None, None),
    ],
)
def test_times_parse_in_the_given_layout_only(spark, layout, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_raw_timestamp("t", layout).alias("t")).first()
    assert row.t == expected


@pytest.mark.parametrize("layout", ["MM/dd/yyyy", "yyyy-MM-dd hh:mm", "yyyy-MM-dd EEE HH:mm", "yyyy-MM-dd-dd HH"])
def test_unusable_layouts_are_refused(spark, layout):
    with pytest.raises(ValueError, match="time layout"):
        parse_raw_timestamp(F.lit("x"), layout)


def test_a_changed_dictionary_replaces_the_columns(spark):
    rows = spark.createDataFrame([("left", "right", "7")], "a string, b string, n string")
    first = [("a", "string", "one side"), ("b", "string", None), ("n", "int", None)]
    assert load_typed_table(rows, "dictionary_test", "sides", first).collect() == [("left", "right", 7)]
    swapped = [("b", "string", None), ("a", "string", "it's the other"), ("n", "bigint", None)]
    for _ in range(2):
        table = load_typed_table(rows, "dictionary_test", "sides", swapped)
        assert table.columns == ["b", "a", "n"]
        assert table.first().asDict() == {"a": "left", "b": "right", "n": 7}
        assert table.schema["a"].metadata["comment"] == "it's the other"
