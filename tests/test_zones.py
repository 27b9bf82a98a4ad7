"""Clock times stay as written whatever the session's time zone."""

import pytest
from pyspark.sql import functions as F

from blotter.functions import timestamps
from blotter.operators.classify import label_names


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_that_daylight_saving_skips_are_kept(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame(
            [("03/11/2018 02:30:00 AM", "03/11/2018 04:30:00 AM")], "start string, end string"
        ).select(*[timestamps.parse_raw_timestamp(c).alias(c) for c in ("start", "end")])
        row = times.select(
            timestamps.format_timestamp("start").alias("text"),
            timestamps.month_label("start").alias("month"),
            timestamps.minutes_between("end", "start").alias("minutes"),
        ).first()
        assert tuple(row) == ("2018-03-11 02:30:00", "2018-03", 120.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("ending", ["\n", "\r", " "])
def test_time_with_a_line_ending_is_not_a_time(spark, ending):
    df = spark.createDataFrame([("03/11/2018 02:30:00 AM" + ending,)], "t string")
    assert df.select(timestamps.parse_raw_timestamp("t")).first()[0] is None


@pytest.mark.parametrize("keywords", [10, 5000])
def test_rule_sets_of_any_size_label_alike(spark, keywords):
    rules = spark.range(keywords).select(
        F.lit("many").alias("rule_set"), F.lit(1).alias("tier_rank"), F.lit("HIT").alias("label"),
        F.concat(F.lit("word"), F.col("id").cast("string"), F.lit(".")).alias("keyword"),
    )
    default = spark.createDataFrame([("many", 99, "NONE", None)], "rule_set string, tier_rank int, label string, keyword string")
    names = spark.createDataFrame([("a WORD7. b",), ("other",), (None,)], "name string")
    labelled = label_names(names, "name", rules.union(default), "many")
    assert {r["name"]: r["label"] for r in labelled.collect()} == {"a WORD7. b": "HIT", "other": "NONE", None: "NONE"}
    with pytest.raises(ValueError):
        label_names(names, "name", rules, "many")
