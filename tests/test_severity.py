"""Severity tiers, the SQL function and custom rule sets."""

from __future__ import annotations

import pytest

from blotter.functions.severity import crime_severity, register_functions
from blotter.operators.classify import label_names

CASES = [
    (None, "UNKNOWN"),
    ("", "UNKNOWN"),
    ("ARMED ROBBERY", "SEVERE"),
    ("Aggravated Assault", "SEVERE"),
    ("Simple Assault", "UNKNOWN"),
    ("aggravated-assault", "UNKNOWN"),
    ("DUI manslaughter", "SEVERE"),
    ("Theft of grapes", "SEVERE"),
    ("Grapevine", "SEVERE"),
    ("Motor Vehicle Theft", "MODERATE"),
    ("Drug Trafficking", "MODERATE"),
    ("Human Trafficking", "MINOR"),
    ("Trespassing", "MINOR"),
    ("Trespass", "UNKNOWN"),
    ("Driving Under the Influence", "MINOR"),
]
WORDS = {
    "SEVERE": "homicide, murder, manslaughter, rape, sexual assault, robbery, armed robbery, aggravated assault, kidnapping, abduction",
    "MODERATE": "burglary, theft, larceny, auto theft, motor vehicle theft, arson, vandalism, criminal mischief, drug, narcotic, weapon",
    "MINOR": "trespassing, disorderly conduct, loitering, public intoxication, traffic, driving under the influence, dui, misdemeanor",
}
KEYWORD_CASES = [(word.upper(), label) for label, words in WORDS.items() for word in words.split(", ")]


@pytest.mark.parametrize("name,label", CASES + KEYWORD_CASES)
def test_expression_and_sql_function_agree(spark, name, label):
    register_functions(spark)
    df = spark.createDataFrame([(name,)], "crime_name1 string")
    expr_row = df.select(crime_severity("crime_name1").alias("v")).first()
    sql_row = spark.sql("SELECT crime_severity(crime_name1) AS v FROM {df}", df=df).first()
    assert expr_row.v == label
    assert sql_row.v == label


def test_sql_function_has_description(spark):
    register_functions(spark)
    text = " ".join(str(r[0]) for r in spark.sql("DESCRIBE FUNCTION EXTENDED crime_severity").collect())
    assert "severity" in text.lower()


def test_classifier_stays_in_the_jvm(spark):
    register_functions(spark)
    df = spark.createDataFrame([("Robbery",)], "crime_name1 string")
    plan = spark.sql("SELECT crime_severity(crime_name1) FROM {df}", df=df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def _rules(spark, keyword_case=str.lower):
    # A made-up rule set for the test.
    rows = [
        ("demo", 1, "VIOLENT", keyword_case("assault")),
        ("demo", 1, "VIOLENT", keyword_case("robbery")),
        ("demo", 2, "PROPERTY", keyword_case("theft")),
        ("demo", 2, "PROPERTY", keyword_case("ar")),
        ("demo", 3, "MINOR", keyword_case("x")),
        ("demo", 99, "OTHER", None),
        ("other", 1, "NOPE", "theft"),
        ("other", 99, "ELSE", None),
    ]
    return spark.createDataFrame(rows, "rule_set string, tier_rank int, label string, keyword string")


NAMES = [("Armed Robbery",), ("Car Theft",), ("Arson",), ("Tax",), ("quiet",), (None,), ("",), ("Simple ASSAULT",)]
WANTED = {"Armed Robbery": "VIOLENT", "Car Theft": "PROPERTY", "Arson": "PROPERTY", "Tax": "MINOR", "quiet": "OTHER", None: "OTHER", "": "OTHER", "Simple ASSAULT": "VIOLENT"}


@pytest.mark.parametrize("keyword_case", [str.lower, str.upper])
def test_rule_sets_label_names(spark, keyword_case):
    df = spark.createDataFrame(NAMES, "name string")
    out = label_names(df, "name", _rules(spark, keyword_case), "demo", "label")
    assert {r.name: r.label for r in out.collect()} == WANTED
