"""Severity classification of offence names by ordered keyword tiers.

A name is lower-cased and tested tier by tier; the first tier with a keyword
contained in it as a substring gives the label. There are no word boundaries
("grapevine" contains "rape") and white space is literal. A null name, or one
that matches no tier, gets the default label.

The same rule list yields both a Column expression and a SQL function, so the
DataFrame and SQL paths always agree; both compile to one code-generated
``CASE WHEN`` and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Severity tiers in test order, with the keywords of each tier; a name that
# contains none of them (or is null) is UNKNOWN.
SEVERITY_TIERS: tuple[tuple[str, tuple[str, ...]], ...] = (
    (
        "SEVERE",
        (
            "homicide",
            "murder",
            "manslaughter",
            "rape",
            "sexual assault",
            "robbery",
            "armed robbery",
            "aggravated assault",
            "kidnapping",
            "abduction",
        ),
    ),
    (
        "MODERATE",
        (
            "burglary",
            "theft",
            "larceny",
            "auto theft",
            "motor vehicle theft",
            "arson",
            "vandalism",
            "criminal mischief",
            "drug",
            "narcotic",
            "weapon",
        ),
    ),
    (
        "MINOR",
        (
            "trespassing",
            "disorderly conduct",
            "loitering",
            "public intoxication",
            "traffic",
            "driving under the influence",
            "dui",
            "misdemeanor",
        ),
    ),
)
UNKNOWN = "UNKNOWN"
SEVERITY_LABELS = tuple(label for label, _ in SEVERITY_TIERS) + (UNKNOWN,)

SEVERITY_FUNCTION_NAME = "crime_severity"
SEVERITY_FUNCTION_COMMENT = (
    "crime_severity(crime_name): SEVERE, MODERATE, MINOR or UNKNOWN, whichever tier's keywords "
    "first occur in the lower-cased offence name."
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_any(col: Column | str, words: Sequence[str]) -> Column:
    """True when the lower-cased text contains any of ``words``; false for null."""
    lowered = F.lower(_col(col))
    test = F.lit(False)
    for word in words:
        test = test | lowered.contains(word)
    return F.coalesce(test, F.lit(False))


def classify(
    col: Column | str,
    tiers: Sequence[tuple[str, Sequence[str]]] = SEVERITY_TIERS,
    default: str = UNKNOWN,
) -> Column:
    """Label text by the first tier one of whose keywords it contains."""
    c = _col(col)
    lowered = F.lower(c)
    expr = None
    for label, words in tiers:
        test = F.lit(False)
        for word in words:
            test = test | lowered.contains(word.lower())
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(default)
    return F.when(c.isNull(), F.lit(default)).otherwise(expr.otherwise(F.lit(default)))


def crime_severity(col: Column | str) -> Column:
    """SEVERE, MODERATE, MINOR or UNKNOWN for an offence name; never null."""
    return classify(col, SEVERITY_TIERS, UNKNOWN)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def severity_case_sql(
    arg: str,
    tiers: Sequence[tuple[str, Sequence[str]]] = SEVERITY_TIERS,
    default: str = UNKNOWN,
) -> str:
    """The classifier as SQL ``CASE`` text over the argument named ``arg``."""
    branches = [f"WHEN {arg} IS NULL THEN {_sql_string(default)}"]
    for label, words in tiers:
        test = " OR ".join(f"contains(lower({arg}), {_sql_string(w.lower())})" for w in words)
        branches.append(f"WHEN {test} THEN {_sql_string(label)}")
    return "CASE " + " ".join(branches) + f" ELSE {_sql_string(default)} END"


def register_functions(spark: SparkSession) -> None:
    """Register ``crime_severity(crime_name STRING) RETURNS STRING`` as a SQL function.

    It is a temporary SQL function with a description, inlined by the
    optimizer into each query that calls it.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SEVERITY_FUNCTION_NAME}(crime_name STRING) "
        f"RETURNS STRING COMMENT {_sql_string(SEVERITY_FUNCTION_COMMENT)} "
        f"RETURN {severity_case_sql('crime_name')}"
    )
