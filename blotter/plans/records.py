"""Jobs exposing each cleaning and classification step on the raw records.

Each step keeps the record's place in its export (source_file, source_line),
so its output can be checked record by record against the raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.severity import contains_any, crime_severity, register_functions
from blotter.functions.text import strip_unicode, title_case
from blotter.functions.timestamps import parse_first_layout
from blotter.operators import cleaning
from blotter.operators.classify import label_names
from blotter.plans.common import clean_reports, tokenised_reports
from blotter.sources.tables import read_table

ORDER = list(cleaning.FILE_ORDER)

# A watch list of offence keywords for the keyword test.
WATCH_WORDS = ("robbery", "sexual assault", "theft")
# The custom rule set applied by default.
DEFAULT_RULE_SET = "harm_tiers"
# Layouts in which exports are known to write times, the usual one first.
MIXED_LAYOUTS = ("MM/dd/yyyy hh:mm:ss a", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy HH:mm")


def clean_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incidents: typed, defaulted, normalised, one row per incident id."""
    return clean_reports(spark, data_dir)


def na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with every missing-value token turned into null."""
    return tokenised_reports(spark, data_dir)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three raw times parsed as zone-free timestamps."""
    df = tokenised_reports(spark, data_dir).select(*ORDER, *cleaning.TIME_COLUMNS)
    return cleaning.parse_times(df)


def parse_timestamps_by_layout(spark: SparkSession, data_dir: str, layouts: Sequence[str] = MIXED_LAYOUTS) -> DataFrame:
    """The three raw times parsed by the first layout that fits, for exports in mixed layouts."""
    df = tokenised_reports(spark, data_dir).select(*ORDER, *cleaning.TIME_COLUMNS)
    return df.withColumns({name: parse_first_layout(name, layouts) for name in cleaning.TIME_COLUMNS})


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed times rendered as ``yyyy-MM-dd HH:mm:ss`` text."""
    return cleaning.format_times(parse_timestamps(spark, data_dir))


def reparse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted start and end text read back as timestamps."""
    df = format_timestamps(spark, data_dir).select(*ORDER, "start_date_time", "end_date_time")
    return cleaning.reparse_times(df)


def date_valid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, whether its end is at or after its start."""
    df = parse_timestamps(spark, data_dir)
    return df.select(*ORDER, cleaning.flag_ordered("start_date_time", "end_date_time").alias("date_valid"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude parsed as doubles when they are plain decimals."""
    df = tokenised_reports(spark, data_dir).select(*ORDER, *cleaning.COORDINATES)
    return cleaning.parse_coordinates(df)


def null_zero_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed coordinates with (0, 0) pairs nulled."""
    return cleaning.null_zero_pair(coerce_numeric(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and state with missing values filled."""
    df = tokenised_reports(spark, data_dir).select(*ORDER, "city", "state")
    return cleaning.fill_defaults(df)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled city with Unicode white space stripped from both ends."""
    df = fill_defaults(spark, data_dir)
    return df.select(*ORDER, strip_unicode("city").alias("city"))


def title_case_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stripped city title-cased."""
    df = strip_text(spark, data_dir)
    return df.select(*ORDER, title_case("city").alias("city"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first raw record of each incident id in file order, whole."""
    df = cleaning.cast_id(tokenised_reports(spark, data_dir))
    return cleaning.keep_first(df, [cleaning.ID], ORDER)


def keyword_match(spark: SparkSession, data_dir: str, words: Sequence[str] = WATCH_WORDS) -> DataFrame:
    """Whether each offence name contains any of ``words``."""
    df = tokenised_reports(spark, data_dir)
    return df.select(*ORDER, "crime_name1", contains_any("crime_name1", words).alias("matched"))


def crime_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity label of each record's offence name."""
    df = tokenised_reports(spark, data_dir)
    return df.select(*ORDER, "crime_name1", crime_severity("crime_name1").alias("severity"))


RECORD_SEVERITY_SQL = """
SELECT source_file, source_line, crime_severity(crime_name1) AS severity
FROM {records}
"""


def crime_severity_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity labels computed in SQL text through the registered ``crime_severity`` function."""
    register_functions(spark)
    return spark.sql(RECORD_SEVERITY_SQL, records=tokenised_reports(spark, data_dir))


def classify_with_rules(spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Labels of a custom rule set from ``severity_rules`` for each record's offence name."""
    df = tokenised_reports(spark, data_dir).select(*ORDER, "crime_name1")
    return label_names(df, "crime_name1", read_table(spark, data_dir, "severity_rules"), rule_set, "label")


def rule_set_comparison(spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Fixed severity labels cross-tabulated against a custom rule set's labels."""
    clean = clean_reports(spark, data_dir).select("crime_name1")
    labelled = label_names(
        clean.withColumn("severity", crime_severity("crime_name1")),
        "crime_name1",
        read_table(spark, data_dir, "severity_rules"),
        rule_set,
        "custom_label",
    )
    return labelled.groupBy("severity", "custom_label").agg(F.count(F.lit(1)).alias("incidents"))
