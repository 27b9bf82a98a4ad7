"""Jobs that read legacy CSV extracts and write clean CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import cleaning
from blotter.plans.common import clean_reports
from blotter.session import run_dir
from blotter.sources.csv import (
    FILE_NAME,
    RECORD_NO,
    read_clean_csv,
    read_csv_by_header,
    read_csv_records,
    read_csv_text,
    write_csv,
)

# Columns of a cleaned legacy extract: the export fields plus the validity flag.
EXPORT_CLEAN_COLUMNS = cleaning.EXPORT_COLUMNS + ("date_valid",)
# What cleaning can't do without.
REQUIRED_COLUMNS = (cleaning.ID, *cleaning.TIME_COLUMNS, *cleaning.COORDINATES, *cleaning.DEFAULTS)
EXPORT_CLEAN_TYPES = {**cleaning.CLEAN_TYPES, "date_valid": "boolean"}


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean incidents as CSV and read the written files back as text."""
    path = run_dir(spark, "clean-csv")
    write_csv(clean_reports(spark, data_dir), path)
    return read_csv_text(spark, path)


def clean_export_files(spark: SparkSession, extract_path: str, out_path: str) -> DataFrame:
    """Read CSV extracts, clean them by the incident rules, write one clean CSV data set.

    File order is (file_name, record position). Returns the cleaned rows as
    read back from ``out_path``, typed.
    """
    records = read_csv_records(spark, extract_path)
    clean = cleaning.clean_incidents(records, (FILE_NAME, RECORD_NO)).select(*EXPORT_CLEAN_COLUMNS)
    write_csv(clean, out_path)
    return read_clean_csv(spark, out_path, EXPORT_CLEAN_TYPES, EXPORT_CLEAN_COLUMNS)


def combined_extracts(spark: SparkSession, extract_path: str) -> DataFrame:
    """Read extracts whose columns differ in order and number into one table of text columns."""
    return read_csv_by_header(spark, extract_path, cleaning.EXPORT_COLUMNS, REQUIRED_COLUMNS)
