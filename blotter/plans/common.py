"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import FILE_ORDER, clean_incidents, null_missing_tokens
from blotter.sources.tables import read_table


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export records of ``incident_reports``."""
    return read_table(spark, data_dir, "incident_reports")


def tokenised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export records with missing-value tokens nulled."""
    return null_missing_tokens(raw_reports(spark, data_dir))


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incidents: one row per incident id, first record in file order."""
    return clean_incidents(raw_reports(spark, data_dir), FILE_ORDER)
