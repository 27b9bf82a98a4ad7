"""Data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import quality
from blotter.plans.common import raw_reports, tokenised_reports
from blotter.session import run_dir
from blotter.sources.tables import read_table


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw values or records each cleaning rule changed."""
    return quality.cleaning_audit(raw_reports(spark, data_dir))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw records in two partitions: those failing a check, with their reasons, and valid ones for loading.

    Returns the failing records as stored.
    """
    validated = quality.validate_records(tokenised_reports(spark, data_dir), read_table(spark, data_dir, "offence_codes"))
    base = run_dir(spark, "validation")
    # One pass over the records fills both folders, valid=true and valid=false.
    marked = validated.withColumn("valid", F.size("reasons") == 0)
    marked.write.partitionBy("valid").parquet(base)
    return quality.quarantined(spark.read.schema(marked.schema).parquet(base).where("NOT valid"))


def duplicate_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids with several raw records and the record cleaning keeps."""
    return quality.duplicate_incident_report(tokenised_reports(spark, data_dir))


def correction_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in which re-sent records differ from the kept record."""
    return quality.correction_field_diffs(tokenised_reports(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings with their clean city and record counts."""
    return quality.city_spelling_variants(tokenised_reports(spark, data_dir))


def coordinate_quality_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate quality of kept records per police district."""
    return quality.coordinate_quality_by_district(tokenised_reports(spark, data_dir))


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, records read, kept, dropped and lacking an id."""
    return quality.file_load_summary(tokenised_reports(spark, data_dir))


def restore_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident that each raw record without an id belongs to, as far as its contents tell."""
    return quality.restore_missing_ids(tokenised_reports(spark, data_dir))
