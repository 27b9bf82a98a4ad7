"""Approximate statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import approx
from blotter.plans.common import clean_reports


def approx_dispatch_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate dispatch-delay percentiles per police district."""
    return approx.dispatch_delay_percentiles(clean_reports(spark, data_dir))


def approx_distinct_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct offence names and block addresses per city."""
    return approx.distinct_by_city(clean_reports(spark, data_dir))


def approx_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median duration per offence and how many incidents last longer."""
    return approx.median_duration(clean_reports(spark, data_dir))


def approx_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block addresses with at least 0.1% of all clean incidents."""
    return approx.hot_blocks(clean_reports(spark, data_dir))
