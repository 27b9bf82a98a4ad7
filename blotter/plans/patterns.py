"""Jobs that look for patterns in the clean incidents."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import clusters, forecast, patterns, places, workload
from blotter.plans.common import clean_reports
from blotter.sources.tables import read_table


def near_repeat_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offences recur within 400 metres and 28 days, to show where extra patrols pay off."""
    return patterns.near_repeat_offences(clean_reports(spark, data_dir))


def weekly_district_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a police district had far more incidents than in the year before."""
    return patterns.weekly_district_spikes(clean_reports(spark, data_dir))


def recover_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely city of incidents recorded without one, from their postal code."""
    return patterns.recover_missing_city(clean_reports(spark, data_dir))


def incidents_at_quiet_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents at blocks that had none in the 30 days before, to tell new trouble spots from known ones."""
    return places.incidents_at_quiet_blocks(spark, clean_reports(spark, data_dir))


def address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents at one address joined into episodes, so that a running conflict counts once."""
    return places.address_episodes(clean_reports(spark, data_dir))


def offences_found_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of offences that often occur at the same blocks, to show which problems come together."""
    return places.offences_found_together(clean_reports(spark, data_dir), read_table(spark, data_dir, "offence_codes"))


def peak_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most incidents each police district had open at once, to plan how many units it needs."""
    return workload.peak_open_incidents(clean_reports(spark, data_dir))


def severe_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas where severe incidents lie within 1,000 metres of each other, whatever their shape."""
    return clusters.severe_incident_clusters(clean_reports(spark, data_dir))


def forecast_weekly_incidents(
    spark: SparkSession, data_dir: str, first_week: date | None = None, weeks: int = 13
) -> DataFrame:
    """Incidents to expect per police district and week, so that shifts can be planned.

    By default the last ``weeks`` full weeks are forecast, so that the result shows how far off forecasts are.
    """
    clean = clean_reports(spark, data_dir)
    if first_week is None:
        latest = forecast.latest_week(clean) or date(1970, 1, 5)
        first_week = latest - timedelta(weeks=weeks)
    return forecast.forecast_weekly_incidents(clean, first_week, weeks)
