"""Statistics jobs over the clean incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import statistics as stats
from blotter.plans.common import clean_reports
from blotter.sources.tables import read_table


def severity_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix per city: incidents per (city, severity), the city total and the share."""
    return stats.severity_mix_by_city(clean_reports(spark, data_dir))


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per state and start month with the change from the previous month."""
    return stats.monthly_change(clean_reports(spark, data_dir))


def slow_dispatch_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose mean dispatch delay exceeds their state's."""
    return stats.slow_dispatch_cities(clean_reports(spark, data_dir))


def offence_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median duration per offence and how many incidents last longer."""
    return stats.offence_duration(clean_reports(spark, data_dir))


def grouped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, victims and located incidents per police district and severity."""
    return stats.grouped_stats(clean_reports(spark, data_dir))


def table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean incident with offence catalog and police district details."""
    return stats.table_join(
        clean_reports(spark, data_dir),
        read_table(spark, data_dir, "offence_codes"),
        read_table(spark, data_dir, "police_districts"),
    )


def busy_severe_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with a SEVERE incident and more incidents than the mean city (SQL subqueries)."""
    return stats.busy_severe_cities(spark, clean_reports(spark, data_dir))


def builtin_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, spatial and duration fields per incident."""
    return stats.builtin_functions(clean_reports(spark, data_dir))


def offence_code_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per offence code with catalog details."""
    return stats.offence_code_enrichment(clean_reports(spark, data_dir), read_table(spark, data_dir, "offence_codes"))


def severity_by_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per police district and severity with the monthly district total."""
    return stats.severity_by_district_month(clean_reports(spark, data_dir))


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by weekday and hour of start per severity."""
    return stats.hourly_weekday_profile(clean_reports(spark, data_dir))


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest block addresses of each police district."""
    return stats.top_blocks_per_district(clean_reports(spark, data_dir))


def rolling_28day_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and rolling 28-day incidents per police district."""
    return stats.rolling_28day_district_counts(clean_reports(spark, data_dir))


def repeat_location_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block addresses with three or more incidents within seven days."""
    return stats.repeat_location_bursts(clean_reports(spark, data_dir))


def severity_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents per severity with the change from the year before."""
    return stats.severity_year_over_year(clean_reports(spark, data_dir))


def dispatch_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch delay histogram per severity."""
    return stats.dispatch_delay_histogram(clean_reports(spark, data_dir))


def district_city_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents in cities their police district does not serve."""
    return stats.district_city_consistency(
        clean_reports(spark, data_dir), read_table(spark, data_dir, "police_districts")
    )


def retired_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents filed under offence codes not in force on their start date."""
    return stats.retired_code_usage(clean_reports(spark, data_dir), read_table(spark, data_dir, "offence_codes"))


def district_workload_per_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents per officer of each police district."""
    return stats.district_workload_per_officer(
        clean_reports(spark, data_dir), read_table(spark, data_dir, "police_districts")
    )


def validity_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality rates per reporting agency."""
    return stats.validity_by_agency(clean_reports(spark, data_dir))


def daily_counts_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incidents for every day of the data's date range."""
    return stats.daily_counts_calendar(clean_reports(spark, data_dir))


def district_response_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police districts ranked by mean dispatch delay."""
    return stats.district_response_ranking(clean_reports(spark, data_dir))


def unknown_offence_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence names no severity tier matches, with counts."""
    return stats.unknown_offence_names(clean_reports(spark, data_dir))


def crime_against_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each crime-against category per police district."""
    return stats.crime_against_share_by_district(
        clean_reports(spark, data_dir), read_table(spark, data_dir, "offence_codes")
    )


def victims_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim totals per crime-against category and start year."""
    return stats.victims_by_category_year(clean_reports(spark, data_dir))


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts with district, city and severity subtotals."""
    return stats.severity_rollup(clean_reports(spark, data_dir))


def offence_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence names typed in several spellings, with the severity each spelling gets."""
    return stats.offence_name_variants(clean_reports(spark, data_dir))


def late_report_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents dispatched more than a day after their start, per district and year."""
    return stats.late_report_share(clean_reports(spark, data_dir))


def place_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix per place category (street, residence, retail, ...)."""
    return stats.place_severity_mix(clean_reports(spark, data_dir))


def beat_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents per police beat with the change from the year before, to find rising beats."""
    return stats.beat_year_over_year(clean_reports(spark, data_dir))


def victims_by_place_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per place category and severity, to show where people come to harm."""
    return stats.victims_by_place_category(clean_reports(spark, data_dir))
