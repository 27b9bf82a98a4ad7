"""Batch runs: publishing versioned statistics and running SQL scripts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.severity import register_functions
from blotter.functions.timestamps import month_label
from blotter.operators import statistics as stats
from blotter.operators.monthly import ANALYSES, MONTH, version_differences
from blotter.operators.updates import apply_deliveries, clean_update_rows, month_filter, refreshed_months
from blotter.plans import warehouse as warehouse_jobs
from blotter.plans.common import clean_reports
from blotter.session import run_dir
from blotter.sources import versions
from blotter.sources.id_index import IdIndex
from blotter.sources.tables import read_table
from blotter.sources.warehouse import write_month_partitioned

# The statistics of one batch run, in run order.
BATCH_ANALYSES = (
    "severity_mix_by_city",
    "monthly_change",
    "slow_dispatch_cities",
    "severe_hotspots",
    "offence_duration",
)


def _run_database() -> str:
    return f"crime_analysis_run_{uuid.uuid4().hex[:10]}"


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest analysis versions of the log, newest first."""
    return versions.latest_versions(read_table(spark, data_dir, "analysis_versions"), 10)


def publish_versioned_results(
    spark: SparkSession,
    data_dir: str,
    analysis_name: str = "severity_mix_by_city",
    created_at: datetime | None = None,
) -> DataFrame:
    """Publish the severity mix per city as a new logged version; returns the whole log.

    The log starts from the stored ``analysis_versions`` in a database of the
    run's own.
    """
    database = _run_database()
    versions.create_log(spark, database, read_table(spark, data_dir, "analysis_versions"))
    result = stats.severity_mix_by_city(clean_reports(spark, data_dir))
    versions.publish(spark, result, database, analysis_name, created_at or _now())
    return spark.table(versions.log_table(database))


def batch_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The result DataFrames of the statistics batch, by analysis name.

    The raw records are cleaned once and written to the run's shared folder;
    all five analyses read that table (only the columns each needs), so the
    cleaning shuffle is not repeated per analysis.
    """
    path = run_dir(spark, "batch-clean")
    clean_reports(spark, data_dir).write.parquet(path)
    clean = spark.read.parquet(path)
    return {
        "severity_mix_by_city": stats.severity_mix_by_city(clean),
        "monthly_change": stats.monthly_change(clean),
        "slow_dispatch_cities": stats.slow_dispatch_cities(clean),
        "severe_hotspots": warehouse_jobs.severe_hotspots(spark, data_dir, clean=clean),
        "offence_duration": stats.offence_duration(clean),
    }


def run_statistics_batch(
    spark: SparkSession,
    data_dir: str,
    created_at: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Compute the five statistics, store and log each as one SQL script, list the ten newest versions.

    Results get consecutive new versions. The script writes each result
    before logging it and stops at the first failing statement, so no later
    version is logged; a failure is raised after the script stops.
    """
    database = database or _run_database()
    created_at = created_at or _now()
    versions.create_log(spark, database, read_table(spark, data_dir, "analysis_versions"))
    first = versions.next_version(spark, database)
    results = batch_results(spark, data_dir)
    statements: list[str] = []
    views = []
    for offset, name in enumerate(BATCH_ANALYSES):
        view = f"_batch_{name}_{uuid.uuid4().hex[:8]}"
        results[name].createOrReplaceTempView(view)
        views.append(view)
        versions.create_result_table(spark, database, name, results[name])
        statements += versions.result_table_statements(database, name, first + offset, view, created_at)
    try:
        report = versions.run_script(spark, statements).first()
    finally:
        for view in views:
            spark.catalog.dropTempView(view)
    if report["status"] != "success":
        raise RuntimeError(f"statistics batch failed at statement {report['failed_statement']}: {report['message']}")
    return versions.latest_versions(spark.table(versions.log_table(database)), 10)


def refresh_monthly_statistics(
    spark: SparkSession,
    data_dir: str,
    statistic: Callable[[DataFrame], DataFrame] = stats.severity_by_district_month,
    created_at: datetime | None = None,
) -> DataFrame:
    """Publish a monthly statistic, apply all deliveries, publish it anew and return what changed.

    ``statistic`` counts ``incidents`` per ``month`` and other dates or texts,
    each month on its own. Only months that deliveries touch are computed again; the others
    are taken from the version before, which stays readable.
    """
    database, name = _run_database(), statistic.__name__
    created_at = created_at or _now()
    versions.create_log(spark, database, read_table(spark, data_dir, "analysis_versions"))
    path = run_dir(spark, "refreshed-incidents")
    schema = write_month_partitioned(clean_reports(spark, data_dir), path).schema
    stored = spark.read.schema(schema).parquet(path)
    before = versions.publish(spark, statistic(stored), database, name, created_at)

    deliveries = read_table(spark, data_dir, "incident_updates")
    touched = [row[0] for row in refreshed_months(clean_update_rows(deliveries)).select("start_month").distinct().collect()]
    updated = apply_deliveries(path, deliveries, schema)
    old = versions.published(spark, database, name).where(F.col("version_id") == before).drop("version_id")
    untouched = old.where(~F.coalesce(month_filter(month_label("month"), touched), F.lit(False)))
    # Written first, since a table can't be read while one of its versions is stored.
    result_path = run_dir(spark, "refreshed-statistic")
    statistic(updated.where(month_filter("start_month", touched))).unionByName(untouched).write.parquet(result_path)
    after = versions.publish(spark, spark.read.parquet(result_path), database, name, created_at)

    both = versions.published(spark, database, name).where(F.col("version_id").isin(before, after))
    groups = [name for name, kind in both.dtypes if kind in ("string", "date")]

    def incidents(version: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("version_id") == version, F.col("incidents"))), F.lit(0))

    return (
        both.groupBy(*groups)
        .agg(incidents(before).alias("old_incidents"), incidents(after).alias("new_incidents"))
        .withColumn("change", F.col("new_incidents") - F.col("old_incidents"))
        .where("change <> 0")
    )


def refresh_analyses(spark: SparkSession, data_dir: str, created_at: datetime | None = None) -> DataFrame:
    """Publish the five analyses, apply all deliveries, publish them anew, and report how much each one changed.

    What each analysis sums up is kept per start month. Of the updated
    incidents only the months that deliveries touch are read and counted again.
    """
    database = _run_database()
    created_at = created_at or _now()
    versions.create_log(spark, database, read_table(spark, data_dir, "analysis_versions"))
    path = run_dir(spark, "analysed-incidents")
    schema = write_month_partitioned(clean_reports(spark, data_dir), path).schema
    stored = spark.read.schema(schema).parquet(path)
    counts = {name: run_dir(spark, f"{name}-counts") for name in BATCH_ANALYSES}

    def publish_all(incidents: DataFrame) -> dict[str, int]:
        published = {}
        for name in BATCH_ANALYSES:
            analysis = ANALYSES[name]
            monthly = analysis.monthly_counts(incidents)
            monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(counts[name])
            result = analysis.from_counts(spark.read.schema(monthly.schema).parquet(counts[name]))
            published[name] = versions.publish(spark, result, database, name, created_at)
        return published

    old = publish_all(stored)
    deliveries = read_table(spark, data_dir, "incident_updates")
    index = IdIndex.create(stored.select("incident_id"), run_dir(spark, "analysed-ids"))
    touched = refreshed_months(clean_update_rows(deliveries)).select("start_month").distinct()
    months = [row[0] for row in touched.collect()]
    updated = apply_deliveries(path, deliveries, schema, index, batch=0)
    new = publish_all(updated.where(month_filter(MONTH, months)))

    reports = []
    for name in BATCH_ANALYSES:
        both = versions.published(spark, database, name)
        before, after = (both.where(F.col("version_id") == v).drop("version_id") for v in (old[name], new[name]))
        named = [F.lit(name).alias("analysis_name"), *[F.lit(v[name]).cast("bigint").alias(c) for v, c in ((old, "old_version"), (new, "new_version"))]]
        reports.append(version_differences(before, after, ANALYSES[name].keys).select(*named, "*"))
    return reduce(DataFrame.unionByName, reports)


def sql_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL script over the warehouse tables and report success or the failing statement.

    The script builds a city and severity summary from ``crime_incidents``
    with the ``crime_severity`` function and publishes it as a logged version.
    """
    warehouse_jobs.load_crime_incidents(spark, data_dir)
    register_functions(spark)
    database = _run_database()
    versions.create_log(spark, database, read_table(spark, data_dir, "analysis_versions"))
    summary = f"{database}.city_severity_summary"
    statements = [
        f"CREATE TABLE {summary} (city STRING, severity STRING, incidents BIGINT) USING parquet",
        f"INSERT INTO {summary} SELECT city, crime_severity(crime_name1), count(*) "
        f"FROM {warehouse_jobs.DATABASE}.{warehouse_jobs.INCIDENT_TABLE} GROUP BY 1, 2",
        f"INSERT INTO {versions.log_table(database)} SELECT max(version_id) + 1, 'city_severity_summary', "
        f"(SELECT count(*) FROM {summary}), CAST(current_timestamp() AS TIMESTAMP_NTZ), CAST(NULL AS STRING) "
        f"FROM {versions.log_table(database)}",
    ]
    return versions.run_script(spark, statements)
