"""Jobs that store the clean incidents as warehouse tables and query them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import to_whole_number
from blotter.functions.severity import register_functions
from blotter.operators import cleaning
from blotter.operators import statistics as stats
from blotter.operators.quality import data_profile
from blotter.plans.common import clean_reports
from blotter.session import run_dir, shared_dir
from blotter.sources import warehouse
from blotter.sources.jdbc import export_jdbc, read_jdbc
from blotter.sources.tables import read_catalog_table, read_table

DATABASE = "crime_analysis"
INCIDENT_TABLE = "crime_incidents"
OFFENCE_TABLE = "incident_offences"
LOCATION_TABLE = "incident_locations"

# Bucket counts follow the number of incidents, within what Spark accepts by default.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000

# Months read back from the month-partitioned table by default.
DEFAULT_MONTHS = ("2019-03", "2023-12")
# City and half-open start range answered from the keyed table by default.
DEFAULT_RANGE_CITY = "Harlow Creek"
DEFAULT_RANGE_START = datetime(2024, 1, 1)
DEFAULT_RANGE_UNTIL = datetime(2024, 4, 1)


def load_crime_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``crime_analysis.crime_incidents`` from the data dictionary and load the clean incidents."""
    columns = warehouse.dictionary_columns(read_table(spark, data_dir, "column_notes"), INCIDENT_TABLE)
    return warehouse.load_typed_table(
        clean_reports(spark, data_dir),
        DATABASE,
        INCIDENT_TABLE,
        columns,
        converters={"victims": to_whole_number("victims", "int")},
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of ``crime_analysis.crime_incidents`` after loading it."""
    load_crime_incidents(spark, data_dir)
    return read_catalog_table(spark, DATABASE, INCIDENT_TABLE)


CLASSIFY_STORED_SQL = f"""
SELECT incident_id, crime_name1, crime_severity(crime_name1) AS severity
FROM {DATABASE}.{INCIDENT_TABLE}
"""


def classify_crime_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every stored incident, in SQL through the registered classifier."""
    load_crime_incidents(spark, data_dir)
    register_functions(spark)
    return spark.sql(CLASSIFY_STORED_SQL)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of ``crime_incidents`` with its documented meaning."""
    table = load_crime_incidents(spark, data_dir)
    notes = read_table(spark, data_dir, "column_notes").where(F.col("table_name") == INCIDENT_TABLE)
    return data_profile(table, notes.select("column_name", "meaning"))


def partitioned_incident_table(
    spark: SparkSession, data_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Write the clean incidents partitioned by start month and read back only ``months``."""
    path = run_dir(spark, "incidents-by-month")
    written = warehouse.write_month_partitioned(clean_reports(spark, data_dir), path)
    return warehouse.read_months(spark, path, written.schema, months)


def bucketed_incident_tables(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Store offence and location parts bucketed by incident_id and join them back without an exchange.

    The join is a sort-merge join over the matching buckets (hinted, so that
    a small side is not broadcast instead): each task joins one bucket of
    each table and no row moves between tasks.
    """
    offences, locations = _bucketed_parts(spark, data_dir, buckets)
    return offences.hint("merge").join(locations, "incident_id", "inner").select(
        "incident_id", "offence_code", "crime_name1", "latitude", "longitude", "city", "state"
    )


def _bucketed_parts(
    spark: SparkSession, data_dir: str, buckets: int | None, clean: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the offence and location tables, both bucketed by incident_id.

    Both are cut from the same clean rows. When ``clean`` is not given, the
    raw records are cleaned once and the columns of the two tables are
    checkpointed to the shared folder, so the second write does not clean
    again.
    """
    if clean is None:
        shared_dir(spark)
        clean = (
            clean_reports(spark, data_dir)
            .select("incident_id", "offence_code", "crime_name1", "latitude", "longitude", "city", "state")
            .checkpoint(eager=True)
        )
    n = buckets or min(max(clean.count() // ROWS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
    offences = warehouse.write_bucketed(
        clean.select("incident_id", "offence_code", "crime_name1"), DATABASE, OFFENCE_TABLE, "incident_id", n
    )
    locations = warehouse.write_bucketed(
        clean.select("incident_id", "latitude", "longitude", "city", "state"),
        DATABASE,
        LOCATION_TABLE,
        "incident_id",
        n,
    )
    return offences, locations


SEVERE_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY severe_incidents DESC, lat_cell, lon_cell) AS INT) AS rank,
       lat_cell, lon_cell, severe_incidents
FROM (
  SELECT /*+ MERGE(o, l) */ floor(l.latitude * 100) AS lat_cell, floor(l.longitude * 100) AS lon_cell,
         count(*) AS severe_incidents
  FROM {DATABASE}.{OFFENCE_TABLE} o
  JOIN {DATABASE}.{LOCATION_TABLE} l ON o.incident_id = l.incident_id
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
    AND crime_severity(o.crime_name1) = 'SEVERE'
  GROUP BY floor(l.latitude * 100), floor(l.longitude * 100)
  ORDER BY severe_incidents DESC, lat_cell, lon_cell
  LIMIT 10
)
"""


def severe_hotspots(
    spark: SparkSession, data_dir: str, buckets: int | None = None, clean: DataFrame | None = None
) -> DataFrame:
    """The ten 0.01-degree cells with the most SEVERE incidents, from the bucketed tables.

    ``clean`` may pass clean incidents already computed; otherwise they are
    cleaned from ``data_dir``.
    """
    _bucketed_parts(spark, data_dir, buckets, clean)
    register_functions(spark)
    return spark.sql(SEVERE_HOTSPOTS_SQL)


def _keyed_path(spark: SparkSession, data_dir: str) -> str:
    path = run_dir(spark, "incidents-by-row-key")
    clean = clean_reports(spark, data_dir)
    keyed = clean.select(warehouse.row_key().alias("row_key"), *cleaning.CLEAN_COLUMNS)
    warehouse.write_keyed(keyed, path)
    return path


def salted_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed incident table, stored range-partitioned and sorted by its salted row key."""
    return spark.read.parquet(_keyed_path(spark, data_dir))


def row_key_range_stats(
    spark: SparkSession,
    data_dir: str,
    city: str = DEFAULT_RANGE_CITY,
    start: datetime = DEFAULT_RANGE_START,
    until: datetime = DEFAULT_RANGE_UNTIL,
) -> DataFrame:
    """Daily incidents of ``city`` with starts in [start, until), from 16 row-key range scans."""
    keyed = spark.read.parquet(_keyed_path(spark, data_dir))
    rows = warehouse.scan_key_ranges(keyed, warehouse.key_ranges(city, start, until))
    exact = rows.where(
        (F.col("city") == F.lit(city))
        & (F.col("start_date_time") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("start_date_time") < F.lit(until).cast("timestamp_ntz"))
    )
    return exact.groupBy(F.to_date("start_date_time").alias("day")).agg(F.count(F.lit(1)).alias("incidents"))


def find_incidents_by_id(spark: SparkSession, data_dir: str, wanted: Sequence[int | None] | None = None) -> DataFrame:
    """Store the clean incidents for lookups and find single ones by id, as a report page does.

    Without ``wanted``, the smallest and the largest stored id are looked up,
    besides one that isn't stored and null.
    """
    path = run_dir(spark, "incidents-by-id")
    warehouse.write_lookup_table(clean_reports(spark, data_dir), path, "incident_id")
    stored = spark.read.parquet(path)
    if wanted is None:
        smallest, largest = stored.agg(F.min("incident_id"), F.max("incident_id")).first()
        wanted = [smallest, largest, largest, None if largest is None else largest + 1, None]
    return warehouse.find_by_key(stored, "incident_id", wanted)


def jdbc_export(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "severity_mix_by_city",
    mode: str = "overwrite",
) -> DataFrame:
    """Export the severity mix per city over JDBC and read the table back.

    Without ``url`` an in-memory Derby database is used, which only this
    Spark process can reach (for local runs and tests).
    """
    url = url or f"jdbc:derby:memory:blotter_{uuid.uuid4().hex[:12]};create=true"
    result = stats.severity_mix_by_city(clean_reports(spark, data_dir))
    export_jdbc(result, url, table, mode)
    return read_jdbc(spark, url, table)
