"""Streaming ingest, hourly district counts and severe-incident alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.severity import crime_severity
from blotter.functions.timestamps import hour_start, seconds_between
from blotter.operators import cleaning
from blotter.operators.updates import ARRIVAL_ORDER, clean_update_rows, unindexed_incidents
from blotter.sources.id_index import IdIndex

ID = cleaning.ID
LATE_LIMIT_SECONDS = 7 * 86400
#: A backlog is taken in by so many announcements at a time, as a micro-batch costs seconds however small it is.
ANNOUNCEMENTS_PER_BATCH = 100


def delivery_stream(
    spark: SparkSession, announcements: str, announcements_per_batch: int = ANNOUNCEMENTS_PER_BATCH
) -> DataFrame:
    """Announced deliveries as a stream, oldest first.

    A delivery may have any number of files. Once all are there, its folder is
    announced by a text file that holds the folder's path, so a micro-batch
    never sees half of a delivery. What waits is taken in together, up to
    ``announcements_per_batch``. The jobs put the rows of a micro-batch in order of
    arrival themselves, so results don't depend on where it ends.
    """
    return (
        spark.readStream.option("maxFilesPerTrigger", announcements_per_batch)
        .option("latestFirst", False)
        .text(announcements)
    )


def announce_delivery(spark: SparkSession, folder: str | Sequence[str], announcement: str) -> None:
    """Tell the streams that the delivery in ``folder``, or each in a list of folders, is complete."""
    folders = [folder] if isinstance(folder, str) else folder
    spark.createDataFrame([(path,) for path in folders], "value string").coalesce(1).write.text(announcement)


def _start(
    spark: SparkSession, announcements: str, schema: StructType, body, checkpoint: str, name: str, available_now: bool
) -> StreamingQuery:
    def deliver(announced: DataFrame, batch_id: int) -> None:
        folders = [row[0] for row in announced.collect()]
        if folders:
            body(announced.sparkSession.read.schema(schema).parquet(*folders), batch_id)

    stream = delivery_stream(spark, announcements)
    writer = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def write_epoch(rows: DataFrame, path: str, epoch: int) -> None:
    """Store a micro-batch's rows in a partition of their own; a replay replaces them."""
    (
        rows.withColumn("epoch", F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def _add_unseen(rows: DataFrame, index: IdIndex, epoch: int, path: str, columns: list[Column | str]) -> None:
    """Store the first row of each id that no earlier micro-batch had, and index those ids.

    The index is asked about earlier batches only, so a replay finds the same
    rows again, wherever the first attempt stopped.
    """
    write_epoch(unindexed_incidents(index, rows, before=epoch).select(*columns), path, epoch)
    index.add(rows.select(ID).distinct(), epoch)


# Incident ingest -------------------------------------------------------------

#: Partition of what was stored before any delivery.
STORED_BEFORE = -1


def store_incidents(clean: DataFrame, sink_path: str, index_path: str) -> None:
    """Store the clean incidents and the index of their ids that the ingest starts from."""
    write_epoch(clean.select(*cleaning.CLEAN_COLUMNS), sink_path, STORED_BEFORE)
    IdIndex.create(read_incidents(clean.sparkSession, sink_path).select(ID), index_path)


def read_incidents(spark: SparkSession, sink_path: str) -> DataFrame:
    """All incidents stored so far."""
    return spark.read.parquet(sink_path).select(*cleaning.CLEAN_COLUMNS)


def start_incident_ingest(
    spark: SparkSession,
    announcements: str,
    schema: StructType,
    sink_path: str,
    index_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append newly delivered, unseen incidents to what ``store_incidents`` stored."""
    index = IdIndex.open(spark, index_path)

    def body(batch: DataFrame, epoch: int) -> None:
        _add_unseen(clean_update_rows(batch), index, epoch, sink_path, list(cleaning.CLEAN_COLUMNS))

    return _start(spark, announcements, schema, body, checkpoint, "ingest", available_now)


# Hourly district counts --------------------------------------------------------

COUNTED_SCHEMA = "incident_id BIGINT, police_district_name STRING, hour_start TIMESTAMP_NTZ, epoch BIGINT"


def counted_rows(rows: DataFrame) -> DataFrame:
    """Clean rows that may count: id and start present, arriving at most seven days after their hour."""
    with_hour = rows.where(F.col(ID).isNotNull() & F.col("start_date_time").isNotNull()).withColumn(
        "hour_start", hour_start("start_date_time")
    )
    lag = seconds_between("received_at", "hour_start")
    return with_hour.where(lag <= LATE_LIMIT_SECONDS)


def start_hourly_district_counts(
    spark: SparkSession,
    announcements: str,
    schema: StructType,
    counted_path: str,
    index_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table of counted incidents (one row per id) that the hourly counts aggregate.

    ``index_path`` holds the index of counted ids, made by ``IdIndex.create``
    without ids but for as many as are expected.
    """
    index = IdIndex.open(spark, index_path)
    write_epoch(spark.createDataFrame([], COUNTED_SCHEMA), counted_path, STORED_BEFORE)

    def body(batch: DataFrame, epoch: int) -> None:
        eligible = counted_rows(clean_update_rows(batch))
        _add_unseen(eligible, index, epoch, counted_path, [ID, "police_district_name", "hour_start"])

    return _start(spark, announcements, schema, body, checkpoint, "hourly", available_now)


def hourly_counts(spark: SparkSession, counted_path: str) -> DataFrame:
    """Incidents per (police district, start hour) over everything counted so far."""
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(counted_path)
    return counted.groupBy("police_district_name", "hour_start").agg(F.count(F.lit(1)).alias("incidents"))


# Severe alerts -----------------------------------------------------------------

ALERT_COLUMNS = ("incident_id", "batch_id", "received_at", "crime_name1", "city", "start_date_time")
ALERT_SCHEMA = (
    "incident_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ, crime_name1 STRING, city STRING, "
    "start_date_time TIMESTAMP_NTZ, epoch BIGINT"
)


def start_severe_alerts(
    spark: SparkSession,
    announcements: str,
    schema: StructType,
    index_path: str,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert once for each newly delivered incident whose first arriving row is SEVERE.

    ``index_path`` holds the index of the ids stored before.
    """
    index = IdIndex.open(spark, index_path)
    write_epoch(spark.createDataFrame([], ALERT_SCHEMA), alerts_path, STORED_BEFORE)

    def body(batch: DataFrame, epoch: int) -> None:
        rows = clean_update_rows(batch).where(F.col(ID).isNotNull())
        first = unindexed_incidents(index, rows, before=epoch)
        write_epoch(first.where(crime_severity("crime_name1") == "SEVERE").select(*ALERT_COLUMNS), alerts_path, epoch)
        index.add(rows.select(ID).distinct(), epoch)

    return _start(spark, announcements, schema, body, checkpoint, "severe_alerts", available_now)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts emitted so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).select(*ALERT_COLUMNS)


__all__ = [
    "ARRIVAL_ORDER",
    "announce_delivery",
    "delivery_stream",
    "store_incidents",
    "read_incidents",
    "start_incident_ingest",
    "start_hourly_district_counts",
    "hourly_counts",
    "start_severe_alerts",
    "read_alerts",
]
