"""What happens at one address: new trouble spots, running conflicts, and offences that come together."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.severity import SEVERITY_LABELS, crime_severity
from blotter.functions.timestamps import epoch_seconds
from blotter.operators.statistics import SECONDS_PER_DAY

PLACE = ("city", "block_address")
QUIET_DAYS = 30
# Just under a day: a session window also takes in what starts right at its end.
EPISODE_GAP = "23 hours 59 minutes 59 seconds 999999 microseconds"
OFFENCE_SEPARATOR = " + "


def placed_incidents(clean: DataFrame) -> DataFrame:
    """The incidents whose address and start are known."""
    return clean.where(F.col("block_address").isNotNull() & F.col("start_date_time").isNotNull())


QUIET_BLOCKS_SQL = """
SELECT incident_id, city, block_address, start_date_time, severity
FROM {incidents} i
WHERE NOT EXISTS (
  SELECT 1 FROM {periods} p
  WHERE p.city <=> i.city AND p.block_address = i.block_address AND p.before_or_in = i.period
    AND p.earliest < i.start AND p.latest >= i.start - {span})
"""


def incidents_at_quiet_blocks(spark: SparkSession, clean: DataFrame, days: int = QUIET_DAYS) -> DataFrame:
    """Incidents with no other one at the same block within the ``days`` before.

    Time is cut into periods of ``days``. An earlier incident near enough lies
    in the same period or the one before, and the first and last start of a
    period tell whether there is one. Each incident thus meets two rows,
    however busy its block is.
    """
    span = days * SECONDS_PER_DAY
    start = epoch_seconds("start_date_time")
    incidents = placed_incidents(clean).select(
        "incident_id", *PLACE, "start_date_time", crime_severity("crime_name1").alias("severity"),
        start.alias("start"), F.floor(start / span).alias("period"),
    )
    periods = (
        incidents.groupBy(*PLACE, "period")
        .agg(F.min("start").alias("earliest"), F.max("start").alias("latest"))
        .withColumn("before_or_in", F.explode(F.array("period", F.col("period") + 1)))
    )
    return spark.sql(QUIET_BLOCKS_SQL, incidents=incidents, periods=periods, span=span)


def address_episodes(clean: DataFrame) -> DataFrame:
    """Incidents that follow each other within a day at one address, joined into episodes.

    An incident that starts exactly a day after the one before begins a new
    episode. ``severity`` is the gravest in the episode.
    """
    gravity = F.array_position(F.array(*map(F.lit, SEVERITY_LABELS)), crime_severity("crime_name1"))
    # Starts are counted first, so that a busy address sends few rows.
    starts = (
        placed_incidents(clean)
        .groupBy(*PLACE, "start_date_time")
        .agg(F.count("*").alias("incidents"), F.min(gravity).alias("gravity"))
    )
    return (
        starts.groupBy(*PLACE, F.session_window("start_date_time", EPISODE_GAP))
        .agg(
            F.min("start_date_time").alias("first_start"),
            F.max("start_date_time").alias("last_start"),
            F.sum("incidents").alias("incidents"),
            F.min("gravity").cast("int").alias("gravity"),
        )
        .select(
            *PLACE, "first_start", "last_start", "incidents",
            F.element_at(F.array(*map(F.lit, SEVERITY_LABELS)), F.col("gravity")).alias("severity"),
        )
    )


def offences_found_together(clean: DataFrame, offence_codes: DataFrame, min_share: str = "0.002") -> DataFrame:
    """Sets of offences that occur together at no less than ``min_share`` of all blocks.

    ``min_share`` is decimal text, so that a set exactly at the limit counts.
    """
    names = offence_codes.select("offence_code", "offence_name")
    blocks = (
        clean.where(F.col("block_address").isNotNull())
        .join(names, "offence_code")
        .groupBy(*PLACE)
        .agg(F.collect_set("offence_name").alias("offences"))
        .select("offences")
        .cache()
    )
    places = blocks.count()
    least = max(1, ceil(Fraction(min_share) * places))
    # The share is turned back into a count by rounding up, hence half a block less.
    found = FPGrowth(itemsCol="offences", minSupport=(least - 0.5) / max(places, 1)).fit(blocks).freqItemsets
    return found.select(
        F.array_join(F.array_sort("items"), OFFENCE_SEPARATOR).alias("offences"),
        F.size("items").alias("size"),
        F.col("freq").alias("places"),
        (F.col("freq") / F.lit(places)).alias("share"),
    )
