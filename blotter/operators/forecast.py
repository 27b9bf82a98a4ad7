"""Expected numbers of incidents in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTRICT = "police_district_name"
YEAR_WEEKS = 52


def _week(column: str = "start_date_time"):
    return F.trunc(F.to_date(column), "week")


def latest_week(clean: DataFrame) -> date | None:
    """The Monday of the week in which the latest incident started."""
    return clean.agg(F.max(_week())).first()[0]


def forecast_weekly_incidents(clean: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Incidents expected per police district in ``weeks`` weeks from ``first_week``, beside the actual counts.

    A district's expected count is its mean over the 52 weeks before
    ``first_week``, or over all weeks since the first incident if those are
    fewer. A year's mean evens out chance, which outweighs the season in
    counts per district. Weeks without incidents count as zero. Every district
    with an incident before ``first_week`` is forecast, and nothing later
    changes a forecast.
    """
    if first_week.weekday() or weeks < 1:
        raise ValueError("the first week must be given by its Monday, and at least one week be forecast")
    first, last = F.lit(first_week), F.lit(first_week + timedelta(weeks=weeks))
    weekly = (
        clean.where(F.col("start_date_time").isNotNull())
        .groupBy(DISTRICT, _week().alias("week"))
        .agg(F.count("*").alias("incidents"))
        .where(F.col("week") < last)
    )
    ahead = F.sequence(F.lit(0), F.lit(weeks - 1))
    earlier = weekly.where(F.col("week") < first)
    known = F.least(F.lit(YEAR_WEEKS), F.datediff(first, F.min("week")) / 7)
    span = earlier.agg(known.alias("known_weeks"))
    recent = F.when(F.col("week") >= F.lit(first_week - timedelta(weeks=YEAR_WEEKS)), F.col("incidents")).otherwise(0)
    expected = (
        earlier.groupBy(DISTRICT)
        .agg(F.sum(recent).alias("recent"))
        .join(F.broadcast(span))
        .select(
            F.col(DISTRICT).alias("_district"),
            (F.col("recent") / F.col("known_weeks")).alias("forecast"),
            F.explode(F.transform(ahead, lambda i: F.date_add(first, (7 * i).cast("int")))).alias("_week"),
        )
    )
    actual = weekly.where(F.col("week") >= first)
    same = F.col("_district").eqNullSafe(F.col(DISTRICT)) & (F.col("_week") == F.col("week"))
    return expected.join(actual, same, "left").select(
        F.col("_district").alias(DISTRICT),
        F.col("_week").alias("week"),
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        "forecast",
    )
