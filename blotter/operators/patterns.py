"""Patterns in time and space: near repeats, unusual weeks, and cities inferred from postal codes."""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.timestamps import epoch_seconds
from blotter.operators.statistics import SECONDS_PER_DAY, attach_total
from blotter.session import saved

EARTH_RADIUS_METRES = 6_371_000.0
BASELINE_WEEKS = 52


def metres_between(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance by the haversine formula."""
    north, east = F.radians(F.col(lat2) - F.col(lat1)) / 2, F.radians(F.col(lon2) - F.col(lon1)) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def position() -> list[Column]:
    """A place on the sphere in metres along three axes, which knows no poles and no date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_METRES * part for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near_repeat_offences(clean: DataFrame, metres: float = 400, days: int = 28) -> DataFrame:
    """Per offence code, the incidents that follow another one nearby within ``days``.

    Space is cut into cubes and time into periods of ``days``. Any two places
    in a small cube are near each other, so most repeats show from the
    earliest and latest start of the cube's period and of the one before.
    What is left is at most one start per cube and period, and only that is
    compared with the cubes around it, by a semi-join that emits no pairs.
    """
    if metres <= 0 or days <= 0:
        raise ValueError("distance and span must be positive")
    span = days * SECONDS_PER_DAY
    reach = 2 * EARTH_RADIUS_METRES * sin(min(metres / EARTH_RADIUS_METRES, pi) / 2)
    small, large = reach * 0.577, reach * 2.001
    # Each step below is read several times, so it is written once. The hints keep Spark
    # from broadcasting tables that look small in packed files.
    key = ["offence_code", "latitude", "longitude", "start"]
    placed = saved(clean.select("offence_code", "latitude", "longitude", "start_date_time"), "placed-offences")
    counted = (
        placed.where(
            F.col("offence_code").isNotNull()
            & F.col("start_date_time").isNotNull()
            & F.col("latitude").between(-90, 90)
            & F.col("longitude").between(-180, 180)
        )
        .groupBy("offence_code", "latitude", "longitude", epoch_seconds("start_date_time").alias("start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    points = (
        saved(counted, "offence-points")
        .withColumn("period", F.floor(F.col("start") / span))
        .withColumn("cube", F.array(*[F.floor(axis / small) for axis in position()]))
    )
    place = ["offence_code", "cube"]
    before = Window.partitionBy(*place).orderBy("period")
    periods = (
        points.groupBy(*place, "period")
        .agg(F.min("start").alias("earliest"), F.max("start").alias("latest"))
        .withColumn("latest_before", F.lag("latest").over(before))
        .drop("latest")
    )
    follows = (F.col("start") > F.col("earliest")) | F.coalesce(F.col("latest_before") >= F.col("start") - span, F.lit(False))
    judged = points.join(periods.hint("merge"), [*place, "period"]).select(*key, "n", "period", follows.alias("follows"))
    judged = saved(judged, "judged-offences")

    around = [F.array_distinct(F.array(F.floor((axis - reach) / large), F.floor((axis + reach) / large))) for axis in position()]
    open_points = judged.where(~F.col("follows")).select(
        *key, "n",
        F.explode(F.array(F.col("period") - 1, F.col("period"))).alias("near_period"),
        *[cells.alias(f"axis{i}") for i, cells in enumerate(around)],
    )
    for i in range(3):
        open_points = open_points.withColumn(f"axis{i}", F.explode(f"axis{i}"))
    others = points.select(
        F.col("offence_code").alias("_code"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        F.col("start").alias("_start"), F.col("period").alias("_period"),
        *[F.floor(axis / large).alias(f"_axis{i}") for i, axis in enumerate(position())],
    )
    same_cell = (F.col("offence_code") == F.col("_code")) & (F.col("near_period") == F.col("_period"))
    for i in range(3):
        same_cell &= F.col(f"axis{i}") == F.col(f"_axis{i}")
    near = (
        (F.col("_start") < F.col("start"))
        & (F.col("_start") >= F.col("start") - span)
        & (metres_between("latitude", "longitude", "_lat", "_lon") <= metres)
    )
    found = open_points.join(others.hint("merge"), same_cell & near, "left_semi").select(*key, "n").distinct()
    repeats = judged.select("offence_code", "n", F.when(F.col("follows"), F.col("n")).otherwise(0).alias("near")).unionByName(
        found.select("offence_code", F.lit(0).alias("n"), F.col("n").alias("near"))
    )
    return (
        repeats.groupBy("offence_code")
        .agg(F.sum("n").alias("incidents"), F.sum("near").alias("near_repeats"))
        .withColumn("share", F.col("near_repeats") / F.col("incidents"))
    )


def weekly_district_spikes(clean: DataFrame) -> DataFrame:
    """Weeks in which a district had over two standard deviations more incidents than in its last 52 weeks.

    Weeks without incidents count as zero in the baseline; the first 52 weeks
    of the data are not judged. The test compares whole numbers, so a week
    exactly at the limit is never a spike.
    """
    week = F.trunc(F.to_date("start_date_time"), "week")
    weekly = (
        clean.where(F.col("start_date_time").isNotNull())
        .groupBy("police_district_name", week.alias("week"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .withColumn("number", F.expr("datediff(week, DATE '1970-01-05') div 7"))
    )
    weekly = attach_total(weekly, weekly.agg(F.min("number").alias("first_number")))
    year_before = Window.partitionBy("police_district_name").orderBy("number").rangeBetween(-BASELINE_WEEKS, -1)
    exact = F.col("incidents").cast("decimal(12,0)")
    total, squares = F.coalesce("total", F.lit(0)), F.coalesce("squares", F.lit(0))
    above = BASELINE_WEEKS * exact - total
    spread = BASELINE_WEEKS * squares - total * total
    return (
        weekly.withColumn("total", F.sum(exact).over(year_before))
        .withColumn("squares", F.sum(exact * exact).over(year_before))
        .where((F.col("number") >= F.col("first_number") + BASELINE_WEEKS) & (above > 0) & (above * above > 4 * spread))
        .select(
            "police_district_name", "week", "incidents",
            (total.cast("double") / BASELINE_WEEKS).alias("baseline_mean"),
            (F.sqrt(spread.cast("double")) / BASELINE_WEEKS).alias("baseline_sd"),
        )
    )


def recover_missing_city(clean: DataFrame) -> DataFrame:
    """For each incident without a city, the city that most incidents of its postal code have.

    ``support`` is that city's share among the postal code's incidents with a
    known city. Of equally frequent cities the first in code-point order wins.
    """
    postal = F.when(F.col("zip_code").rlike(r"^[0-9]{5}(\.0)?\z"), F.substring("zip_code", 1, 5))
    placed = clean.select("incident_id", "city", postal.alias("zip"))
    missing = F.col("city").isin("Unknown", "")
    likely = (
        placed.where(~missing & F.col("zip").isNotNull())
        .groupBy("zip", "city")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .groupBy("zip")
        .agg(F.min(F.struct((-F.col("incidents")).alias("fewer"), "city")).alias("top"), F.sum("incidents").alias("known"))
        .select("zip", F.col("top.city").alias("recovered_city"), (-F.col("top.fewer") / F.col("known")).alias("support"))
    )
    return placed.where(missing).join(likely, "zip", "left").select("incident_id", "zip", "recovered_city", "support")
