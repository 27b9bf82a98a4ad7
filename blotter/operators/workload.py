"""How many incidents are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTRICT = "police_district_name"


def peak_open_incidents(clean: DataFrame) -> DataFrame:
    """Per police district, the largest number of incidents open at any one moment, and when that was first so.

    An incident is open from its start to its end, both included. Each adds
    one at its start and takes one away just after its end; the running sum
    is the number open. It is taken over days first and then within each day,
    so no task holds a district's whole history.
    """
    valid = clean.where("date_valid").select(DISTRICT, "start_date_time", "end_date_time")
    started = F.struct(F.col("start_date_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    just_after = F.expr("end_date_time + INTERVAL '0.000001' SECOND")
    ended = F.struct(just_after.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    moments = (
        valid.select(DISTRICT, F.inline(F.array(started, ended)))
        .groupBy(DISTRICT, "at")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumn("day", F.to_date("at"))
    )
    days_before = Window.partitionBy(DISTRICT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        moments.groupBy(DISTRICT, "day")
        .agg(F.sum("change").alias("change"))
        .select(F.col(DISTRICT).alias("_district"), F.col("day").alias("_day"), F.sum("change").over(days_before).alias("before"))
    )
    in_day = Window.partitionBy(DISTRICT, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    same_day = F.col(DISTRICT).eqNullSafe(F.col("_district")) & (F.col("day") == F.col("_day"))
    return (
        moments.withColumn("open", F.sum("change").over(in_day))
        .join(days, same_day)
        .withColumn("open", F.col("open") + F.coalesce("before", F.lit(0)))
        .groupBy(DISTRICT)
        .agg(F.sum("started").alias("incidents"), F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("peak"))
        .select(DISTRICT, "incidents", (-F.col("peak.fewer")).alias("peak_open"), F.col("peak.at").alias("first_peak_at"))
    )
