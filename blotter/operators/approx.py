"""Approximate statistics with bounded error, for very large inputs.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per group, combined map-side), distinct counts use HyperLogLog
sketches (``hll_sketch_agg``). Both keep a fixed-size sketch per group, so a
group of any size costs the same memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timestamps import seconds_between
from blotter.operators.statistics import attach_total, delay_seconds

# Relative rank error 1 / QUANTILE_ACCURACY, well within the 1% allowed.
QUANTILE_ACCURACY = 1000
# Size of the distinct-count sketch, as a power of two: a relative standard deviation of about 1%.
SKETCH_SIZE = 14


def dispatch_delay_percentiles(clean: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th dispatch-delay percentiles (minutes) per police district."""
    delays = delay_seconds(clean).withColumn("_minutes", F.col("delay_seconds") / 60.0)
    q = F.percentile_approx("_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("police_district_name").agg(F.count(F.lit(1)).alias("incidents"), q.alias("_q")).select(
        "police_district_name",
        "incidents",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _distinct(column: str) -> Column:
    """About how many different texts a column has. The sketch lists the first few in full, so small numbers are exact."""
    text = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(text, SKETCH_SIZE))


def distinct_by_city(clean: DataFrame) -> DataFrame:
    """Approximate distinct offence names and block addresses per city."""
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("incidents"),
        _distinct("crime_name1").alias("distinct_offences"),
        _distinct("block_address").alias("distinct_blocks"),
    )


def median_duration(clean: DataFrame) -> DataFrame:
    """Approximate median duration per offence, and exactly how many last longer than it."""
    valid = clean.where(F.col("date_valid")).select(
        "crime_name1",
        (seconds_between("end_date_time", "start_date_time") / 60.0).alias("_minutes"),
    )
    medians = valid.groupBy(F.col("crime_name1").alias("_name")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx("_minutes", 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
    )
    durations = valid.groupBy("crime_name1", "_minutes").agg(F.count(F.lit(1)).alias("_n"))
    joined = durations.join(medians, F.col("crime_name1").eqNullSafe(F.col("_name")), "inner")
    return joined.groupBy("crime_name1").agg(
        F.first("incidents").alias("incidents"),
        F.first("median_minutes").alias("median_minutes"),
        F.sum(F.when(F.col("_minutes") > F.col("median_minutes"), F.col("_n")).otherwise(0)).alias("longer"),
    )


def hot_blocks(clean: DataFrame, share: float = 0.001) -> DataFrame:
    """Block addresses holding at least ``share`` of all clean incidents, with their counts.

    Counting per block is a map-side-combined aggregation whose partial
    results are one row per block and task, so the counts are exact (an
    exact count is within any error bound) at the cost of one shuffle of
    distinct blocks. The total is the sum of the per-block counts (the null
    block included), so both come from the same shuffle.
    """
    counts = clean.groupBy("block_address").agg(F.count(F.lit(1)).alias("estimated_incidents"))
    total = counts.agg(F.sum("estimated_incidents").alias("_total"))
    hot = attach_total(counts.where(F.col("block_address").isNotNull()), total).where(
        F.col("estimated_incidents") >= F.col("_total") * F.lit(share)
    )
    return hot.drop("_total")
