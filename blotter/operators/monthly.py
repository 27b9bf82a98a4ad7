"""The five analyses from counts per start month, so that a delivery only has months recounted.

Each analysis needs nothing but sums over groups of incidents; even an exact
median follows from how often each duration occurs. Such sums are kept for
every start month. New incidents change those of their own months, and adding
up all months gives the analysis of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.timestamps import month_start, seconds_between
from blotter.operators import statistics as stats

MONTH = "start_month"
HOTSPOTS = 10


@dataclass(frozen=True)
class MonthlyAnalysis:
    """An analysis made of sums over groups of incidents."""

    #: The incidents that count, with the columns of ``groups`` and ``sums``.
    rows: Callable[[DataFrame], DataFrame]
    groups: tuple[str, ...]
    sums: tuple[str, ...]
    #: The analysis from the sums over all months.
    result: Callable[[DataFrame], DataFrame]
    #: What tells the rows of the result apart.
    keys: tuple[str, ...]

    def monthly_counts(self, incidents: DataFrame) -> DataFrame:
        """The sums per start month of incidents with a ``start_month``."""
        return self.rows(incidents).groupBy(MONTH, *self.groups).agg(*self._added())

    def from_counts(self, counts: DataFrame) -> DataFrame:
        """The analysis of all months in ``counts``."""
        return self.result(counts.groupBy(*self.groups).agg(*self._added()))

    def _added(self) -> list:
        return [F.sum(name).alias(name) for name in self.sums]


def _cells(incidents: DataFrame) -> DataFrame:
    return (
        stats.with_severity(incidents)
        .where("severity = 'SEVERE' AND incident_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
        .withColumns({"lat_cell": F.floor(F.col("latitude") * 100), "lon_cell": F.floor(F.col("longitude") * 100)})
        .withColumn("severe_incidents", F.lit(1))
    )


def hotspots(cells: DataFrame) -> DataFrame:
    """The ten cells with the most severe incidents, from the incidents of each cell."""
    order = [F.desc("severe_incidents"), "lat_cell", "lon_cell"]
    top = cells.orderBy(*order).limit(HOTSPOTS)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "lat_cell", "lon_cell", "severe_incidents")


def _counted(incidents: DataFrame, name: str = "incidents") -> DataFrame:
    return incidents.withColumn(name, F.lit(1))


ANALYSES = {
    "severity_mix_by_city": MonthlyAnalysis(
        lambda df: _counted(stats.with_severity(df)), ("city", "severity"), ("incidents",), stats.severity_shares, ("city", "severity")
    ),
    "monthly_change": MonthlyAnalysis(
        lambda df: _counted(df.where("start_date_time IS NOT NULL").withColumn("month", month_start("start_date_time"))),
        ("state", "month"), ("incidents",), stats.change_from_month_before, ("state", "month"),
    ),
    "slow_dispatch_cities": MonthlyAnalysis(
        lambda df: _counted(stats.delay_seconds(df).withColumnRenamed("delay_seconds", "delay_sum")),
        ("state", "city"), ("incidents", "delay_sum"), stats.slower_than_state, ("state", "city"),
    ),
    "severe_hotspots": MonthlyAnalysis(_cells, ("lat_cell", "lon_cell"), ("severe_incidents",), hotspots, ("rank",)),
    "offence_duration": MonthlyAnalysis(
        lambda df: _counted(
            df.where("date_valid").withColumn("duration_seconds", seconds_between("end_date_time", "start_date_time")), "cnt"
        ),
        ("crime_name1", "duration_seconds"), ("cnt",), stats.median_durations, ("crime_name1",),
    ),
}


def version_differences(before: DataFrame, after: DataFrame, keys: tuple[str, ...], tolerance: float = 1e-9) -> DataFrame:
    """How many rows two versions of a result have, and how many were added, removed or changed; one row.

    Null equals null; numbers with a fraction differ if they are more than
    ``tolerance`` apart, relative to the larger.
    """
    values = [name for name in before.columns if name not in keys]
    fractions = {name for name, kind in before.dtypes if kind == "double"}
    sides = [df.select(*keys, F.lit(side).alias("side"), F.struct(F.lit(1), *values).alias("values")) for side, df in enumerate((before, after))]
    old, new = [F.max(F.when(F.col("side") == side, F.col("values"))).alias(name) for side, name in enumerate(("old", "new"))]
    pairs = sides[0].unionByName(sides[1]).groupBy(*keys).agg(old, new)

    changed = F.lit(False)
    for name in values:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)) if name in fractions else F.lit(False)
        changed |= ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))
    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    return pairs.agg(
        F.count_if(was).alias("old_rows"), F.count_if(now).alias("new_rows"), F.count_if(now & ~was).alias("added_rows"),
        F.count_if(was & ~now).alias("removed_rows"), F.count_if(was & now & changed).alias("changed_rows"),
    )
