"""Areas where incidents lie close together, whatever their shape.

Places are clustered by density. The sphere is cut into cubes so small that
all places in one are near each other. Only cubes therefore have to be linked,
and their number grows with the area covered, not with the pairs of incidents.
"""

from __future__ import annotations

from math import asin, pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import crime_severity
from blotter.operators.cleaning import ID
from blotter.operators.components import connected_components
from blotter.operators.patterns import EARTH_RADIUS_METRES, metres_between, position
from blotter.session import saved

PLACE = ("latitude", "longitude")
#: Parts of a cube's side; each part that holds places is represented by one of them.
PARTS = 4


def severe_incident_clusters(clean: DataFrame, metres: float = 1000, minimum: int = 5) -> DataFrame:
    """Clusters of SEVERE incidents, one row each, named by the smallest id of their dense incidents.

    An incident is dense if at least ``minimum`` incidents, itself included,
    lie within ``metres`` of it. Dense incidents linked by steps of at most
    ``metres`` form a cluster. Any other incident counts in every cluster in
    which it has a dense neighbour. Rows without an id or a valid place are
    left out.
    """
    if not 0 < metres <= pi * EARTH_RADIUS_METRES or minimum < 1:
        raise ValueError("distance and minimum must be positive, the distance at most half the globe")
    severe = clean.where(
        F.col(ID).isNotNull()
        & (crime_severity("crime_name1") == "SEVERE")
        & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    )
    places = _judged_places(severe, metres, minimum)
    dense = places.where("dense")
    # A cube's dense places share a cluster, so the cube's smallest id can stand for them all.
    cubes = dense.groupBy("cube").agg(F.min("first_id").alias("node"))
    dense = saved(dense.join(cubes, "cube"), "dense_places")
    roots = connected_components(_cube_links(dense, metres))
    rooted = saved(
        dense.join(roots, "node", "left").select(*PLACE, "incidents", "first_id", F.coalesce("root", "node").alias("root")),
        "clustered_places",
    )
    border = (
        _near(places.where("NOT dense"), rooted, metres)
        .select(*[F.col(f"l.{c}") for c in PLACE], "l.incidents", "r.root")
        .distinct()
        .groupBy("root")
        .agg(F.sum("incidents").alias("others"))
    )

    def mean(column: str) -> Column:
        return (F.sum(F.col(column) * F.col("incidents")) / F.sum("incidents")).alias(column)

    return (
        rooted.groupBy("root")
        .agg(F.min("first_id").alias("cluster_id"), F.sum("incidents").alias("dense_incidents"), *map(mean, PLACE))
        .join(border, "root", "left")
        .select(
            "cluster_id", "dense_incidents",
            (F.col("dense_incidents") + F.coalesce("others", F.lit(0))).alias("incidents"), *PLACE,
        )
    )


def _cube_side(metres: float) -> float:
    """The side of the largest cube in which any two places are within ``metres``."""
    return 0.577 * _chord(metres)


def _chord(metres: float) -> float:
    """The straight line through the globe between places ``metres`` apart."""
    return 2 * EARTH_RADIUS_METRES * sin(metres / EARTH_RADIUS_METRES / 2)


def _cells(side: float) -> Column:
    return F.array(*[F.floor(axis / side) for axis in position()])


def _judged_places(incidents: DataFrame, metres: float, minimum: int) -> DataFrame:
    """Each place with its incidents, smallest id, cube, and whether it is dense."""
    places = saved(
        incidents.groupBy(*PLACE)
        .agg(F.count("*").alias("incidents"), F.min(ID).alias("first_id"))
        .withColumn("cube", _cells(_cube_side(metres))),
        "places",
    )
    cubes = places.groupBy("cube").agg((F.sum("incidents") >= minimum).alias("full"))
    judged = places.join(cubes, "cube")
    # In a cube with enough incidents all are dense; only the few in other cubes are counted out.
    counted = (
        _near(judged.where("NOT full"), places, metres)
        .groupBy(*[F.col(f"l.{c}").alias(c) for c in ("cube", *PLACE, "incidents", "first_id")])
        .agg((F.sum("r.incidents") >= minimum).alias("dense"))
    )
    return saved(judged.where("full").withColumnRenamed("full", "dense").unionByName(counted), "judged_places")


def _near(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """Pairs of places (aliased l and r) at most ``metres`` apart, a place with itself included."""
    reach = _chord(metres) * 1.0005
    side = 2 * reach
    for i, axis in enumerate(position()):
        around = F.array_distinct(F.array(F.floor((axis - reach) / side), F.floor((axis + reach) / side)))
        left = left.withColumn(f"axis{i}", F.explode(around))
        right = right.withColumn(f"axis{i}", F.floor(axis / side))
    same_cell = F.lit(True)
    for i in range(3):
        same_cell &= F.col(f"l.axis{i}") == F.col(f"r.axis{i}")
    close = metres_between("l.latitude", "l.longitude", "r.latitude", "r.longitude") <= metres
    return left.alias("l").join(right.alias("r"), same_cell & close)


def _cube_links(dense: DataFrame, metres: float) -> DataFrame:
    """Links (a, b) between cubes that connect all those with dense places near each other.

    One place stands for each part of a cube. Where two of them are near, the
    cubes are linked. All places are compared only between parts that may
    still hold near places and whose cubes those links have not connected.
    """
    side = _cube_side(metres) / PARTS
    dense = dense.withColumn("part", _cells(side))
    parts = saved(
        dense.groupBy("node", "part").agg(F.min(F.struct(*PLACE)).alias("place")).select("node", "part", "place.*"),
        "cube_parts",
    )
    apart = F.col("l.node") < F.col("r.node")
    links = saved(
        _near(parts, parts, metres).where(apart).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(),
        "cube_links",
    )
    parts = parts.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Each representative lies at most a part's diagonal from the places it stands for.
    diagonal = 2 * EARTH_RADIUS_METRES * asin(min(1.0, 1.7321 * side / 2 / EARTH_RADIUS_METRES))
    reach = min(metres + 2 * diagonal, pi * EARTH_RADIUS_METRES)
    undecided = (
        _near(parts, parts, reach)
        .where(apart & (F.col("l.root") != F.col("r.root")))
        .select(
            F.col("l.node").alias("a"), F.col("l.part").alias("part_a"),
            F.col("r.node").alias("b"), F.col("r.part").alias("part_b"),
        )
    )
    left = dense.select(F.col("node").alias("a"), F.col("part").alias("part_a"), *[F.col(c).alias(f"{c}_a") for c in PLACE])
    right = dense.select(F.col("node").alias("b"), F.col("part").alias("part_b"), *[F.col(c).alias(f"{c}_b") for c in PLACE])
    found = (
        undecided.join(left, ["a", "part_a"])
        .join(right, ["b", "part_b"])
        .where(metres_between("latitude_a", "longitude_a", "latitude_b", "longitude_b") <= metres)
        .select("a", "b")
        .distinct()
    )
    return links.unionByName(found)
