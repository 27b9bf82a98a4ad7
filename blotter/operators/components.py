"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b) with one node of their component: (node, root).

    Each pass lets every node join the neighbour that comes first in a random
    order, then merges joined nodes and drops the links inside them. A random
    order merges a constant share of the nodes whatever the shape, so long
    chains and large stars both end after a number of passes that is
    logarithmic in their size. Loops and repeated links are allowed; nodes
    without a link to another node do not appear.
    """
    edges = saved(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct(),
        "links",
    )
    labels = None
    order = 0
    while not edges.isEmpty():
        order += 1
        joined = saved(_first_neighbours(edges, order), "joined")
        labels = joined if labels is None else saved(_relabel(labels, joined), "labels")
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        edges = saved(
            edges.join(left, "a").join(right, "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels


def _first_neighbours(edges: DataFrame, order: int) -> DataFrame:
    """Each node beside the first of itself and its neighbours in this pass's random order."""

    def rank(node: Column) -> Column:
        return F.struct(F.xxhash64(node, F.lit(order)), node.alias("node"))

    return edges.groupBy(F.col("a").alias("node")).agg(
        F.least(rank(F.col("a")), F.min(rank(F.col("b"))))["node"].alias("root")
    )


def _relabel(labels: DataFrame, joined: DataFrame) -> DataFrame:
    moved = joined.select(F.col("node").alias("root"), F.col("root").alias("to"))
    return labels.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
