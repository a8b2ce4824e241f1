"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation and a join, so no task has to hold a component or all the links of one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.workspace import WorkingTables


def connected_components(links: DataFrame, working: WorkingTables) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it reaches, from two columns of ids.

    Nodes that are the smallest of their component have no row.
    """
    oriented = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = working.keep(oriented.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = working.keep(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def with_component(frame: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` for the id in the column ``node``."""
    joined = frame.join(components.toDF(node, "component_id"), node, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", node))


def _find_parents(edges: DataFrame, name: str) -> DataFrame:
    """Each node's smallest neighbour, if that is smaller.

    Rebalancing puts a shuffle of its own under the next join, which may then split a hot node.
    """
    parents = edges.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("parent"))
    return parents.hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_parents(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_parents(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has no other neighbour."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    tangled = F.expr("any(is_high) AND count(1) > 1 AS tangled")
    return ends.groupBy("node").agg(tangled).filter("tangled").count() == 0
