"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import with_group_aggregates
from fleetgauge.sources.workspace import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``edges`` has two columns of node ids. The smallest node of each component has no output row.
    The edge count never grows, and a path converges in a number of steps logarithmic in its length.
    """
    high = F.greatest(*edges.columns).alias("node")
    low = F.least(*edges.columns).alias("other")
    edges = write_table(edges.select(high, low).filter("node > other").distinct())
    while not _is_star_forest(edges):
        edges = write_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", F.min("other").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "least(node, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node_expr = "if(other = smallest, node, other) AS node"
    return (
        _with_smallest_neighbour(edges)
        .selectExpr(node_expr, "smallest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    by_node = by_node.agg(
        F.min("other").alias("smallest"), F.count("*").alias("neighbours")
    )
    return by_node.filter("smallest < node AND neighbours > 1").isEmpty()
