"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain of n nodes takes about log n iterations. Adjacency lists are never
collected: each step is an aggregation and a lookup, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize, tracked_scratch


def star_edges(
    memberships_df: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build edges `(a, b)` that connect each member of a group to its smallest member."""
    bounds_df = memberships_df.groupBy(*group_cols).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("last")
    )
    multi_member_df = bounds_df.filter("b <> last").drop("last")
    return lookup(memberships_df, multi_member_df, group_cols, "inner").selectExpr(
        f"{node_col} AS a", "b"
    )


def label_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the smallest node reachable over the undirected edges `(a, b)`."""
    oriented_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with tracked_scratch() as cleanup:
        oriented_df = materialize(oriented_df.distinct(), "links")
    while not _is_forest_of_stars(oriented_df):
        cleanup_previous = cleanup
        with tracked_scratch() as cleanup:
            oriented_df = materialize(_small_star(_large_star(oriented_df)), "links")
        cleanup_previous()
    labels_df = oriented_df.selectExpr(f"high AS {node_col}", f"low AS {output_col}")
    return lookup(nodes_df, labels_df, [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _smallest_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup(edges_df, _smallest_neighbours(edges_df), ["high"], "inner")
        .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    convergence_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return convergence_df.filter("unsettled").isEmpty()
