"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths
shrink geometrically, the edge count never grows, and each step is an aggregation and a join, so
no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, expr

from larder.operators.joins import prepare_lookup
from larder.storage.scratch import materialize_with_metric

# Number of minimum-neighbour hops per large-star step. All hops reuse the same lookup table.
HOPS = 4


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with its `component`, the component's minimum node. Minimum nodes themselves are omitted."""
    endpoints_sql = f"{src_col}, {dst_col}"
    current_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({endpoints_sql}) AS high", f"least({endpoints_sql}) AS low"
    )
    current_edges, edge_count = materialize_with_metric(
        current_edges.distinct(), count("*")
    )
    changed = edge_count > 0
    while changed:
        next_edges = _small_star(_large_star(current_edges, edge_count), edge_count)
        current_edges, changed = materialize_with_metric(next_edges, bool_or("moved"))
    return current_edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    return prepare_lookup(
        edges.groupBy("high").agg(expr("min(low) AS lowest")), edge_count
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    next_hops = _min_neighbours(edges, edge_count).withColumnRenamed("high", "low")
    updated_edges = edges.selectExpr("high", "low", "low AS origin")
    for _ in range(HOPS):
        updated_edges = updated_edges.join(next_hops, "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low", "origin"
        )
    return updated_edges.selectExpr("high", "low", "low <> origin AS moved")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    updated_edges = edges.join(_min_neighbours(edges, edge_count), "high").selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return updated_edges.groupBy("high", "low").agg(expr("bool_or(moved) AS moved"))
