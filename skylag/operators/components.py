"""Connected components of graphs given as edges between `src` and `dst`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators.skew import salted_join, with_group_min
from skylag.workspace import materialize_as_table, iterate_until_converged


def connected_components(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """Return every `node` with its `component`, identified by the component's smallest node.

    Edges are undirected. Each value of `graph_cols` is a separate graph. Edges are redirected to smaller
    nodes until each component is a star. This never adds edges and takes few iterations even on long
    chains (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoints = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias(
        "other"
    )
    initial = (
        edges.select(*graph_cols, *endpoints)
        .distinct()
        .withColumn("moved", F.col("node") != F.col("other"))
    )
    stars = iterate_until_converged(
        initial, lambda df: _contract_stars(df, graph_cols), "moved"
    )
    members = stars.withColumn("node", F.explode(F.array("node", "other")))
    return members.groupBy(*graph_cols, "node").agg(F.min("other").alias("component"))


def with_component_sizes(
    members: DataFrame, graph_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `component_size` to the result of `connected_components`."""
    component_key = [*graph_cols, "component"]
    sizes = materialize_as_table(
        members.groupBy(*component_key).agg(F.count("*").alias("component_size"))
    )
    return salted_join(members, sizes, component_key, "component_size").select(
        *members.columns, "component_size"
    )


def _contract_stars(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    """Run large-star, then small-star: connect each node's larger, then smaller, neighbours to its neighbourhood minimum.

    Input and output edges point from `node` to a smaller `other`. `moved` flags the edges that changed.
    Self-loops are preserved because they may be a node's only edge.
    """
    node_key = [*graph_cols, "node"]
    bidirectional = edges.selectExpr(
        *graph_cols, "stack(2, node, other, other, node) AS (node, other)"
    )
    large_star = (
        with_group_min(bidirectional, node_key, "other", "least")
        .filter("other > node")
        .selectExpr(
            *graph_cols,
            "other AS node",
            "least(least, node) AS other",
            "least < node AS moved",
        )
    )
    small_star = with_group_min(large_star, node_key, "other", "least").selectExpr(
        *graph_cols,
        "if(other = least, node, other) AS node",
        "least AS other",
        "moved OR other != least AS moved",
    )
    return (
        small_star.union(edges.filter("node = other"))
        .groupBy(*node_key, "other")
        .agg(F.max("moved").alias("moved"))
    )
