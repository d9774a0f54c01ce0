"""All-pairs shortest paths in weighted graphs given as edges from `src` to `dst`."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.session import get_shuffle_partitions
from skylag.workspace import materialize_as_table

SOURCES_PER_SEARCH = 32


def least_cost_paths(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """Return the minimum total `cost` from each `src` to every other reachable `dst`, over any number of hops.

    Costs must be non-negative. Each value of `graph_cols` is a separate graph. The result is far larger
    than the set of distinct edges, so the work is partitioned by source node: each block of about
    SOURCES_PER_SEARCH sources gets a copy of its graph's edges and runs a vectorized Bellman-Ford.
    """

    def run_bellman_ford(table: pa.Table) -> pa.Table:
        table = table.sort_by("dst")
        nodes = (
            pa.chunked_array(table["src"].chunks + table["dst"].chunks).unique().sort()
        )
        src, dst = (
            pc.index_in(table[endpoint], nodes).to_numpy()
            for endpoint in ("src", "dst")
        )
        cost = table["cost"].to_numpy()
        sources = np.unique(src[table["_starts_here"].to_numpy()])

        # The distance matrix has one row per node and one column per source.
        is_source = np.arange(len(nodes))[:, None] == sources
        distances = np.where(is_source, 0, np.inf)
        frontier = sources
        while (is_active := np.isin(src, frontier)).any():
            reached, offsets = np.unique(dst[is_active], return_index=True)
            candidate_costs = np.minimum.reduceat(
                distances[src[is_active]] + cost[is_active, None], offsets
            )
            frontier = reached[(candidate_costs < distances[reached]).any(axis=1)]
            distances[reached] = np.minimum(distances[reached], candidate_costs)

        endpoint, source_idx = np.nonzero(np.isfinite(distances) & ~is_source)
        graph_values = {
            name: pa.repeat(table[name][0], len(endpoint)) for name in graph_cols
        }
        total_cost = pa.array(distances[endpoint, source_idx]).cast(table["cost"].type)
        return pa.table(
            {
                **graph_values,
                "src": nodes.take(sources[source_idx]),
                "dst": nodes.take(endpoint),
                "cost": total_cost,
            }
        )

    non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
    min_cost_edges = non_loop_edges.groupBy(*graph_cols, "src", "dst").agg(
        F.min("cost").alias("cost")
    )
    # The constant column provides a grouping and join key even when `graph_cols` is empty.
    keyed_edges = materialize_as_table(min_cost_edges.withColumn("_graph", F.lit(0)))
    graph_key = ["_graph", *graph_cols]
    block_counts = keyed_edges.groupBy(*graph_key).agg(
        F.ceil(F.count_distinct("src") / SOURCES_PER_SEARCH).alias("_blocks")
    )
    replicated = (
        keyed_edges.join(block_counts, graph_key)
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn(
            "_starts_here", F.pmod(F.xxhash64("src"), "_blocks") == F.col("_block")
        )
        # Fix the partition count, or AQE would coalesce all searches into one task because their input is small.
        .repartition(get_shuffle_partitions(edges.sparkSession), *graph_cols, "_block")
    )
    return replicated.groupBy(*graph_cols, "_block").applyInArrow(
        run_bellman_ford, min_cost_edges.schema.toNullable()
    )
