"""Check graph algorithms against brute-force reference implementations."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.operators.components import connected_components, with_component_sizes
from skylag.operators.pagerank import pagerank
from skylag.operators.paths import least_cost_paths
from skylag.plans.network import (
    airport_pagerank,
    fewest_legs_between_airports,
    least_delay_paths,
)
from tests.support import make_df, get_physical_plan, rows, run_sql

EDGE_COST_SCHEMA = "src int, dst int, cost double"


def solve_exact_pagerank(weights):
    """Solve the linear system for the exact PageRank scores and wrap them in `pytest.approx`."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    transitions = np.zeros((n, n))
    for (src, dst), weight in weights.items():
        transitions[node_index[dst], node_index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transitions / transitions.sum(axis=0), np.full(n, 0.15) / n
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-8)


def test_airport_pagerank_matches_exact_solution(spark, data_dir):
    flights = run_sql(
        "SELECT origin, dest FROM flight_history WHERE origin NOT NULL AND dest NOT NULL",
        data_dir,
    )
    assert dict(rows(airport_pagerank(spark, data_dir))) == solve_exact_pagerank(
        Counter(rows(flights))
    )


def test_pagerank_converges_with_chains_cycles_and_dangling_nodes(spark):
    chain = [(node, node + 1) for node in range(20)]
    five_cycle = [(20 + step, 20 + (step + 1) % 5) for step in range(5)]
    weights = Counter(chain + five_cycle + [(3, 30), (3, 30), (4, 40), (40, 40)])
    edges = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "src int, dst int, weight int",
    )
    assert dict(rows(pagerank(edges))) == solve_exact_pagerank(weights)


def test_shortest_paths_handle_long_chains_and_zero_cost_cycles(spark):
    chain = [(node, node + 1, 0.5) for node in range(100)]
    edges = make_df(
        spark,
        chain + [(0, 100, 51.0), (200, 201, 0.0), (201, 200, 0.0), (7, 7, 0.0)],
        EDGE_COST_SCHEMA,
    )
    chain_paths = [
        (src, dst, (dst - src) / 2) for src in range(101) for dst in range(src + 1, 101)
    ]
    assert rows(least_cost_paths(edges)) == [
        *chain_paths,
        (200, 201, 0.0),
        (201, 200, 0.0),
    ]


def floyd_warshall(edges):
    distances = {(src, dst): cost for src, dst, cost in sorted(edges, reverse=True)}
    for via, src, dst in product(
        {node for edge in distances for node in edge}, repeat=3
    ):
        if (src, via) in distances and (via, dst) in distances:
            distances[src, dst] = min(
                distances.get((src, dst), np.inf),
                distances[src, via] + distances[via, dst],
            )
    return [(src, dst, cost) for (src, dst), cost in distances.items() if src != dst]


def test_shortest_paths_are_computed_per_graph(spark):
    rng = Random(5)
    graphs = {
        name: [
            (rng.randrange(size), rng.randrange(size), rng.randrange(8) / 4)
            for _ in range(3 * size)
        ]
        for name, size in {"large": 14, "small": 3, "loops only": 1}.items()
    }
    edges = make_df(
        spark,
        [(name, *edge) for name in graphs for edge in graphs[name]],
        f"name string, {EDGE_COST_SCHEMA}",
    )
    expected = sorted(
        (name, *path) for name in graphs for path in floyd_warshall(graphs[name])
    )
    assert rows(least_cost_paths(edges, ["name"])) == expected


@pytest.mark.parametrize("query", [fewest_legs_between_airports, least_delay_paths])
def test_path_searches_use_multiple_partitions_for_small_input(
    spark, sample_dir, stored_plans, query
):
    paths = query(spark, sample_dir)
    assert "SinglePartition" not in "".join([get_physical_plan(paths), *stored_plans])
    partition_sizes = [
        count for _, count in rows(paths.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) > 3 and max(partition_sizes) < sum(partition_sizes) / 2


def test_connected_components_on_long_chains_and_random_graphs(spark):
    rng = Random(3)
    shuffled = rng.sample(range(200), 200)
    graphs = {
        "sorted chain": [(node, node + 1) for node in range(200)],
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "hub": [(500, node) for node in range(400, 700)],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
        + [(999, 999)],
    }
    expected = []
    for name, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(component), len(component))
            for node, component in component_by_node.items()
        ]
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    actual = connected_components(
        make_df(spark, edge_rows, "name string, src int, dst int"), ["name"]
    )
    assert rows(with_component_sizes(actual, ["name"])) == sorted(expected)
