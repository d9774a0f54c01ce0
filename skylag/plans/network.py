"""Graph analysis of the route network. The history is read once and aggregated to routes before any iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.delays import minutes_late
from skylag.operators.components import connected_components, with_component_sizes
from skylag.operators.filters import filter_not_null
from skylag.operators.pagerank import pagerank
from skylag.operators.paths import least_cost_paths
from skylag.sources.tables import read_table
from skylag.workspace import materialize


def _to_edges(history: DataFrame, *required_cols: str) -> DataFrame:
    return filter_not_null(
        history, "origin", "dest", *required_cols
    ).withColumnsRenamed({"origin": "src", "dest": "dst"})


def compute_airport_pagerank(history: DataFrame) -> DataFrame:
    """Compute the PageRank of every airport, weighting routes by flight count."""
    routes = _to_edges(history).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    return pagerank(routes).toDF("airport", "score")


def compute_min_legs(history: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between each pair of connected airports, per carrier."""
    edges = _to_edges(history, "carrier").withColumn("cost", F.lit(1))
    return least_cost_paths(edges, ["carrier"]).toDF(
        "carrier", "origin", "dest", "legs"
    )


def compute_min_delays(history: DataFrame) -> DataFrame:
    """Compute all-pairs shortest path costs, weighted by mean arrival delay, alongside the direct route's delay."""
    routes = materialize(
        _to_edges(history)
        .groupBy("src", "dst")
        .agg(F.avg(minutes_late("arr_delay")).alias("cost"))
    )
    paths = least_cost_paths(routes).toDF("origin", "dest", "path_delay")
    return paths.join(
        routes.toDF("origin", "dest", "direct_delay"), ["origin", "dest"], "left"
    )


def compute_monthly_components(history: DataFrame) -> DataFrame:
    """Assign each airport to a connected component, per carrier and month."""
    edges = _to_edges(history, "carrier", "flight_date").withColumn(
        "month_start", F.trunc("flight_date", "month")
    )
    group_cols = ["carrier", "month_start"]
    return with_component_sizes(
        connected_components(edges, group_cols), group_cols
    ).withColumnRenamed("node", "airport")


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's centrality as its share of visits in a random walk over flights.

    Uses PageRank with a damping factor of 0.85, so a flight from a hub contributes more than one from a
    minor airport. The scores sum to 1.
    """
    return compute_airport_pagerank(read_table(spark, data_dir, "flight_history"))


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of airports that each carrier connects, with the minimum number of `legs`.

    Every route the carrier has ever flown counts as a directed edge. Unreachable pairs
    are omitted.
    """
    return compute_min_legs(read_table(spark, data_dir, "flight_history"))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest-delay path with the direct route for every pair of connected airports.

    A route's cost is its mean arrival delay. `path_delay` is the total cost of the cheapest path, and
    `direct_delay` is the cost of the direct route, if there is one.
    """
    return compute_min_delays(read_table(spark, data_dir, "flight_history"))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's monthly route network.

    Returns one row per carrier, month and airport served. Routes are treated as undirected edges,
    and each `component` is labelled with its smallest airport code.
    """
    return compute_monthly_components(read_table(spark, data_dir, "flight_history"))
