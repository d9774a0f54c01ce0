"""Serve top-ten lookups for an airport or route from counters or snapshots.

Each group is ranked once and then joined to the lookups, so repeated lookups of the same route
do not recompute its ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small
from skylag.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from skylag.plans.counters import (
    ORIGIN_CARRIER,
    ORIGIN_DEST,
    ROUTE_CARRIER,
    CounterQuestion,
)
from skylag.plans.snapshots import (
    ORIGIN_CARRIER_SNAPSHOT,
    ORIGIN_DEST_SNAPSHOT,
    ROUTE_CARRIER_SNAPSHOT,
    SnapshotFormat,
    read_landing_table,
    read_latest_snapshots,
)
from skylag.sources.tables import read_table, read_tables


def filter_group(
    question: CounterQuestion, df: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """The counters or means of one origin, or of one origin and dest. The filter reaches the scan."""
    if len(codes) != len(question.group):
        raise ValueError(
            f"{question.name} is looked up by {' and '.join(question.group)}"
        )
    for name, code in zip(question.group, codes):
        df = df.filter(F.col(name) == F.lit(code))
    return df


def look_up_ranking(
    question: CounterQuestion, counters: DataFrame, *codes: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The top list of one origin, or of one origin and dest, best first."""
    return question.ranking(filter_group(question, counters, codes), k).orderBy("rank")


def rank_means(
    question: CounterQuestion,
    means: DataFrame,
    worst_first: bool = False,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top `k` entries per group by mean delay. Ties are always broken by ascending code."""
    delay_order = F.desc("delayavg") if worst_first else F.asc("delayavg")
    return top_k_per_group(means, question.group, [delay_order, question.entry], k)


def rank_best_and_worst(
    question: CounterQuestion, means: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` best and `k` worst entries per group, labelled by the `side` column."""
    means_by_side = means.withColumn("side", F.explode(F.lit(["best", "worst"])))
    sort_key = F.when(F.col("side") == "best", F.col("delayavg")).otherwise(
        -F.col("delayavg")
    )
    return top_k_per_group(
        means_by_side, [*question.group, "side"], [sort_key, question.entry], k
    )


def join_lookups_to_rankings(
    question: CounterQuestion, lookups: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Join each lookup for this question to the ranked rows of its group.

    Lookups are skewed towards a few hubs, so the rankings are broadcast if their measured size is small enough.
    """
    question_lookups = lookups.filter(F.col("question") == question.name).select(
        "lookup_id", *question.group
    )
    results = question_lookups.join(broadcast_if_small(rankings), list(question.group))
    return results.select("lookup_id", "rank", *rankings.drop("rank").columns)


def _look_up_from_counters(
    spark: SparkSession, data_dir: str, question: CounterQuestion
) -> DataFrame:
    lookups, counters = read_tables(
        spark, data_dir, "rank_lookups", question.table.name
    )
    return join_lookups_to_rankings(question, lookups, question.ranking(counters))


def _read_lookups_and_means(
    spark: SparkSession, data_dir: str, snapshot: SnapshotFormat
) -> tuple[DataFrame, DataFrame]:
    (means,) = read_latest_snapshots(
        spark, snapshot, read_landing_table(spark, data_dir), 1
    )
    return read_table(spark, data_dir, "rank_lookups"), means


def preview_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of `origin_carrier_counters` in key order, with their values as stored."""
    return (
        read_table(spark, data_dir, "origin_carrier_counters")
        .orderBy(*ORIGIN_CARRIER.key)
        .limit(DEFAULT_TOP_K)
    )


def serve_origin_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten of the airport's most punctual carriers for each 'origin_carrier' lookup.

    Mean departure delays are computed from the counters at read time, and null means rank last.
    A lookup for an unknown airport returns no rows. Use `look_up_ranking` or `skylag top` for a
    single lookup.
    """
    return _look_up_from_counters(spark, data_dir, ORIGIN_CARRIER)


def serve_origin_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten destinations with the lowest mean departure delay for each 'origin_dest' lookup.

    Follows the same rules as `serve_origin_carriers`.
    """
    return _look_up_from_counters(spark, data_dir, ORIGIN_DEST)


def serve_route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten of the route's most punctual carriers for each 'route_carrier' lookup.

    Carriers are ranked by mean arrival delay, and routes are directional. Otherwise follows the same
    rules as `serve_origin_carriers`.
    """
    return _look_up_from_counters(spark, data_dir, ROUTE_CARRIER)


def serve_snapshot_origin_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an airport's best and worst carriers, read directly from the latest snapshot folder.

    Each 'origin_carrier' lookup gets up to ten carriers per `side` ('best' and 'worst'). At a
    small airport, the same carriers appear on both sides.
    """
    lookups, means = _read_lookups_and_means(spark, data_dir, ORIGIN_CARRIER_SNAPSHOT)
    results = join_lookups_to_rankings(
        ORIGIN_CARRIER, lookups, rank_best_and_worst(ORIGIN_CARRIER, means)
    )
    return results.select("lookup_id", "side", "rank", *means.columns)


def serve_snapshot_origin_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten destinations for each 'origin_dest' lookup, read directly from the latest snapshot folder."""
    lookups, means = _read_lookups_and_means(spark, data_dir, ORIGIN_DEST_SNAPSHOT)
    return join_lookups_to_rankings(
        ORIGIN_DEST, lookups, rank_means(ORIGIN_DEST, means)
    )


def serve_snapshot_route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten carriers for each 'route_carrier' lookup, read directly from the latest snapshot folder."""
    lookups, means = _read_lookups_and_means(spark, data_dir, ROUTE_CARRIER_SNAPSHOT)
    return join_lookups_to_rankings(
        ROUTE_CARRIER, lookups, rank_means(ROUTE_CARRIER, means)
    )
