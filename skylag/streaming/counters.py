"""Stream the feed into the delay counter tables. Each batch's increments are applied exactly once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.delays import to_exact_sum_type
from skylag.operators.merges import add_up
from skylag.plans.counters import (
    COUNTER_QUESTIONS,
    ORIGIN_CARRIER,
    ORIGIN_DEST,
    ROUTE_CARRIER,
    CounterQuestion,
    seed_counters,
)
from skylag.plans.snapshots import (
    ORIGIN_CARRIER_SNAPSHOT,
    SnapshotFormat,
    SnapshotPublisher,
    import_snapshot,
)
from skylag.sinks.store import Store
from skylag.sinks.table import Change
from skylag.sources.flight_lines import WILDCARD_CODE, CODE_FIELDS, LineRule
from skylag.sources.landing import LandingFolders
from skylag.streaming.intake import (
    select_flight_columns,
    merge_by_key,
    start_flight_query,
    start_upserts,
)
from skylag.streaming.runner import StreamJob, Subscription, run_over_feed

BOTH_DELAYS_RULE = LineRule("dep_delay")


def _read_increments(
    subscription: Subscription, store: Store, question: CounterQuestion
) -> DataFrame:
    return question.increments(question.rule.parse(subscription.messages(store.spark)))


def start_counters(
    subscription: Subscription,
    store: Store,
    question: CounterQuestion,
    earlier: DataFrame | None = None,
) -> StreamJob:
    """Aggregate the feed into one counter table. On the first start only, the table is seeded from `earlier`."""
    if earlier is not None:
        seed_counters(question, earlier, store)
    return start_upserts(
        _read_increments(subscription, store, question),
        subscription,
        store,
        question.table,
    )


def start_snapshot_publisher(
    subscription: Subscription,
    store: Store,
    snapshot: SnapshotFormat,
    landing_path: str,
    keep: int | None = None,
) -> StreamJob:
    """Maintain a counter table and publish its mean delays as a new snapshot folder after each batch.

    A replayed batch republishes the same means, which has no effect on importers. If `keep` is set,
    the job retains only that many of the snapshots it has published since it started.
    """
    publisher = SnapshotPublisher(store.spark, snapshot, landing_path, keep)

    def publish_snapshot() -> None:
        publisher.publish_counters(store)

    question = snapshot.question
    return start_upserts(
        _read_increments(subscription, store, question),
        subscription,
        store,
        question.table,
        publish_snapshot,
    )


def start_all_counters(subscription: Subscription, store: Store) -> StreamJob:
    """Update all three counter tables from the same lines in a single commit to keep them consistent."""

    def process_batch(totals: DataFrame) -> list[Change]:
        return [
            question.table.add(question.increments(totals, F.col("lines")))
            for question in COUNTER_QUESTIONS
        ]

    validated_df = BOTH_DELAYS_RULE.parse(subscription.messages(store.spark))
    flights = select_flight_columns(
        validated_df,
        *CODE_FIELDS,
        to_exact_sum_type("arr_delay"),
        to_exact_sum_type("dep_delay"),
        F.lit(1).alias("lines"),
    )
    return start_flight_query(
        flights, subscription, store, merge_by_key(add_up, CODE_FIELDS), process_batch
    )


def all_counters(store: Store) -> DataFrame:
    """Union the three counter tables under a common schema, with '*' for codes outside a table's key."""
    counter_dfs = [
        question.read(store).select(
            F.lit(question.name).alias("question"),
            *(
                (
                    F.col(code)
                    if code in question.key
                    else F.lit(WILDCARD_CODE).alias(code)
                )
                for code in CODE_FIELDS
            ),
            F.col(question.counter).alias("delay_sum"),
            "total",
        )
        for question in COUNTER_QUESTIONS
    ]
    return reduce(DataFrame.unionByName, counter_dfs)


def _run_and_rank(
    spark: SparkSession, data_dir: str, store: Store | None, question: CounterQuestion
) -> DataFrame:
    return question.ranking(
        run_over_feed(spark, data_dir, store, start_counters, question).read(
            question.table
        )
    )


def stream_origin_carrier_ranking(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten carriers with the lowest departure delay per origin airport, using streaming counters.

    The job accumulates delay minutes and flight counts in `origin_carrier_counters`, and the ranking is
    computed from that table. This is the only job that trims whitespace from its codes.
    """
    return _run_and_rank(spark, data_dir, store, ORIGIN_CARRIER)


def stream_origin_dest_ranking(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten destinations with the lowest departure delay per origin airport, using streaming counters.

    The ranking is computed from the delay minutes and flight counts accumulated in `origin_dest_counters`.
    """
    return _run_and_rank(spark, data_dir, store, ORIGIN_DEST)


def stream_route_carrier_ranking(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten carriers with the lowest arrival delay per route, using streaming counters.

    The ranking is computed from the delay minutes and flight counts accumulated in `route_carrier_counters`.
    """
    return _run_and_rank(spark, data_dir, store, ROUTE_CARRIER)


def stream_all_counters(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return all three counter tables, built by a single job that reads the feed once and keeps them consistent.

    All tables count the same lines, those that include the departure delay field, and codes are not trimmed.
    The result has one row per `question` and key, with '*' for codes that are not part of that key.
    """
    return all_counters(run_over_feed(spark, data_dir, store, start_all_counters))


def stream_origin_carrier_snapshots(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export the feed's mean departure delays per airport and carrier for a consumer that only accepts files.

    Each batch publishes a snapshot folder to `landing` under the store's path. The result is the
    consumer's table after importing the snapshots.
    """
    store = store or Store.scratch(spark)
    snapshot = ORIGIN_CARRIER_SNAPSHOT
    landing_path = store.path_of("landing")
    run_over_feed(
        spark, data_dir, store, start_snapshot_publisher, snapshot, landing_path
    )
    import_snapshot(snapshot, LandingFolders(spark, landing_path), store)
    return store.read(snapshot.table)
