"""Shared helpers for feed jobs: parsing messages, quarantining invalid ones and deduplicating.

An invalid message is carried in its row's `rejection` column, which is null for valid flights. This lets
a single pass over a micro-batch aggregate or filter the flights while preserving every rejected message.
Only the reduced result is cached.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small, prune_by_ranges
from skylag.operators.merges import Merge, drop_copies
from skylag.sinks.store import Store
from skylag.sinks.table import Change, Table
from skylag.streaming.runner import (
    BatchHandler,
    BatchReducer,
    StreamJob,
    Subscription,
    start_query,
)

FEED_REJECTS = Table(
    "rejected_messages",
    "msg_id bigint, logged_at timestamp, reason string, line string",
    key=("msg_id",),
    merge=drop_copies,
)

# Stored IDs are looked up in blocks of 2**24 consecutive values.
ID_BLOCK_BITS = 24


def select_flight_columns(validated_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from validated messages and add the `rejection` struct.

    The selected columns are set to null for rejected messages so that they do not contribute to sums.
    """
    rejection = F.when(F.isnotnull("reason"), F.struct(*FEED_REJECTS.columns))
    selected_df = validated_df.select(*columns, rejection.alias("rejection"))
    masked_exprs = (
        f"if(rejection IS NULL, {name}, NULL) AS {name}"
        for name in selected_df.columns[:-1]
    )
    return selected_df.selectExpr(*masked_exprs, "rejection")


def merge_by_key(merge: Merge, key: Sequence[str]) -> BatchReducer:
    """Return a reducer that merges flights by `key`, keeping rejected messages separate."""
    return lambda batch: merge(batch, [*key, "rejection"])


def filter_by(condition: Column) -> BatchReducer:
    """Return a reducer that keeps the flights matching `condition`, plus all rejected messages."""
    return lambda batch: batch.filter(condition | F.isnotnull("rejection"))


def semi_join_with(keys_df: DataFrame) -> BatchReducer:
    """Return a reducer that semi-joins flights to `keys_df` on all of its columns, keeping rejected messages."""
    lookup_df = broadcast_if_small(
        keys_df.distinct().withColumn("_wanted", F.lit(True))
    )
    filter_matched = filter_by(F.col("_wanted"))
    return lambda batch: filter_matched(
        batch.join(lookup_df, keys_df.columns, "left")
    ).drop("_wanted")


def start_flight_query(
    flights: DataFrame,
    subscription: Subscription,
    store: Store,
    condense: BatchReducer,
    handler: BatchHandler,
    after_batch: Callable[[], None] | None = None,
) -> StreamJob:
    """Pass each reduced batch's valid flights to `handler` and write its rejected messages in the same commit."""

    def process_batch(batch: DataFrame) -> list[Change]:
        is_valid = F.isnull("rejection")
        rejected_df = batch.filter(~is_valid).select("rejection.*")
        return [
            *handler(batch.filter(is_valid).drop("rejection")),
            FEED_REJECTS.add(rejected_df),
        ]

    return start_query(
        flights,
        subscription,
        store,
        process_batch,
        condense=condense,
        after_batch=after_batch,
    )


def start_upserts(
    validated_df: DataFrame,
    subscription: Subscription,
    store: Store,
    table: Table,
    after_batch: Callable[[], None] | None = None,
) -> StreamJob:
    """Upsert a stream of validated messages into `table`. The stream must contain the table's columns."""
    flights = select_flight_columns(validated_df, *table.columns)
    reducer = merge_by_key(table.merge, table.key)
    return start_flight_query(
        flights,
        subscription,
        store,
        reducer,
        lambda df: [table.add_merged(df)],
        after_batch,
    )


def filter_new_messages(
    messages: DataFrame, store: Store, seen_table: Table
) -> DataFrame:
    """Return the messages whose msg_id is not in `seen_table`, with no time limit on deduplication."""
    if not store.exists(seen_table):
        return messages
    existing_df = prune_by_ranges(
        store.read(seen_table),
        messages,
        "msg_id",
        F.shiftright("msg_id", ID_BLOCK_BITS),
    )
    return messages.join(existing_df, "msg_id", "left_anti")
