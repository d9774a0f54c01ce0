"""Streaming jobs that archive deduplicated messages, upsert the latest flight reports and load new monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.functions.dates import FLIGHT_MONTH
from skylag.operators.merges import keep_last
from skylag.plans.ingest import stage_new_files
from skylag.sinks.store import Store
from skylag.sinks.table import Change, Table
from skylag.sources.flight_lines import LineRule
from skylag.sources.tables import SCHEMAS
from skylag.sources.text_files import number_lines, watch_text_files, with_place
from skylag.streaming.intake import start_upserts, filter_new_messages
from skylag.streaming.runner import StreamJob, Subscription, run_over_feed, start_query

REPORT_LINE_RULE = LineRule("dep_delay", needs_date=True)

MESSAGE_ARCHIVE = Table("message_archive", SCHEMAS["flight_feed"], key=("msg_id",))
LATEST_REPORTS = Table(
    "latest_reports",
    "flight_date date, carrier string, flight_no bigint, origin string, dest string, dep_time bigint, "
    "dep_delay bigint, arr_delay bigint, msg_id bigint, logged_at timestamp",
    key=("flight_date", "carrier", "flight_no", "origin"),
    merge=keep_last("logged_at", "msg_id"),
    partition="flight_month",
    derived_by=FLIGHT_MONTH,
)


def start_message_archive(subscription: Subscription, store: Store) -> StreamJob:
    """Archive each message once. Deduplicating against the archive catches duplicates however late they arrive."""

    def process_batch(messages: DataFrame) -> list[Change]:
        return [
            MESSAGE_ARCHIVE.add(filter_new_messages(messages, store, MESSAGE_ARCHIVE))
        ]

    stream = subscription.messages(store.spark)
    return start_query(
        stream,
        subscription,
        store,
        process_batch,
        condense=lambda batch: batch.distinct(),
    )


def start_latest_reports(subscription: Subscription, store: Store) -> StreamJob:
    """Upsert the latest report for each flight by `logged_at`, regardless of delivery order."""
    return start_upserts(
        REPORT_LINE_RULE.parse(subscription.messages(store.spark)),
        subscription,
        store,
        LATEST_REPORTS,
    )


def start_file_loader(subscription: Subscription, store: Store) -> StreamJob:
    """Load text files into the flight table as they arrive in the subscribed folder.

    Files already in the store's manifest are skipped, even if the job's checkpoint was lost.
    """

    def process_batch(lines: DataFrame) -> list[Change]:
        return stage_new_files(number_lines(lines), store)

    stream = watch_text_files(store.spark, subscription.source, subscription.batch_size)
    return start_query(stream, subscription, store, process_batch, condense=with_place)


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return a durable archive of the feed, deduplicated by msg_id, from which any job can be replayed.

    Unlike a topic, the `message_archive` table never expires or duplicates messages.
    Messages are not parsed, so headers and malformed lines are also retained.
    """
    return run_over_feed(spark, data_dir, store, start_message_archive).read(
        MESSAGE_ARCHIVE
    )


def upsert_latest_flight_reports(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the latest report for each flight, with corrections replacing earlier reports.

    Flights are keyed by date, carrier, flight number and origin. The latest report is determined by
    `logged_at`, not by delivery order.
    """
    return (
        run_over_feed(spark, data_dir, store, start_latest_reports)
        .read(LATEST_REPORTS)
        .drop("logged_at")
    )
