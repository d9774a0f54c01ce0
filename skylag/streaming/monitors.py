"""Streaming jobs that monitor flight delays and feed health over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import SECONDS_PER_HOUR, period_start, utc_date
from skylag.functions.delays import (
    EXACT_SUM_TYPE,
    try_cast_bigint,
    mean_delay,
    to_exact_sum_type,
)
from skylag.operators.merges import add_up
from skylag.operators.sequences import merge_intervals
from skylag.sinks.store import Store
from skylag.sinks.table import Change, Table
from skylag.sources.flight_lines import JOB_RULES, LineRule, parse_lines, reject_where
from skylag.streaming.intake import (
    filter_by,
    select_flight_columns,
    merge_by_key,
    start_flight_query,
    start_upserts,
    filter_new_messages,
)
from skylag.streaming.runner import StreamJob, Subscription, run_over_feed, start_query

EPISODE_GAP_SECONDS = 2 * SECONDS_PER_HOUR


def _merge_episodes(episodes: DataFrame, key: Sequence[str]) -> DataFrame:
    aggregations = {"flights": F.sum, "worst_delay": F.max}
    return merge_intervals(
        episodes, key, "first_at", "last_at", EPISODE_GAP_SECONDS, aggregations
    )


def _merge_hourly_stats(hours: DataFrame, key: Sequence[str]) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("deliveries", "messages", "dated", "lag_days")
    )
    return hours.groupBy(*key).agg(
        *sum_exprs, F.max("max_lag_days").alias("max_lag_days")
    )


DAILY_DELAYS = Table(
    "daily_delays",
    f"origin string, flight_date date, total bigint, depdelay {EXACT_SUM_TYPE}",
    key=("flight_date", "origin"),
    merge=add_up,
)
CARRIER_WINDOWS = Table(
    "carrier_windows",
    "window_start timestamp, carrier string, flights bigint, minutes double",
    key=("window_start", "carrier"),
    merge=add_up,
)
DELAY_REPORTS = Table(
    "delay_reports",
    "msg_id bigint, origin string, logged_at timestamp, dep_delay bigint",
    key=("msg_id",),
)
EPISODES = Table(
    "delay_episodes",
    "origin string, first_at timestamp, last_at timestamp, flights bigint, worst_delay bigint",
    key=("origin",),
    merge=_merge_episodes,
)
MESSAGE_HOURS = Table(
    "message_hours", "msg_id bigint, hour_start timestamp", key=("msg_id",)
)
FEED_HOURS = Table(
    "feed_hours",
    "hour_start timestamp, deliveries bigint, messages bigint, dated bigint, lag_days bigint, max_lag_days int",
    key=("hour_start",),
    merge=_merge_hourly_stats,
)


def start_daily_delays(
    subscription: Subscription, store: Store, grace_days: int = 3
) -> StreamJob:
    """Sum departure delay per origin and flight date, accepting reports logged up to `grace_days` later.

    Lateness is based on `logged_at` rather than a watermark, so replaying in a different order
    gives the same results. Late messages are rejected with the reason 'too_late'.
    """
    validated_df = LineRule("dep_delay", needs_date=True).parse(
        subscription.messages(store.spark)
    )
    validated_df = reject_where(
        validated_df,
        F.datediff(utc_date("logged_at"), "flight_date") > grace_days,
        "too_late",
    )
    increments = validated_df.withColumns(
        {"total": F.lit(1), "depdelay": to_exact_sum_type("dep_delay")}
    )
    return start_upserts(increments, subscription, store, DAILY_DELAYS)


def daily_delays(store: Store) -> DataFrame:
    """Return the stored daily totals with their mean delay. Sums that overflow a bigint are null."""
    daily_df = store.read(DAILY_DELAYS)
    return daily_df.withColumns(
        {
            "depdelay": try_cast_bigint("depdelay"),
            "depdelayavg": mean_delay("depdelay", "total"),
        }
    )


def start_carrier_windows(
    subscription: Subscription, store: Store, slide_hours: int = 6, slides: int = 4
) -> StreamJob:
    """Sum arrival delay per carrier over sliding windows on `logged_at`.

    Windows start every `slide_hours` and span `slides` slide intervals. Flights are pre-aggregated per
    interval, so only the partial sums are replicated across overlapping windows.
    """
    window = F.window("slide", f"{slide_hours * slides} hours", f"{slide_hours} hours")

    def process_batch(slide_totals: DataFrame) -> list[Change]:
        return [
            CARRIER_WINDOWS.add(slide_totals.withColumn("window_start", window.start))
        ]

    flights = select_flight_columns(
        JOB_RULES["carriers"].parse(subscription.messages(store.spark)),
        period_start("logged_at", slide_hours).alias("slide"),
        "carrier",
        F.lit(1).alias("flights"),
        F.col("arr_delay").cast("double").alias("minutes"),
    )
    return start_flight_query(
        flights,
        subscription,
        store,
        merge_by_key(add_up, ["slide", "carrier"]),
        process_batch,
    )


def carrier_windows(store: Store) -> DataFrame:
    """Return the flight count and mean delay for each stored window and carrier."""
    return store.read(CARRIER_WINDOWS).select(
        "window_start",
        "carrier",
        F.col("flights").alias("total"),
        mean_delay("minutes", "flights").alias("delayavg"),
    )


def start_delay_episodes(
    subscription: Subscription, store: Store, min_delay: int = 60
) -> StreamJob:
    """Sessionize reports of departures delayed by at least `min_delay` minutes into episodes per origin.

    Each new report is added as its own episode. The table merges episodes within two hours of each
    other, so a late report can combine two stored episodes.
    """

    def process_batch(batch: DataFrame) -> list[Change]:
        (staged_reports,) = store.stage(
            DELAY_REPORTS.add(
                filter_new_messages(batch.distinct(), store, DELAY_REPORTS)
            )
        )
        episodes = staged_reports.rows.select(
            "origin", "logged_at", "logged_at", F.lit(1), "dep_delay"
        )
        return [staged_reports, EPISODES.add(episodes.toDF(*EPISODES.columns))]

    flights = select_flight_columns(
        LineRule("dep_delay").parse(subscription.messages(store.spark)),
        *DELAY_REPORTS.columns,
    )
    return start_flight_query(
        flights,
        subscription,
        store,
        filter_by(F.col("dep_delay") >= min_delay),
        process_batch,
    )


def start_feed_lag(subscription: Subscription, store: Store) -> StreamJob:
    """Track message volume and reporting lag, in days since the flight date, per hour of `logged_at`."""

    def process_batch(batch: DataFrame) -> list[Change]:
        unique_messages = batch.groupBy("msg_id").agg(
            F.min("hour_start").alias("hour_start")
        )
        (staged_messages,) = store.stage(
            MESSAGE_HOURS.add(
                filter_new_messages(unique_messages, store, MESSAGE_HOURS)
            )
        )
        delivery_stats = batch.groupBy("hour_start").agg(
            F.count("*").alias("deliveries"),
            F.count("lag").alias("dated"),
            F.sum("lag").alias("lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
        new_messages = staged_messages.rows.select(
            "hour_start", F.lit(1).alias("messages")
        )
        return [
            staged_messages,
            FEED_HOURS.add(
                delivery_stats.unionByName(new_messages, allowMissingColumns=True)
            ),
        ]

    stream = parse_lines(subscription.messages(store.spark), "flight_date").select(
        "msg_id",
        period_start("logged_at", 1).alias("hour_start"),
        F.datediff(utc_date("logged_at"), "flight_date").alias("lag"),
    )
    return start_query(stream, subscription, store, process_batch)


def feed_hours(store: Store) -> DataFrame:
    """Return the stored hourly feed metrics with their mean lag."""
    mean_lag = F.try_divide("lag_days", "dated").alias("mean_lag_days")
    return store.read(FEED_HOURS).select(
        "hour_start", "deliveries", "messages", "dated", mean_lag, "max_lag_days"
    )


def stream_daily_airport_delays(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return daily departure metrics per airport, which are final after a three-day grace period.

    Reports logged after the grace period, by UTC date, are excluded and written to the
    `rejected_messages` table with the reason 'too_late'.
    """
    return daily_delays(run_over_feed(spark, data_dir, store, start_daily_delays))


def stream_sliding_carrier_delays(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return sliding-window delay metrics per carrier, showing recent changes that an all-time mean would hide.

    Flight count and mean arrival delay are computed over 24-hour windows on `logged_at`, starting every
    six hours from midnight UTC. A late-arriving message still updates all four of its windows.
    """
    return carrier_windows(run_over_feed(spark, data_dir, store, start_carrier_windows))


def stream_delay_episodes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return disruption episodes per airport, based on departures delayed by an hour or more.

    Consecutive reports belong to the same episode if they are at most two hours apart. Each episode
    has its first and last `logged_at`, flight count and maximum delay.
    """
    return run_over_feed(spark, data_dir, store, start_delay_episodes).read(EPISODES)


def stream_feed_lag(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return feed health metrics per UTC hour, which indicate the freshness of the streaming results.

    More `deliveries` than `messages` indicates redelivery. Lag is the number of days between the flight
    date and the date its report was logged.
    """
    return feed_hours(run_over_feed(spark, data_dir, store, start_feed_lag))
