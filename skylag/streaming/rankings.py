"""Live overall rankings of airports, carriers, weekdays and routes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import utc_date
from skylag.operators.filters import filter_not_null
from skylag.operators.merges import add_up
from skylag.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from skylag.operators.sequences import running_totals
from skylag.operators.summaries import frequent_keys
from skylag.plans.rankings import (
    AIRPORT_QUESTION,
    CARRIER_QUESTION,
    WEEKDAY_QUESTION,
    OverallQuestion,
)
from skylag.sinks.store import Store
from skylag.sinks.table import Change, Table
from skylag.sources.flight_lines import LineRule, filter_valid
from skylag.sources.tables import read_table
from skylag.streaming.intake import (
    select_flight_columns,
    merge_by_key,
    start_flight_query,
    start_upserts,
)
from skylag.streaming.runner import StreamJob, Subscription, run_over_feed

ROUTE_KEY = ("origin", "dest")
DATED_ROUTE_LINE_RULE = LineRule("dest", needs_date=True)
DEFAULT_CUTOVER = date(2024, 3, 1)

LIFETIME_TOTALS = Table(
    "lifetime_totals",
    "question string, entry string, total bigint, minutes double",
    key=("question", "entry"),
    merge=add_up,
)
CUTOVER = Table("cutover", "cutover date")
CUTOVER_TOTALS = Table(
    "cutover_totals",
    "airport string, from_files bigint, from_feed bigint",
    key=("airport",),
    merge=add_up,
)
DAILY_MOVEMENTS = Table(
    "daily_movements",
    "log_date date, airport string, movements bigint",
    key=("log_date", "airport"),
    merge=add_up,
)
LEADERBOARD = Table(
    "leaderboard",
    "log_date date, rank int, airport string, total bigint",
    key=("log_date", "rank"),
)
ROUTE_SUMMARY = Table("route_summary", "origin string, dest string, flights bigint")
FLIGHTS_SEEN = Table("flights_seen", "all_flights bigint", merge=add_up)


def _explode_movements(flights: DataFrame, **increments: int) -> DataFrame:
    """Explode each flight into origin and destination `airport` rows, with a literal column per increment."""
    movements = flights.withColumn("airport", F.explode(F.array(*ROUTE_KEY)))
    return movements.withColumns(
        {name: F.lit(increment) for name, increment in increments.items()}
    )


def start_live_ranking(
    subscription: Subscription,
    store: Store,
    question: OverallQuestion,
    on_ranking: Callable[[DataFrame], None] | None = None,
) -> StreamJob:
    """Maintain the lifetime totals for `question` in the store and publish them after each batch.

    The totals are registered as the temp view QUESTION_totals. The ranking is registered as
    QUESTION_ranking and passed to `on_ranking`.
    """

    def handle_batch(batch_totals: DataFrame) -> list[Change]:
        # The table has one row per code at any volume, so overwrite it in full and avoid a merge on read.
        return [
            LIFETIME_TOTALS.replace(
                filter_not_null(batch_totals, "entry").unionByName(
                    store.read(LIFETIME_TOTALS)
                )
            )
        ]

    def refresh_views() -> DataFrame:
        totals = store.read(LIFETIME_TOTALS)
        ranking = question.ranking(totals).orderBy("rank")
        totals.createOrReplaceTempView(f"{question.name}_totals")
        ranking.createOrReplaceTempView(f"{question.name}_ranking")
        return ranking

    def publish_ranking() -> None:
        ranking = refresh_views()
        if on_ranking:
            on_ranking(ranking)

    if store.exists(LIFETIME_TOTALS):
        refresh_views()
    parsed = question.rule.parse(subscription.messages(store.spark))
    contributions = parsed.select("*", F.inline(F.array(*question.contributions())))
    measures = F.lit(1).alias("total"), F.col("delay").cast("double").alias("minutes")
    flights = select_flight_columns(contributions, *LIFETIME_TOTALS.key, *measures)
    return start_flight_query(
        flights,
        subscription,
        store,
        merge_by_key(add_up, LIFETIME_TOTALS.key),
        handle_batch,
        publish_ranking,
    )


def start_after_backfill(
    subscription: Subscription, store: Store, file_lines: DataFrame, cutover: date
) -> StreamJob:
    """Count airport movements from the files before the cutover date, and from the feed from then on.

    The file backfill runs only on the first start. A restart must use the same cutover date.
    """
    if not store.exists(CUTOVER):
        backfill = filter_valid(DATED_ROUTE_LINE_RULE.parse(file_lines)).filter(
            F.col("flight_date") < cutover
        )
        store.commit(
            CUTOVER_TOTALS.replace(
                _explode_movements(backfill, from_files=1, from_feed=0)
            ),
            CUTOVER.replace(
                store.spark.range(1, numPartitions=1).select(
                    F.lit(cutover).alias("cutover")
                )
            ),
        )
    elif (stored := store.read(CUTOVER).first().cutover) != cutover:
        raise ValueError(f"this store was cut over on {stored}, not on {cutover}")

    parsed = DATED_ROUTE_LINE_RULE.parse(subscription.messages(store.spark))
    post_cutover = parsed.filter(
        (F.col("flight_date") >= cutover) | F.isnotnull("reason")
    )
    return start_upserts(
        _explode_movements(post_cutover, from_files=0, from_feed=1),
        subscription,
        store,
        CUTOVER_TOTALS,
    )


def read_cutover_totals(store: Store) -> DataFrame:
    """Return each airport's movement counts from the files, from the feed and in total."""
    return store.read(CUTOVER_TOTALS).withColumn(
        "total", F.col("from_files") + F.col("from_feed")
    )


def start_daily_leaderboard(
    subscription: Subscription, store: Store, k: int = DEFAULT_TOP_K
) -> StreamJob:
    """Maintain the top `k` airports by cumulative movements as of the end of each UTC log date.

    Each batch recomputes the rankings from its earliest log date onward. Earlier dates are rolled
    up into the initial running total, and their rankings are left unchanged.
    """

    def handle_batch(batch_movements: DataFrame) -> list[Change]:
        (min_epoch_day,) = batch_movements.agg(F.min(F.unix_date("log_date"))).first()
        if min_epoch_day is None:
            return []
        start_date = F.date_from_unix_date(F.lit(min_epoch_day))
        all_days = store.read(DAILY_MOVEMENTS).unionByName(batch_movements)
        affected_days = DAILY_MOVEMENTS.conform(
            all_days.withColumn("log_date", F.greatest("log_date", start_date))
        )
        totals = running_totals(affected_days, "airport", "log_date", ["movements"])
        totals = totals.select(
            "log_date", "airport", F.col("movements_to_date").alias("total")
        )
        recomputed = top_k_per_group(
            totals, ["log_date"], [F.desc("total"), "airport"], k
        )
        unchanged = store.read(LEADERBOARD).filter(F.col("log_date") < start_date)
        return [
            DAILY_MOVEMENTS.add_merged(batch_movements),
            LEADERBOARD.replace(unchanged.unionByName(recomputed)),
        ]

    movements = _explode_movements(
        AIRPORT_QUESTION.rule.parse(subscription.messages(store.spark)), movements=1
    )
    flights = select_flight_columns(
        movements, utc_date("logged_at").alias("log_date"), "airport", "movements"
    )
    return start_flight_query(
        flights,
        subscription,
        store,
        merge_by_key(add_up, DAILY_MOVEMENTS.key),
        handle_batch,
    )


def start_busiest_routes(
    subscription: Subscription, store: Store, capacity: int = 2000
) -> StreamJob:
    """Track the busiest routes with `capacity` counters, undercounting by less than 1/capacity of all flights."""

    def handle_batch(batch_counts: DataFrame) -> list[Change]:
        counts = batch_counts.unionByName(store.read(ROUTE_SUMMARY))
        return [
            ROUTE_SUMMARY.replace(
                frequent_keys(counts, ROUTE_KEY, "flights", capacity)
            ),
            FLIGHTS_SEEN.add(batch_counts.withColumnRenamed("flights", "all_flights")),
        ]

    parsed = AIRPORT_QUESTION.rule.parse(subscription.messages(store.spark))
    flights = select_flight_columns(parsed, *ROUTE_KEY, F.lit(1).alias("flights"))
    return start_flight_query(
        flights, subscription, store, merge_by_key(add_up, ROUTE_KEY), handle_batch
    )


def get_busiest_routes(store: Store, share_denominator: int = 1000) -> DataFrame:
    """Return the routes guaranteed to account for at least 1/`share_denominator` of all flights."""
    routes = store.read(ROUTE_SUMMARY).withColumn(
        "all_flights", store.read(FLIGHTS_SEEN).scalar()
    )
    return routes.filter(F.col("flights") * share_denominator >= F.col("all_flights"))


def _run_and_rank(
    spark: SparkSession, data_dir: str, store: Store | None, question: OverallQuestion
) -> DataFrame:
    return question.ranking(
        run_over_feed(spark, data_dir, store, start_live_ranking, question).read(
            LIFETIME_TOTALS
        )
    )


def stream_top_airports(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten busiest airports since the feed began, counting both departures and arrivals.

    The totals of all airports can be queried as the SQL view `airports_totals`.
    """
    return _run_and_rank(spark, data_dir, store, AIRPORT_QUESTION)


def stream_top_carriers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay since the feed began, with no minimum flight count.

    The totals of all carriers can be queried as the SQL view `carriers_totals`.
    """
    return _run_and_rank(spark, data_dir, store, CARRIER_QUESTION)


def stream_weekday_ranking(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rank the days of the week by mean arrival delay since the feed began.

    Day names are mapped from the producer's day number, with 1 as SUN; `audit_weekday_codes` validates
    that mapping. The totals can be queried as the SQL view `weekdays_totals`.
    """
    return _run_and_rank(spark, data_dir, store, WEEKDAY_QUESTION)


def stream_backfill_cutover(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return live airport totals, backfilled from historical files.

    The files and the feed overlap, so they are split by flight date: flights before March 2024 are counted
    from the files and the rest from the feed. Use `start_after_backfill` for a different cutover date.
    """
    lines = read_table(spark, data_dir, "flight_files")
    return read_cutover_totals(
        run_over_feed(
            spark, data_dir, store, start_after_backfill, lines, DEFAULT_CUTOVER
        )
    )


def stream_daily_leaderboard(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten busiest airports as of the end of each UTC day that has messages.

    Totals are cumulative from the start of the feed. An out-of-order message updates the ranking
    for its log date and all later dates.
    """
    return run_over_feed(spark, data_dir, store, start_daily_leaderboard).read(
        LEADERBOARD
    )


def stream_approx_busiest_routes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the feed's heavy-hitter routes, using 2,000 counters regardless of route cardinality.

    Routes with at least 1/500 of all flights are always included, and routes with less than 1/1,000
    never are. `flights` undercounts by less than 1/2,000 of `all_flights`.
    """
    return get_busiest_routes(
        run_over_feed(spark, data_dir, store, start_busiest_routes)
    )
