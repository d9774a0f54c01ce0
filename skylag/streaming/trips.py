"""Streaming trip search: store candidate flights from the feed and pair them into itineraries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import FLIGHT_MONTH
from skylag.operators.filters import filter_not_null
from skylag.operators.joins import prune_by_values, tiled_join, prune_by_ranges
from skylag.operators.merges import keep_first
from skylag.plans.legs import (
    DATED_LEG_KEY,
    DATED_ROUTE_KEY,
    ROUTE_LEG_KEY,
    STOPOVER_DAYS,
    SearchResult,
    classify_leg,
    pivot_legs,
    read_requests,
    search_candidates,
    total_delay,
    explode_trip_legs,
    get_requested_legs,
)
from skylag.sinks.store import Store
from skylag.sinks.table import Change, Table
from skylag.sources.flight_lines import JOB_RULES, LineRule, field
from skylag.streaming.intake import (
    select_flight_columns,
    semi_join_with,
    merge_by_key,
    start_flight_query,
    filter_new_messages,
)
from skylag.streaming.runner import StreamJob, Subscription, run_over_feed

DATED_LEG_LINE_RULE = LineRule("dep_time", needs_date=True)
FLIGHT_TIEBREAKERS = ("dep_time", "carrier", "flightno")

CANDIDATES = Table(
    "trip_candidates",
    "leg_id string, flightno bigint, origin string, dest string, carrier string, flight_date string, "
    "dep_time bigint, arrival_delay bigint",
    key=("origin", "dest", "flight_date"),
    partition="flight_month",
    derived_by=FLIGHT_MONTH,
)
REQUESTED_LEGS = Table(
    "requested_legs",
    "msg_id bigint, leg int, origin string, dest string, flight_date date, delay bigint",
    key=("msg_id",),
)
ITINERARIES = Table(
    "itineraries",
    "request_id bigint, first_msg_id bigint, second_msg_id bigint, total_delay bigint",
)
BEST_LEGS = Table(
    "best_legs",
    "origin string, dest string, flight_date date, half string, carrier string, flightno bigint, dep_time bigint, "
    "delay bigint",
    key=("flight_date", "origin", "dest", "half"),
    merge=keep_first("delay", *FLIGHT_TIEBREAKERS),
)


def _half_of_day(leg: Column) -> Column:
    return F.when(leg == 1, "AM").when(leg == 2, "PM")


def _filter_to_batch_dates(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return prune_by_ranges(
        stored_df, batch_df, "flight_date", F.trunc("flight_date", "week")
    )


def _read_validated_legs(
    subscription: Subscription, store: Store, rule: LineRule
) -> DataFrame:
    """Parse and validate the feed, add each flight's `leg` and rename columns to match the trip tables."""
    parsed = rule.parse(subscription.messages(store.spark)).withColumn(
        "leg", classify_leg(F.col("dep_time"))
    )
    return parsed.withColumnsRenamed({"flight_no": "flightno", "arr_delay": "delay"})


def start_trip_candidates(
    subscription: Subscription,
    store: Store,
    requests: DataFrame,
    rule: LineRule = JOB_RULES["trips"],
) -> StreamJob:
    """Append every flight that matches a requested route and leg, on any date, with a generated UUID."""

    def handle_batch(matches: DataFrame) -> list[Change]:
        return [CANDIDATES.add(matches.withColumn("leg_id", F.expr("uuid()")))]

    flights = select_flight_columns(
        _read_validated_legs(subscription, store, rule),
        *ROUTE_LEG_KEY,
        *FLIGHT_TIEBREAKERS,
        field("flight_date").alias("flight_date"),
        F.col("delay").alias("arrival_delay"),
    )
    return start_flight_query(
        flights,
        subscription,
        store,
        semi_join_with(explode_trip_legs(requests).select(*ROUTE_LEG_KEY)),
        handle_batch,
    )


def search_stored_candidates(store: Store, requests: DataFrame) -> SearchResult:
    """Search the stored candidates for each request's morning first legs and afternoon second legs."""
    return search_candidates(
        requests,
        store.read_partitioned(CANDIDATES),
        [*FLIGHT_TIEBREAKERS, "leg_id"],
        check_times=True,
    )


def _read_pending_legs(new_legs: DataFrame, store: Store) -> DataFrame:
    """Read the stored legs, pruned to the date ranges that could contain a match for `new_legs`."""
    stored_legs = store.read(REQUESTED_LEGS)
    if not store.exists(REQUESTED_LEGS):
        return stored_legs
    day_offset = F.when(F.col("leg") == 1, STOPOVER_DAYS).otherwise(-STOPOVER_DAYS)
    partner_dates = new_legs.select(
        F.date_add("flight_date", day_offset).alias("flight_date")
    )
    return _filter_to_batch_dates(stored_legs, partner_dates)


def _build_new_itineraries(
    new_legs: DataFrame, pending_legs: DataFrame, requested_legs: DataFrame
) -> DataFrame:
    """Build itineraries by joining new legs with pending legs and with each other."""
    is_first_leg = F.col("leg") == 1

    def join_requests(legs: DataFrame, alias: str) -> DataFrame:
        return legs.join(requested_legs, DATED_LEG_KEY).select(
            "request_id", "leg", F.struct("msg_id", "delay").alias(alias)
        )

    # To avoid duplicates, two legs in the same batch are paired from the first leg's side only.
    partner_legs = join_requests(
        pending_legs.unionByName(new_legs.filter(~is_first_leg)), "partner"
    )
    partner_legs = partner_legs.withColumn("leg", F.when(is_first_leg, 2).otherwise(1))
    own_id = F.col("own.msg_id")
    partner_id = F.col("partner.msg_id")
    return tiled_join(
        join_requests(new_legs, "own"), partner_legs, ["request_id", "leg"]
    ).select(
        "request_id",
        F.when(is_first_leg, own_id).otherwise(partner_id).alias("first_msg_id"),
        F.when(is_first_leg, partner_id).otherwise(own_id).alias("second_msg_id"),
        (F.col("own.delay") + F.col("partner.delay")).alias("total_delay"),
    )


def start_trip_itineraries(
    subscription: Subscription, store: Store, requests: DataFrame
) -> StreamJob:
    """Append an itinerary as soon as both of its legs are received. Pending legs in the store never expire."""
    requested_legs = get_requested_legs(requests).select("request_id", *DATED_LEG_KEY)

    def handle_batch(matches: DataFrame) -> list[Change]:
        (staged,) = store.stage(
            REQUESTED_LEGS.add(
                filter_new_messages(matches.distinct(), store, REQUESTED_LEGS)
            )
        )
        return [
            staged,
            ITINERARIES.add(
                _build_new_itineraries(
                    staged.rows, _read_pending_legs(staged.rows, store), requested_legs
                )
            ),
        ]

    flights = select_flight_columns(
        _read_validated_legs(subscription, store, DATED_LEG_LINE_RULE),
        *REQUESTED_LEGS.columns,
    )
    return start_flight_query(
        flights,
        subscription,
        store,
        semi_join_with(requested_legs.select(*DATED_LEG_KEY)),
        handle_batch,
    )


def start_best_legs(subscription: Subscription, store: Store) -> StreamJob:
    """Upsert the least delayed flight per route, date and half day. Only new or better rows are written."""
    sort_key = F.struct("delay", *FLIGHT_TIEBREAKERS)

    def handle_batch(batch_best: DataFrame) -> list[Change]:
        updates = filter_not_null(batch_best, "half")
        if store.exists(BEST_LEGS):
            current_best = _filter_to_batch_dates(
                store.read(BEST_LEGS), updates
            ).select(*BEST_LEGS.key, sort_key.alias("to_beat"))
            updates = updates.join(current_best, list(BEST_LEGS.key), "left")
            updates = updates.filter(
                F.isnull("to_beat") | (sort_key < F.col("to_beat"))
            )
        return [BEST_LEGS.add_merged(updates)]

    legs = _read_validated_legs(subscription, store, DATED_LEG_LINE_RULE).withColumn(
        "half", _half_of_day(F.col("leg"))
    )
    flights = select_flight_columns(legs, *BEST_LEGS.columns)
    return start_flight_query(
        flights,
        subscription,
        store,
        merge_by_key(BEST_LEGS.merge, BEST_LEGS.key),
        handle_batch,
    )


def look_up_best_legs(store: Store, requests: DataFrame) -> DataFrame:
    """Return one row per request with the best stored flight for each leg and a status indicating what is missing."""
    requested_legs = get_requested_legs(requests).withColumn(
        "half", _half_of_day(F.col("leg"))
    )
    matches = requested_legs.join(
        prune_by_values(store.read(BEST_LEGS), requested_legs, DATED_ROUTE_KEY),
        list(BEST_LEGS.key),
    )
    return pivot_legs(
        requests, matches, ["carrier", "flightno", "dep_time", "delay"]
    ).select("*", total_delay())


def stream_trip_candidates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Filter the feed to flights that match a trip request and store them in the table `trip_candidates`.

    Flights are matched on route and half of the day. Dates are ignored so that travellers can still
    change them. Messages are not deduplicated: every delivery gets its own row and id.
    """
    requests = read_requests(spark, data_dir)
    return run_over_feed(spark, data_dir, store, start_trip_candidates, requests).read(
        CANDIDATES
    )


def stream_trip_options(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest trip candidates from the feed, then return each request's flight options for each day.

    Flights are ranked by arrival delay within each request and leg. Requests that are invalid or have
    no first leg produce no rows and are recorded in the table `unanswered_requests`.
    """
    requests = read_requests(spark, data_dir)
    store = run_over_feed(
        spark, data_dir, store, start_trip_candidates, requests, DATED_LEG_LINE_RULE
    )
    return search_stored_candidates(store, requests).report(store)


def stream_trip_itineraries(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally append message pairs that complete a requested trip to the table `itineraries`.

    Legs may arrive in any order and arbitrarily far apart. Each pair is appended once, even if its
    messages are redelivered.
    """
    requests = read_requests(spark, data_dir)
    return run_over_feed(spark, data_dir, store, start_trip_itineraries, requests).read(
        ITINERARIES
    )


def stream_best_legs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the flight with the lowest arrival delay per route, date and `half` of the day ('AM' or 'PM').

    Any trip can be looked up from two rows of the table `best_legs`, so it also serves requests
    received after the flights were ingested.
    """
    return run_over_feed(spark, data_dir, store, start_best_legs).read(BEST_LEGS)


def stream_best_trips(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Update the best legs from the feed, then look them up for every request.

    Returns one row per request, with the best flight for each leg and a `status` indicating what is missing.
    """
    store = run_over_feed(spark, data_dir, store, start_best_legs)
    return look_up_best_legs(store, read_requests(spark, data_dir))
