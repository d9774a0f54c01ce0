"""Rules and flight searches for two-leg trips from X to Z via Y.

Leg 1 flies X to Y before noon. Leg 2 flies Y to Z after noon, two days later. Requests and flights
are both normalized to the key (flight_date, origin, dest, leg), so every search is an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import FLIGHT_MONTH, iso_date, us_date
from skylag.functions.delays import minutes_late
from skylag.operators.filters import filter_not_null
from skylag.operators.joins import prune_by_values
from skylag.operators.merges import keep_first
from skylag.operators.ranking import number_rows
from skylag.plans.snapshots import import_leg_folders
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.tables import read_table

NOON = 1200
STOPOVER_DAYS = 2

TRIP_KEY = ("x", "y", "z")
ROUTE_LEG_KEY = ["origin", "dest", "leg"]
DATED_ROUTE_KEY = ["flight_date", "origin", "dest"]
DATED_LEG_KEY = [*DATED_ROUTE_KEY, "leg"]
LEG_NAMES = {1: "first", 2: "second"}
RECORD_ID_COLUMNS = ("first_record_id", "second_record_id")
OPTION_COLUMNS = (
    "flightno",
    "origin",
    "dest",
    "carrier",
    "flight_date",
    "dep_time",
    "delay",
)

UNANSWERED_REQUESTS = Table(
    "unanswered_requests", "request_id bigint, status string", key=("request_id",)
)


def classify_leg(dep_time: Column) -> Column:
    """Return the leg number for a departure time: 1 before noon, 2 after noon, null at exactly noon."""
    return F.when(dep_time < NOON, 1).when(dep_time > NOON, 2)


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse raw requests into request_id, x, y, z and first_date. Unparseable values become null."""
    parts = F.split("trip_spec", ":")
    valid_parts = F.when(F.array_size(parts) >= len(TRIP_KEY), parts)
    return raw_requests.select(
        "request_id",
        *(
            F.get(valid_parts, position).alias(name)
            for position, name in enumerate(TRIP_KEY)
        ),
        us_date(F.col("travel_date")).alias("first_date"),
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, data_dir, "trip_requests"))


def requests_from_arguments(
    spark: SparkSession, trips: Sequence[str], travel_date: str | None = None
) -> DataFrame:
    """Build parsed requests, numbered from 1, from X:Y:Z trip specs and an M/D/YYYY date."""
    specs = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(trips)).cast("array<string>"))
    )
    raw_requests = specs.select(
        F.col("pos").cast("bigint") + 1, "col", F.lit(travel_date).cast("string")
    )
    return parse_requests(raw_requests.toDF("request_id", "trip_spec", "travel_date"))


def is_valid_request() -> Column:
    """Check that a parsed request has three airports and a valid date."""
    return F.isnotnull("x") & F.isnotnull("first_date")


def search_status(first_leg_col: str, second_leg_col: str) -> Column:
    """Return the search status of a parsed request, given columns that are null when a leg has no match."""
    return (
        F.when(~is_valid_request(), "invalid")
        .when(F.isnull(first_leg_col), "no_first_leg")
        .when(F.isnull(second_leg_col), "no_second_leg")
        .otherwise("ok")
    )


def explode_trip_legs(trips: DataFrame) -> DataFrame:
    """Two rows per trip, each with the leg, origin and dest of one of its flights."""

    def leg_struct(leg: int, origin_col: str, dest_col: str) -> Column:
        return F.struct(
            F.lit(leg).alias("leg"),
            F.col(origin_col).alias("origin"),
            F.col(dest_col).alias("dest"),
        )

    return filter_not_null(trips, "x").select(
        "*", F.inline(F.array(leg_struct(1, "x", "y"), leg_struct(2, "y", "z")))
    )


def get_requested_legs(requests: DataFrame) -> DataFrame:
    """Return two rows per valid request, with the route and `flight_date` of each leg."""
    flight_date = F.date_add("first_date", (F.col("leg") - 1) * STOPOVER_DAYS)
    return explode_trip_legs(requests.filter(is_valid_request())).withColumn(
        "flight_date", flight_date
    )


def get_candidate_legs(history: DataFrame) -> DataFrame:
    """Return the flights eligible as a leg, with their arrival `delay`. A null departure time is treated as 0."""
    dep_time = F.zeroifnull("dep_time")
    return (
        filter_not_null(history, "origin", "dest")
        .filter(dep_time != NOON)
        .select(
            classify_leg(dep_time).alias("leg"),
            *DATED_ROUTE_KEY,
            "record_id",
            dep_time.alias("dep_time"),
            minutes_late("arr_delay").alias("delay"),
        )
    )


def with_stopover_keys(legs: DataFrame) -> DataFrame:
    """Add the join keys for pairing legs, `stopover` and `first_date`, and the non-stopover airport, `far_end`."""
    is_first = F.col("leg") == 1
    return legs.withColumns(
        {
            "stopover": F.when(is_first, F.col("dest")).otherwise(F.col("origin")),
            "far_end": F.when(is_first, F.col("origin")).otherwise(F.col("dest")),
            "first_date": F.date_sub("flight_date", (F.col("leg") - 1) * STOPOVER_DAYS),
        }
    )


def select_best_flights(flights: DataFrame) -> DataFrame:
    """Select the least delayed flight per leg, route and day, breaking ties by lowest record_id."""
    return keep_first("delay", "record_id")(
        filter_not_null(flights, "flight_date").drop("dep_time"), DATED_LEG_KEY
    )


def when_leg(leg: int, value: Column) -> Column:
    """Return `value` for rows of the given leg, and null otherwise."""
    return F.when(F.col("leg") == leg, value)


def select_leg(flights: DataFrame, leg: int, *extra_cols: Column | str) -> DataFrame:
    """Filter to one leg and select `extra_cols`, plus record_id and delay prefixed with first_ or second_."""
    prefixed_cols = (
        F.col(column).alias(f"{LEG_NAMES[leg]}_{column}")
        for column in ("record_id", "delay")
    )
    return flights.filter(F.col("leg") == leg).select(*extra_cols, *prefixed_cols)


def total_delay() -> Column:
    """Return the sum of first_delay and second_delay, or null if either leg is missing."""
    return (F.col("first_delay") + F.col("second_delay")).alias("total_delay")


def validate_requests(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `second_date` and a validation `status` ('ok' or the rejection reason) to each parsed request."""
    joined = requests
    for airport_col in TRIP_KEY:
        known_airports = airports.select(
            F.col("airport").alias(airport_col),
            F.lit(True).alias(f"{airport_col}_listed"),
        )
        joined = joined.join(known_airports, airport_col, "left")
    status = (
        F.when(F.isnull("x"), "bad_spec")
        .when(F.isnull("first_date"), "bad_date")
        .when(F.col("x_listed") & F.col("y_listed") & F.col("z_listed"), "ok")
        .otherwise("unknown_airport")
    )
    second_date = F.date_add("first_date", STOPOVER_DAYS)
    return joined.select(
        *requests.columns, second_date.alias("second_date"), status.alias("status")
    )


def match_flights_to_trips(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per requested trip, leg and matching flight, regardless of date."""
    legs = explode_trip_legs(requests.select(*TRIP_KEY).distinct())
    return (
        get_candidate_legs(history)
        .join(legs, ROUTE_LEG_KEY)
        .select(*TRIP_KEY, "leg", "record_id", "flight_date", "dep_time", "delay")
    )


class SearchResult(NamedTuple):
    """Ranked flight options per request and leg, plus the unanswered requests and their `status`."""

    options: DataFrame
    unanswered: DataFrame

    def report(self, store: Store) -> DataFrame:
        """Overwrite the `unanswered_requests` table and return the options."""
        store.commit(UNANSWERED_REQUESTS.replace(self.unanswered))
        return self.options


def search_candidates(
    requests: DataFrame,
    candidates: DataFrame,
    tiebreakers: Sequence[str] = ("leg_id",),
    check_times: bool = False,
) -> SearchResult:
    """Find the candidate flights matching each leg of each request, ranked by ascending delay.

    A request with no first leg returns no options. Without `check_times`, every candidate on the route
    and date matches, even if it was stored for another trip's half of the day. Flights are ranked once
    per route and date, regardless of the number of requests. Route and date filters are pushed down
    to the scan, along with a month filter if the table is partitioned by `flight_month`.
    """
    join_keys = DATED_LEG_KEY if check_times else DATED_ROUTE_KEY
    requested_legs = get_requested_legs(requests).select("request_id", *DATED_LEG_KEY)
    filter_values = requested_legs.withColumns(
        {
            "flight_month": F.expr(FLIGHT_MONTH),
            "flight_date": F.expr("string(flight_date)"),
        }
    )
    filter_cols = [
        name
        for name in ("flight_month", *DATED_ROUTE_KEY)
        if name in candidates.columns
    ]
    flights = prune_by_values(candidates, filter_values, filter_cols).withColumn(
        "flight_date", iso_date(F.col("flight_date"))
    )
    flights = flights.withColumnRenamed("arrival_delay", "delay").select(
        "leg_id", *OPTION_COLUMNS
    )
    if check_times:
        flights = flights.withColumn("leg", classify_leg(F.col("dep_time")))
    ranked = number_rows(
        flights.join(requested_legs, join_keys, "left_semi"),
        join_keys,
        [F.asc_nulls_last("delay"), *tiebreakers],
    )

    matched_first_legs = requested_legs.filter(F.col("leg") == 1).join(
        ranked.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    options = requested_legs.join(matched_first_legs, "request_id", "left_semi").join(
        ranked, join_keys
    )
    status = F.when(is_valid_request(), "no_first_leg").otherwise("invalid")
    return SearchResult(
        options.select("request_id", "leg", F.col("rank").cast("int"), *OPTION_COLUMNS),
        requests.join(matched_first_legs, "request_id", "left_anti").select(
            "request_id", status.alias("status")
        ),
    )


def pivot_legs(
    requests: DataFrame, matched_legs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per request, with a status and each leg's `columns` as first_COLUMN and second_COLUMN.

    `matched_legs` must have at most one row per request_id and leg, and no nulls in `columns[0]`.
    """
    pivoted = matched_legs.groupBy("request_id").agg(
        *(
            F.max(when_leg(leg, F.col(column))).alias(f"{name}_{column}")
            for leg, name in LEG_NAMES.items()
            for column in columns
        )
    )
    status = search_status(*(f"{name}_{columns[0]}" for name in LEG_NAMES.values()))
    return requests.join(pivoted, "request_id", "left").select(
        "request_id", status.alias("status"), *pivoted.drop("request_id").columns
    )


def validate_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trip requests and report the reason for each rejection.

    This distinguishes a mistyped airport code from a search with no flights. Every request is returned
    with its airports, both travel dates and a `status`: 'bad_spec', 'bad_date', 'unknown_airport'
    or 'ok', checked in that order.
    """
    return validate_requests(
        read_requests(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def match_trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label historical flights with the requested trips and legs they match.

    A route can be one trip's morning leg and another's afternoon leg; the labels distinguish the two.
    Travel dates are ignored, and repeated trips are deduplicated.
    """
    return match_flights_to_trips(
        read_requests(spark, data_dir), read_table(spark, data_dir, "flight_history")
    )


def serve_trip_legs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Look up the flights for both legs of every request in the `stored_legs` table.

    Flights are ranked by arrival delay within each request and leg. The table was filtered by time of
    day on write, so departure times are not rechecked. Requests that are invalid or have no first
    leg return no rows and are written to the `unanswered_requests` table. Use `skylag trip` to query a
    single X, Y, Z and date.
    """
    result = search_candidates(
        read_requests(spark, data_dir), read_table(spark, data_dir, "stored_legs")
    )
    return result.report(store or Store.scratch(spark))


def serve_imported_trip_legs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Import the leg folders from the landing area, then look up every request in the imported data.

    This is the end-to-end pipeline from CSV folders to ranked options, for deployments that receive
    candidates as files. The output schema and rules match `serve_trip_legs`.
    """
    store = store or Store.scratch(spark)
    return search_candidates(
        read_requests(spark, data_dir), import_leg_folders(spark, data_dir, store)
    ).report(store)
