"""Itinerary search over the flight history for travellers' trip requests.

Leg delays are independent, so the best itinerary consists of the best flight for each leg. Searches
therefore prune flights that match no request and aggregate the rest to one row per route and half
day before joining. Only the job that lists all itineraries enumerates flight pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.operators.filters import filter_not_null
from skylag.operators.joins import prune_by_values, tiled_join
from skylag.operators.ranking import DEFAULT_TOP_K, number_rows, top_k_per_group
from skylag.plans.legs import (
    DATED_LEG_KEY,
    DATED_ROUTE_KEY,
    LEG_NAMES,
    RECORD_ID_COLUMNS,
    ROUTE_LEG_KEY,
    STOPOVER_DAYS,
    TRIP_KEY,
    select_best_flights,
    get_candidate_legs,
    is_valid_request,
    pivot_legs,
    when_leg,
    select_leg,
    read_requests,
    with_stopover_keys,
    total_delay,
    explode_trip_legs,
    get_requested_legs,
)
from skylag.sources.tables import read_table
from skylag.workspace import materialize, materialize_as_table

SEARCH_KEY = [*TRIP_KEY, "first_date"]


def _min_delay_per_leg(flights: DataFrame) -> DataFrame:
    return (
        filter_not_null(flights, "flight_date")
        .groupBy(*DATED_LEG_KEY)
        .agg(F.min("delay").alias("delay"))
    )


def _find_feasible_choices(flights: DataFrame, *group_cols: str) -> DataFrame:
    """Return the minimum `total_delay` for each group that has flights on both legs."""
    min_total_delay = F.min(when_leg(1, F.col("delay"))) + F.min(
        when_leg(2, F.col("delay"))
    )
    return filter_not_null(
        flights.groupBy(*group_cols).agg(min_total_delay.alias("total_delay")),
        "total_delay",
    )


def rank_itineraries(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Rank every pair of first- and second-leg flights for each request by total delay.

    Requests are deduplicated before the search. The join and ranking both spread skewed keys across tasks.
    """
    requested_legs = get_requested_legs(requests.select(*SEARCH_KEY).distinct())
    flights = materialize(
        get_candidate_legs(
            prune_by_values(history, requested_legs, DATED_ROUTE_KEY)
        ).join(requested_legs, DATED_LEG_KEY)
    )
    first_legs, second_legs = (
        select_leg(flights, leg, *SEARCH_KEY) for leg in LEG_NAMES
    )
    itineraries = tiled_join(first_legs, second_legs, SEARCH_KEY).select(
        *SEARCH_KEY, *RECORD_ID_COLUMNS, total_delay()
    )
    ranked = number_rows(itineraries, SEARCH_KEY, ["total_delay", *RECORD_ID_COLUMNS])
    return requests.join(ranked, SEARCH_KEY).select(
        "request_id", *RECORD_ID_COLUMNS, "total_delay", F.col("rank").cast("int")
    )


def find_best_itinerary(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per request with its minimum-delay itinerary, or a status explaining why none exists."""
    requested_legs = get_requested_legs(requests)
    flights = get_candidate_legs(
        prune_by_values(history, requested_legs, DATED_ROUTE_KEY)
    ).join(requested_legs, DATED_LEG_KEY, "left_semi")
    matched_legs = requested_legs.join(select_best_flights(flights), DATED_LEG_KEY)
    is_complete = F.col("status") == "ok"
    return pivot_legs(requests, matched_legs, ["record_id", "delay"]).select(
        "request_id",
        "status",
        *(F.when(is_complete, F.col(name)).alias(name) for name in RECORD_ID_COLUMNS),
        total_delay(),
    )


def suggest_stopovers(
    requests: DataFrame, history: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` stopovers with the lowest total delay between each request's origin `x` and destination `z`."""
    group_key = ["x", "z", "first_date"]
    join_key = ["leg", "far_end", "first_date"]
    requested_legs = get_requested_legs(requests)
    endpoints = (
        with_stopover_keys(requested_legs).select("x", "z", *join_key).distinct()
    )
    candidates = with_stopover_keys(
        get_candidate_legs(prune_by_values(history, requested_legs, ["flight_date"]))
    ).join(endpoints, join_key, "left_semi")
    stopover = F.col("stopover")
    flights = (
        with_stopover_keys(_min_delay_per_leg(candidates))
        .join(endpoints, join_key)
        .filter(~stopover.isin(F.col("x"), F.col("z")))
    )
    ranked = top_k_per_group(
        _find_feasible_choices(flights, *group_key, "stopover"),
        group_key,
        ["total_delay", "stopover"],
        k,
    )
    return requests.join(ranked, group_key).select(
        "request_id",
        "stopover",
        "total_delay",
        "rank",
        (stopover == F.col("y")).alias("requested"),
    )


def find_nearest_start_dates(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Find the nearest feasible start date for each valid request. Ties go to the later date.

    Each trip's feasible and requested dates are unioned, and window functions find the nearest feasible
    date in each direction. This avoids joining every request to every date.
    """
    valid_requests = requests.filter(is_valid_request())
    legs = explode_trip_legs(valid_requests.select(*TRIP_KEY).distinct())
    candidates = get_candidate_legs(
        prune_by_values(history, legs, ["origin", "dest"])
    ).join(legs, ROUTE_LEG_KEY, "left_semi")
    flights = _min_delay_per_leg(candidates).join(legs, ROUTE_LEG_KEY)
    start_struct = F.struct(F.col("first_date").alias("start_date"), "total_delay")
    feasible_starts = _find_feasible_choices(
        with_stopover_keys(flights), *SEARCH_KEY
    ).select(*SEARCH_KEY, start_struct.alias("offer"))

    def last_feasible_start(order_by: Column) -> Column:
        return F.last("offer", ignorenulls=True).over(
            Window.partitionBy(*TRIP_KEY).orderBy(order_by)
        )

    def shift_days(struct_col: str) -> Column:
        return F.datediff(f"{struct_col}.start_date", "first_date")

    nearest = F.when(
        -shift_days("earlier") < shift_days("later"), F.col("earlier")
    ).otherwise(F.coalesce("later", "earlier"))
    nearest_starts = (
        feasible_starts.unionByName(
            valid_requests.select(*SEARCH_KEY).distinct(), allowMissingColumns=True
        )
        .withColumns(
            {
                "earlier": last_feasible_start(F.asc("first_date")),
                "later": last_feasible_start(F.desc("first_date")),
            }
        )
        .filter(F.isnull("offer"))
        .select(*SEARCH_KEY, nearest.alias("nearest"))
    )
    return valid_requests.join(nearest_starts, SEARCH_KEY).select(
        "request_id",
        "nearest.start_date",
        shift_days("nearest").alias("shift_days"),
        "nearest.total_delay",
    )


def find_reachable_airports(
    requests: DataFrame, history: DataFrame, max_legs: int = 5
) -> DataFrame:
    """Find the airports reachable in 1 to `max_legs` legs for each request, with the minimum total delay.

    Each iteration keeps only the minimum delay per airport, so full paths are never enumerated.
    """
    start_key = ["x", "first_date"]
    starts = requests.filter(is_valid_request()).select(*start_key)
    legs_flown = F.col("legs")
    next_leg_cols = {
        "leg": F.least(legs_flown + 1, F.lit(2)),
        "flight_date": F.date_add("first_date", legs_flown * STOPOVER_DAYS),
    }
    leg_dates = starts.withColumn(
        "legs", F.explode(F.lit(list(range(max_legs))))
    ).withColumns(next_leg_cols)
    pruned_legs = get_candidate_legs(
        prune_by_values(history, leg_dates, ["flight_date"])
    )
    candidates = pruned_legs.join(
        leg_dates.select(*next_leg_cols).distinct(), list(next_leg_cols), "left_semi"
    )
    flights = materialize_as_table(
        _min_delay_per_leg(candidates).withColumnRenamed("origin", "airport")
    )

    frontiers = [
        starts.distinct().withColumns(
            {"legs": F.lit(0), "airport": F.col("x"), "total_delay": F.lit(0)}
        )
    ]
    for _ in range(max_legs):
        next_frontier = (
            frontiers[-1]
            .withColumns(next_leg_cols)
            .join(flights, [*next_leg_cols, "airport"])
            .groupBy(
                *start_key,
                (legs_flown + 1).alias("legs"),
                F.col("dest").alias("airport"),
            )
            .agg(F.min(F.col("total_delay") + F.col("delay")).alias("total_delay"))
        )
        frontiers.append(materialize_as_table(next_frontier))
    return requests.join(
        reduce(DataFrame.unionByName, frontiers[1:]), start_key
    ).select("request_id", "legs", "airport", "total_delay")


def _read_requests_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, data_dir), read_table(spark, data_dir, "flight_history")


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all itineraries for each requested trip as pairs of history records.

    Intended for travellers who want to compare options. Within a request, `rank` is ordered by the sum of
    both arrival delays. Requests with no flight for one of their legs produce no rows.
    """
    return rank_itineraries(*_read_requests_and_history(spark, data_dir))


def best_itinerary_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best pair of flights for each request, or the reason the trip is infeasible.

    `status` is 'invalid', 'no_first_leg', 'no_second_leg' or 'ok'. The two record IDs and
    `total_delay` are populated only for 'ok' rows.
    """
    return find_best_itinerary(*_read_requests_and_history(spark, data_dir))


def best_stopovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stopover airports for each request, regardless of the requested stopover.

    Origin, destination and date stay as requested. Stopovers are ranked by minimum total delay,
    and `requested` flags the traveller's own choice for comparison.
    """
    return suggest_stopovers(*_read_requests_and_history(spark, data_dir))


def nearest_feasible_trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest start date with flights for both legs of each valid request.

    Intended for travellers with a flexible date but a fixed route. `shift_days` is 0 if the requested
    date is feasible, negative if an earlier date is nearest, and null if no date is feasible.
    """
    return find_nearest_start_dates(*_read_requests_and_history(spark, data_dir))


def multi_stop_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports each traveller can reach in up to five legs, with an onward flight every second afternoon.

    A tour leaves the request's origin on the morning of the requested date. Returns one row per request,
    number of `legs` and `airport`, with the minimum cumulative delay.
    """
    return find_reachable_airports(*_read_requests_and_history(spark, data_dir))
