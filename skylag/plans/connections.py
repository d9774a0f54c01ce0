"""Queries over all possible two-leg trips in the flight history, independent of trip requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import month_label
from skylag.functions.delays import (
    LATE_THRESHOLD_MINUTES,
    mean_delay,
    sum_delay_minutes,
)
from skylag.operators.filters import filter_not_null
from skylag.operators.joins import tiled_join
from skylag.plans.legs import (
    LEG_NAMES,
    RECORD_ID_COLUMNS,
    select_best_flights,
    get_candidate_legs,
    when_leg,
    select_leg,
    with_stopover_keys,
    total_delay,
)
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.tables import read_table
from skylag.workspace import materialize_as_table

BEST_ITINERARIES = Table(
    "best_itineraries",
    "x string, y string, z string, flight_date date, first_record_id bigint, second_record_id bigint, "
    "total_delay bigint, flight_month string",
    key=("flight_date", "y"),
    partition="flight_month",
)


def precompute_itineraries(history: DataFrame, store: Store) -> None:
    """Store the best itinerary per trip and start date, partitioned by month and sorted by date and stopover.

    Each joined pair is an output row, so the result is far larger than either input. It is written in
    the output order of the sort-merge join, which avoids another shuffle or sort.
    """
    flights = materialize_as_table(
        with_stopover_keys(select_best_flights(get_candidate_legs(history))).select(
            month_label("first_date").alias("flight_month"),
            F.col("first_date").alias("flight_date"),
            F.col("stopover").alias("y"),
            "far_end",
            "leg",
            "record_id",
            "delay",
        )
    )
    join_keys = BEST_ITINERARIES.file_order
    first_legs = select_leg(flights, 1, *join_keys, F.col("far_end").alias("x"))
    second_legs = select_leg(flights, 2, *join_keys, F.col("far_end").alias("z"))
    pairs = tiled_join(first_legs.hint("merge"), second_legs, join_keys)
    store.commit(BEST_ITINERARIES.replace(pairs.select("*", total_delay())))


def look_up_itinerary(
    store: Store, origin: str, stopover: str, dest: str, start_date: date
) -> DataFrame:
    """Return the precomputed itinerary for a trip and start date. Only that month's partition is read."""
    filters = {
        "flight_month": start_date.isoformat()[:7],
        "x": origin,
        "y": stopover,
        "z": dest,
        "flight_date": start_date,
    }
    itineraries = store.read(BEST_ITINERARIES)
    for name, value in filters.items():
        itineraries = itineraries.filter(F.col(name) == F.lit(value))
    return itineraries.drop("flight_month")


def _dated_legs(history: DataFrame) -> DataFrame:
    return with_stopover_keys(
        filter_not_null(get_candidate_legs(history), "flight_date")
    )


def return_trips(history: DataFrame) -> DataFrame:
    """Return the least delayed round trip and the number of stopover options per home airport and date.

    Both legs of a round trip have the same `far_end`, so one aggregation pairs them without a join.
    """
    flight = F.struct("delay", "record_id")
    trips = (
        _dated_legs(history)
        .filter(F.col("origin") != F.col("dest"))
        .groupBy("first_date", "far_end", "stopover")
        .agg(
            *(
                F.min(when_leg(leg, flight)).alias(name)
                for leg, name in LEG_NAMES.items()
            )
        )
    )
    sort_key = F.struct(
        (F.col("first.delay") + F.col("second.delay")).alias("total_delay"),
        "stopover",
        *(
            F.col(f"{name}.record_id").alias(f"{name}_record_id")
            for name in LEG_NAMES.values()
        ),
    )
    output_cols = (
        f"best.{name}" for name in ("stopover", *RECORD_ID_COLUMNS, "total_delay")
    )
    return (
        filter_not_null(trips, *LEG_NAMES.values())
        .groupBy(
            F.col("first_date").alias("flight_date"), F.col("far_end").alias("home")
        )
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("choices"))
        .select("home", "flight_date", *output_cols, "choices")
    )


def stopover_figures(
    history: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Count the itineraries per stopover airport and start date without enumerating the flight pairs.

    The counts of the two legs are multiplied and their mean delays added. On-time pairs are counted by
    multiplying the inbound flights at each delay by the outbound flights that keep the total below the threshold.
    """
    group_cols = ["stopover", "first_date"]
    delay = F.col("delay")
    delay_conditions = {
        f"within_{minutes}": delay <= minutes for minutes in range(late_threshold)
    }
    route_stats = (
        _dated_legs(history)
        .groupBy(*group_cols, "leg", "far_end")
        .agg(
            F.count("*").alias("flights"),
            sum_delay_minutes(delay).alias("minutes"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in delay_conditions.items()
            ),
        )
    )
    leg_stats = F.struct(
        F.count("*").alias("routes"),
        F.sum("flights").alias("flights"),
        mean_delay(F.sum("minutes"), F.sum("flights")).alias("mean"),
        F.array(*map(F.sum, delay_conditions)).alias("within"),
    )
    stopover_stats = (
        route_stats.groupBy(*group_cols, "leg")
        .agg(leg_stats.alias("side"))
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(when_leg(leg, F.col("side"))).alias(name)
                for leg, name in LEG_NAMES.items()
            )
        )
    )

    def count_on_time_pairs(cumulative_count: Column, minutes: Column) -> Column:
        count_at_delay = cumulative_count - F.zeroifnull(
            F.get("first.within", minutes - 1)
        )
        return count_at_delay * F.get("second.within", late_threshold - 1 - minutes)

    pairs_by_first_delay = F.transform("first.within", count_on_time_pairs)
    on_time_count = F.aggregate(
        pairs_by_first_delay, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return filter_not_null(stopover_stats, *LEG_NAMES.values()).select(
        "stopover",
        F.col("first_date").alias("flight_date"),
        (F.col("first.flights") * F.col("second.flights")).alias("itineraries"),
        (F.col("first.routes") * F.col("second.routes")).alias("trips"),
        on_time_count.alias("punctual"),
        (F.col("first.mean") + F.col("second.mean")).alias("delayavg"),
    )


def best_itineraries_all_trips(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Precompute the best pair of flights for every available X-Y-Z trip and start date.

    The result is saved to the `best_itineraries` table, where `look_up_itinerary` finds a trip by
    reading a few row groups from one monthly partition.
    """
    store = store or Store.scratch(spark)
    precompute_itineraries(read_table(spark, data_dir, "flight_history"), store)
    return store.read(BEST_ITINERARIES).drop("flight_month")


def best_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least delayed round trip per airport and date, departing in the morning and returning two days later.

    Returns one row per `home` and outbound date, with the best `stopover`, its two record IDs and the
    number of candidate stopovers (`choices`).
    """
    return return_trips(read_table(spark, data_dir, "flight_history"))


def stopover_itinerary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-leg itineraries through each stopover airport, per start date.

    `itineraries` counts flight pairs and `trips` the distinct origin-destination pairs they connect.
    `punctual` counts itineraries with a total delay under 15 minutes; `delayavg` averages over all itineraries.
    """
    return stopover_figures(read_table(spark, data_dir, "flight_history"))
