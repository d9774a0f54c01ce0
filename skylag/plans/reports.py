"""Punctuality reports over the flight history.

Flights are pre-aggregated per code and day before any join or window, so a hub or a dominant carrier
is reduced to a few rows and does not skew those steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.dates import hour_of_day
from skylag.functions.delays import (
    LATE_THRESHOLD_MINUTES,
    delay_aggregates,
    mean_delay,
    minutes_late,
    sum_delay_minutes,
)
from skylag.operators.filters import filter_not_null
from skylag.operators.ranking import DEFAULT_TOP_K, number_rows, top_k, top_k_per_group
from skylag.operators.sequences import first_in_run, running_totals, find_runs
from skylag.operators.summaries import exact_percentiles
from skylag.sources.flight_lines import WILDCARD_CODE, CODE_FIELDS
from skylag.sources.tables import read_table, read_tables
from skylag.workspace import materialize


def rank_busiest_airports(
    history: DataFrame, airports: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` airports by total departures and arrivals, with their names."""
    top_airports = top_k(
        compute_airport_traffic(history), [F.desc("total"), "airport"], k
    )
    return top_airports.join(airports, "airport", "left").select(
        "airport", "airport_name", "departures", "arrivals", "total", "rank"
    )


def compute_airport_traffic(history: DataFrame) -> DataFrame:
    """Count departures, arrivals and their total per airport."""
    return (
        history.select(F.posexplode(F.array("origin", "dest")).alias("end", "airport"))
        .filter(F.isnotnull("airport"))
        .groupBy("airport")
        .agg(
            F.count_if(F.col("end") == 0).alias("departures"),
            F.count_if(F.col("end") == 1).alias("arrivals"),
            F.count("*").alias("total"),
        )
    )


def rank_airlines_by_punctuality(
    history: DataFrame, carriers: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` airlines with the lowest mean arrival delay, using a point-in-time join on carrier code."""
    carrier_periods = carriers.withColumn(
        "valid_until",
        F.lead("valid_from").over(Window.partitionBy("carrier").orderBy("valid_from")),
    )
    flight_date = F.col("flight_date")
    airlines = (
        history.groupBy("carrier", "flight_date")
        .agg(*delay_aggregates("arr_delay"))
        .join(carrier_periods, "carrier")
        .filter(
            (flight_date >= F.col("valid_from"))
            & (F.isnull("valid_until") | (flight_date < F.col("valid_until")))
        )
        .groupBy("carrier", "valid_from", "carrier_name")
        .agg(
            F.sum("flights").alias("total"),
            mean_delay(F.sum("minutes"), F.sum("flights")).alias("delayavg"),
        )
    )
    return top_k(airlines, ["delayavg", "carrier", "valid_from"], k)


def delay_definitions(history: DataFrame) -> DataFrame:
    """Compute each carrier's mean arrival delay and rank under three treatments of negative and null delays."""
    delay = F.col("arr_delay")
    definitions = {
        "zeroed": minutes_late(delay),
        "reported": F.when(F.isnotnull(delay), minutes_late(delay)),
        "signed": delay,
    }
    id_cols = ["carrier", "flights", "reported"]
    means = (
        filter_not_null(history, "carrier")
        .groupBy("carrier")
        .agg(
            F.count("*").alias("flights"),
            F.count(delay).alias("reported"),
            *(F.avg(value).alias(f"{name}_avg") for name, value in definitions.items()),
        )
        .unpivot(id_cols, None, "definition", "mean")
    )
    ranked = number_rows(means, ["definition"], [F.asc_nulls_last("mean"), "carrier"])

    def pivot_value(definition: str, column: str) -> Column:
        return F.max(F.when(F.col("definition") == f"{definition}_avg", F.col(column)))

    return ranked.groupBy(*id_cols).agg(
        *(pivot_value(name, "mean").alias(f"{name}_avg") for name in definitions),
        *(
            pivot_value(name, "rank").cast("int").alias(f"{name}_rank")
            for name in definitions
        ),
    )


def rank_carriers_by_month(history: DataFrame) -> DataFrame:
    """Rank carriers by cumulative mean arrival delay at the end of each month."""
    monthly_totals = materialize(
        filter_not_null(history, "carrier", "flight_date")
        .groupBy("carrier", F.trunc("flight_date", "month").alias("month_start"))
        .agg(*delay_aggregates("arr_delay"))
    )
    return (
        running_totals(monthly_totals, "carrier", "month_start", ["flights", "minutes"])
        .select(
            "month_start",
            "carrier",
            F.col("flights").alias("month_flights"),
            F.col("flights_to_date").alias("total"),
            mean_delay("minutes_to_date", "flights_to_date").alias("delayavg"),
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("month_start").orderBy("delayavg", "carrier")
            ),
        )
        .withColumn(
            "previous_rank",
            F.lag("rank").over(Window.partitionBy("carrier").orderBy("month_start")),
        )
    )


def compute_delay_rollup(history: DataFrame) -> DataFrame:
    """Roll up flight counts and mean delays per route and carrier, per route, per origin and overall."""
    route_carrier_totals = (
        filter_not_null(history, *CODE_FIELDS)
        .groupBy(*CODE_FIELDS)
        .agg(
            *delay_aggregates("arr_delay"),
            sum_delay_minutes(minutes_late("dep_delay")).alias("dep_minutes"),
        )
    )
    grain = (
        F.when(F.isnull("origin"), "all")
        .when(F.isnull("dest"), "origin")
        .when(F.isnull("carrier"), "route")
        .otherwise("carrier")
    )
    return (
        route_carrier_totals.rollup(*CODE_FIELDS)
        .agg(
            F.sum("flights").alias("total"),
            mean_delay(F.sum("dep_minutes"), F.sum("flights")).alias("depdelayavg"),
            mean_delay(F.sum("minutes"), F.sum("flights")).alias("arrdelayavg"),
        )
        .select(grain.alias("grain"), "*")
        .fillna(WILDCARD_CODE)
    )


def compare_delay_to_peers(history: DataFrame) -> DataFrame:
    """Compare each carrier's mean arrival delay with that of other carriers on shared routes."""
    route_window = Window.partitionBy("origin", "dest")
    peer_totals = {
        f"peer_{name}": F.sum(name).over(route_window) - F.col(name)
        for name in ("flights", "minutes")
    }
    weighted_peer_delay = F.col("flights") * mean_delay("peer_minutes", "peer_flights")
    return (
        filter_not_null(history, *CODE_FIELDS)
        .groupBy(*CODE_FIELDS)
        .agg(*delay_aggregates("arr_delay"))
        .withColumns(peer_totals)
        .filter(F.col("peer_flights") > 0)
        .groupBy("carrier")
        .agg(
            F.count("*").alias("routes"),
            F.sum("flights").alias("flights"),
            mean_delay(F.sum("minutes"), F.sum("flights")).alias("own_avg"),
            mean_delay(F.sum(weighted_peer_delay), F.sum("flights")).alias("peer_avg"),
        )
        .withColumn("ratio", F.try_divide("own_avg", "peer_avg"))
    )


def rank_departure_slots(history: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` (day of week, hour) slots with the lowest mean departure delay per origin."""
    slots = (
        filter_not_null(
            history.withColumn("dep_hour", hour_of_day(F.col("dep_time"))),
            "origin",
            "dep_hour",
        )
        .filter(F.col("dow_num").between(1, 7))
        .groupBy("origin", "dow_num", "dep_hour")
        .agg(
            F.count("*").alias("total"),
            F.avg(minutes_late("dep_delay")).alias("depdelayavg"),
        )
    )
    return top_k_per_group(slots, ["origin"], ["depdelayavg", "dow_num", "dep_hour"], k)


def compute_rolling_delay(
    history: DataFrame, week_days: int = 7, baseline_days: int = 28
) -> DataFrame:
    """Compute each origin's daily mean departure delay, with trailing weekly and baseline averages."""
    date_window = Window.partitionBy("origin").orderBy(
        F.unix_date("flight_date").cast("bigint")
    )

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        window = date_window.rangeBetween(start_offset, end_offset)
        return mean_delay(F.sum("minutes").over(window), F.sum("flights").over(window))

    return (
        filter_not_null(history, "origin", "flight_date")
        .groupBy("origin", "flight_date")
        .agg(*delay_aggregates("dep_delay"))
        .select(
            "origin",
            "flight_date",
            "flights",
            mean_delay("minutes", "flights").alias("day_avg"),
            rolling_mean(1 - week_days, 0).alias("week_avg"),
            rolling_mean(-baseline_days, -1).alias("baseline_avg"),
        )
    )


def compute_arrival_percentiles(history: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum of signed arrival delay per route."""
    reported = filter_not_null(history, "origin", "dest", "arr_delay")
    percentiles = exact_percentiles(
        reported, ["origin", "dest"], "arr_delay", [50, 90, 99, 100]
    )
    return percentiles.withColumnsRenamed({"size": "flights", "p100": "worst"})


def find_late_streaks(
    history: DataFrame,
    threshold_minutes: int = LATE_THRESHOLD_MINUTES,
    min_flights: int = 2,
) -> DataFrame:
    """Find runs of consecutive late departures per origin and carrier."""
    group_cols = ["origin", "carrier"]
    order_cols = ["flight_date", "dep_time", "record_id"]
    departures = filter_not_null(history, *group_cols, *order_cols, "dep_delay").select(
        *group_cols, *order_cols, "dep_delay"
    )
    aggregations = {
        "first_record_id": (first_in_run, F.col("record_id")),
        "first_date": (F.min, F.col("flight_date")),
        "last_date": (F.max, F.col("flight_date")),
        "depdelay": (F.sum, F.col("dep_delay")),
    }
    return (
        find_runs(
            departures,
            group_cols,
            order_cols,
            F.col("dep_delay") >= threshold_minutes,
            aggregations,
        )
        .filter(F.col("length") >= min_flights)
        .select(
            "first_record_id",
            *group_cols,
            "first_date",
            "last_date",
            F.col("length").alias("flights"),
            "depdelay",
        )
    )


def report_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten airports with the most departures and arrivals in the history, with their names.

    Cancelled flights are included. An airport missing from the lookup table keeps its rank, with a null name.
    """
    return rank_busiest_airports(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


def report_top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten airlines with the lowest mean arrival delay in the history, with their names.

    Carrier codes can be reassigned, so an airline is identified by its code and `valid_from` date.
    Flights whose code was unassigned on the flight date are excluded.
    """
    return rank_airlines_by_punctuality(
        *read_tables(spark, data_dir, "flight_history", "carriers")
    )


def compare_delay_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the carrier ranking is to treating negative and null delays as 0.

    `zeroed_` metrics follow that convention, which rewards cancellations. `reported_` metrics exclude
    flights with a null delay, and `signed_` metrics also give credit for early arrivals.
    """
    return delay_definitions(read_table(spark, data_dir, "flight_history"))


def monthly_carrier_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end carrier rankings by cumulative mean arrival delay.

    A carrier's totals are carried forward through months with no flights. `previous_rank` gives the
    prior month's rank for comparison.
    """
    return rank_carriers_by_month(read_table(spark, data_dir, "flight_history"))


def route_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flight counts and mean delays at four grains, for drilling down from the whole network.

    `grain` is 'all', 'origin', 'route' or 'carrier'. Rolled-up dimensions are shown as '*'.
    """
    return compute_delay_rollup(read_table(spark, data_dir, "flight_history"))


def carrier_delay_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each carrier's arrival delay against its competitors on the same routes.

    Only routes with at least two carriers are included, each weighted by the carrier's own flight count.
    A `ratio` below 1 means that the carrier outperforms its peers on shared routes.
    """
    return compare_delay_to_peers(read_table(spark, data_dir, "flight_history"))


def best_times_to_depart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten hours of the week with the lowest mean departure delay for each airport.

    Each slot is identified by the source's day-of-week number and the hour of day. Records with an invalid
    day number or time are excluded.
    """
    return rank_departure_slots(read_table(spark, data_dir, "flight_history"))


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling mean departure delays per airport to distinguish one-day spikes from sustained delays.

    `day_avg` covers the current day, `week_avg` the seven days ending on it, and `baseline_avg`
    the 28 days before it. All flights are weighted equally.
    """
    return compute_rolling_delay(read_table(spark, data_dir, "flight_history"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles and the maximum of arrival delay per route, for planning buffer time.

    Two routes with the same mean can have very different tail delays. Early arrivals
    are negative, and flights without a reported delay are excluded.
    """
    return compute_arrival_percentiles(read_table(spark, data_dir, "flight_history"))


def late_departure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of two or more consecutive departures at least 15 minutes late, per carrier and airport.

    A long streak suggests an operational problem at the airport rather than chance. Returns one row per
    streak, with its first record ID, date range, length and total delay minutes.
    """
    return find_late_streaks(read_table(spark, data_dir, "flight_history"))
