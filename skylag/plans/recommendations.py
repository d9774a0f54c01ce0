"""Flight recommendations for trips whose actual delays are not yet known.

The history has no schedule, so one is inferred: a service is a carrier's flight number on a route,
and its planned time is its latest actual departure minus the delay. Each request uses all flights
strictly before the trip's start date, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.functions.dates import (
    MINUTES_PER_DAY,
    to_hhmm,
    to_epoch_minutes,
    scheduled_minute,
)
from skylag.functions.delays import mean_delay, minutes_late, sum_delay_minutes
from skylag.operators.filters import filter_not_null
from skylag.operators.ranking import top_k_per_group
from skylag.plans.legs import (
    DATED_LEG_KEY,
    ROUTE_LEG_KEY,
    classify_leg,
    pivot_legs,
    read_requests,
    get_requested_legs,
)
from skylag.sources.tables import read_table
from skylag.workspace import materialize_as_table

ROUTE_KEY = ["origin", "dest"]
SERVICE_KEY = ["carrier", "flight_no"]
RECOMMENDATION_COLUMNS = (
    "flight_date",
    "carrier",
    "flight_no",
    "planned_time",
    "past_flights",
    "expected_delay",
    "cancel_chance",
)
UNKNOWN_HOUR = -1

STAT_COLUMNS = ("flights", "arrivals", "minutes")

# When ranking services, a cancelled or diverted flight counts as this many minutes of delay.
CANCELLATION_PENALTY_MINUTES = 120
# Flight count at which a service's own history has the same weight as the carrier and hour prior.
PRIOR_FLIGHTS = 50
# A service last seen more than this many days before its route's latest flight has probably been withdrawn.
ACTIVE_SERVICE_DAYS = 90


def _weekday_bit() -> Column:
    return F.expr("shiftleft(1, weekday(flight_date))")


def _latest_planned_time() -> Column:
    """Return an aggregate expression for a service's latest planned time as HHMM."""
    return to_hhmm(F.max("last_planned_at")).alias("planned_time")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _service_stat_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a service's daily or monthly stats into one row."""
    return [
        *_sum_columns(*STAT_COLUMNS),
        F.bit_or("weekdays").alias("weekdays"),
        *(F.max(name).alias(name) for name in ("day", "last_planned_at")),
        *(
            F.max_by(name, "day").alias(name)
            for name in ("carrier_avg", "carrier_cancels")
        ),
        F.max_by("hour_effect", "last_planned_at").alias("hour_effect"),
    ]


def compute_daily_service_stats(
    history: DataFrame, requested_legs: DataFrame
) -> DataFrame:
    """Aggregate flights, arrivals, delay minutes and planned time per service, planned hour and `day`.

    Flights on unrequested routes only contribute to the carrier and hour priors. Their route and flight
    number are set to null, so partial aggregation reduces them to a few rows before the shuffle.
    """
    routes = (
        requested_legs.select(*ROUTE_KEY)
        .distinct()
        .withColumn("is_wanted", F.lit(True))
    )
    masked_keys = (
        F.when(F.col("is_wanted"), F.col(name)).alias(name)
        for name in (*ROUTE_KEY, "flight_no")
    )
    planned_minute = scheduled_minute(F.col("dep_time"), F.col("dep_delay"))
    hour = F.coalesce(F.floor(planned_minute / 60), F.lit(UNKNOWN_HOUR)).alias("hour")
    return (
        filter_not_null(history, "flight_date", *ROUTE_KEY, *SERVICE_KEY)
        .join(routes, ROUTE_KEY, "left")
        .groupBy(*masked_keys, "carrier", hour, F.col("flight_date").alias("day"))
        .agg(
            F.count("*").alias("flights"),
            F.count("arr_delay").alias("arrivals"),
            sum_delay_minutes(minutes_late("arr_delay")).alias("minutes"),
            F.bit_or(_weekday_bit()).alias("weekdays"),
            F.max(to_epoch_minutes("flight_date", planned_minute)).alias(
                "last_planned_at"
            ),
        )
        .withColumn("month", F.trunc("day", "month"))
    )


def _with_priors(daily_stats: DataFrame) -> DataFrame:
    """Add the carrier's mean delay and cancellation rate across all routes, and the hour's effect on mean delay.

    All three are cumulative up to and including the row's day.
    """
    prior_keys = ["carrier", "hour", "day"]
    carrier_window, hour_window = (
        Window.partitionBy(name).orderBy("day") for name in ("carrier", "hour")
    )

    def ratio_over(
        window: WindowSpec, numerator: str, denominator: str = "arrivals"
    ) -> Column:
        return F.zeroifnull(
            F.try_divide(F.sum(numerator).over(window), F.sum(denominator).over(window))
        )

    carrier_daily_avg = ratio_over(Window.partitionBy("carrier", "day"), "minutes")
    priors = (
        daily_stats.groupBy(*prior_keys)
        .agg(*_sum_columns(*STAT_COLUMNS))
        .withColumn("carrier_avg", ratio_over(carrier_window, "minutes"))
        .withColumn(
            "carrier_cancels", 1 - ratio_over(carrier_window, "arrivals", "flights")
        )
        .withColumn("excess", F.col("minutes") - F.col("arrivals") * carrier_daily_avg)
        .withColumn("hour_effect", ratio_over(hour_window, "excess"))
    )
    return filter_not_null(daily_stats, *ROUTE_KEY).join(
        priors.drop(*STAT_COLUMNS, "excess"), prior_keys
    )


def select_best_services(
    requested_legs: DataFrame,
    daily_stats: DataFrame,
    cancellation_minutes: float = CANCELLATION_PENALTY_MINUTES,
) -> DataFrame:
    """Select the best service for each requested leg, using all flights before its `as_of` date.

    Services planned for the leg's half of the day are ranked by whether they are still active, then by
    whether they have run on that weekday, then by lowest expected loss from delay and cancellation.
    """
    search_keys = [*DATED_LEG_KEY, "as_of"]
    searches = requested_legs.select(*search_keys).distinct()
    as_of_month = F.trunc("as_of", "month")
    # Limit join fan-out: use one row per service for each full month, and daily rows only for the as_of month.
    daily_stats = materialize_as_table(_with_priors(daily_stats))
    monthly_stats = daily_stats.groupBy(*ROUTE_KEY, *SERVICE_KEY, "month").agg(
        *_service_stat_aggs()
    )
    previous_months = searches.join(monthly_stats, ROUTE_KEY).filter(
        F.col("month") < as_of_month
    )
    month_to_date = (
        searches.withColumn("month", as_of_month)
        .join(daily_stats.drop("hour"), [*ROUTE_KEY, "month"])
        .filter("day < as_of")
    )

    def smoothed_mean(total: Column, count_col: str, prior: Column) -> Column:
        return (total + PRIOR_FLIGHTS * prior) / (F.col(count_col) + PRIOR_FLIGHTS)

    prior_delay = F.greatest(F.col("carrier_avg") + F.col("hour_effect"), F.lit(0))
    expected_delay = smoothed_mean(F.col("minutes"), "arrivals", prior_delay)
    cancel_rate = smoothed_mean(
        F.col("flights") - F.col("arrivals"), "flights", F.col("carrier_cancels")
    )
    inactive_minutes = F.max("last_planned_at").over(
        Window.partitionBy(*search_keys)
    ) - F.col("last_planned_at")
    ranking_criteria = {
        "withdrawn": inactive_minutes > ACTIVE_SERVICE_DAYS * MINUTES_PER_DAY,
        "other_weekdays_only": F.col("weekdays").bitwiseAND(_weekday_bit()) == 0,
        "expected_loss": (1 - cancel_rate) * expected_delay
        + cancel_rate * cancellation_minutes,
    }
    services = (
        previous_months.unionByName(month_to_date)
        .groupBy(*search_keys, *SERVICE_KEY)
        .agg(_latest_planned_time(), *_service_stat_aggs())
        .filter(classify_leg(F.col("planned_time")) == F.col("leg"))
        .withColumns(
            {
                "past_flights": F.col("flights"),
                "expected_delay": expected_delay,
                "cancel_chance": cancel_rate,
                **ranking_criteria,
            }
        )
    )
    return requested_legs.join(
        top_k_per_group(services, search_keys, [*ranking_criteria, *SERVICE_KEY], k=1),
        search_keys,
    )


def recommend(
    requests: DataFrame,
    history: DataFrame,
    cancellation_minutes: float = CANCELLATION_PENALTY_MINUTES,
) -> DataFrame:
    """Return one row per request with its status, the recommended service per leg and the total expected delay."""
    requested_legs = get_requested_legs(requests).withColumn(
        "as_of", F.col("first_date")
    )
    best_services = select_best_services(
        requested_legs,
        materialize_as_table(compute_daily_service_stats(history, requested_legs)),
        cancellation_minutes,
    )
    return pivot_legs(requests, best_services, RECOMMENDATION_COLUMNS).withColumn(
        "expected_delay", F.col("first_expected_delay") + F.col("second_expected_delay")
    )


def backtest_recommendations(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Evaluate start-of-month recommendations against that month's actuals, per travel month and leg."""
    requested_legs = get_requested_legs(requests).withColumn(
        "as_of", F.trunc("first_date", "month")
    )
    daily_stats = materialize_as_table(
        compute_daily_service_stats(history, requested_legs)
    )
    join_keys = [*ROUTE_LEG_KEY, "as_of"]
    service_stats = (
        filter_not_null(daily_stats, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY, *SERVICE_KEY, F.col("month").alias("as_of"))
        .agg(_latest_planned_time(), *_sum_columns(*STAT_COLUMNS))
        .withColumn("leg", classify_leg(F.col("planned_time")))
    )
    avg_delay = mean_delay("minutes", "arrivals")
    cancel_rate = 1 - F.col("arrivals") / F.col("flights")
    route_stats = service_stats.groupBy(*join_keys).agg(*_sum_columns(*STAT_COLUMNS))
    route_stats = route_stats.select(
        *join_keys, avg_delay.alias("route_delay"), cancel_rate.alias("route_cancelled")
    )
    has_flights = F.isnotnull("flights")
    has_arrivals = F.col("arrivals") > 0
    return (
        select_best_services(requested_legs, daily_stats)
        .drop(*STAT_COLUMNS)
        .join(route_stats, join_keys)
        .join(service_stats, [*join_keys, *SERVICE_KEY], "left")
        .groupBy(F.col("as_of").alias("travel_month"), "leg")
        .agg(
            F.count("*").alias("recommended"),
            F.count_if(has_arrivals).alias("flown"),
            F.avg(F.when(has_arrivals, F.col("expected_delay"))).alias(
                "expected_delay"
            ),
            F.avg(avg_delay).alias("actual_delay"),
            F.avg(F.when(has_arrivals, F.col("route_delay"))).alias("route_delay"),
            F.avg(cancel_rate).alias("actual_cancelled"),
            F.avg(F.when(has_flights, F.col("route_cancelled"))).alias(
                "route_cancelled"
            ),
        )
    )


def recommend_trip_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a carrier and flight number for each leg of an upcoming trip.

    Returns one row per request. Each leg has the service, its planned time, the number of past flights
    behind the estimate, the expected delay and the probability of cancellation or diversion.
    `status` is 'ok', or indicates that the request is invalid or which leg has no known service.
    """
    return recommend(
        read_requests(spark, data_dir), read_table(spark, data_dir, "flight_history")
    )


def backtest_trip_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest `recommend_trip_flights` on requests whose travel month is covered by the history.

    Of the `recommended` legs, `flown` counts those whose service had an arrival that month. For those,
    `actual_delay` is compared with `expected_delay` and with `route_delay`, the baseline for a random
    flight on the same route and half of the day. Only reported delays are averaged; the rates of flights
    that did not arrive are returned separately as `actual_cancelled` and `route_cancelled`.
    """
    return backtest_recommendations(
        read_requests(spark, data_dir), read_table(spark, data_dir, "flight_history")
    )
