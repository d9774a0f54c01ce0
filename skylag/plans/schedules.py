"""Schedule analysis: timetables, missed connections and rebooking of cancelled flights.

Timestamps are epoch minutes in local time; time zones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.dates import (
    MINUTES_PER_DAY,
    to_hhmm,
    minute_of_day,
    to_epoch_minutes,
    scheduled_minute,
)
from skylag.operators.filters import filter_not_null
from skylag.operators.merges import keep_last
from skylag.operators.ranges import count_in_ranges
from skylag.operators.skew import salted_join
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.flight_lines import LineRule, field, filter_valid
from skylag.sources.tables import read_table
from skylag.workspace import materialize_as_table

SERVICE_KEY = ("carrier", "flight_no", "origin", "dest")
ROUTE_KEY = ("origin", "dest")

# Indexes of two flight line fields that only these jobs read.
ARRIVAL_TIME, PLANNED_TIME = 7, 9

TIMETABLE = Table(
    "timetable",
    "carrier string, flight_no bigint, origin string, dest string, valid_from date, valid_to date, planned_time int, "
    "days_flown bigint, weekdays string",
    key=(*SERVICE_KEY, "valid_from"),
)


def build_timetable(history: DataFrame) -> DataFrame:
    """Return one row per service and period with an unchanged scheduled departure time.

    Flights are deduplicated to one row per service and day before the window functions run.
    """
    scheduled = history.withColumn(
        "planned_time", to_hhmm(scheduled_minute(F.col("dep_time"), F.col("dep_delay")))
    )
    required_cols = [*SERVICE_KEY, "flight_date", "planned_time"]
    daily = keep_last("record_id")(
        filter_not_null(scheduled, *required_cols).select(*required_cols, "record_id"),
        [*SERVICE_KEY, "flight_date"],
    )
    service_window = Window.partitionBy(*SERVICE_KEY).orderBy("flight_date")
    weekday = (F.weekday("flight_date") + 1).cast("string")
    return (
        daily.withColumn(
            "retimed",
            F.col("planned_time") != F.lag("planned_time").over(service_window),
        )
        .withColumn("period", F.count_if("retimed").over(service_window))
        .groupBy(*SERVICE_KEY, "period", "planned_time")
        .agg(
            F.min("flight_date").alias("valid_from"),
            F.max("flight_date").alias("valid_to"),
            F.count("*").alias("days_flown"),
            F.array_join(F.sort_array(F.collect_set(weekday)), "").alias("weekdays"),
        )
    )


def _parse_time_field(position: int) -> Column:
    text = F.get("fields", position)
    return minute_of_day(F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int")))


def _parse_delay_field(name: str) -> Column:
    return F.when(
        field(name).rlike(r"\A-?[0-9]{1,9}\z"), field(name).try_cast("bigint")
    )


def _get_scheduled_flights(lines: DataFrame) -> DataFrame:
    """Return parsed lines with a valid date and scheduled time, adding the `planned` departure in epoch minutes."""
    flights = filter_valid(LineRule("dep_delay", needs_date=True).parse(lines))
    return filter_not_null(
        flights.withColumn(
            "planned", to_epoch_minutes("flight_date", _parse_time_field(PLANNED_TIME))
        ),
        "planned",
    )


def count_missed_connections(
    lines: DataFrame, min_layover: int = 30, max_layover: int = 180
) -> DataFrame:
    """Count scheduled connections, and those missed due to delays, per stopover airport and day.

    A connection has a scheduled layover of `min_layover` to `max_layover` minutes. To avoid a pairwise join,
    all onward flights are counted and those returning to the inbound flight's origin are subtracted.
    """
    if max_layover < min_layover:
        raise ValueError("the longest time to change is less than the shortest")
    delays = {name: _parse_delay_field(name) for name in ("arr_delay", "dep_delay")}
    scheduled_duration = (
        F.pmod(
            _parse_time_field(ARRIVAL_TIME) - F.col("arr_delay") - F.col("planned") - 1,
            MINUTES_PER_DAY,
        )
        + 1
    )
    scheduled = (
        _get_scheduled_flights(lines)
        .withColumns(delays)
        .withColumn("due", F.col("planned") + scheduled_duration)
    )
    flights = filter_not_null(scheduled, "due", "dep_delay").select(
        "flight_date", *ROUTE_KEY, "planned", "due", *delays
    )
    flights = materialize_as_table(flights)

    inbound = flights.select(
        F.col("dest").alias("stopover"),
        F.col("origin").alias("far_end"),
        "flight_date",
        (F.col("due") + min_layover).alias("start"),
        (F.col("due") + F.col("arr_delay") + min_layover).alias("limit"),
        F.lit(1).alias("weight"),
    )
    onward = flights.select(
        F.col("origin").alias("stopover"),
        F.col("dest").alias("far_end"),
        F.col("planned").alias("at"),
        (F.col("planned") + F.col("dep_delay")).alias("value"),
    )
    range_width = max_layover - min_layover + 1
    counts = count_in_ranges(
        inbound,
        onward,
        ["stopover"],
        range_width,
        ["stopover", "flight_date"],
        unless_same="far_end",
    )
    return counts.filter("pairs > 0").withColumnsRenamed(
        {"pairs": "connections", "below": "missed"}
    )


def find_rebookings(lines: DataFrame) -> DataFrame:
    """Find the next departure on the same route for each cancelled flight.

    Departures and cancellations are pre-aggregated to one row per route and minute before the window function runs.
    """
    is_cancelled = field("dep_time") == ""
    slot_key = [*ROUTE_KEY, "moment"]
    event_time = F.col("planned") + F.when(is_cancelled, 0).otherwise(
        F.zeroifnull(_parse_delay_field("dep_delay"))
    )
    flight_cols = ["file_name", "line_no", "flight_date", *ROUTE_KEY]
    flights = materialize_as_table(
        _get_scheduled_flights(lines).select(
            *flight_cols, event_time.alias("moment"), is_cancelled.alias("cancelled")
        )
    )
    departure = F.when(~F.col("cancelled"), F.struct("moment", "file_name", "line_no"))
    next_departures = (
        flights.groupBy(*slot_key)
        .agg(F.min(departure).alias("first"), F.count_if("cancelled").alias("size"))
        .select(
            *slot_key,
            "size",
            F.min("first")
            .over(Window.partitionBy(*ROUTE_KEY).orderBy(F.desc("moment")))
            .alias("next"),
        )
        .filter("size > 0")
    )
    return salted_join(
        flights.filter("cancelled"), materialize_as_table(next_departures), slot_key
    ).select(
        *flight_cols,
        F.col("next.file_name").alias("next_file_name"),
        F.col("next.line_no").alias("next_line_no"),
        (F.col("next.moment") - F.col("moment")).alias("wait_minutes"),
    )


def derive_flight_timetable(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Derive each service's scheduled departure times, validity periods and operating days from flight history.

    The scheduled time is the actual time minus the delay, and a new row starts whenever it changes. `weekdays`
    has one digit per operating day (1 = Monday). The result is saved to the `timetable` table.
    """
    return (store or Store.scratch(spark)).save(
        TIMETABLE, build_timetable(read_table(spark, data_dir, "flight_history"))
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airport and day.

    A connection has a scheduled layover of 30 to 180 minutes and does not return to the traveller's origin.
    It is missed if delays cut the layover to under 30 minutes. Use `count_missed_connections` for other limits.
    """
    return count_missed_connections(read_table(spark, data_dir, "flight_files"))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passenger wait time for each cancelled flight, which the rankings do not count as a delay.

    Passengers are rebooked on the first flight of any carrier that actually departed on their route at or after
    their scheduled time. That flight is identified by file name and line number, which are null if there is none.
    """
    return find_rebookings(read_table(spark, data_dir, "flight_files"))
