"""Date and time expressions. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

# Labels for day numbers 1 to 7, and the fallback for out-of-range values.
DAY_NAMES = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")
INVALID_DAY = "INV"

UNKNOWN_MONTH = "unknown"
# SQL expression that formats `flight_date` (date or string) as YYYY-MM.
FLIGHT_MONTH = f"coalesce(date_format(try_cast(flight_date AS date), 'yyyy-MM'), '{UNKNOWN_MONTH}')"

SECONDS_PER_HOUR = 3600
MINUTES_PER_DAY = 1440


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def us_date(text: Column) -> Column:
    """Parse an M/D/YYYY date with a one- or two-digit month and day, returning null if invalid."""
    return F.when(
        text.rlike(US_DATE),
        F.regexp_replace(text, US_DATE, "$3-$1-$2").try_cast("date"),
    )


def day_name(day_number: Column, labels: Sequence[str] = DAY_NAMES) -> Column:
    """Return the label for a 1-based day number."""
    label = F.element_at(F.lit(list(labels)), day_number.cast("int"))
    return F.when(day_number.between(1, len(labels)), label).otherwise(INVALID_DAY)


def month_label(date: Column | str) -> Column:
    """Format a date as YYYY-MM, returning 'unknown' for null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def _periods_since_epoch(timestamp: Column | str, hours: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (hours * SECONDS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_periods_since_epoch(timestamp, 24).cast("int"))


def period_start(timestamp: Column | str, hours: int) -> Column:
    """Floor a timestamp to the start of its `hours`-hour tumbling window, aligned to the epoch (midnight UTC)."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, hours) * (hours * SECONDS_PER_HOUR)
    )


def minute_of_day(hhmm: Column) -> Column:
    """Convert an HHMM time (0 to 2400) to minutes since midnight. 2400 maps to 0 and invalid times to null."""
    is_valid_time = hhmm.between(0, 2400) & (hhmm % 100 < 60)
    return F.when(
        is_valid_time, (F.floor(hhmm / 100) * 60 + hhmm % 100) % MINUTES_PER_DAY
    )


def hour_of_day(hhmm: Column) -> Column:
    """Extract the hour (0 to 23) from an HHMM time, returning null if invalid."""
    return F.floor(minute_of_day(hhmm) / 60).cast("int")


def scheduled_minute(actual_hhmm: Column, delay: Column) -> Column:
    """Derive the scheduled minute of the day from the actual time and the delay in minutes."""
    return F.pmod(
        minute_of_day(actual_hhmm) - delay % MINUTES_PER_DAY, F.lit(MINUTES_PER_DAY)
    )


def to_epoch_minutes(date: Column | str, minute: Column) -> Column:
    """Convert a date and a minute of the day to minutes since the Unix epoch."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY + minute


def to_hhmm(total_minutes: Column) -> Column:
    """Convert epoch minutes or minutes since midnight to an HHMM time."""
    minute = F.pmod(total_minutes, F.lit(MINUTES_PER_DAY))
    return (F.floor(minute / 60) * 100 + minute % 60).cast("int")
