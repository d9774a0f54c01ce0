"""Delay metrics. Negative and null delays are treated as zero, and those flights are still counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_THRESHOLD_MINUTES = 15

# Data type for persisted delay sums. Wide enough to avoid overflow even if every flight reports the maximum bigint.
EXACT_SUM_TYPE = "decimal(38)"


def minutes_late(delay: Column | str) -> Column:
    """Return the delay with null and negative values replaced by 0."""
    return F.greatest(delay, F.lit(0))


def sum_delay_minutes(delay: Column) -> Column:
    """Sum delay minutes as doubles, for use only in computing a mean.

    Doubles add integers exactly up to 2**53, so the result is independent of row order, and an
    extreme outlier cannot overflow the sum.
    """
    return F.sum(delay.cast("double"))


def to_exact_sum_type(delay_col: str) -> Column:
    """Cast a delay column to the decimal type used for persisted sums."""
    return F.col(delay_col).cast(EXACT_SUM_TYPE).alias(delay_col)


def try_cast_bigint(sum_col: str) -> Column:
    """Cast a persisted sum to bigint, returning null on overflow."""
    return F.col(sum_col).try_cast("bigint").alias(sum_col)


def mean_delay(minutes: Column | str, flight_count: Column | str) -> Column:
    """Return the mean delay in minutes per flight, or null if either input is null or the flight count is zero."""
    return F.try_divide(
        (F.col(minutes) if isinstance(minutes, str) else minutes).cast("double"),
        flight_count,
    )


def delay_aggregates(delay: Column | str) -> list[Column]:
    """Return flight count and total delay aggregates, which can be rolled up to mean delays at any coarser grain."""
    return [
        F.count("*").alias("flights"),
        sum_delay_minutes(minutes_late(delay)).alias("minutes"),
    ]
