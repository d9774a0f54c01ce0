"""Operators over ordered rows: runs, gaps, overlapping intervals and running totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.ranking import number_rows
from skylag.workspace import materialize

Aggregator = Callable[[Column | str], Column]
"""An aggregate function that can merge its own partial results, such as `F.sum`, `F.min` or `F.max`."""

MICROS_PER_SECOND = 1_000_000


def _aggregate_columns(aggregations: Mapping[str, Aggregator]) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def find_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    condition: Column,
    aggregations: Mapping[str, tuple[Aggregator, Column]],
) -> DataFrame:
    """Return the group columns, `length` and aggregates of each maximal run of rows matching `condition`.

    Matching rows belong to the same run if the same number of non-matching rows precede them. The
    input is range partitioned, so a large group is spread over many tasks. Runs are pre-aggregated
    within each partition, and only those partial aggregates are shuffled again.
    """
    row_position = F.monotonically_increasing_id()
    # The second counter is evaluated for matching rows only, so it skips non-matching rows.
    breaks_before = F.col("_place") - F.when(condition, F.monotonically_increasing_id())
    partial_runs = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns({"_slice": F.spark_partition_id(), "_place": row_position})
        .withColumn("_breaks", breaks_before)
        .groupBy(*group_cols, "_slice", "_breaks")
        .agg(
            F.count("*").alias("length"),
            *(
                agg_func(F.when(condition, value)).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ),
            F.min("_place").alias("_place"),
        )
    )
    # One row per partition, so it is safe to sum in one task and to broadcast.
    break_counts = partial_runs.groupBy("_slice").agg(
        F.sum(F.when(F.isnull("_breaks"), F.col("length")).otherwise(0)).alias("_own")
    )
    offsets = break_counts.select(
        "_slice",
        (F.sum("_own").over(Window.orderBy("_slice")) - F.col("_own")).alias(
            "_earlier"
        ),
    )
    return (
        partial_runs.filter(F.isnotnull("_breaks"))
        .join(F.broadcast(offsets), "_slice")
        .groupBy(*group_cols, (F.col("_earlier") + F.col("_breaks")).alias("_run"))
        .agg(
            *_aggregate_columns(
                {"length": F.sum}
                | {name: agg_func for name, (agg_func, _) in aggregations.items()}
            )
        )
        .drop("_run")
    )


def first_in_run(value: Column | str) -> Column:
    """Return the value from a run's first row. For use as an aggregator in `find_runs`."""
    return F.min_by(value, "_place")


def find_gaps(df: DataFrame, sequence_col: str, context_col: str) -> DataFrame:
    """Find the ranges of missing integers between the minimum and maximum of `sequence_col`.

    Returns first_missing, last_missing and the `context_col` values just `before` and `after` each gap.
    Each number n is treated as the interval [n, n + 1). One aggregation removes the endpoints shared
    by adjacent intervals, so only gap boundaries are sorted.
    """
    endpoints = df.select(
        F.col(context_col).alias("witness"),
        F.posexplode(
            F.array(F.col(sequence_col), F.try_add(sequence_col, F.lit(1)))
        ).alias("is_upper", "at"),
    )
    boundaries = (
        endpoints.filter(F.isnotnull("at"))
        .groupBy("at")
        .agg(
            F.min("is_upper").alias("opens"),
            F.max("is_upper").alias("any_upper"),
            F.min("witness").alias("witness"),
        )
        .filter(F.col("opens") == F.col("any_upper"))
    )
    # The first boundary is the minimum itself; the rest alternate between gap start and gap end.
    return (
        number_rows(boundaries, [], ["at"], "position")
        .groupBy(F.shiftright("position", 1))
        .agg(
            F.min("at").alias("first_missing"),
            F.max("at").alias("next_present"),
            F.min_by("witness", "at").alias("before"),
            F.max_by("witness", "at").alias("after"),
        )
        .filter(F.col("first_missing") < F.col("next_present"))
        .select(
            "first_missing",
            (F.col("next_present") - 1).alias("last_missing"),
            "before",
            "after",
        )
    )


def merge_intervals(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
    aggregations: Mapping[str, Aggregator],
) -> DataFrame:
    """Merge the time intervals in each group that overlap or are at most `max_gap_seconds` apart.

    Intervals that start in the same time bucket of that width always merge and are pre-aggregated,
    so the window processes only a few rows per day regardless of group size.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    agg_exprs = _aggregate_columns({start_col: F.min, end_col: F.max, **aggregations})
    time_bucket = F.floor(F.unix_seconds(start_col) / max_gap_seconds)
    window = Window.partitionBy(*group_cols).orderBy(start_col)
    max_prior_end = F.max(F.unix_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*group_cols, time_bucket.alias("_stretch"))
        .agg(*agg_exprs)
        .withColumn("_apart", F.unix_micros(start_col) - max_prior_end > max_gap_micros)
        .withColumn("_span", F.count_if("_apart").over(window))
        .groupBy(*group_cols, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def running_totals(
    totals: DataFrame, key_col: str, period: str, measures: Sequence[str]
) -> DataFrame:
    """Compute cumulative totals per key, forward-filling later periods in which the key has no row.

    `totals` must have one row per key and period, and is read twice. Periods must be dates, which
    bounds the size of each window. The result has each measure for the period itself and, as
    MEASURE_to_date, its cumulative sum through that period.
    """
    calendar = totals.select(period).distinct()
    period_window = Window.orderBy(period)
    calendar = calendar.withColumns(
        {
            "_step": F.row_number().over(period_window),
            "_steps": F.count("*").over(
                period_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    key_window = Window.partitionBy(key_col).orderBy("_step")
    cumulative_totals = totals.join(calendar, period).select(
        key_col,
        *measures,
        *(F.sum(name).over(key_window).alias(f"{name}_to_date") for name in measures),
        F.col("_step").alias("_from"),
        F.coalesce(F.lead("_step").over(key_window) - 1, "_steps").alias("_until"),
    )
    is_source_period = F.col("_step") == F.col("_from")
    return (
        cumulative_totals.withColumn("_step", F.explode(F.sequence("_from", "_until")))
        .withColumns(
            {
                name: F.when(is_source_period, F.col(name)).otherwise(0)
                for name in measures
            }
        )
        .join(calendar, "_step")
        .drop("_step", "_steps", "_from", "_until")
    )
