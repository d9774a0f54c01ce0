"""Top-k selection and full rankings. `order` should break all ties, except between identical rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.sizes import ROWS_PER_TASK, groups_within_limit
from skylag.workspace import materialize, materialize_as_table

DEFAULT_TOP_K = 10


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits at most `k` rows; only the final `k` are ranked."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Spark limits each group to `k` rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "rank",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a one-based bigint row number within each group, for groups of any size. `group_cols` may be empty.

    A window sorts a whole group in one task, so it is used only if no group exceeds `rows_per_task`.
    The input is computed once.
    """
    df = materialize(df)
    if groups_within_limit(df, group_cols, rows_per_task):
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order))
            .cast("bigint"),
        )
    return _number_rows_by_range_partition(df, group_cols, order, output_col)


def _number_rows_by_range_partition(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number rows using evenly sized range partitions that ignore group boundaries.

    A row's number is its position within its group and partition, plus its group's row count in earlier partitions.
    """
    sort_key = [*group_cols, *order]
    indexed = materialize_as_table(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_span", F.struct(*group_cols, "_slice"))
    span_stats = indexed.groupBy("_span").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    running_window = Window.partitionBy(
        *(f"_span.{column}" for column in group_cols)
    ).orderBy("_span._slice")
    offsets = span_stats.select(
        "_span",
        (F.sum("_rows").over(running_window) - F.col("_last_place")).alias("_shift"),
    )
    return indexed.join(offsets, "_span").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
