"""Percentiles, frequent keys and samples for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's `size` and its nearest-rank percentiles, in columns named pNN.

    Uses a histogram, so the cost per group scales with its number of distinct values.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    group_window = Window.partitionBy(*group_cols)
    histogram = histogram.withColumns(
        {
            "_up_to": F.sum("_rows").over(group_window.orderBy(value_col)),
            "size": F.sum("_rows").over(group_window),
        }
    )

    def build_percentile_expr(percent: int) -> Column:
        reaches_percentile = F.col("_up_to") * 100 >= F.col("size") * percent
        return F.min(F.when(reaches_percentile, F.col(value_col))).alias(f"p{percent}")

    return histogram.groupBy(*group_cols, "size").agg(
        *map(build_percentile_expr, percents)
    )


def frequent_keys(
    counts: DataFrame, key_cols: Sequence[str], count_col: str, capacity: int
) -> DataFrame:
    """Reduce counts, or existing summaries, to a Misra-Gries summary of at most `capacity` keys.

    Regardless of merge order, a key is undercounted by at most the total of all counts
    divided by capacity + 1 (Agarwal et al., "Mergeable Summaries", 2012).
    """
    sort_cols = [F.desc(count_col), *key_cols]
    top_keys = (
        counts.groupBy(*key_cols)
        .agg(F.sum(count_col).alias(count_col))
        .orderBy(*sort_cols)
        .limit(capacity + 1)
    )
    global_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value(count_col, capacity + 1).over(global_window), F.lit(0)
    )
    return top_keys.withColumn(count_col, F.col(count_col) - decrement).filter(
        F.col(count_col) > 0
    )


def sample_per_group(
    df: DataFrame,
    group_col: str,
    id_col: str,
    quota: Callable[[Column], Column],
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Sample exactly `quota(group size)` rows from each group, and add the group's size as `group_size`.

    Selects the rows with the smallest hashes of `id_col`, so the sample is independent of row order.
    Rows are bucketed by their leading hash bits, and the bucket counts determine how many to take from
    each. Only contributing buckets are shuffled, each as its own window partition.
    """
    row_hash = F.xxhash64(F.lit(seed), id_col)
    bucket_cols = [group_col, "_bucket"]
    hashed = df.withColumns(
        {"_draw": row_hash, "_bucket": F.shiftright(row_hash, 64 - bucket_bits)}
    )
    group_window = Window.partitionBy(group_col)
    bucket_offset = F.sum("count").over(group_window.orderBy("_bucket")) - F.col(
        "count"
    )
    bucket_quotas = (
        hashed.groupBy(*bucket_cols)
        .count()
        .withColumn("group_size", F.sum("count").over(group_window))
        .select(
            *bucket_cols,
            "group_size",
            (quota(F.col("group_size")) - bucket_offset).alias("_room"),
        )
        .filter(F.col("_room") > 0)
    )
    return (
        hashed.join(broadcast_if_small(bucket_quotas), bucket_cols)
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*bucket_cols).orderBy("_draw", id_col)
            ),
        )
        .filter(F.col("_place") <= F.col("_room"))
        .select(*df.columns, "group_size")
    )
