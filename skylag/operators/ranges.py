"""Count the matches of a range join without materializing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import get_shuffle_partitions

# Tree fan-out: each block has 2**PART_BITS parts. More parts mean fewer levels to sort, but more sums per row.
PART_BITS = 4
PARTS = 2**PART_BITS


def count_in_ranges(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    width: int,
    by: Sequence[str],
    unless_same: str | None = None,
) -> DataFrame:
    """Count matching probe-point `pairs`, and those `below` the limit, grouped by the probe columns `by`.

    A point has `at` and `value`. It matches a probe with the same keys if `at` is in the integer range
    [`start`, `start` + `width`), and is below if `value` is less than the probe's `limit`. Each pair is
    weighted by its probe's `weight`, which may be negative. Pairs with equal values in the `unless_same`
    column are excluded. That column and the keys are compared with null-safe equality.

    Positions are split into buckets of size `width`, so a range is one bucket, minus a prefix of it, plus a
    prefix of the next. Each point is shuffled to one bucket and each probe to two; the rest is local to the
    task. The cost is O(distinct rows * log(width)), regardless of the number of pairs.
    """
    match_cols = [*keys, unless_same] if unless_same else keys
    probe_bounds = (
        probes.groupBy(
            *dict.fromkeys([*match_cols, *by]),
            F.col("start").alias("at"),
            F.col("limit").alias("value"),
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn("is_end", F.explode(F.lit([False, True])))
        .withColumn("at", F.col("at") + F.when(F.col("is_end"), width).otherwise(0))
    )
    point_counts = points.groupBy(*match_cols, "at", "value").agg(
        F.count("*").alias("weight")
    )

    offset = F.pmod("at", F.lit(width))
    bucket_start = F.col("at") - offset
    # Rows are exploded after the shuffle, so AQE must not coalesce partitions that look small before that.
    combined = (
        probe_bounds.unionByName(point_counts, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(probes.sparkSession), bucket_start, *keys)
        .withColumns({"stretch": bucket_start, "offset": offset})
    )
    group_cols, weight = ["stretch", *match_cols], F.col("weight")
    if unless_same:
        # Count all pairs, then cancel those that match on `unless_same` by counting them again with negated weight.
        is_same = F.col("agreeing")
        combined = combined.withColumn("agreeing", F.explode(F.lit([False, True])))
        combined = combined.withColumn(unless_same, F.when(is_same, F.col(unless_same)))
        group_cols, weight = [*group_cols, "agreeing"], F.when(
            is_same, -weight
        ).otherwise(weight)
    partial_counts = _count_in_tree_blocks(combined, group_cols, width)
    return partial_counts.groupBy(*by).agg(
        *(F.sum(weight * F.col(name)).alias(name) for name in ("pairs", "below"))
    )


def _count_in_tree_blocks(
    df: DataFrame, group_cols: Sequence[str], width: int
) -> DataFrame:
    """Return each range endpoint's contribution to `pairs` and `below`, with one row per tree level.

    As in a Fenwick tree, a bucket is a block of parts, each of which is a block on the level below. The points
    before an offset are those in the preceding parts of its block on every level. Within a block, running sums
    ordered by value evaluate all probes at once.
    """
    shifts = range(0, max(1, (width - 1).bit_length()), PART_BITS)
    positions = F.posexplode(
        F.array(*(F.shiftright("offset", shift) for shift in reversed(shifts)))
    )
    block_key = [*group_cols, "level", "block"]
    order = ["value", F.asc_nulls_last("is_end")]
    sorted_df = (
        df.select("*", positions.alias("level", "place")).withColumns(
            {
                "block": F.shiftright("place", PART_BITS),
                "part": (F.col("place") % PARTS).cast("int"),
            }
        )
        # Sort explicitly; the window's own sort would also carry the input columns of all its sums.
        .sortWithinPartitions(*block_key, *order)
    )
    is_point = F.isnull("is_end")

    def partial_count(frame_end: int) -> Column:
        window = (
            Window.partitionBy(*block_key)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

        def prefix_count(num_parts: int) -> Column:
            return F.sum(
                F.when(
                    is_point & (F.col("part") < num_parts), F.col("weight")
                ).otherwise(0)
            ).over(window)

        preceding_count = F.get(
            F.array(F.lit(0), *map(prefix_count, range(1, PARTS))), "part"
        )
        bucket_total = F.when(F.col("level") == 0, prefix_count(PARTS)).otherwise(0)
        return F.when(F.col("is_end"), preceding_count).otherwise(
            bucket_total - preceding_count
        )

    counts = sorted_df.withColumns(
        {
            "pairs": partial_count(Window.unboundedFollowing),
            "below": partial_count(Window.currentRow),
        }
    )
    return counts.filter(~is_point & (F.col("pairs") != 0))
