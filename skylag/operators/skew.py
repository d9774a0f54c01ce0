"""Salted operators that join group-level values to rows when group sizes are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import get_shuffle_partitions

ROWS_PER_SALT = 100
MAX_SALTED_GROUPS = 20_000


def with_group_min(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group minimum of `value_col` as `output_col`. Rows with a null in `group_cols` are dropped.

    Each group is salted by value across a third of the shuffle partitions, so a group with a third of the rows
    overloads no task. The window processes only the partial minimum of each salt bucket.
    """
    num_salts = math.ceil(get_shuffle_partitions(df.sparkSession) / 3)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(value_col), F.lit(num_salts)))
    partial_mins = salted.groupBy(*group_cols, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*group_cols))
    )
    return salted.join(group_mins, [*group_cols, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, groups: DataFrame, join_keys: Sequence[str], size_col: str = "size"
) -> DataFrame:
    """Inner join `df` with `groups`, which has one row per key and that key's row count in `df` as `size_col`.

    The largest MAX_SALTED_GROUPS keys are broadcast and their rows salted. Any other key has less than
    1 / MAX_SALTED_GROUPS of the rows. `groups` is read twice, so it should be materialized or a simple aggregate.
    """
    salt_factor = F.least(
        F.ceil(F.col(size_col) / ROWS_PER_SALT),
        F.lit(get_shuffle_partitions(df.sparkSession)),
    )
    large_groups = (
        groups.filter(F.col(size_col) > ROWS_PER_SALT)
        .select(*join_keys, size_col)
        .orderBy(F.desc(size_col), *join_keys)
    )
    hot_keys = F.broadcast(
        large_groups.limit(MAX_SALTED_GROUPS).select(
            *join_keys, salt_factor.alias("_ways")
        )
    )
    num_salts = F.coalesce("_ways", F.lit(1))
    salted = df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated = groups.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*join_keys, "_salt"])
        .drop("_salt")
    )
