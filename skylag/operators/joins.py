"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.session import get_shuffle_partitions
from skylag.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16
MAX_PRUNING_RANGES = 512
MAX_PRUNING_VALUES = 100


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a DataFrame of scalar columns and add a broadcast hint only if it fits in `max_bytes`.

    Spark overestimates the size of an aggregate, and by the time runtime statistics are available it
    has already shuffled the large side. An input that does not fit uses a regular shuffle join.
    """
    return broadcast_if_fits(materialize(df), max_bytes)


def broadcast_if_fits(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Like `broadcast_if_small`, but without materializing. Use for inputs that are cheap to compute twice."""
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_bytes, F.lit(BYTES_PER_FIELD * len(df.columns)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Both sides are salted to split each key's matches into tiles of about `tile_rows` by `tile_rows`,
    each with its own join key. A key with few rows fits in one tile and is not replicated. Both inputs
    are read more than once.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    band_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / tile_rows).alias("_left_bands"),
        F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_right_bands"),
    )
    skewed_keys = band_counts.filter(F.greatest("_left_bands", "_right_bands") > 1)
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    skewed_keys = broadcast_if_small(skewed_keys)
    salted_keys = [*keys, "_left_band", "_right_band"]

    def add_salt(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        """Hash each row into one band (salt bucket) of its own side, and replicate it to every band of the other."""
        own_bands, other_bands = (
            F.greatest(f"{band_col}s", F.lit(1)) for band_col in (own_col, other_col)
        )
        salted = df.join(skewed_keys, list(keys), "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), own_bands).alias(own_col),
            F.explode(F.sequence(F.lit(0), other_bands - 1)).alias(other_col),
        )
        # Fix the partition count, or AQE would coalesce many tiles into one task because their input is small.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)

    joined = add_salt(left, "_left_band", "_right_band").join(
        add_salt(right, "_right_band", "_left_band"), salted_keys
    )
    return joined.drop("_left_band", "_right_band")


def prune_by_ranges(
    table: DataFrame,
    batch: DataFrame,
    column: str,
    bucket: Column,
    max_ranges: int = MAX_PRUNING_RANGES,
) -> DataFrame:
    """Filter a large table to rows that may match a small batch on a numeric or date `column`.

    The batch is summarised as one min/max range per value of `bucket`, so an outlier does not widen
    the other ranges. The ranges are pushed down to the Parquet scan for data skipping. If the batch
    spans more than `max_ranges` buckets, the table is scanned and semi-joined with the buckets instead.
    """
    # Collect the bounds as strings, because not every date round-trips through Python.
    bounds = batch.groupBy(bucket.alias("_block")).agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    )
    ranges = bounds.drop("_block").take(max_ranges + 1)
    if len(ranges) > max_ranges:
        return table.join(
            broadcast_if_small(bounds.select("_block")),
            bucket == F.col("_block"),
            "left_semi",
        )
    dtype = batch.schema[column].dataType.simpleString()
    predicates = [
        f"`{column}` BETWEEN {dtype}('{low}') AND {dtype}('{high}')"
        for low, high in ranges
        if low is not None
    ]
    return table.filter(" OR ".join(predicates) or "false")


def prune_by_values(
    table: DataFrame,
    lookup: DataFrame,
    columns: Sequence[str],
    max_values: int = MAX_PRUNING_VALUES,
) -> DataFrame:
    """Filter a large table to a superset of the rows that match `lookup` on string or date `columns`.

    The lookup values are pushed down as literals, so the scan skips partitions and row groups without them.
    With more than `max_values` distinct combinations, only each column's min and max are pushed down.
    """

    def to_literals(name: str, values: Iterable[str | None]) -> list[Column]:
        return [F.lit(value).cast(table.schema[name].dataType) for value in values]

    # Collect the values as strings, because not every date round-trips through Python.
    distinct_rows = (
        lookup.select(*(F.col(name).cast("string") for name in columns))
        .distinct()
        .take(max_values + 1)
    )
    if len(distinct_rows) <= max_values:
        predicates = [
            F.col(name).isin(to_literals(name, {row[name] for row in distinct_rows}))
            for name in columns
        ]
    else:
        bounds = lookup.agg(
            *(
                F.array(F.min(name), F.max(name)).cast("array<string>")
                for name in columns
            )
        ).first()
        predicates = [
            F.col(name).between(*to_literals(name, min_max))
            for name, min_max in zip(columns, bounds)
        ]
    return table.filter(reduce(operator.and_, predicates))
