"""Merge strategies for rows that share a key. Each is an aggregation, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Merge = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Takes a DataFrame and its key columns. The result must not depend on row order or on earlier merges."""


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge counters by summing every non-key column."""
    return rows.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in key)
    )


def drop_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows, assuming equal keys imply equal rows. Comparing whole rows lets Spark hash instead of sort."""
    return rows.distinct()


def keep_first(*order: str) -> Merge:
    """Return a merge strategy that keeps the first row per key, sorted by `order`."""
    return _keep_one(F.min, order)


def keep_last(*order: str) -> Merge:
    """Return a merge strategy that keeps the last row per key, sorted by `order`."""
    return _keep_one(F.max, order)


def _keep_one(agg_func: Callable[[Column], Column], order: Sequence[str]) -> Merge:
    def merge(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in (*key, *order)]
        return (
            rows.groupBy(*key)
            .agg(agg_func(F.struct(*order, *value_cols)).alias("kept"))
            .select(*key, "kept.*")
        )

    return merge
