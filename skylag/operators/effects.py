"""Additive models of group effects with empirical Bayes shrinkage.

A cell's `score` is a baseline plus the effects of the groups it belongs to, one per level, such as
its carrier and its origin. Effects are fitted by aggregation and applied by joins, so the model scales
to any number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.workspace import materialize_as_table

Level = tuple[str, ...]
"""The grouping columns of one level."""


def with_scores(
    cells: DataFrame, levels: Sequence[Level], baseline: float, variance: float
) -> DataFrame:
    """Add each cell's `score`. Levels are fitted in order, each on the residuals of the previous ones.

    Each cell holds the count and sum of its observations, split into two halves with independent errors:
    `one_count`, `one_sum`, `other_count` and `other_sum`. `variance` is the per-observation variance.
    """
    scored = cells.withColumn("score", F.lit(baseline))
    for level in levels:
        effects = _shrunken_effects(scored, level, variance)
        scored = (
            scored.join(effects, list(level))
            .withColumn("score", F.col("score") + F.col("effect"))
            .drop("effect")
        )
    return scored


def _shrunken_effects(scored: DataFrame, level: Level, variance: float) -> DataFrame:
    """Return each group's mean residual, shrunk by the share of between-group variance that is noise.

    Signal is estimated from the covariance of the two halves' residuals, and noise from their difference.
    Effects stay near 0 for groups with few observations and for uninformative levels. If no group has
    data in both halves, observations are assumed to be independent.
    """
    sum_exprs = [f"sum({half}_count) AS {half}_count" for half in ("one", "other")]
    sum_exprs += [
        f"sum({half}_sum - {half}_count * score) AS {half}_excess"
        for half in ("one", "other")
    ]
    group_stats = materialize_as_table(
        scored.groupBy(*level).agg(*map(F.expr, sum_exprs))
    ).selectExpr(
        *level,
        "one_excess + other_excess AS excess",
        "one_count + other_count AS count",
        "try_divide(one_excess, one_count) AS one",
        "try_divide(other_excess, other_count) AS other",
        "one_count / (one_count + other_count) * other_count AS weight",
    )
    covariance, excess_variance, split_variance = group_stats.agg(
        F.expr("try_divide(sum(weight * one * other), sum(weight))"),
        F.sum(F.col("excess") ** 2 / F.col("count") - variance) / F.sum("count"),
        F.expr("avg(weight * pow(one - other, 2))"),
    ).first()
    signal = max((excess_variance if covariance is None else covariance) or 0.0, 0.0)
    noise = max(split_variance or 0.0, variance)
    return group_stats.select(
        *level,
        (F.col("excess") * signal / (F.col("count") * signal + noise)).alias("effect"),
    )
