"""PageRank computed by iterative joins over weighted edges from `src` to `dst`."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small
from skylag.operators.sizes import estimate_num_partitions
from skylag.workspace import materialize, materialize_as_table

POWER_STEPS_PER_PASS = 12
FLOAT_NOISE = 1e-13


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the `score` of every `node`, normalised to sum to 1, for edges with a `weight`.

    A dangling node distributes its score across all nodes. This only rescales the solution, so that
    score mass is dropped and the result is normalised once at the end. Each pass runs POWER_STEPS_PER_PASS
    power iterations and then extrapolates to their minimum-residual combination, which saves two thirds
    of the iterations (Sidi, "Vector Extrapolation Methods with Applications to Solution of Large Systems
    of Equations and to PageRank Computations", 2008). Stops when another iteration would change no score
    by more than the relative `tolerance`.
    """
    edges = materialize_as_table(edges)
    num_partitions = estimate_num_partitions(edges.count())
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("weight_out"))
    edge_probs = edges.join(out_weights, "src").selectExpr(
        "src AS node", "dst", "weight / weight_out AS share"
    )
    # A self-loop with a null `share` keeps each node, and its scores from earlier iterations, in the result.
    transitions = broadcast_if_small(
        edge_probs.unionByName(
            nodes.withColumn("dst", F.col("node")), allowMissingColumns=True
        )
    )

    step_cols = [f"step_{step}" for step in range(POWER_STEPS_PER_PASS + 1)]
    deltas = [
        f"({after} - {before})" for before, after in zip(step_cols, step_cols[1:])
    ]
    scores = nodes.withColumn("score", F.lit(1.0))
    best_residual = math.inf
    while True:
        history = materialize(
            _run_power_iterations(
                scores.repartition(num_partitions, "node"),
                transitions,
                damping,
                step_cols,
            )
        )
        weights, residual = _min_residual_weights(
            history.coalesce(num_partitions), deltas
        )
        if residual < best_residual / 2:
            best_residual = residual
        else:
            # Extrapolation has stalled; fall back to plain power iteration, which always converges.
            weights = np.eye(len(deltas))[-1]
        score = _weighted_sum(step_cols[1:], weights)
        scores = history.select("node", score.alias("score"))
        if history.filter(
            F.abs(_weighted_sum(deltas, weights)) > tolerance * score
        ).isEmpty():
            return scores.select(
                "node",
                (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("score"),
            )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, damping: float, step_cols: list[str]
) -> DataFrame:
    """Return each node's current score in the first of `step_cols`, and its score after each iteration in the rest."""
    history = scores.toDF("node", step_cols[0])
    for step in range(1, len(step_cols)):
        previous_scores = [
            F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in step_cols[:step]
        ]
        next_score = F.expr(
            f"1 - {damping}D + {damping}D * zeroifnull(sum(share * {step_cols[step - 1]})) AS {step_cols[step]}"
        )
        history = (
            history.join(transitions, "node")
            .groupBy(F.expr("dst AS node"))
            .agg(*previous_scores, next_score)
        )
    return history


def _weighted_sum(terms: list[str], weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(f"{term} * {weight}D" for term, weight in zip(terms, weights))
    )


def _min_residual_weights(
    history: DataFrame, deltas: list[str]
) -> tuple[np.ndarray, float]:
    """Return the weights, summing to 1, that minimize the combined deltas, and the residual sum of squares."""
    dot_products = (
        history.selectExpr(f"array({', '.join(deltas)}) AS changes")
        .selectExpr("changes", "posexplode(changes) AS (step, change)")
        .groupBy("step")
        .agg(
            *(F.expr(f"sum(change * changes[{index}])") for index in range(len(deltas)))
        )
    )
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    for step, *row in dot_products.take(len(deltas)):
        gram_matrix[step] = row
    norms = np.maximum(np.sqrt(gram_matrix.diagonal()), FLOAT_NOISE)
    cosines = gram_matrix / np.outer(norms, norms) + FLOAT_NOISE * np.eye(len(deltas))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum(), 1 / weights.sum()
