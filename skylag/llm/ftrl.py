"""Sparse multinomial logistic regression trained with FTRL (McMahan et al., 2013), and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = (0.01, 100.0)


class Example(NamedTuple):
    """A sparse vector with unique feature indices, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer.

    `alpha` and `beta` control the per-coordinate learning rate. `l1` and `l2` are the elastic net penalties.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit the weights, one row per feature. Weights whose accumulated gradient never exceeds `l1` are exactly 0."""
        z, sum_squares = np.zeros((2, num_features, num_classes), np.float32)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                prev_squares = sum_squares[indices]
                weights = self._leader(z[indices], prev_squares)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                sum_squares[indices] = new_squares = prev_squares + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_squares) - np.sqrt(prev_squares))
                    / self.alpha
                    * weights
                )
        return self._leader(z, sum_squares)

    def _leader(self, z: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(sum_squares)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, labels are smoothed by one pseudo-example so that a perfectly classified sample does not push
    probabilities to 1. The loss is convex in the inverse temperature, so bisection finds the minimum.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    target = np.sum(
        (1 - smoothing) * logits[np.arange(len(labels)), labels]
        + smoothing * logits.mean(axis=1)
    )
    low, high = TEMPERATURES
    while high / low > 1.0001:
        middle = (low * high) ** 0.5
        is_overconfident = np.sum(softmax(logits / middle) * logits) > target
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
