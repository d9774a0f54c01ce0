"""Label model that estimates the accuracy of labeling rules from their agreement, without ground-truth labels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each rule starts with PRIOR_VOTES pseudo-votes at PRIOR_ACCURACY, which stabilizes the estimate for rules that rarely
# vote. Accuracies are clamped so that no rule is treated as worse than random or as always correct.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
LEAST_ACCURACY, MOST_ACCURACY = 0.5, 0.999
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Class prior (`good_share`) and per-rule accuracies. Rules are assumed to be conditionally independent."""

    good_share: float
    accuracies: Mapping[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given a struct of votes by rule: 1 good, -1 bad, 0 abstain."""
        evidence = (
            votes[rule] * _logit(accuracy) for rule, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(_logit(self.good_share)))))

    def chance(self, votes: Sequence[int]) -> float:
        evidence = (
            vote * _logit(accuracy)
            for vote, accuracy in zip(votes, self.accuracies.values())
            if vote
        )
        return 1 / (1 + math.exp(-sum(evidence, _logit(self.good_share))))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Run expectation-maximization to convergence on all rows of a DataFrame with one vote column per rule.

    Spark aggregates the rows to a count per vote pattern. These counts are sufficient statistics, so at most
    3 ** (number of rules) rows are collected to the driver, regardless of the input size.
    """
    pattern_counts = sorted(
        (tuple(pattern), count)
        for *pattern, count in votes.groupBy(*votes.columns).count().collect()
    )
    model = LabelModel(0.5, dict.fromkeys(votes.columns, PRIOR_ACCURACY))
    while True:
        previous, model = model, _em_step(model, pattern_counts)
        deltas = [
            model.accuracies[rule] - accuracy
            for rule, accuracy in previous.accuracies.items()
        ]
        if max(map(abs, [*deltas, model.good_share - previous.good_share])) < TOLERANCE:
            return model


def _em_step(
    model: LabelModel, pattern_counts: list[tuple[tuple[int, ...], int]]
) -> LabelModel:
    posteriors = [
        (votes, count, model.chance(votes)) for votes, count in pattern_counts
    ]
    accuracies = {}
    for i, rule in enumerate(model.accuracies):
        rule_votes = [
            (count, p_good if votes[i] > 0 else 1 - p_good)
            for votes, count, p_good in posteriors
            if votes[i]
        ]
        expected_correct = (
            sum(count * p_correct for count, p_correct in rule_votes)
            + PRIOR_ACCURACY * PRIOR_VOTES
        )
        accuracy = expected_correct / (
            sum(count for count, _ in rule_votes) + PRIOR_VOTES
        )
        accuracies[rule] = min(max(accuracy, LEAST_ACCURACY), MOST_ACCURACY)
    expected_good = sum(count * p_good for _, count, p_good in posteriors)
    return LabelModel(
        (expected_good + PRIOR_VOTES / 2)
        / (sum(count for _, count in pattern_counts) + PRIOR_VOTES),
        accuracies,
    )
