from collections import Counter
from datetime import date
from itertools import product
from random import Random
from statistics import mean

import pytest

from skylag.plans.confidence import carrier_rank_confidence, rank_chances
from tests.support import make_history_df, rows


def test_rank_probabilities_approximate_exact_bootstrap_and_ignore_row_order(spark):
    rng = Random(1)
    days = [date(2023, 1, day) for day in range(1, 5)]
    flights = [
        {
            "flight_date": rng.choice(days),
            "carrier": f"C{i % 14}",
            "dep_delay": rng.choice([0, 0, 5, 20]),
        }
        for i in range(40)
    ]
    first_counts, top_counts = Counter(), Counter()
    for sampled_days in product(days, repeat=len(days)):
        resample = [
            flight
            for day in sampled_days
            for flight in flights
            if flight["flight_date"] == day
        ]
        means = sorted(
            (
                mean(
                    flight["dep_delay"]
                    for flight in resample
                    if flight["carrier"] == carrier
                ),
                carrier,
            )
            for carrier in {flight["carrier"] for flight in resample}
        )
        first_counts[means[0][1]] += 1
        top_counts.update(carrier for _, carrier in means[:10])

    actual = rows(rank_chances(make_history_df(spark, flights)))
    assert len(actual) == 14
    for _, carrier, _, _, *probabilities in actual:
        assert probabilities == pytest.approx(
            [first_counts[carrier] / 256, top_counts[carrier] / 256], abs=0.04
        )
    assert rows(rank_chances(make_history_df(spark, reversed(flights)))) == actual


def test_first_rank_probabilities_sum_to_one_per_origin(spark, data_dir):
    prob_sums = Counter()
    for origin, _, flight_count, delay, first_prob, top_prob in rows(
        carrier_rank_confidence(spark, data_dir)
    ):
        assert flight_count > 0 and delay >= 0 and 0 <= first_prob <= top_prob <= 1
        prob_sums[origin] += first_prob
    assert list(prob_sums.values()) == pytest.approx([1] * len(prob_sums))
