"""Evaluate the forecasting models on held-out flights."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from skylag.operators.indicators import fit_indicator_model
from skylag.plans import forecasts
from skylag.sources.tables import read_table
from tests.support import assert_tables_equal, make_history_df, rows

KEY = ["origin", "dest", "carrier"]


def split_train_test(flights):
    return [
        df.toArrow().to_pandas()
        for df in forecasts.split_history(flights, forecasts.DEFAULT_CUTOFF)
    ]


def log_loss(is_late, probability):
    return -np.log(np.where(is_late, probability, 1 - probability)).mean()


def auc(is_late, score):
    return (score.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()


def overwrite_post_cutoff_delays(flights):
    is_holdout = F.col("flight_date") >= forecasts.DEFAULT_CUTOFF
    return flights.withColumns(
        {
            name: F.when(is_holdout, 500).otherwise(F.col(name))
            for name in ("arr_delay", "dep_delay")
        }
    )


def generate_random_flights(spark, size, num_carriers, delay_fn):
    """Generate two years of synthetic flights between 20 airports, with arrival delays from `delay_fn`."""
    rng = np.random.default_rng(7)
    codes = {
        name: rng.integers(count, size=size)
        for name, count in zip(KEY, (20, 20, num_carriers))
    }
    flights = pd.DataFrame(
        {
            "day": rng.integers(730, size=size),
            "hour": rng.integers(6, 20, size=size),
            **codes,
        }
    )
    flights["arr_delay"] = delay_fn(flights, rng).astype(int)
    return spark.createDataFrame(
        pa.table(flights.reset_index(names="record_id"))
    ).selectExpr(
        "record_id",
        "date'2022-01-01' + int(day) AS flight_date",
        "int(hour * 100) AS dep_time",
        "arr_delay",
        *(f"string({name})" for name in KEY),
    )


def one_carrier_owns_the_night(flights, draw):
    is_night = flights.carrier == 0
    flights.loc[is_night, "hour"] = draw.integers(20, 24, size=is_night.sum())
    return 30 * (draw.random(len(flights)) < np.where(is_night, 0.45, 0.15))


def carriers_differ_in_their_tails(flights, draw):
    return (draw.random(len(flights)) < 0.25) * draw.exponential(
        40 + 40 * flights.carrier
    )


def one_cell_has_a_third(flights, draw):
    is_hot_key = flights.index % 3 == 0
    flights.loc[is_hot_key, [*KEY, "hour"]] = 0, 1, 0, 8
    flights.loc[is_hot_key, "day"] -= flights.day[is_hot_key] % 7
    return (
        draw.random(len(flights)) < np.where(is_hot_key, 0.7, 0.2)
    ) * draw.exponential(60, len(flights))


@pytest.fixture
def flights(request, spark):
    if isinstance(request.param, str):
        return read_table(
            spark, request.getfixturevalue(request.param), "flight_history"
        )
    return generate_random_flights(spark, *request.param)


def parametrize_flight_datasets(*synthetic_cases):
    cases = ["sample_dir", "large_sample_dir", *synthetic_cases]
    case_ids = [case if isinstance(case, str) else case[-1].__name__ for case in cases]
    return pytest.mark.parametrize("flights", cases, ids=case_ids, indirect=True)


@parametrize_flight_datasets(
    (40_000, 8, one_carrier_owns_the_night), (40_000, 8, one_cell_has_a_third)
)
def test_late_model_outperforms_global_and_carrier_baselines(request, flights, store):
    scores = forecasts.backtest_late_model(flights, store).toArrow().to_pandas()
    train, test = split_train_test(flights)
    assert sorted(scores.record_id) == sorted(test.record_id)

    train = train.dropna(subset="arr_delay")
    test = test.merge(scores).dropna(subset="arr_delay")
    y_train = train.arr_delay >= 15
    y_test = test.arr_delay >= 15
    carrier_baseline = test.carrier.map(y_train.groupby(train.carrier).mean()).fillna(
        y_train.mean()
    )
    assert list(test.was_late) == list(y_test)
    assert log_loss(y_test, test.late_chance) < log_loss(y_test, y_train.mean())
    # When carrier is the only signal, a model can beat the per-carrier late rate only by chance.
    margin = 0.01 if one_carrier_owns_the_night.__name__ in request.node.name else 0
    assert auc(y_test, test.late_chance) > auc(y_test, carrier_baseline) - margin

    metrics = store.read(forecasts.LATE_MODEL_METRICS).first()
    assert metrics.log_loss == pytest.approx(log_loss(y_test, test.late_chance))
    assert metrics.auc == pytest.approx(auc(y_test, test.late_chance), abs=1e-3)


def test_late_model_does_not_leak_post_cutoff_outcomes(spark, odd_dir, store):
    flights = read_table(spark, odd_dir, "flight_history")
    original_scores, altered_scores = (
        forecasts.backtest_late_model(df, store).drop("was_late")
        for df in (flights, overwrite_post_cutoff_delays(flights))
    )
    assert_tables_equal(original_scores, altered_scores)


@pytest.mark.parametrize("late_flights", [0, 5])
def test_late_probability_is_strictly_between_zero_and_one(spark, store, late_flights):
    train = [{"flight_date": date(2023, 1, 1), "arr_delay": 99}] * late_flights
    null_flight = dict.fromkeys(["origin", "dest", "carrier", "dep_time", "arr_delay"])
    scores = forecasts.backtest_late_model(
        make_history_df(spark, [null_flight, *train]), store
    )
    ((_, probability, was_late),) = rows(scores)
    assert 0 < probability < 1 and was_late is None


def test_reloaded_model_matches_fitted_model_scores(spark, store):
    train = [
        {"flight_date": date(2023, 1, 1), "carrier": f"C{i % 3}", "arr_delay": i}
        for i in range(20)
    ]
    flights = make_history_df(spark, [*train, {"carrier": "C0"}, {"carrier": "C2"}])
    scores = forecasts.backtest_late_model(flights, store)
    _, test = forecasts.split_history(flights, forecasts.DEFAULT_CUTOFF)
    assert_tables_equal(
        forecasts.score_flights(test, forecasts.load_late_model(store)), scores
    )


def test_fit_raises_when_not_converged(spark):
    examples = spark.range(50).selectExpr(
        "array(string(id % 7), string(id % 5)) AS terms", "sign(id % 3) AS label"
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_indicator_model(LogisticRegression(), examples, most_iterations=1)


@parametrize_flight_datasets(
    (150_000, 6, carriers_differ_in_their_tails), (150_000, 6, one_cell_has_a_third)
)
def test_forecast_mse_is_no_worse_than_best_mean_baseline(flights, store):
    result = (
        forecasts.backtest_forecasts(flights, store)
        .toArrow()
        .to_pandas()
        .set_index(KEY)
        .sort_index()
    )
    train, test = (
        df.dropna(subset=KEY).assign(delay=df.arr_delay.fillna(0).clip(lower=0))
        for df in split_train_test(flights)
    )
    assert result.past_flights.equals(train.groupby(KEY).size())
    assert np.allclose(result.past_avg, train.groupby(KEY).delay.mean())

    test = test.join(result, on=KEY, how="inner")
    baselines = [
        test.past_avg,
        test.carrier.map(train.groupby("carrier").delay.mean()),
        train.delay.mean(),
    ]
    model_mse, *baseline_mses = (
        ((test.delay - forecast) ** 2).mean()
        for forecast in [test.expected_delay, *baselines]
    )
    assert model_mse <= 1.003 * min(baseline_mses)
    assert rows(store.read(forecasts.FORECAST_ERROR)) == [
        pytest.approx((len(test), model_mse, baseline_mses[0]))
    ]


def test_forecasts_are_finite_and_ignore_post_cutoff_flights(spark, data_dir, store):
    result = forecasts.forecast_route_carrier_delay(spark, data_dir)
    assert all(0 <= row[-1] < math.inf for row in rows(result))
    altered = overwrite_post_cutoff_delays(
        read_table(spark, data_dir, "flight_history")
    )
    assert_tables_equal(forecasts.backtest_forecasts(altered, store), result)


def test_single_on_time_flight_does_not_outrank_reliable_carrier(spark):
    good = [{"carrier": "GOOD", "arr_delay": delay} for delay in [0, 0, 0, 20] * 50]
    poor = [
        {"carrier": "POOR", "dest": "CCC", "arr_delay": delay}
        for delay in [0, 80] * 100
    ]
    result = forecasts.forecast_delays(
        make_history_df(spark, [*good, *poor, {"carrier": "POOR"}])
    ).where("dest = 'BBB'")
    forecast_by_carrier = dict(rows(result.select("carrier", "expected_delay")))
    assert forecast_by_carrier["GOOD"] < forecast_by_carrier["POOR"]


def test_forecast_weights_flights_equally_and_does_not_cap_delays(spark):
    flights = [{"flight_date": date(2023, 1, 1), "arr_delay": 600}] * 900 + [
        {"flight_date": date(2023, 2, 1)}
    ] * 100
    result = forecasts.forecast_delays(make_history_df(spark, flights))
    assert rows(result) == [("AAA", "BBB", "C1", 1000, 540, pytest.approx(540))]
