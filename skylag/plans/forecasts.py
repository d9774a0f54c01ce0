"""Predictive models, trained on flights before a cutoff date and evaluated on flights from that date on."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.dates import hour_of_day
from skylag.functions.delays import LATE_THRESHOLD_MINUTES, mean_delay, minutes_late
from skylag.operators.effects import with_scores
from skylag.operators.filters import filter_not_null
from skylag.operators.indicators import fit_indicator_model, indicator_terms
from skylag.operators.sizes import estimate_num_partitions
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.flight_lines import CODE_FIELDS
from skylag.sources.tables import read_table
from skylag.workspace import materialize

DEFAULT_CUTOFF = date(2023, 7, 1)

PROBABILITY_EPSILON = 1e-4
ROC_STEPS = 10_000
# Training has converged when the relative change in loss over twenty iterations is below this value.
LOSS_TOLERANCE = 1e-4

# Flight count at which a route-carrier pair's raw mean and the model's forecast are weighted equally.
MIN_FLIGHTS_WITHOUT_SHRINKAGE = 5000

LATE_MODEL_FEATURES = ("hour", "weekday", *CODE_FIELDS)
# Grouping levels whose effects are summed into a forecast, in fitting order.
DELAY_LEVELS = (("carrier",), ("origin",), ("dest",), CODE_FIELDS)

# Points to the folder, stored alongside the tables, that holds the current MLlib pipeline.
LATE_MODEL = Table("late_model", "folder string, cutoff date")
LATE_PREDICTIONS = Table(
    "late_chances", "record_id bigint, late_chance double, was_late boolean"
)
LATE_MODEL_METRICS = Table(
    "late_model_quality",
    "flights bigint, late_share double, log_loss double, auc double",
)
FORECASTS = Table(
    "route_carrier_forecasts",
    "origin string, dest string, carrier string, past_flights bigint, past_avg double, expected_delay double",
    key=CODE_FIELDS,
)
FORECAST_ERROR = Table(
    "forecast_error", "flights bigint, forecast_mse double, past_avg_mse double"
)


def split_history(history: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split flights into a training set (before the cutoff) and a test set (on or after it)."""
    return history.filter(F.col("flight_date") < cutoff), history.filter(
        F.col("flight_date") >= cutoff
    )


def _is_late() -> Column:
    return F.col("arr_delay") >= LATE_THRESHOLD_MINUTES


def _with_time_features(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {"hour": hour_of_day(F.col("dep_time")), "weekday": F.dayofweek("flight_date")}
    )


def train_late_model(flights: DataFrame, l2_penalty: float = 30.0) -> PipelineModel:
    """Train a logistic regression of late arrival on hour, weekday, carrier and airports, all fitted jointly.

    Half of `l2_penalty` times the squared effects is added to the log loss, which shrinks codes with few
    flights towards the base rate. Flights with equal features and label are pre-aggregated into one weighted row.
    """
    # One pseudo-observation per class keeps the odds finite for any training data.
    pseudo_observations = flights.sparkSession.range(2, numPartitions=1).selectExpr(
        "array('')", "double(id)", "1L"
    )
    training_data = materialize(
        _with_time_features(filter_not_null(flights, "arr_delay"))
        .groupBy(*LATE_MODEL_FEATURES, _is_late().cast("double").alias("label"))
        .agg(F.count("*").alias("flights"))
        .select(indicator_terms(*LATE_MODEL_FEATURES), "label", "flights")
        .union(pseudo_observations)
    )
    total_weight, row_count = training_data.agg(F.sum("flights"), F.count("*")).first()
    regression = LogisticRegression(
        weightCol="flights",
        regParam=l2_penalty / total_weight,
        standardization=False,
        tol=LOSS_TOLERANCE,
    )
    return fit_indicator_model(
        regression, training_data.coalesce(estimate_num_partitions(row_count))
    )


def save_late_model(model: PipelineModel, cutoff: date, store: Store) -> None:
    """Save the model to a new folder, and register it as current only after the write succeeds."""
    folder = f"_models/{uuid.uuid4()}"
    model.save(store.path_of(folder))
    metadata = store.spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("folder"), F.lit(cutoff).alias("cutoff")
    )
    store.commit(LATE_MODEL.replace(metadata))


def load_late_model(store: Store) -> PipelineModel:
    return PipelineModel.load(store.path_of(store.read(LATE_MODEL).first().folder))


def score_flights(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each record's late-arrival probability, clipped away from 0 and 1, and its actual outcome if known."""
    raw_probability = vector_to_array(F.col("probability"))[1]
    clipped_probability = F.least(
        F.greatest(raw_probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    scored = model.transform(
        _with_time_features(flights).select(
            "record_id", "arr_delay", indicator_terms(*LATE_MODEL_FEATURES)
        )
    )
    return scored.select(
        "record_id",
        clipped_probability.alias("late_chance"),
        _is_late().alias("was_late"),
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute log loss and ROC AUC for scores with a known outcome. The ROC curve uses ROC_STEPS bins."""
    probability = F.col("late_chance")
    was_late = F.col("was_late")
    score_bins = (
        filter_not_null(scores, "was_late")
        .groupBy(F.floor(probability * ROC_STEPS).alias("step"))
        .agg(
            F.count_if(was_late).alias("late"),
            F.count_if(~was_late).alias("punctual"),
            F.sum(
                -F.log(F.when(was_late, probability).otherwise(1 - probability))
            ).alias("loss"),
        )
        .withColumn(
            "punctual_below",
            F.sum("punctual").over(Window.orderBy("step")) - F.col("punctual") / 2,
        )
    )
    flight_count = F.sum("late") + F.sum("punctual")
    pair_count = F.sum("late").cast("double") * F.sum("punctual")
    return score_bins.agg(
        flight_count.alias("flights"),
        (F.sum("late") / flight_count).alias("late_share"),
        (F.sum("loss") / flight_count).alias("log_loss"),
        F.try_divide(F.sum(F.col("late") * F.col("punctual_below")), pair_count).alias(
            "auc"
        ),
    )


def forecast_delays(flights: DataFrame) -> DataFrame:
    """Forecast arrival delay per route and carrier using empirical Bayes, without trimming or capping outliers.

    The forecast is the global mean plus shrunken effects of carrier, origin, dest and their
    combination. It approaches the group's raw mean as the flight count grows.
    """
    delay = minutes_late("arr_delay").cast("double")
    # Split by odd and even months so correlated flights (same storm, duplicates) stay in the same fold.
    is_odd_month = F.month("flight_date") % 2 == 1
    folds = {"one": is_odd_month, "other": ~is_odd_month}
    group_stats = materialize(
        filter_not_null(flights, *CODE_FIELDS)
        .groupBy(*CODE_FIELDS)
        .agg(
            F.count("*").alias("past_flights"),
            F.avg(delay).alias("past_avg"),
            F.var_pop(delay).alias("variance"),
            *(
                F.count_if(in_fold).alias(f"{name}_count")
                for name, in_fold in folds.items()
            ),
            *(
                F.sum(F.when(in_fold, delay).otherwise(0)).alias(f"{name}_sum")
                for name, in_fold in folds.items()
            ),
        )
    )
    flight_count = F.col("past_flights")
    global_mean, pooled_variance = group_stats.agg(
        mean_delay(F.sum(flight_count * F.col("past_avg")), F.sum(flight_count)),
        F.try_divide(F.sum(flight_count * F.col("variance")), F.sum(flight_count - 1)),
    ).first()
    scored = with_scores(
        group_stats, DELAY_LEVELS, global_mean or 0.0, max(pooled_variance or 0.0, 1.0)
    )
    raw_mean_weight = flight_count / (flight_count + MIN_FLIGHTS_WITHOUT_SHRINKAGE)
    expected_delay = raw_mean_weight * F.col("past_avg") + (
        1 - raw_mean_weight
    ) * F.greatest("score", F.lit(0.0))
    return scored.select(
        *CODE_FIELDS, "past_flights", "past_avg", expected_delay.alias("expected_delay")
    )


def evaluate_forecasts(forecasts: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the mean squared error on `flights` of the forecasts and of the historical-mean baseline."""
    delay = minutes_late("arr_delay")
    actuals = flights.groupBy(*CODE_FIELDS).agg(
        F.count("*").alias("flights"),
        F.avg(delay).alias("mean"),
        F.var_pop(delay).alias("variance"),
    )

    def mean_squared_error(prediction_col: str) -> Column:
        group_mse = F.col("variance") + (F.col("mean") - F.col(prediction_col)) ** 2
        return F.sum(F.col("flights") * group_mse) / F.sum("flights")

    return actuals.join(forecasts, list(CODE_FIELDS)).agg(
        F.sum("flights").alias("flights"),
        mean_squared_error("expected_delay").alias("forecast_mse"),
        mean_squared_error("past_avg").alias("past_avg_mse"),
    )


def backtest_late_model(
    history: DataFrame, store: Store, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on flights before the cutoff, save the model with its test scores and metrics, and return the scores."""
    train_flights, test_flights = split_history(history, cutoff)
    model = train_late_model(train_flights)
    save_late_model(model, cutoff, store)
    scores = store.save(LATE_PREDICTIONS, score_flights(test_flights, model))
    store.commit(LATE_MODEL_METRICS.replace(evaluate_scores(scores)))
    return scores


def backtest_forecasts(
    history: DataFrame, store: Store, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Save and return the forecasts as of the cutoff, and save their error on the test set."""
    train_flights, test_flights = split_history(history, cutoff)
    forecasts = store.save(FORECASTS, forecast_delays(train_flights))
    store.commit(FORECAST_ERROR.replace(evaluate_forecasts(forecasts, test_flights)))
    return forecasts


def predict_late_arrivals(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Predict the probability of arriving 15 or more minutes late for every flight from July 2023 on.

    The model is trained on earlier flights, using only carrier, airports, weekday and hour as features.
    The `late_model` table records its location; `late_model_quality` holds its log loss and ROC AUC on
    the held-out flights.
    """
    return backtest_late_model(
        read_table(spark, data_dir, "flight_history"), store or Store.scratch(spark)
    )


def forecast_route_carrier_delay(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Forecast arrival delay per route and carrier from flights before July 2023.

    `past_avg` is unreliable for small samples, such as a single on-time flight. `expected_delay` relies on
    carrier and airport effects until the route has enough data. The `forecast_error` table
    compares the two on the held-out flights.
    """
    return backtest_forecasts(
        read_table(spark, data_dir, "flight_history"), store or Store.scratch(spark)
    )
