"""Descriptive models of the flight history: linear regressions, carrier and airport effects, airport clusters."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.delays import delay_aggregates, mean_delay, minutes_late
from skylag.operators.clustering import k_means
from skylag.operators.filters import filter_not_null
from skylag.operators.indicators import fit_indicator_model, indicator_terms
from skylag.operators.ranking import number_rows
from skylag.plans.reports import compute_airport_traffic
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.tables import read_table
from skylag.workspace import materialize

CATEGORICAL_FEATURES = ("carrier", "origin")

# Inclusive departure time range of each bucket.
TIME_OF_DAY_BUCKETS = {
    "morning": (0, 999),
    "midday": (1000, 1399),
    "afternoon": (1400, 1799),
    "evening": (1800, 2400),
}

CLUSTER_CENTRES = Table(
    "cluster_centres",
    "cluster_no int, airports bigint, morning double, midday double, afternoon double, evening double",
    key=("cluster_no",),
)


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def linear_regression_aggs(x: str, y: str) -> dict[str, Column]:
    """Return aggregate expressions for the least-squares regression of y on x. Undefined statistics are null."""
    slope = F.when(_has_variance(x), F.regr_slope(y, x))
    return {
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
        "r2": F.when(_has_variance(y), slope * F.regr_slope(x, y)),
    }


def fit_delay_propagation(history: DataFrame) -> DataFrame:
    """Regress signed arrival delay on signed departure delay for each carrier."""
    regression_aggs = linear_regression_aggs("dep_delay", "arr_delay")
    return (
        filter_not_null(history, "carrier", "dep_delay", "arr_delay")
        .groupBy("carrier")
        .agg(
            F.count("*").alias("flights"),
            *(expr.alias(name) for name, expr in regression_aggs.items()),
        )
    )


def fit_traffic_distributions(history: DataFrame) -> DataFrame:
    """Fit power-law and exponential models of airport traffic by rank, and report their goodness of fit."""
    points = number_rows(
        compute_airport_traffic(history), [], [F.desc("total"), "airport"]
    ).select(
        F.log("total").alias("log_total"),
        F.log("rank").alias("power"),
        F.col("rank").alias("exponential"),
    )

    def fit(model_name: str) -> Column:
        regression_aggs = linear_regression_aggs(model_name, "log_total")
        return F.struct(
            F.lit(model_name).alias("model"),
            F.count("*").alias("airport_count"),
            *(
                F.when(_has_variance("log_total"), expr).alias(name)
                for name, expr in regression_aggs.items()
            ),
        )

    return points.agg(F.array(fit("power"), fit("exponential")).alias("fits")).select(
        F.inline("fits")
    )


def fit_carrier_and_airport_effects(
    history: DataFrame, l2_penalty: float = 100.0
) -> DataFrame:
    """Estimate mean departure delay per carrier and per origin, each controlling for the other.

    Uses ridge regression with one indicator per code: `l2_penalty` times the squared effects is added to
    the squared errors, which shrinks codes with few flights towards the global mean. Training uses one
    weighted row per carrier and origin, which gives the same solution as training on individual flights.
    """
    group_stats = materialize(
        filter_not_null(history, *CATEGORICAL_FEATURES)
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(*delay_aggregates("dep_delay"))
    )
    code_counts = (
        group_stats.unpivot("flights", list(CATEGORICAL_FEATURES), "factor", "code")
        .groupBy("factor", "code")
        .agg(F.sum("flights").alias("flights"))
    )
    flight_count, global_mean = group_stats.agg(
        F.sum("flights"), mean_delay(F.sum("minutes"), F.sum("flights"))
    ).first()
    training_data = group_stats.select(
        indicator_terms(*CATEGORICAL_FEATURES),
        (mean_delay("minutes", "flights") - F.lit(global_mean)).alias("label"),
        "flights",
    )
    sum_of_squares = training_data.agg(
        F.sum(F.col("flights") * F.col("label") ** 2)
    ).first()[0]
    if not sum_of_squares:
        return code_counts.withColumn(
            "adjusted_delay", F.lit(global_mean).cast("double")
        )

    # MLlib ignores constant features, such as the indicator of the only carrier. An all-zero row
    # prevents that without adding to the loss.
    zero_row = training_data.sparkSession.sql(
        "SELECT CAST(array() AS array<string>), 0D, 1L"
    )
    total_weight = flight_count + 1
    # MLlib averages the squared errors and divides regParam by the label's standard deviation.
    ridge = LinearRegression(
        weightCol="flights",
        regParam=l2_penalty * math.sqrt(sum_of_squares / total_weight) / total_weight,
        fitIntercept=False,
        standardization=False,
        tol=1e-14,
    )
    model = fit_indicator_model(ridge, training_data.union(zero_row))
    effects = model.transform(
        code_counts.withColumn("terms", F.array(F.concat_ws("=", "factor", "code")))
    )
    return effects.select(
        *code_counts.columns,
        (F.col("prediction") + global_mean).alias("adjusted_delay"),
    )


def build_delay_profiles(history: DataFrame) -> DataFrame:
    """Compute mean departure delay per origin and time-of-day bucket. Empty buckets use the origin's overall mean."""
    dep_time = F.col("dep_time")
    delay = minutes_late("dep_delay")
    return (
        filter_not_null(history, "origin")
        .filter(dep_time.between(0, 2400))
        .groupBy("origin")
        .agg(
            *(
                F.coalesce(
                    F.avg(F.when(dep_time.between(*bounds), delay)), F.avg(delay)
                ).alias(bucket)
                for bucket, bounds in TIME_OF_DAY_BUCKETS.items()
            )
        )
    )


def cluster_airports(
    history: DataFrame, store: Store, num_clusters: int = 4
) -> DataFrame:
    """Assign each origin's delay profile a `cluster_no` using k-means, and save the centroids."""
    profiles = k_means(
        build_delay_profiles(history), "origin", list(TIME_OF_DAY_BUCKETS), num_clusters
    )
    centroids = profiles.groupBy("cluster_no").agg(
        F.count("*").alias("airports"),
        *(F.avg(bucket).alias(bucket) for bucket in TIME_OF_DAY_BUCKETS),
    )
    store.commit(CLUSTER_CENTRES.replace(centroids))
    return profiles


def fit_arrival_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay to show whether each carrier makes up time in the air.

    A `slope` below 1 means that late flights catch up, and a negative `intercept` indicates schedule
    padding. Delays are signed. Statistics that cannot be estimated from the data are null.
    """
    return fit_delay_propagation(read_table(spark, data_dir, "flight_history"))


def fit_airport_popularity_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure traffic concentration across airports by comparing two models of traffic by rank.

    The 'power' row regresses log traffic on log rank, and the 'exponential' row regresses it on rank.
    The model with the higher `r2` is the better fit.
    """
    return fit_traffic_distributions(read_table(spark, data_dir, "flight_history"))


def fit_carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate departure delay per carrier adjusted for airport mix, and per airport adjusted for carrier mix.

    A carrier's raw mean is confounded by congestion at its hub. `adjusted_delay` controls for this,
    and is shrunk towards the global mean for codes with few flights.
    """
    return fit_carrier_and_airport_effects(
        read_table(spark, data_dir, "flight_history")
    )


def cluster_airport_profiles(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Group airports into four clusters by their mean departure delay per time-of-day bucket.

    This separates airports where delays build up during the day from those with consistently low or
    high delays. The centroids are written to the `cluster_centres` table.
    """
    return cluster_airports(
        read_table(spark, data_dir, "flight_history"), store or Store.scratch(spark)
    )
