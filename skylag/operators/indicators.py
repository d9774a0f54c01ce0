"""MLlib linear models on one-hot encoded categorical features, fitted to convergence."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNLIMITED_VOCABULARY = 2**31 - 1
MAX_ITERATIONS = 10_000


def indicator_terms(*columns: str) -> Column:
    """Return an array of a row's active indicators, such as 'origin=AAA'. Null is a separate category."""
    return F.array(
        *(F.concat_ws("=", F.lit(column), column) for column in columns)
    ).alias("terms")


def fit_indicator_model(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    most_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit all indicators in the `terms` column jointly. Raises ArithmeticError if the iteration limit is reached."""
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=UNLIMITED_VOCABULARY
    )
    model = Pipeline(stages=[vectorizer, estimator.setMaxIter(most_iterations)]).fit(
        examples
    )
    if model.stages[-1].summary.totalIterations >= most_iterations:
        raise ArithmeticError(
            f"the fit has not converged after {most_iterations} iterations"
        )
    return model
