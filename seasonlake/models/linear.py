"""Fit linear models with Spark ML and apply them as plain column expressions.

A fitted model is a weighted sum of its feature expressions, so scoring runs in generated code
without vectors or model objects on the executors.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, exp, greatest, least, lit

from seasonlake.functions.values import finite_or_null

FIRST_SCORED_SEASON = 2020
"""Models are trained on the seasons before this one."""


def clip_and_impute(name: str, low: float, high: float, typical: float) -> Column:
    """Fill null or non-finite values in column ``name`` with ``typical``; clip to ``[low, high]``."""
    value = coalesce(finite_or_null(name).cast("double"), lit(float(typical)))
    return least(greatest(value, lit(float(low))), lit(float(high)))


def fit_ridge_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, reg_param: float
) -> Column:
    """Fit a ridge regression in one pass, and return the expression that predicts ``label``."""
    estimator = LinearRegression(
        solver="normal", regParam=reg_param, weightCol="weight"
    )
    return _fit(estimator, examples, features, label, lit(1))


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    reg_param: float,
) -> Column:
    """Fit a logistic regression, and return the expression for the positive class probability."""
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, tol=1e-4, weightCol="weight"
    )
    return 1 / (1 + exp(-_fit(estimator, examples, features, label, weight)))


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    """Fit ``estimator`` and return its linear predictor, or zero if the training set is empty."""
    features = [feature.cast("double") for feature in features]
    vectors = examples.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    training = vectors.coalesce(
        examples.sparkSession.sparkContext.defaultParallelism
    ).persist()
    try:
        if training.isEmpty():
            return lit(0.0)
        model = estimator.fit(training)
    finally:
        training.unpersist()
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, lit(model.intercept))
