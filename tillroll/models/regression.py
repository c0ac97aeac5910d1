"""MLlib regression helpers shared by the forecasting models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit stable when features are collinear.
RIDGE_REG_PARAM = 0.01


def log_amount(amount: Column) -> Column:
    """Return ``ln(1 + amount)`` with negatives clipped to 0. Sales are modelled on this scale."""
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def from_log_amount(log_value: Column) -> Column:
    """Invert ``log_amount``, clipping negative results to 0."""
    return F.expm1(F.greatest(log_value, F.lit(0.0)))


def fit_linear(
    train_df: DataFrame, features: Sequence[str], target: Column
) -> Column | None:
    """Fit a linear regression and return its prediction expression, or None for empty input."""
    return _fit(LinearRegression(regParam=RIDGE_REG_PARAM), train_df, features, target)


def fit_probability(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column | None:
    """Fit a logistic regression and return its probability expression, or None for empty input."""
    estimator = LogisticRegression(
        regParam=RIDGE_REG_PARAM, family="binomial", tol=1e-4
    )
    log_odds = _fit(estimator, train_df, features, label)
    return None if log_odds is None else 1 / (1 + F.exp(-log_odds))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
) -> Column | None:
    """Fit the model and return its linear predictor as column arithmetic, so codegen applies."""
    if train_df.isEmpty():
        return None
    model = estimator.fit(
        train_df.select(
            array_to_vector(F.array(*features)).alias("features"),
            label.cast("double").alias("label"),
        )
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
