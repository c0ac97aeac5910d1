"""Predict each customer's lapse (churn) probability and spend over the forecast horizon.

Training examples are snapshots at earlier dates whose horizons end before the cutoff. To prevent
leakage, sales on or after the cutoff never reach a model; they are only joined to the final
predictions for evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import with_double_amounts
from tillroll.models.regression import (
    fit_linear,
    fit_probability,
    from_log_amount,
    log_amount,
)
from tillroll.workspace import materialize

TRAINING_DATES = 4
DAYS_BETWEEN_TRAINING_DATES = 30

_FEATURES = (
    "silence",
    "visit_rate",
    "recent_visits",
    "spend_per_visit",
    "missed_visits",
)


def _build_customer_features(
    lines: DataFrame, cutoff: str, horizon_days: int
) -> DataFrame:
    """Build customer features and labels for snapshots ``days_back`` days before the cutoff.

    ``days_back`` is 0 for prediction rows and at least the horizon for training examples. Labels
    only use sales before the cutoff.
    """
    history = lines.filter(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"))
    visits = measures.preaggregate_lines(
        history,
        "customer_id",
        F.datediff(F.lit(cutoff), "invoice_date").alias("days_before"),
    )
    offsets = [
        horizon_days + DAYS_BETWEEN_TRAINING_DATES * step
        for step in range(TRAINING_DATES)
    ]
    age_days = F.col("days_before") - F.col("days_back")
    is_history = age_days > 0
    is_recent = age_days.between(1, horizon_days)
    in_horizon = age_days.between(1 - horizon_days, 0)

    n_visits = F.col("visits")
    recency = F.col("silent_days")
    tenure = F.col("known_days")
    return materialize(
        visits.withColumn("days_back", F.explode(F.lit([0, *offsets])))
        .groupBy("customer_id", "days_back")
        .agg(
            F.count_if(is_history).alias("visits"),
            F.count_if(is_recent).alias("recent_visits"),
            F.min(F.when(is_history, age_days)).alias("silent_days"),
            F.max(age_days).alias("known_days"),
            measures.revenue_or_zero(is_history).alias("spend"),
            measures.revenue_or_zero(is_recent).alias("previous_spend"),
            measures.revenue_or_zero(in_horizon).alias("following_spend"),
            (F.count_if(in_horizon) == 0).alias("stayed_away"),
        )
        .filter(n_visits > 0)
        .withColumns(
            {
                "silence": F.log1p(recency),
                # Smooth the denominator so that a single recent visit doesn't inflate the rate.
                "visit_rate": F.log(n_visits / (tenure + horizon_days)),
                "recent_visits": F.log1p("recent_visits"),
                "spend_per_visit": log_amount(F.col("spend") / n_visits),
                "missed_visits": F.log1p(
                    recency * n_visits / (tenure + horizon_days / 3)
                ),
            }
        )
    )


def _with_actual_spend(
    customers: DataFrame, lines: DataFrame, cutoff: str, horizon_days: int
) -> DataFrame:
    """Add each customer's ``actual_spend`` over the horizon, or null if they bought nothing."""
    start = F.lit(cutoff).cast("timestamp_ntz")
    time = F.col("invoice_date")
    period = lines.filter(
        (time >= start) & (time < start + F.make_dt_interval(F.lit(horizon_days)))
    )
    spend = period.groupBy("customer_id").agg(measures.revenue().alias("actual_spend"))
    return customers.join(spend, "customer_id", "left")


def _is_training_row() -> Column:
    return F.col("days_back") > 0


def predict_customer_lapse(
    lines: DataFrame, cutoff: str, horizon_days: int = 90
) -> DataFrame:
    """Predict each known customer's probability of no purchase in ``horizon_days`` from ``cutoff``.

    ``lapsed`` is the actual outcome. Falls back to 0.5 if the history is too short to train on.
    """
    snapshots = _build_customer_features(lines, cutoff, horizon_days)
    prob = fit_probability(
        snapshots.filter(_is_training_row()), _FEATURES, F.col("stayed_away")
    )
    return _with_actual_spend(
        snapshots.filter(~_is_training_row()), lines, cutoff, horizon_days
    ).select(
        "customer_id",
        (F.lit(0.5) if prob is None else prob).alias("lapse_probability"),
        F.col("actual_spend").isNull().alias("lapsed"),
    )


def predict_customer_spend(
    lines: DataFrame, cutoff: str, horizon_days: int = 90
) -> DataFrame:
    """Predict each known customer's spend in the ``horizon_days`` from ``cutoff``.

    The model is fitted on the log scale, so predictions are typical amounts for ranking customers
    and don't sum to a revenue forecast. Falls back to ``previous_spend`` if the history is too
    short to train on.
    """
    snapshots = _build_customer_features(lines, cutoff, horizon_days)
    target = log_amount(F.col("following_spend"))
    prediction = fit_linear(snapshots.filter(_is_training_row()), _FEATURES, target)
    if prediction is None:
        prediction = log_amount(F.col("previous_spend"))
    return (
        _with_actual_spend(
            snapshots.filter(~_is_training_row()), lines, cutoff, horizon_days
        )
        .select(
            "customer_id",
            "previous_spend",
            from_log_amount(prediction).alias("predicted_spend"),
            F.coalesce("actual_spend", F.lit(0)).alias("actual_spend"),
        )
        .transform(with_double_amounts)
    )
