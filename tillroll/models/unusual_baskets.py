"""Detect baskets far larger than their customer's baseline, which may be data entry errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.models.regression import from_log_amount, log_amount
from tillroll.plans.joins import join_groups
from tillroll.workspace import materialize

# A mistyped digit or misplaced decimal point shows up in one of these columns.
SIGNALS = ("basket_value", "largest_quantity", "highest_price")

# Weight of the global prior in each customer's baseline, as a pseudo-count of baskets.
PRIOR_BASKETS = 3

# On the log scale. Without a floor, any change by a zero-variance customer would be flagged.
MIN_STDDEV = 0.25


def flag_anomalous_baskets(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score every basket against its customer's other baskets, and flag those above ``threshold``.

    ``anomaly_score`` is the highest z-score among the log-transformed signals, and ``main_signal``
    names that signal. Baselines are leave-one-out, so an outlier can't mask itself. Customers with
    few baskets are scored mostly against the global prior. Lines without an invoice number are
    excluded.
    """
    finite_price = F.when(F.col("unit_price") < float("inf"), F.col("unit_price"))
    baskets = materialize(
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            measures.revenue().cast("double").alias("basket_value"),
            F.max("quantity").alias("largest_quantity"),
            F.max(finite_price).alias("highest_price"),
        )
    )
    moments = {
        f"{name}_{power}": _log_signal(name) ** power
        for name in SIGNALS
        for power in (1, 2)
    }
    customer_sums = F.struct(
        *(F.sum(value).alias(name) for name, value in moments.items())
    )
    overall_means = F.struct(
        *(F.avg(value).alias(name) for name, value in moments.items())
    )
    customer_stats = baskets.groupBy("customer_id").agg(
        F.count("*").alias("own_baskets"), customer_sums.alias("own_sums")
    )
    return (
        join_groups(baskets, customer_stats, ["customer_id"])
        .withColumn("overall_means", baskets.agg(overall_means).scalar())
        .withColumn("worst", F.greatest(*map(_signal_z_score, SIGNALS)))
        .select(
            *baskets.columns,
            F.round(from_log_amount(_expected_moment("basket_value", 1)), 2).alias(
                "usual_basket_value"
            ),
            F.round("worst.score", 4).alias("anomaly_score"),
            F.col("worst.signal").alias("main_signal"),
        )
        .withColumn("is_unusual", F.col("anomaly_score") > threshold)
    )


def _log_signal(signal: str) -> Column:
    return log_amount(F.col(signal))


def _expected_moment(signal: str, power: int) -> Column:
    """Return the customer's leave-one-out raw moment of a log signal, shrunk towards the prior."""
    moment = f"{signal}_{power}"
    leave_one_out_sum = F.col("own_sums")[moment] - _log_signal(signal) ** power
    prior_sum = F.col("overall_means")[moment] * PRIOR_BASKETS
    return (leave_one_out_sum + prior_sum) / (F.col("own_baskets") - 1 + PRIOR_BASKETS)


def _signal_z_score(signal: str) -> Column:
    """Return a struct of the signal's z-score against the customer's baseline and its name."""
    mean = _expected_moment(signal, 1)
    variance = F.greatest(_expected_moment(signal, 2) - mean**2, F.lit(MIN_STDDEV**2))
    z_score = (_log_signal(signal) - mean) / F.sqrt(variance)
    return F.struct(z_score.alias("score"), F.lit(signal).alias("signal"))
