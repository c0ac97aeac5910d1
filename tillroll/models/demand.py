"""Weekly unit forecasts per stock code.

Demand for most products is too intermittent for per-product models. A single pooled regression,
trained on earlier forecast origins, learns how to weight short- and long-term demand levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.models.regression import fit_linear, from_log_amount, log_amount
from tillroll.workspace import materialize

# Lookback windows, in weeks, over which a product's demand is averaged.
LEVEL_WEEKS = (1, 4, 13, 26)
NUM_TRAINING_DATES = 2

_FEATURES = [f"level_{span}" for span in LEVEL_WEEKS]


def forecast_product_demand(lines: DataFrame, cutoff: str, weeks: int = 4) -> DataFrame:
    """Forecast weekly units over the next ``weeks`` for every product sold before ``cutoff``.

    Weeks start on the cutoff's weekday. Training only uses earlier sales; ``actual_units`` is
    included for evaluation. Falls back to the last week if the history is too short to train on.
    """
    week = F.col("week")
    weekly_units = materialize(
        lines.filter(F.col("stock_code").isNotNull())
        .withColumn(
            "week", F.floor(F.datediff("invoice_date", F.lit(cutoff)) / 7).cast("int")
        )
        .filter(week < weeks)
        .groupBy("stock_code", week)
        .agg(measures.units().alias("units"))
    )
    levels = materialize(_compute_demand_levels(weekly_units.filter(week < 0), weeks))

    is_training = F.col("weeks_back") > 0
    prediction = fit_linear(levels.filter(is_training), _FEATURES, F.col("following"))
    if prediction is None:
        prediction = F.col("level_1")
    return (
        levels.filter(~is_training)
        .withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .join(weekly_units.filter(week >= 0), ["stock_code", "week"], "left")
        .select(
            "stock_code",
            F.date_add(F.lit(cutoff), week * 7).alias("week_start"),
            from_log_amount(prediction).alias("forecast_units"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
        )
    )


def _compute_demand_levels(history: DataFrame, weeks: int) -> DataFrame:
    """Compute mean log units per product before and ``following`` each ``weeks_back`` origin."""
    week = F.col("week") + F.col("weeks_back")

    def mean_log_units(start: int, n_weeks: int) -> Column:
        # Weeks without sales have no row; their log units are 0 and don't affect the sum.
        log_units = F.when(
            week.between(start, start + n_weeks - 1), log_amount(F.col("units"))
        )
        return F.sum(log_units.otherwise(0)) / n_weeks

    origins = [weeks * step for step in range(NUM_TRAINING_DATES + 1)]
    return (
        history.withColumn("weeks_back", F.explode(F.lit(origins)))
        .groupBy("stock_code", "weeks_back")
        .agg(
            F.min(week).alias("first_week"),
            mean_log_units(0, weeks).alias("following"),
            *(
                mean_log_units(-span, span).alias(name)
                for name, span in zip(_FEATURES, LEVEL_WEEKS)
            ),
        )
        .filter(F.col("first_week") < 0)
    )
