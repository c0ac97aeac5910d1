"""Models trained on the posted lines.

Forecasts are backtested from a cutoff within the data's date range, so each includes actuals.
The functions in ``tillroll.models`` accept any cutoff, such as the day after the last sale.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    clustering,
    customer_outlook,
    demand,
    recommendations,
    unusual_baskets,
)
from tillroll.queries.tables import posted_lines

CUSTOMER_CUTOFF = "2011-10-01"
DEMAND_CUTOFF = "2011-11-07"


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to six clusters based on recency, frequency and spend."""
    return clustering.cluster_customers(posted_lines(spark, data_dir))


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability (no purchase in the 90 days from the cutoff)."""
    return customer_outlook.predict_customer_lapse(
        posted_lines(spark, data_dir), CUSTOMER_CUTOFF
    )


def predict_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend in the 90 days from the cutoff."""
    return customer_outlook.predict_customer_spend(
        posted_lines(spark, data_dir), CUSTOMER_CUTOFF
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 stock codes per customer, excluding those they bought before the cutoff."""
    return recommendations.recommend_products(
        posted_lines(spark, data_dir), CUSTOMER_CUTOFF
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units sold per stock code for the four weeks from the cutoff."""
    return demand.forecast_product_demand(posted_lines(spark, data_dir), DEMAND_CUTOFF)


def flag_unusual_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each basket against its customer's baseline and flag likely data entry errors."""
    return unusual_baskets.flag_anomalous_baskets(posted_lines(spark, data_dir))
