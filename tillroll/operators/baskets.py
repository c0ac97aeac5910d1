"""Basket size and value metrics.

The basket grain varies by report: invoice, customer and invoice, or invoice, customer, timestamp
and country. In each case, lines with a null invoice number are also grouped into a basket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import rounded_ratio, with_double_amounts
from tillroll.plans.ranking import first_rows, filter_top_groups


def mean_basket_value() -> Column:
    """Return the mean basket value, rounded half to even. Expects one row per basket."""
    return rounded_ratio(measures.revenue(), F.count("*"))


def mean_basket_units() -> Column:
    """Return the mean units per basket, rounded half up. Expects one row per basket."""
    return rounded_ratio(measures.units(), F.count("*"), half_up=True)


def basket_summary(lines: DataFrame) -> DataFrame:
    """Compute the invoice count, the mean, min and max basket value, and mean units per basket."""
    return (
        measures.preaggregate_lines(lines, "invoice_no")
        .agg(
            F.count("*").alias("total_transactions"),
            mean_basket_value().alias("mean_basket_value"),
            F.min("total_line_value").alias("min_basket_value"),
            F.max("total_line_value").alias("max_basket_value"),
            mean_basket_units().alias("mean_basket_units"),
        )
        .transform(with_double_amounts)
    )


def top_baskets(lines: DataFrame, n: int | None = 20) -> DataFrame:
    """Return the top ``n`` baskets by value, keyed by invoice, customer, timestamp and country."""
    keys = ["invoice_no", "customer_id", "invoice_date", "country"]
    baskets = (
        filter_top_groups(lines, keys, measures.revenue(), n)
        .groupBy(*keys)
        .agg(
            measures.units().alias("basket_units"),
            measures.products().alias("unique_products"),
            measures.revenue().alias("basket_value"),
        )
    )
    return first_rows(baskets, n, F.desc("basket_value"), *keys).transform(
        with_double_amounts
    )


def customer_basket_stats(lines: DataFrame, n: int | None = 20) -> DataFrame:
    """Return basket statistics for the top ``n`` customers by mean basket value."""
    stats = (
        measures.preaggregate_lines(lines, "customer_id", "invoice_no")
        .groupBy("customer_id")
        .agg(
            F.count("invoice_no").alias("total_orders"),
            mean_basket_value().alias("avg_basket_value"),
            mean_basket_units().alias("avg_basket_units"),
            F.max("total_line_value").alias("max_basket_value"),
            F.min("total_line_value").alias("min_basket_value"),
        )
    )
    top_n = first_rows(stats, n, F.desc("avg_basket_value"), "customer_id")
    return top_n.transform(with_double_amounts)
