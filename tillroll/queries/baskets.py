"""Basket sizes and values."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.queries import sql_parts as sql
from tillroll.queries.tables import posted_lines

_BASKET_TOTALS = "sum(total_line_value) AS worth, sum(quantity) AS units"

# Per-customer basket statistics, reused by other SQL statements.
BASKETS_BY_CUSTOMER_SQL = f"""
SELECT customer_id, count(invoice_no) AS total_orders,
    {sql.rounded_ratio("sum(worth)", "count(*)")} AS avg_basket_value,
    {sql.rounded_ratio("sum(units)", "count(*)", half_up=True)} AS avg_basket_units,
    CAST(max(worth) AS DOUBLE) AS max_basket_value, CAST(min(worth) AS DOUBLE) AS min_basket_value
FROM (SELECT customer_id, invoice_no, {_BASKET_TOTALS} FROM posted_lines GROUP BY ALL)
GROUP BY customer_id
"""


def top_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 baskets by value."""
    return baskets.top_baskets(posted_lines(spark, data_dir))


TOP_BASKETS_SQL = f"""
SELECT invoice_no, customer_id, invoice_date, country, {sql.UNITS} AS basket_units,
    count(DISTINCT stock_code) AS unique_products, {sql.REVENUE} AS basket_value
FROM posted_lines GROUP BY ALL
ORDER BY basket_value DESC, invoice_no NULLS FIRST, customer_id, invoice_date, country NULLS FIRST
LIMIT 20
"""


def customer_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket statistics for the top 20 customers by mean basket value."""
    return baskets.customer_basket_stats(posted_lines(spark, data_dir))


CUSTOMER_BASKET_STATS_SQL = f"""
{BASKETS_BY_CUSTOMER_SQL} ORDER BY avg_basket_value DESC, customer_id LIMIT 20
"""


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket summary statistics across all invoices."""
    return baskets.basket_summary(posted_lines(spark, data_dir))


BASKET_SUMMARY_SQL = f"""
SELECT count(*) AS total_transactions,
    {sql.rounded_ratio("sum(worth)", "count(*)")} AS mean_basket_value,
    CAST(min(worth) AS DOUBLE) AS min_basket_value, CAST(max(worth) AS DOUBLE) AS max_basket_value,
    {sql.rounded_ratio("sum(units)", "count(*)", half_up=True)} AS mean_basket_units
FROM (SELECT {_BASKET_TOTALS} FROM posted_lines GROUP BY invoice_no)
"""
