"""Exact and approximate dashboard aggregates with subtotals."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dashboards
from tillroll.queries import sql_parts as sql
from tillroll.queries.tables import posted_lines


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country, stock code and month, including all cube subtotals."""
    return dashboards.revenue_cube(posted_lines(spark, data_dir))


REVENUE_CUBE_SQL = f"""
SELECT CAST(grouping(country, stock_code, year_month) AS INTEGER) AS total_level,
    country, stock_code, year_month, {sql.ORDERS} AS order_count,
    {sql.CUSTOMERS} AS customer_count, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS year_month FROM posted_lines)
GROUP BY CUBE (country, stock_code, year_month) HAVING count(*) > 0
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and products per country and month, with subtotals."""
    return dashboards.approx_distinct_counts(posted_lines(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of line and basket values per country."""
    return dashboards.approx_value_quantiles(posted_lines(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock codes that account for at least 0.5% of a month's units sold."""
    return dashboards.best_sellers(posted_lines(spark, data_dir))


BEST_SELLERS_SQL = f"""
SELECT *, CAST(sum(estimated_units) OVER (PARTITION BY year_month) AS BIGINT) AS month_units
FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, stock_code, {sql.UNITS} AS estimated_units
    FROM posted_lines WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY ALL)
QUALIFY 200 * estimated_units >= month_units
"""
