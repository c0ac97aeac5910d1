"""Sales by country."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import markets
from tillroll.queries import sql_parts as sql
from tillroll.queries.tables import posted_lines


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and order counts, units, revenue and mean line value per country."""
    return markets.country_breakdown(posted_lines(spark, data_dir))


COUNTRY_BREAKDOWN_SQL = f"""
SELECT country, {sql.CUSTOMERS} AS unique_customers, {sql.ORDERS} AS total_orders,
    {sql.UNITS} AS total_units, {sql.REVENUE} AS total_revenue,
    {sql.rounded_ratio("sum(total_line_value)", "count(*)")} AS avg_line_value
FROM posted_lines GROUP BY ALL ORDER BY total_revenue DESC
"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and order counts, revenue and mean line value per country."""
    return markets.country_summary(posted_lines(spark, data_dir))


COUNTRY_SUMMARY_SQL = f"""
SELECT * EXCLUDE (total_units) RENAME (avg_line_value AS avg_order_line_value)
FROM ({COUNTRY_BREAKDOWN_SQL}) ORDER BY total_revenue DESC
"""


def country_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries whose mean basket value, weighted by line count, exceeds 25 pounds."""
    return markets.country_basket_value(posted_lines(spark, data_dir))


COUNTRY_BASKET_VALUE_SQL = f"""
SELECT country, {sql.rounded_ratio("sum(basket_value)", "count(*)")} AS avg_basket_value,
    {sql.CUSTOMERS} AS unique_customers
FROM (
    SELECT *, sum(total_line_value) OVER (PARTITION BY invoice_no) AS basket_value
    FROM posted_lines WHERE invoice_no IS NOT NULL)
GROUP BY country HAVING avg_basket_value > 25 ORDER BY avg_basket_value DESC
"""


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue, with their share of the total."""
    return markets.country_revenue_share(posted_lines(spark, data_dir))


COUNTRY_REVENUE_SHARE_SQL = f"""
WITH countries AS (SELECT country, sum(total_line_value) AS earned FROM posted_lines GROUP BY ALL)
SELECT country, CAST(earned AS DOUBLE) AS revenue,
    {sql.rounded_ratio("100 * earned", "(SELECT sum(earned) FROM countries)")} AS revenue_share_pct
FROM countries ORDER BY earned DESC, country NULLS FIRST LIMIT 10
"""
