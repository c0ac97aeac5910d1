"""Filtered extracts and ad-hoc SQL over the posted lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import extracts
from tillroll.queries.tables import posted_lines

SHOPPING_HOURS_STATEMENT = """
SELECT day_of_week, invoice_hour, count(DISTINCT invoice_no) AS order_count,
    count(DISTINCT customer_id) AS customer_count, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM (
    SELECT day_of_week, invoice_hour, invoice_no, customer_id, sum(total_line_value) AS revenue
    FROM sales_lines GROUP BY ALL)
GROUP BY ALL
"""


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 arbitrary posted lines."""
    return extracts.preview(posted_lines(spark, data_dir))


def country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 lines from Germany."""
    return extracts.country_lines(posted_lines(spark, data_dir))


COUNTRY_LINES_SQL = """
SELECT invoice_no, invoice_date, customer_id, description, quantity, unit_price, total_line_value
FROM posted_lines WHERE country = 'Germany'
ORDER BY invoice_date DESC, invoice_no NULLS FIRST, customer_id, description NULLS FIRST,
    quantity, unit_price, total_line_value
LIMIT 50
"""


def high_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines worth more than 500 pounds."""
    return extracts.high_value_lines(posted_lines(spark, data_dir))


HIGH_VALUE_LINES_SQL = """
SELECT invoice_no, customer_id, description, quantity, unit_price, total_line_value, country
FROM posted_lines WHERE total_line_value > 500 ORDER BY total_line_value DESC
"""


def lines_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines from 2011-11-01 00:00 to 2011-12-31 00:00, inclusive."""
    return extracts.lines_between(posted_lines(spark, data_dir))


LINES_BETWEEN_SQL = """
SELECT invoice_no, invoice_date, customer_id, total_line_value FROM posted_lines
WHERE invoice_date >= TIMESTAMP '2011-11-01' AND invoice_date <= TIMESTAMP '2011-12-31'
ORDER BY invoice_date
"""


def weekday_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer and country pairs with a purchase on a Friday."""
    return extracts.weekday_customers(posted_lines(spark, data_dir))


WEEKDAY_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, country FROM posted_lines WHERE day_of_week = 'Friday'
"""


def shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by day of week and hour using ad-hoc SQL."""
    return extracts.run_sql(posted_lines(spark, data_dir), SHOPPING_HOURS_STATEMENT)


SHOPPING_HOURS_SQL = """
SELECT day_of_week, invoice_hour, count(DISTINCT invoice_no) AS order_count,
    count(DISTINCT customer_id) AS customer_count, CAST(sum(total_line_value) AS DOUBLE) AS revenue
FROM posted_lines GROUP BY ALL
"""
