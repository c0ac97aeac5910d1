"""Revenue trend queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.clock import WEEKDAYS
from tillroll.operators import trends
from tillroll.queries import sql_parts as sql
from tillroll.queries.tables import posted_lines


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per day of the week."""
    return trends.weekday_revenue(posted_lines(spark, data_dir))


WEEKDAY_REVENUE_SQL = f"""
SELECT day_of_week, {sql.ORDERS} AS total_transactions, {sql.REVENUE} AS total_revenue
FROM posted_lines GROUP BY day_of_week
ORDER BY list_position({list(WEEKDAYS)}, day_of_week) NULLS FIRST, day_of_week
"""


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per calendar year and ISO week."""
    return trends.weekly_revenue(posted_lines(spark, data_dir))


WEEKLY_REVENUE_SQL = f"""
SELECT invoice_year, week_no, {sql.ORDERS} AS transaction_count, {sql.REVENUE} AS weekly_revenue
FROM posted_lines GROUP BY ALL ORDER BY ALL
"""


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its running total."""
    return trends.cumulative_revenue(posted_lines(spark, data_dir))


_MONTHLY_REVENUE = """
    SELECT invoice_year, invoice_month, month_name, sum(total_line_value) AS earned
    FROM posted_lines GROUP BY ALL"""

CUMULATIVE_REVENUE_SQL = f"""
SELECT * EXCLUDE (earned), CAST(earned AS DOUBLE) AS monthly_revenue,
    CAST(sum(earned) OVER (ORDER BY invoice_year, invoice_month, month_name) AS DOUBLE)
        AS cumulative_revenue
FROM ({_MONTHLY_REVENUE}) ORDER BY ALL
"""


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three months with the highest revenue."""
    return trends.top_months(posted_lines(spark, data_dir))


TOP_MONTHS_SQL = f"""
SELECT invoice_year, month_name, CAST(earned AS DOUBLE) AS revenue FROM ({_MONTHLY_REVENUE})
ORDER BY earned DESC, invoice_year, invoice_month, month_name LIMIT 3
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per country, its 7-day average and week-over-week change."""
    return trends.daily_revenue_trend(posted_lines(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""
WITH sales AS (
    SELECT country, CAST(invoice_date AS DATE) AS day, sum(total_line_value) AS earned,
        {sql.ORDERS} AS orders
    FROM posted_lines GROUP BY ALL),
series AS (
    SELECT country, CAST(day AS DATE) AS sales_date, sum(earned) AS earned, sum(orders) AS orders
    FROM (
        SELECT * FROM sales
        UNION ALL
        SELECT country,
            unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sales)), 0, 0
        FROM (SELECT DISTINCT country FROM sales))
    GROUP BY ALL)
SELECT country, sales_date, CAST(earned AS DOUBLE) AS revenue,
    CAST(orders AS BIGINT) AS order_count,
    {sql.ratio("sum(earned) OVER week", "count(*) OVER week")} AS revenue_7d_mean,
    CAST(earned - lag(earned, 7) OVER days AS DOUBLE) AS week_change
FROM series
WINDOW days AS (PARTITION BY country ORDER BY sales_date), week AS (days ROWS 6 PRECEDING)
"""
