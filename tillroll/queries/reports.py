"""The standard report and the chart datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.clock import WEEKDAYS
from tillroll.jobs import reports
from tillroll.operators import charts
from tillroll.queries import sql_parts as sql
from tillroll.queries.tables import get_table_path, posted_lines
from tillroll.workspace import new_scratch_path


def _leaderboard_sql(group_key: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue, {group_key} DESC NULLS LAST) AS INTEGER) AS point_no, *
FROM (
    SELECT {group_key}, {sql.REVENUE} AS revenue FROM posted_lines GROUP BY ALL
    ORDER BY revenue DESC, {group_key} NULLS FIRST LIMIT 10)"""


def run_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of the 25 standard report queries and return their sizes."""
    table_path = get_table_path(data_dir, "posted_lines")
    return reports.run_analysis_report(
        spark, table_path, new_scratch_path(spark, "report")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for monthly revenue."""
    return charts.monthly_trend(posted_lines(spark, data_dir))


MONTHLY_TREND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY invoice_year, invoice_month) AS INTEGER) AS point_no,
    printf('%d-%02d', invoice_year, invoice_month) AS year_month, {sql.REVENUE} AS revenue
FROM posted_lines GROUP BY invoice_year, invoice_month
"""


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top 10 customers by revenue."""
    return charts.customer_leaderboard(posted_lines(spark, data_dir))


CUSTOMER_LEADERBOARD_SQL = _leaderboard_sql("customer_id")


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top 10 product descriptions by revenue."""
    return charts.product_leaderboard(posted_lines(spark, data_dir))


PRODUCT_LEADERBOARD_SQL = f"""
SELECT * REPLACE (left(description, 40) AS description) FROM ({_leaderboard_sql("description")})
"""


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top 10 countries by revenue."""
    return charts.country_leaderboard(posted_lines(spark, data_dir))


COUNTRY_LEADERBOARD_SQL = _leaderboard_sql("country")


def weekday_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for order counts by day of week."""
    return charts.weekday_transactions(posted_lines(spark, data_dir))


WEEKDAY_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (
        ORDER BY list_position({list(WEEKDAYS)}, day_of_week) NULLS LAST, day_of_week)
    AS INTEGER) AS point_no, day_of_week, {sql.ORDERS} AS transactions
FROM posted_lines GROUP BY day_of_week
"""


def publish_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five standard chart datasets and return all their data points."""
    table_path = get_table_path(data_dir, "posted_lines")
    return reports.publish_chart_datasets(
        spark, table_path, new_scratch_path(spark, "charts")
    )


PUBLISH_CHART_DATASETS_SQL = f"""
SELECT * FROM (
    SELECT 'monthly_trend', * FROM ({MONTHLY_TREND_SQL})
    UNION ALL SELECT 'top_customers', * FROM ({CUSTOMER_LEADERBOARD_SQL})
    UNION ALL SELECT 'top_products', * FROM ({PRODUCT_LEADERBOARD_SQL})
    UNION ALL SELECT 'top_countries', * FROM ({COUNTRY_LEADERBOARD_SQL})
    UNION ALL SELECT 'weekday_transactions', * FROM ({WEEKDAY_TRANSACTIONS_SQL})
) AS points(chart, point_no, label, amount)
"""
