"""Streaming queries that process all available input and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import with_double_amounts
from tillroll.queries import sql_parts as sql
from tillroll.queries import tables
from tillroll.sources.line_table import read_lines
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming import ingest, totals
from tillroll.workspace import new_scratch_path


def _read_stored_totals(spark: SparkSession, path: str) -> DataFrame:
    return with_double_amounts(StoredTable(spark, path).read())


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the lines from the feed."""
    table_path = new_scratch_path(spark, "lines")
    ingest.clean_feed_into_table(
        tables.read_feed_stream(spark, data_dir), table_path
    ).awaitTermination()
    return read_lines(spark, table_path)


STREAM_CLEAN_LINES_SQL = sql.select_clean_lines("line_feed")


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files and return the load log: loaded and malformed record counts, and revenue."""
    table_path = new_scratch_path(spark, "lines")
    ingest.load_arriving_csv(
        spark, tables.csv_folder(spark, data_dir), table_path
    ).awaitTermination()
    return _read_stored_totals(spark, f"{table_path}/{ingest.LOAD_LOG_DIR}").select(
        tables.file_id("file").alias("file_id"),
        "loaded_count",
        "malformed_count",
        "revenue",
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units and revenue per country and hour."""
    table_path = new_scratch_path(spark, "hourly-revenue")
    totals.start_hourly_revenue_stream(
        tables.read_posted_stream(spark, data_dir), table_path
    ).awaitTermination()
    return _read_stored_totals(spark, table_path)


STREAM_HOURLY_REVENUE_SQL = f"""
SELECT country, date_trunc('hour', invoice_date) AS hour_start, count(*) AS line_count,
    {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM posted_lines GROUP BY ALL
"""


def stream_basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, basket size and value of each invoice."""
    table_path = new_scratch_path(spark, "basket-totals")
    totals.start_basket_totals_stream(
        tables.read_posted_stream(spark, data_dir), table_path
    ).awaitTermination()
    return _read_stored_totals(spark, table_path)


STREAM_BASKET_TOTALS_SQL = f"""
SELECT invoice_no, min(invoice_date) AS first_time, max(invoice_date) AS last_time,
    count(*) AS line_count, {sql.UNITS} AS basket_units,
    count(DISTINCT stock_code) AS unique_products, {sql.REVENUE} AS basket_value
FROM posted_lines WHERE invoice_no IS NOT NULL GROUP BY ALL
"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last purchase, order count and spend from the feed."""
    table_path = new_scratch_path(spark, "customer-totals")
    totals.start_customer_totals_stream(
        tables.read_feed_stream(spark, data_dir), table_path
    ).awaitTermination()
    return _read_stored_totals(spark, table_path)


STREAM_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    {sql.ORDERS} AS order_count, {sql.REVENUE} AS total_spend
FROM ({STREAM_CLEAN_LINES_SQL}) GROUP BY ALL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's messages, redeliveries, rejections and late-arriving lines per day."""
    table_path = new_scratch_path(spark, "feed-health")
    totals.start_feed_health_stream(
        tables.read_feed_stream(spark, data_dir), table_path
    ).awaitTermination()
    return _read_stored_totals(spark, table_path)


STREAM_FEED_HEALTH_SQL = f"""
SELECT CAST(sent_at AS DATE) AS sent_date, count(DISTINCT message_id) AS message_count,
    count(*) - count(DISTINCT message_id) AS redelivered_count,
    count(DISTINCT message_id) FILTER (WHERE reason = 'cancelled') AS cancelled_count,
    count(DISTINCT message_id) FILTER (WHERE reason = 'no_customer') AS no_customer_count,
    count(DISTINCT message_id) FILTER (WHERE reason = 'not_positive') AS not_positive_count,
    count(DISTINCT message_id) FILTER (WHERE reason = 'bad_date') AS bad_date_count,
    count(DISTINCT message_id) FILTER (WHERE reason IS NULL AND sent_at > sold + INTERVAL 24 HOUR)
        AS late_count
FROM (SELECT *, {sql.REJECTION_REASON} AS reason, {sql.SALE_TIME} AS sold FROM line_feed)
GROUP BY ALL
"""
