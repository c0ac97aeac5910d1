"""Data quality checks before, during and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, quality
from tillroll.queries import sql_parts as sql
from tillroll.queries import tables
from tillroll.queries.cleaning import (
    CLEAN_LINES_SQL,
    STANDARDIZED_LINES_SQL,
    clean_lines,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each raw column."""
    return quality.column_profile(tables.raw_lines(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
WITH counts AS (
    UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*))
        FROM (
            SELECT * REPLACE (if(isnan(unit_price), NULL, unit_price) AS unit_price)
            FROM raw_lines))
    ON {sql.RAW_SELECT_LIST} INTO NAME column_name VALUE non_null_count),
typed AS (
    SELECT *, row_count - non_null_count AS null_count, CASE column_name
        WHEN 'quantity' THEN 'int' WHEN 'unit_price' THEN 'double' ELSE 'string' END AS data_type
    FROM counts)
SELECT column_name, data_type, non_null_count, null_count,
    {sql.rounded_ratio("100 * null_count", "row_count", places=1)} AS null_pct,
    CAST(count(*) OVER (PARTITION BY data_type) AS INTEGER) AS columns_of_type
FROM typed
"""


def excluded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of retained and dropped lines by month and cleaning outcome."""
    return quality.excluded_revenue(tables.raw_lines(spark, data_dir))


EXCLUDED_REVENUE_SQL = f"""
WITH outcomes AS (
    SELECT {sql.SALE_TIME} AS sold, {sql.REJECTION_REASON} AS outcome, {sql.LINE_VALUE} AS amount
    FROM raw_lines WHERE outcome IS NOT NULL
    UNION ALL
    SELECT invoice_date,
        CASE WHEN row_number() OVER (PARTITION BY {sql.RAW_SELECT_LIST}) = 1 THEN 'kept' ELSE 'repeated' END,
        total_line_value
    FROM ({STANDARDIZED_LINES_SQL}))
SELECT strftime(sold, '%Y-%m') AS year_month, outcome, count(*) AS line_count,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount
FROM outcomes GROUP BY ALL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and remaining at each cleaning step."""
    return quality.cleaning_funnel(tables.raw_lines(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT step_no, step_name, CAST(coalesce(sum(line_count), 0) AS BIGINT) AS rows_removed
    FROM (VALUES (0, 'loaded'), (1, 'cancelled'), (2, 'no_customer'), (3, 'not_positive'),
        (4, 'bad_date'), (5, 'repeated')) AS names(step_no, step_name)
    LEFT JOIN ({EXCLUDED_REVENUE_SQL}) ON outcome = step_name GROUP BY ALL)
SELECT *, CAST((SELECT count(*) FROM raw_lines) - sum(rows_removed) OVER (ORDER BY step_no)
    AS BIGINT) AS rows_left
FROM steps
"""


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for accepted line values before deduplication."""
    accepted_df = cleaning.accepted_lines(tables.raw_lines(spark, data_dir))
    return quality.value_summary(cleaning.add_line_value(accepted_df))


VALUE_SUMMARY_SQL = f"""
SELECT count(pence) AS line_count,
    {sql.rounded_ratio("sum(total_line_value)", "count(pence)")} AS mean_value,
    round_even(stddev_samp(pence), 0) / 100 AS std_value,
    min(pence) / 100 AS min_value,
    round_even(quantile_cont(pence, 0.25), 0) / 100 AS q1_value,
    round_even(quantile_cont(pence, 0.5), 0) / 100 AS median_value,
    round_even(quantile_cont(pence, 0.75), 0) / 100 AS q3_value,
    max(pence) / 100 AS max_value
FROM (SELECT *, CAST(CAST(total_line_value AS DECIMAL(38, 2)) * 100 AS DOUBLE) AS pence
    FROM ({STANDARDIZED_LINES_SQL}))
"""


def residual_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for columns that still contain nulls after cleaning."""
    return quality.nulls_left_by_cleaning(tables.raw_lines(spark, data_dir))


RESIDUAL_NULLS_SQL = f"""
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({CLEAN_LINES_SQL}))
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, distinct counts, date range and revenue of the cleaned lines."""
    return quality.dataset_summary(clean_lines(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, 15 AS column_count, {sql.CUSTOMERS} AS customer_count,
    {sql.ORDERS} AS invoice_count, count(DISTINCT stock_code) AS product_count,
    count(DISTINCT country) AS country_count, CAST(min(invoice_date) AS DATE) AS first_date,
    CAST(max(invoice_date) AS DATE) AS last_date, coalesce({sql.REVENUE}, 0) AS revenue
FROM ({CLEAN_LINES_SQL})
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted lines' row count, time range, and distinct customer and product counts."""
    return quality.load_summary(tables.posted_lines(spark, data_dir))


LOAD_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, min(invoice_date) AS first_time, max(invoice_date) AS last_time,
    {sql.CUSTOMERS} AS customer_count, count(DISTINCT stock_code) AS product_count
FROM posted_lines
"""


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted invoices whose lines have conflicting customers, countries or timestamps."""
    return quality.inconsistent_invoices(tables.posted_lines(spark, data_dir))


INCONSISTENT_INVOICES_SQL = f"""
SELECT invoice_no, {sql.CUSTOMERS} AS customer_count, count(DISTINCT [country]) AS country_count,
    count(DISTINCT invoice_date) AS time_count, count(*) AS line_count,
    {sql.REVENUE} AS basket_value
FROM posted_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING greatest(customer_count, country_count, time_count) > 1
"""
