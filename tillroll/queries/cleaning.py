"""Queries for the full cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.clean import publish_net_sales, quarantine_rejected_lines
from tillroll.operators import cancellations, cleaning
from tillroll.queries import sql_parts as sql
from tillroll.queries import tables
from tillroll.workspace import new_scratch_path


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned 15-column table from the raw lines."""
    return cleaning.clean_lines(tables.raw_lines(spark, data_dir))


CLEAN_LINES_SQL = sql.select_clean_lines("raw_lines")


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines that belong to cancellation invoices."""
    return cleaning.drop_cancelled(tables.raw_lines(spark, data_dir))


DROP_CANCELLED_SQL = (
    "SELECT * FROM raw_lines WHERE starts_with(invoice_no, 'C') IS NOT TRUE"
)


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines with a null customer ID."""
    return cleaning.drop_anonymous(tables.raw_lines(spark, data_dir))


DROP_ANONYMOUS_SQL = "SELECT * FROM raw_lines WHERE customer_id IS NOT NULL"


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw lines with a positive quantity and unit price."""
    return cleaning.keep_positive(tables.raw_lines(spark, data_dir))


KEEP_POSITIVE_SQL = """
SELECT * FROM raw_lines WHERE quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw invoice timestamps, dropping lines that fail to parse."""
    return cleaning.parse_timestamps(tables.raw_lines(spark, data_dir))


PARSE_TIMESTAMPS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({sql.SALE_TIME} AS invoice_date) FROM raw_lines)
WHERE invoice_date IS NOT NULL
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the five text columns of all raw lines."""
    return cleaning.normalize_text(tables.raw_lines(spark, data_dir))


NORMALIZE_TEXT_SQL = f"SELECT * REPLACE ({sql.NORMALIZED_TEXT}) FROM raw_lines"


def add_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the signed line value to every raw line."""
    return cleaning.add_line_value(tables.raw_lines(spark, data_dir))


ADD_LINE_VALUE_SQL = f"SELECT *, {sql.LINE_VALUE} AS total_line_value FROM raw_lines"


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw lines with a valid timestamp and derive calendar columns from it."""
    return cleaning.add_calendar(parse_timestamps(spark, data_dir))


ADD_CALENDAR_SQL = f"SELECT *, {sql.CALENDAR_COLUMNS} FROM ({PARSE_TIMESTAMPS_SQL})"


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the posted lines across loads."""
    return cleaning.dedupe_lines(tables.posted_lines(spark, data_dir))


DEDUPE_LINES_SQL = "SELECT DISTINCT * FROM posted_lines"


def standardized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalise accepted lines and add value and calendar columns, keeping duplicates."""
    accepted_df = cleaning.accepted_lines(tables.raw_lines(spark, data_dir))
    return cleaning.add_calendar(cleaning.add_line_value(accepted_df))


STANDARDIZED_LINES_SQL = sql.accepted("raw_lines")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected raw lines with their rejection reasons and return the saved rows."""
    raw_df = tables.raw_lines(spark, data_dir)
    return quarantine_rejected_lines(raw_df, new_scratch_path(spark, "rejected-lines"))


REJECTED_LINES_SQL = f"""
SELECT * FROM (SELECT *, {sql.REJECTION_REASON} AS reason FROM raw_lines) WHERE reason IS NOT NULL
"""


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled item to the customer's latest prior purchase of that product."""
    return cancellations.match_cancellations(tables.raw_lines(spark, data_dir))


# Reshape cancellations as sales to reuse the same normalisation SQL.
_CANCELLATIONS_AS_SALES = f"""(
    SELECT * REPLACE ('' AS invoice_no, 1 AS quantity, 1e0 AS unit_price),
        {sql.strip_whitespace("raw_lines.invoice_no")} AS cancel_no,
        abs(CAST(coalesce(raw_lines.quantity, 0) AS BIGINT)) AS returned
    FROM raw_lines WHERE starts_with(invoice_no, 'C') AND stock_code IS NOT NULL)"""

MATCH_CANCELLATIONS_SQL = f"""
WITH items AS (
    SELECT cancel_no, customer_id, stock_code, invoice_date AS cancelled_at,
        CAST(sum(returned) AS BIGINT) AS units_returned
    FROM ({sql.accepted(_CANCELLATIONS_AS_SALES, "cancel_no", "returned")}) GROUP BY ALL)
SELECT items.*, sale.invoice_no AS sale_no, sale.invoice_date AS sold_at,
    CAST(date_diff('day', sale.invoice_date, cancelled_at) AS INTEGER) AS days_since_sale
FROM items LEFT JOIN ({CLEAN_LINES_SQL}) sale
    ON sale.customer_id = items.customer_id AND sale.stock_code = items.stock_code
    AND sale.invoice_date <= cancelled_at
QUALIFY row_number() OVER (
    PARTITION BY cancel_no, items.customer_id, items.stock_code, cancelled_at
    ORDER BY sale.invoice_date DESC, sale.invoice_no DESC NULLS LAST) = 1
"""


def settle_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cleaned lines with their returned units and net value."""
    return publish_net_sales(
        tables.raw_lines(spark, data_dir), new_scratch_path(spark, "net-sales")
    )
