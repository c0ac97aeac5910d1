"""Recency, frequency and monetary (RFM) scores and retention segments."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.reports import publish_customer_mart
from tillroll.operators import segments
from tillroll.queries import sql_parts as sql
from tillroll.queries.baskets import BASKETS_BY_CUSTOMER_SQL
from tillroll.queries.tables import get_table_path, posted_lines
from tillroll.workspace import new_scratch_path


def _cuts_below_sql(metric: str) -> str:
    """Build SQL that counts the quintile cut points strictly below each value.

    A cut point is below a value if and only if its sorted position precedes that value's rank.
    """
    return f"CAST(5 * (rank() OVER (ORDER BY {metric}) - 1) // count(*) OVER () AS INTEGER)"


def _rfm_scores_sql(source: str) -> str:
    return f"""
SELECT *, 5 - {_cuts_below_sql("recency")} AS r_score, 1 + {_cuts_below_sql("frequency")} AS f_score,
    1 + {_cuts_below_sql("monetary")} AS m_score
FROM (
    SELECT customer_id,
        CAST(1 + date_diff('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS INTEGER)
            AS recency,
        {sql.ORDERS} AS frequency, {sql.REVENUE} AS monetary
    FROM {source} GROUP BY customer_id)"""


def _rfm_segments_sql(source: str) -> str:
    return f"""
SELECT *, CASE
    WHEN r_score >= 4 AND frequency = 1 THEN 'New Customers'
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 3 THEN 'Potential Loyalists'
    WHEN f_score >= 3 THEN 'At-Risk'
    ELSE 'Lost / Lapsed' END AS segment
FROM ({_rfm_scores_sql(source)})"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores (1 to 5) using exact quintiles."""
    return segments.rfm_scores(posted_lines(spark, data_dir))


RFM_SCORES_SQL = _rfm_scores_sql("posted_lines")


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores (1 to 5) using approximate quintiles."""
    lines_df = posted_lines(spark, data_dir)
    return segments.rfm_scores(lines_df, cut_points=segments.approximate_cut_points)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and retention segment."""
    return segments.rfm_segments(posted_lines(spark, data_dir))


RFM_SEGMENTS_SQL = _rfm_segments_sql("posted_lines")


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer transitions between retention segments over the last 90 days."""
    return segments.rfm_segment_migration(posted_lines(spark, data_dir))


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH lines AS (
    SELECT *, invoice_date < CAST(max(invoice_date) OVER () AS DATE) + 1 - 90 AS early
    FROM posted_lines),
early_lines AS (SELECT * FROM lines WHERE early),
recent AS (
    SELECT customer_id, sum(total_line_value) AS spent FROM lines WHERE NOT early GROUP BY ALL)
SELECT coalesce(before.segment, 'Not Yet Customer') AS from_segment, now.segment AS to_segment,
    count(*) AS customer_count, CAST(coalesce(sum(spent), 0) AS DOUBLE) AS recent_revenue
FROM ({RFM_SEGMENTS_SQL}) now
LEFT JOIN ({_rfm_segments_sql("early_lines")}) before USING (customer_id)
LEFT JOIN recent USING (customer_id)
GROUP BY ALL
"""


def customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer data mart for retention campaigns."""
    table_path = get_table_path(data_dir, "posted_lines")
    return publish_customer_mart(
        spark, table_path, new_scratch_path(spark, "customer-mart")
    )


def _top_value_by_revenue_sql(column: str) -> str:
    return f"""
    SELECT customer_id, {column} FROM posted_lines WHERE {column} IS NOT NULL
    GROUP BY customer_id, {column} QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(total_line_value) DESC, {column}) = 1"""


CUSTOMER_MART_SQL = f"""
SELECT customer_id, first_purchase, last_purchase, frequency AS order_count,
    monetary AS lifetime_value, avg_basket_value, product_count, country AS main_country,
    stock_code AS top_stock_code, segment
FROM (
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
        count(DISTINCT stock_code) AS product_count
    FROM posted_lines GROUP BY ALL)
JOIN ({RFM_SEGMENTS_SQL}) USING (customer_id)
JOIN ({BASKETS_BY_CUSTOMER_SQL}) USING (customer_id)
LEFT JOIN ({_top_value_by_revenue_sql("country")}) USING (customer_id)
LEFT JOIN ({_top_value_by_revenue_sql("stock_code")}) USING (customer_id)
"""
