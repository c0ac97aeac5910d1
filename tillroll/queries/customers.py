"""Customer value, rankings, tenure and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.queries import sql_parts as sql
from tillroll.queries.baskets import BASKETS_BY_CUSTOMER_SQL
from tillroll.queries.tables import posted_lines


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by lifetime value."""
    return customers.top_customers(posted_lines(spark, data_dir))


_BY_LIFETIME_VALUE = f"""
SELECT customer_id, country, {sql.ORDERS} AS total_orders, {sql.REVENUE} AS lifetime_value
FROM posted_lines GROUP BY ALL ORDER BY lifetime_value DESC, customer_id, country NULLS FIRST
"""
TOP_CUSTOMERS_SQL = f"{_BY_LIFETIME_VALUE} LIMIT 10"


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by lifetime value, with their mean basket value and size."""
    return customers.customer_profiles(posted_lines(spark, data_dir))


CUSTOMER_PROFILES_SQL = f"""
SELECT leaders.*, avg_basket_value, avg_basket_units AS avg_basket_qty
FROM ({_BY_LIFETIME_VALUE} LIMIT 20) leaders JOIN ({BASKETS_BY_CUSTOMER_SQL}) USING (customer_id)
ORDER BY lifetime_value DESC, customer_id, country NULLS FIRST
"""


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than 20 orders."""
    return customers.frequent_customers(posted_lines(spark, data_dir))


FREQUENT_CUSTOMERS_SQL = f"""
SELECT customer_id, {sql.ORDERS} AS purchase_frequency, {sql.REVENUE} AS total_spend
FROM posted_lines GROUP BY ALL HAVING purchase_frequency > 20 ORDER BY purchase_frequency DESC
"""


def all_customer_country_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue within each country."""
    return customers.all_customer_country_ranks(posted_lines(spark, data_dir))


ALL_CUSTOMER_COUNTRY_RANKS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY country ORDER BY total_revenue DESC) AS rank_in_country
FROM (SELECT customer_id, country, {sql.REVENUE} AS total_revenue FROM posted_lines GROUP BY ALL)
"""


def customer_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the customer ranking, ordered by country and rank."""
    return customers.customer_country_rank(posted_lines(spark, data_dir))


CUSTOMER_COUNTRY_RANK_SQL = f"""
{ALL_CUSTOMER_COUNTRY_RANKS_SQL} ORDER BY country NULLS FIRST, rank_in_country, customer_id LIMIT 50
"""


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, first and last purchase, and tenure per customer and country."""
    return customers.customer_tenure(posted_lines(spark, data_dir))


CUSTOMER_TENURE_SQL = f"""
SELECT customer_id, country, {sql.ORDERS} AS purchase_frequency,
    min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    CAST(date_diff('day', first_purchase, last_purchase) AS INTEGER) AS tenure_days
FROM posted_lines GROUP BY customer_id, country ORDER BY purchase_frequency DESC
"""


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute cumulative revenue and share."""
    return customers.customer_revenue_concentration(posted_lines(spark, data_dir))


CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""
SELECT customer_id, CAST(earned AS DOUBLE) AS revenue, row_number() OVER ranking AS place,
    CAST(sum(earned) OVER ranking AS DOUBLE) AS cumulative_revenue,
    {sql.ratio("sum(earned) OVER ranking", "sum(earned) OVER ()")} AS cumulative_share,
    row_number() OVER ranking / count(*) OVER () AS customer_share
FROM (SELECT customer_id, sum(total_line_value) AS earned FROM posted_lines GROUP BY ALL)
WINDOW ranking AS (ORDER BY earned DESC, customer_id)
"""


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase interval statistics and days since last purchase per repeat customer."""
    return customers.purchase_intervals(posted_lines(spark, data_dir))


PURCHASE_INTERVALS_SQL = """
WITH days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM posted_lines)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
    CAST((SELECT max(day) FROM days) - max(day) AS INTEGER) AS days_silent
FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
GROUP BY customer_id HAVING count(*) >= 2
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.cohort_retention(posted_lines(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH lines AS (
    SELECT *, CAST(date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS DATE)
        AS cohort_month
    FROM posted_lines),
sizes AS (SELECT cohort_month, {sql.CUSTOMERS} AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month,
    CAST(date_diff('month', cohort_month, invoice_date) AS INTEGER) AS months_since,
    cohort_size, {sql.CUSTOMERS} AS active_customers, {sql.CUSTOMERS} / cohort_size AS retention,
    {sql.REVENUE} AS revenue
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""
