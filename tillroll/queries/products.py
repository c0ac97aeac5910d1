"""Product performance, entity resolution and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import affinity, products
from tillroll.queries import sql_parts as sql
from tillroll.queries.tables import posted_lines

_BY_PRODUCT = "stock_code NULLS FIRST, description NULLS FIRST"


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return products.top_products_by_units(posted_lines(spark, data_dir))


TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT stock_code, description, {sql.UNITS} AS total_units_sold, {sql.ORDERS} AS transaction_count,
    {sql.REVENUE} AS total_revenue
FROM posted_lines GROUP BY ALL ORDER BY total_units_sold DESC, {_BY_PRODUCT} LIMIT 10
"""


def high_revenue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with revenue above 10,000 pounds."""
    return products.high_revenue_products(posted_lines(spark, data_dir))


HIGH_REVENUE_PRODUCTS_SQL = f"""
SELECT stock_code, description, {sql.REVENUE} AS total_revenue, {sql.UNITS} AS total_units
FROM posted_lines GROUP BY ALL HAVING total_revenue > 10000 ORDER BY total_revenue DESC
"""


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 10 products by revenue."""
    return products.bottom_products(posted_lines(spark, data_dir))


BOTTOM_PRODUCTS_SQL = f"""
SELECT stock_code, description, {sql.REVENUE} AS total_revenue
FROM posted_lines GROUP BY ALL ORDER BY total_revenue, {_BY_PRODUCT} LIMIT 10
"""


def priciest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by mean unit price among those with over 100 units sold."""
    return products.priciest_products(posted_lines(spark, data_dir))


PRICIEST_PRODUCTS_SQL = f"""
SELECT stock_code, description, {sql.rounded_ratio("sum(price)", "count(price)")} AS avg_unit_price,
    {sql.UNITS} AS total_sold
FROM (SELECT *, TRY_CAST(unit_price AS DECIMAL(24, 6)) AS price FROM posted_lines)
GROUP BY stock_code, description HAVING total_sold > 100
ORDER BY avg_unit_price DESC NULLS LAST, {_BY_PRODUCT} LIMIT 15
"""


def product_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean revenue across the orders that contain it."""
    return products.product_revenue_per_order(posted_lines(spark, data_dir))


PRODUCT_REVENUE_PER_ORDER_SQL = f"""
SELECT stock_code, description, {sql.REVENUE} AS total_revenue, {sql.ORDERS} AS order_count,
    {sql.rounded_ratio("sum(total_line_value)", sql.ORDERS)} AS revenue_per_order
FROM posted_lines GROUP BY ALL
"""


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and flag the top earners that make up over half the total."""
    return products.product_revenue_ranking(posted_lines(spark, data_dir))


PRODUCT_REVENUE_RANKING_SQL = f"""
SELECT stock_code, description, CAST(earned AS DOUBLE) AS total_revenue,
    row_number() OVER ranking AS place,
    {sql.ratio("sum(earned) OVER ranking", "sum(earned) OVER ()")} AS cumulative_share,
    2 * (sum(earned) OVER ranking - earned) <= sum(earned) OVER () AS top_earner
FROM (
    SELECT stock_code, description, sum(total_line_value) AS earned FROM posted_lines GROUP BY ALL)
WINDOW ranking AS (ORDER BY earned DESC, {_BY_PRODUCT})
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into connected components by shared description, with group revenue."""
    return products.product_identity_groups(posted_lines(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE codes AS (
    SELECT stock_code, sum(total_line_value) AS earned FROM posted_lines
    WHERE stock_code IS NOT NULL GROUP BY ALL),
names AS (
    SELECT DISTINCT stock_code, description FROM posted_lines
    WHERE stock_code IS NOT NULL AND description <> ''),
reach(stock_code, reached) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT reach.stock_code, other.stock_code
    FROM reach JOIN names ON names.stock_code = reached JOIN names other USING (description))
SELECT stock_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
    CAST(earned AS DOUBLE) AS code_revenue,
    CAST(sum(earned) OVER (PARTITION BY group_code) AS DOUBLE) AS group_revenue
FROM codes JOIN (SELECT stock_code, min(reached) AS group_code FROM reach GROUP BY ALL)
    USING (stock_code)
"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for stock code pairs that co-occur in at least five baskets."""
    return affinity.product_pair_affinity(posted_lines(spark, data_dir))


_BASKET_ITEMS = """
    SELECT DISTINCT invoice_no, stock_code FROM posted_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL"""

PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM ({_BASKET_ITEMS})),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL HAVING count(*) >= 5)
SELECT *, pair_baskets / baskets_a AS confidence_a_to_b,
    pair_baskets / baskets_b AS confidence_b_to_a,
    pair_baskets * (SELECT {sql.ORDERS} FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent stock code itemsets that appear in at least 10 baskets with support >= 0.5%."""
    return affinity.frequent_product_sets(posted_lines(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT invoice_no) OVER () AS baskets FROM ({_BASKET_ITEMS})),
occurrences(invoice_no, stock_codes, baskets) AS (
    SELECT DISTINCT invoice_no, CAST([] AS VARCHAR[]), baskets FROM items
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code) AS grown, items.baskets
    FROM occurrences JOIN items USING (invoice_no)
    WHERE len(stock_codes) = 0 OR stock_code > stock_codes[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY grown) >= greatest(2000, items.baskets))
SELECT stock_codes, CAST(len(stock_codes) AS INTEGER) AS set_size, count(*) AS basket_count,
    count(*) / max(baskets) AS support
FROM occurrences WHERE len(stock_codes) > 0 GROUP BY stock_codes
"""
