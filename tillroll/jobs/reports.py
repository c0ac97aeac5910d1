"""Jobs that write standard reports from a single snapshot of the analysis table."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import preaggregate_lines
from tillroll.operators import (
    baskets,
    charts,
    customers,
    extracts,
    markets,
    products,
    segments,
    trends,
)
from tillroll.sources.line_table import read_lines
from tillroll.sources.results import save_result, save_results
from tillroll.workspace import materialize

Analysis = Callable[[DataFrame], DataFrame]

# Queries that need line-level or product-level detail.
LINE_ANALYSES: dict[str, Analysis] = {
    "top_baskets": baskets.top_baskets,
    "top_products_by_units": products.top_products_by_units,
    "priciest_products": products.priciest_products,
    "high_revenue_products": products.high_revenue_products,
    "bottom_products": products.bottom_products,
    "preview_lines": extracts.preview,
    "country_lines": extracts.country_lines,
    "high_value_lines": extracts.high_value_lines,
    "lines_between": extracts.lines_between,
}

# Queries that return the same result when lines are pre-aggregated by ``INVOICE_COLUMNS``.
INVOICE_ANALYSES: dict[str, Analysis] = {
    "country_summary": markets.country_summary,
    "country_breakdown": markets.country_breakdown,
    "country_basket_value": markets.country_basket_value,
    "country_revenue_share": markets.country_revenue_share,
    "top_customers": customers.top_customers,
    "frequent_customers": customers.frequent_customers,
    "customer_profiles": customers.customer_profiles,
    "customer_country_rank": customers.customer_country_rank,
    "customer_tenure": customers.customer_tenure,
    "customer_basket_stats": baskets.customer_basket_stats,
    "basket_summary": baskets.basket_summary,
    "weekday_customers": extracts.weekday_customers,
    "weekday_revenue": trends.weekday_revenue,
    "weekly_revenue": trends.weekly_revenue,
    "cumulative_revenue": trends.cumulative_revenue,
    "top_months": trends.top_months,
}

INVOICE_COLUMNS = (
    "invoice_no",
    "customer_id",
    "country",
    "invoice_date",
    *trends.MONTH_KEYS,
    "day_of_week",
    "week_no",
)

CHARTS: dict[str, Analysis] = {
    "monthly_trend": charts.monthly_trend,
    "top_customers": charts.customer_leaderboard,
    "top_products": charts.product_leaderboard,
    "top_countries": charts.country_leaderboard,
    "weekday_transactions": charts.weekday_transactions,
}


def _bind_analyses(analyses: dict[str, Analysis], df: DataFrame) -> dict[str, Callable]:
    return {name: partial(analysis, df) for name, analysis in analyses.items()}


def run_analysis_report(
    spark: SparkSession, table_path: str, report_folder: str
) -> DataFrame:
    """Run the 25 standard queries and save each full result under its query name.

    Sixteen queries share one scan, which pre-aggregates the lines to about one row per invoice.
    Returns the ``row_count`` and ``column_count`` of each saved result.
    """
    lines_df = read_lines(spark, table_path, with_sale_date=True)
    invoices_df = materialize(preaggregate_lines(lines_df, *INVOICE_COLUMNS))
    queries = _bind_analyses(LINE_ANALYSES, lines_df) | _bind_analyses(
        INVOICE_ANALYSES, invoices_df
    )
    count_dfs = [
        result_df.agg(
            F.lit(name).alias("query_name"),
            F.count("*").alias("row_count"),
            F.lit(len(result_df.columns)).alias("column_count"),
        )
        for name, result_df in save_results(spark, queries, report_folder).items()
    ]
    return reduce(DataFrame.union, count_dfs)


def publish_chart_datasets(
    spark: SparkSession, table_path: str, chart_folder: str
) -> DataFrame:
    """Save the five standard chart datasets by name and return the union of their data points."""
    queries = _bind_analyses(CHARTS, read_lines(spark, table_path))
    return charts.union_chart_datasets(save_results(spark, queries, chart_folder))


def publish_customer_mart(
    spark: SparkSession, table_path: str, mart_path: str
) -> DataFrame:
    """Overwrite and return the customer mart used for retention campaigns."""
    return save_result(segments.customer_mart(read_lines(spark, table_path)), mart_path)
