"""Datasets for the five standard charts, each sorted in plot order.

Each dataset has a 1-based ``point_no``, a label column and a value column. Leaderboards are sorted
ascending so that a horizontal bar chart shows the highest value on top.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.clock import weekday_number
from tillroll.functions.money import with_double_amounts
from tillroll.plans.ranking import first_rows


def _number_chart_points(points: DataFrame, *sort_keys: str | Column) -> DataFrame:
    """Add the row number ``point_no``. The window is unpartitioned, as a chart has few points."""
    point_no = F.row_number().over(Window.orderBy(*sort_keys)).alias("point_no")
    return (
        points.select(point_no, "*").orderBy("point_no").transform(with_double_amounts)
    )


def _build_leaderboard(lines: DataFrame, key: str, n: int) -> DataFrame:
    totals = lines.groupBy(key).agg(measures.revenue().alias("revenue"))
    return _number_chart_points(
        first_rows(totals, n, F.desc("revenue"), key), "revenue", F.desc(key)
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Return revenue per month, with labels such as ``2011-01``."""
    month_keys = ("invoice_year", "invoice_month")
    totals = lines.groupBy(*month_keys).agg(measures.revenue().alias("revenue"))
    label = F.format_string("%d-%02d", *month_keys).alias("year_month")
    return _number_chart_points(totals, *month_keys).select(
        "point_no", label, "revenue"
    )


def customer_leaderboard(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue across all countries."""
    return _build_leaderboard(lines, "customer_id", n)


def product_leaderboard(
    lines: DataFrame, n: int = 10, label_width: int = 40
) -> DataFrame:
    """Return the top ``n`` product descriptions by revenue, truncating labels after ranking."""
    top_n = _build_leaderboard(lines, "description", n)
    return top_n.withColumn("description", F.substring("description", 1, label_width))


def country_leaderboard(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries by revenue."""
    return _build_leaderboard(lines, "country", n)


def weekday_transactions(lines: DataFrame) -> DataFrame:
    """Count orders per day of the week, Monday to Sunday. Unrecognised day names sort last."""
    order_counts = lines.groupBy("day_of_week").agg(
        measures.count_orders().alias("transactions")
    )
    day_number = weekday_number(F.col("day_of_week"))
    return _number_chart_points(
        order_counts, day_number == 0, day_number, "day_of_week"
    )


def union_chart_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union named chart datasets into one table with columns ``chart, point_no, label, amount``."""
    chart_dfs = [
        dataset.toDF("point_no", "label", "amount").select(
            F.lit(chart).alias("chart"),
            "point_no",
            "label",
            F.col("amount").cast("double"),
        )
        for chart, dataset in datasets.items()
    ]
    return reduce(DataFrame.unionByName, chart_dfs)
