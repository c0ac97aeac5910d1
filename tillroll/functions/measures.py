"""Aggregate expressions shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def revenue() -> Column:
    """Return the exact sum of line values."""
    return F.sum("total_line_value")


def revenue_or_zero(condition: Column | None = None) -> Column:
    """Sum revenue over lines matching ``condition`` (all by default), or 0 if there are none."""
    value = F.col("total_line_value")
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def units() -> Column:
    """Return the total number of units sold."""
    return F.sum("quantity")


def count_orders() -> Column:
    """Return the exact count of distinct invoices, ignoring null invoice numbers."""
    return F.count_distinct("invoice_no")


def customers() -> Column:
    """Return the exact count of distinct customers."""
    return F.count_distinct("customer_id")


def products() -> Column:
    """Return the exact count of distinct stock codes."""
    return F.count_distinct("stock_code")


def line_count(lines_df: DataFrame) -> Column:
    """Count invoice lines, whether ``lines_df`` holds individual or pre-aggregated rows."""
    if "line_count" in lines_df.columns:
        return F.coalesce(F.sum("line_count"), F.lit(0))
    return F.count("*")


def preaggregate_lines(lines_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate lines by ``keys``, recording the number of source lines in ``line_count``.

    The summed columns keep their names, so each measure above gives the same result before and
    after pre-aggregation, provided that any distinct-counted column is among the grouping keys.
    """
    return lines_df.groupBy(*keys).agg(
        units().alias("quantity"),
        revenue().alias("total_line_value"),
        line_count(lines_df).alias("line_count"),
    )
