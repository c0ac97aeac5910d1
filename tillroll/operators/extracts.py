"""Line-level extracts and ad-hoc SQL queries."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.plans.ranking import first_rows
from tillroll.schema import SALE_DATE

DEFAULT_VIEW = "sales_lines"


def _timestamp_ntz_literal(value: str | date | datetime) -> Column:
    # Pass a string, since a datetime literal would be interpreted in the system time zone.
    return F.lit(str(value)).cast("timestamp_ntz")


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary lines with all columns except ``SALE_DATE``."""
    return lines.drop(SALE_DATE).limit(n)


def country_lines(
    lines: DataFrame, country: str = "Germany", n: int | None = 50
) -> DataFrame:
    """Return the latest ``n`` lines for a country, breaking ties on the remaining columns."""
    selected = lines.filter(F.col("country") == country).select(
        "invoice_no",
        "invoice_date",
        "customer_id",
        "description",
        "quantity",
        "unit_price",
        "total_line_value",
    )
    tiebreakers = [name for name in selected.columns if name != "invoice_date"]
    return first_rows(selected, n, F.desc("invoice_date"), *tiebreakers)


def high_value_lines(lines: DataFrame, above: float = 500) -> DataFrame:
    """Return lines worth strictly more than ``above`` pounds, sorted by value descending."""
    return (
        lines.filter(F.col("total_line_value") > above)
        .select(
            "invoice_no",
            "customer_id",
            "description",
            "quantity",
            "unit_price",
            "total_line_value",
            "country",
        )
        .orderBy(F.desc("total_line_value"))
    )


def lines_between(
    lines: DataFrame,
    start: str | date | datetime = "2011-11-01",
    end: str | date | datetime = "2011-12-31",
) -> DataFrame:
    """Return lines in an inclusive time range, oldest first. Date-only bounds default to 00:00."""
    start_ts = _timestamp_ntz_literal(start)
    end_ts = _timestamp_ntz_literal(end)
    if SALE_DATE in lines.columns:
        lines = lines.filter(
            F.col(SALE_DATE).between(start_ts.cast("date"), end_ts.cast("date"))
        )
    return (
        lines.filter(F.col("invoice_date").between(start_ts, end_ts))
        .select("invoice_no", "invoice_date", "customer_id", "total_line_value")
        .orderBy("invoice_date")
    )


def weekday_customers(lines: DataFrame, day: str = "Friday") -> DataFrame:
    """Return distinct (customer, country) pairs with a purchase on the given day of the week."""
    return (
        lines.filter(F.col("day_of_week") == day)
        .select("customer_id", "country")
        .distinct()
    )


def look_up_lines(lines: DataFrame, column: str, value: str | None) -> DataFrame:
    """Return lines where ``column`` equals ``value``. ``invoice_date`` is matched by date only."""
    if value is None:
        return lines.limit(0)
    if column == "invoice_date":
        sale_date = F.col(SALE_DATE if SALE_DATE in lines.columns else column).cast(
            "date"
        )
        return lines.filter(sale_date == F.lit(value).cast("date"))
    return lines.filter(F.col(column) == value)


def lookup_totals(lines: DataFrame, lookups: Mapping[str, str | None]) -> DataFrame:
    """Return the line count and revenue for each column-value lookup, plus an ``all`` total row.

    Each lookup runs as a separate scan to allow predicate pushdown.
    """
    results = [
        (column, value, look_up_lines(lines, column, value))
        for column, value in lookups.items()
    ]
    totals = [
        matches.agg(
            F.lit(column).alias("lookup_column"),
            F.lit(value).cast("string").alias("lookup_value"),
            F.count("*").alias("line_count"),
            measures.revenue_or_zero().cast("double").alias("revenue"),
        )
        for column, value, matches in [*results, ("all", None, lines)]
    ]
    return reduce(DataFrame.unionByName, totals)


def run_sql(lines: DataFrame, statement: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Register ``lines`` as the temporary view ``view`` and run a Spark SQL ``statement``."""
    lines.createOrReplaceTempView(view)
    return lines.sparkSession.sql(statement)
