"""Revenue trends. Window functions run over monthly or daily aggregates, never invoice lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.clock import weekday_number
from tillroll.functions.money import ratio, with_double_amounts
from tillroll.plans.ranking import first_rows

MONTH_KEYS = ("invoice_year", "invoice_month", "month_name")


def weekday_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by weekday, Monday to Sunday; unknown names sort first."""
    return (
        lines.groupBy("day_of_week")
        .agg(
            measures.count_orders().alias("total_transactions"),
            measures.revenue().alias("total_revenue"),
        )
        .orderBy(weekday_number(F.col("day_of_week")), "day_of_week")
        .transform(with_double_amounts)
    )


def weekly_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by calendar year and ISO week.

    The year isn't the ISO year, so 2 January and 31 December 2011 both fall under (2011, 52).
    """
    return (
        lines.groupBy("invoice_year", "week_no")
        .agg(
            measures.count_orders().alias("transaction_count"),
            measures.revenue().alias("weekly_revenue"),
        )
        .orderBy("invoice_year", "week_no")
        .transform(with_double_amounts)
    )


def cumulative_revenue(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue and its running total, which does not reset between years."""
    window = Window.orderBy(*MONTH_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        lines.groupBy(*MONTH_KEYS)
        .agg(measures.revenue().alias("monthly_revenue"))
        .withColumn("cumulative_revenue", F.sum("monthly_revenue").over(window))
        .orderBy(*MONTH_KEYS)
        .transform(with_double_amounts)
    )


def top_months(lines: DataFrame, n: int | None = 3) -> DataFrame:
    """Return the ``n`` months with the highest revenue."""
    monthly_revenue = lines.groupBy(*MONTH_KEYS).agg(
        measures.revenue().alias("revenue")
    )
    top_n = first_rows(monthly_revenue, n, F.desc("revenue"), *MONTH_KEYS)
    return top_n.drop("invoice_month").transform(with_double_amounts)


def daily_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute daily revenue per country, with a 7-day moving average and week-over-week change.

    Every series covers the full date range of the input, with missing dates filled with zeros.
    Each sales date is exploded to cover the gap before the next, which avoids a calendar join.
    """
    day = F.col("day")
    sales_date = F.col("sales_date")
    with_day = lines.withColumn("day", F.col("invoice_date").cast("date"))
    bounds = with_day.agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    sales_window = Window.partitionBy("country").orderBy(day)
    is_first_day = F.lag(day).over(sales_window).isNull()
    gap_filled = (
        with_day.groupBy("country", day)
        .agg(
            measures.revenue().alias("revenue"),
            measures.count_orders().alias("order_count"),
        )
        .withColumn("span", bounds)
        .withColumns(
            {
                "since": F.when(is_first_day, F.col("span.first")).otherwise(day),
                "until": F.coalesce(
                    F.date_sub(F.lead(day).over(sales_window), 1), "span.last"
                ),
            }
        )
        .withColumn("sales_date", F.explode(F.sequence("since", "until")))
        .select(
            "country",
            sales_date,
            F.when(sales_date == day, F.col("revenue")).otherwise(0).alias("revenue"),
            F.when(sales_date == day, F.col("order_count"))
            .otherwise(0)
            .alias("order_count"),
        )
    )
    daily_window = Window.partitionBy("country").orderBy(sales_date)
    last_7d = daily_window.rowsBetween(-6, Window.currentRow)
    return gap_filled.withColumns(
        {
            "revenue_7d_mean": ratio(
                F.sum("revenue").over(last_7d), F.count("*").over(last_7d)
            ),
            "week_change": F.col("revenue") - F.lag("revenue", 7).over(daily_window),
        }
    ).transform(with_double_amounts)
