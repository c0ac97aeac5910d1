"""Sales by country. Country is a line-level attribute, so a customer can be counted in several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import rounded_ratio, with_double_amounts
from tillroll.plans.joins import join_groups
from tillroll.plans.ranking import first_rows


def country_breakdown(lines: DataFrame) -> DataFrame:
    """Aggregate customers, orders, units, revenue and mean line value per country.

    Results are sorted by revenue descending.
    """
    # Two distinct counts expand the input threefold, so pre-aggregate to invoice level first.
    invoices = measures.preaggregate_lines(
        lines, "country", "customer_id", "invoice_no"
    )
    avg_line_value = rounded_ratio(measures.revenue(), measures.line_count(invoices))
    return (
        invoices.groupBy("country")
        .agg(
            measures.customers().alias("unique_customers"),
            measures.count_orders().alias("total_orders"),
            measures.units().alias("total_units"),
            measures.revenue().alias("total_revenue"),
            avg_line_value.alias("avg_line_value"),
        )
        .orderBy(F.desc("total_revenue"), "country")
        .transform(with_double_amounts)
    )


def country_summary(lines: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue and mean line value per country.

    Results are sorted by revenue descending.
    """
    return (
        country_breakdown(lines)
        .drop("total_units")
        .withColumnRenamed("avg_line_value", "avg_order_line_value")
    )


def country_basket_value(lines: DataFrame, above: float = 25) -> DataFrame:
    """Return countries whose weighted mean basket value exceeds ``above``, highest first.

    The mean is weighted by line count: baskets of 60 (three lines) and 10 (one line) give 47.50. A
    basket is a whole invoice, even if its lines span multiple countries.
    """
    invoiced_lines = lines.filter(F.col("invoice_no").isNotNull())
    subtotals = measures.preaggregate_lines(
        invoiced_lines, "invoice_no", "country", "customer_id"
    )
    baskets = invoiced_lines.groupBy("invoice_no").agg(
        measures.revenue().alias("basket_value")
    )
    weighted_sum = F.sum(F.col("basket_value") * F.col("line_count"))
    return (
        join_groups(subtotals, baskets, ["invoice_no"])
        .groupBy("country")
        .agg(
            rounded_ratio(weighted_sum, measures.line_count(subtotals)).alias(
                "avg_basket_value"
            ),
            measures.customers().alias("unique_customers"),
        )
        .filter(F.col("avg_basket_value") > above)
        .orderBy(F.desc("avg_basket_value"), "country")
        .transform(with_double_amounts)
    )


def country_revenue_share(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` countries by revenue, each with its percentage of the grand total."""
    revenue = F.col("revenue")
    country_totals = lines.groupBy("country").agg(measures.revenue().alias("revenue"))
    shares = (
        country_totals.withColumn(
            "overall", country_totals.agg(F.sum(revenue)).scalar()
        )
        .withColumn("revenue_share_pct", rounded_ratio(revenue * 100, F.col("overall")))
        .drop("overall")
    )
    return first_rows(shares, n, revenue.desc(), "country").transform(
        with_double_amounts
    )
