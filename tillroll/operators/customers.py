"""Customer value, rankings, tenure and retention.

Reports with a ``country`` column group by customer and country, so a customer can appear once per
country. The other reports group by ``customer_id`` only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.clock import month_start
from tillroll.functions.money import ratio, with_double_amounts
from tillroll.operators.baskets import mean_basket_units, mean_basket_value
from tillroll.plans.joins import join_groups
from tillroll.plans.ranking import first_rows, value_distribution, with_running_totals
from tillroll.workspace import materialize


def _top_by_lifetime_value(df: DataFrame, n: int | None) -> DataFrame:
    return first_rows(df, n, F.desc("lifetime_value"), "customer_id", "country")


def _lifetime_values(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "country").agg(
        measures.count_orders().alias("total_orders"),
        measures.revenue().alias("lifetime_value"),
    )


def _revenue_by_country(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "country").agg(
        measures.revenue().alias("total_revenue")
    )


def top_customers(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime value."""
    return _top_by_lifetime_value(_lifetime_values(lines), n).transform(
        with_double_amounts
    )


def frequent_customers(lines: DataFrame, above: int = 20) -> DataFrame:
    """Return customers with strictly more than ``above`` orders, by order count descending."""
    return (
        lines.groupBy("customer_id")
        .agg(
            measures.count_orders().alias("purchase_frequency"),
            measures.revenue().alias("total_spend"),
        )
        .filter(F.col("purchase_frequency") > above)
        .orderBy(F.desc("purchase_frequency"), "customer_id")
        .transform(with_double_amounts)
    )


def customer_profiles(lines: DataFrame, n: int | None = 20) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, with basket averages across countries."""
    spend = _revenue_by_country(lines).withColumnRenamed(
        "total_revenue", "lifetime_value"
    )
    top_customer_lines = lines.join(
        _top_by_lifetime_value(spend, n), "customer_id", "left_semi"
    )
    baskets = materialize(
        measures.preaggregate_lines(
            top_customer_lines, "customer_id", "country", "invoice_no"
        )
    )
    totals = _lifetime_values(baskets)
    averages = (
        measures.preaggregate_lines(baskets, "customer_id", "invoice_no")
        .groupBy("customer_id")
        .agg(
            mean_basket_value().alias("avg_basket_value"),
            mean_basket_units().alias("avg_basket_qty"),
        )
    )
    return _top_by_lifetime_value(totals.join(averages, "customer_id"), n).transform(
        with_double_amounts
    )


def customer_country_rank(lines: DataFrame, n: int | None = 50) -> DataFrame:
    """Return the first ``n`` customer rows, ordered by country and revenue rank.

    The limit can be applied before ranking because every higher-ranked customer in the same
    country is also within the first ``n`` rows.
    """
    if n is None:
        all_ranks = all_customer_country_ranks(lines)
        return all_ranks.orderBy("country", "rank_in_country", "customer_id")
    sort_keys = ["country", F.desc("total_revenue"), "customer_id"]
    rank_window = Window.partitionBy("country").orderBy(F.desc("total_revenue"))
    ranked = first_rows(_revenue_by_country(lines), n, *sort_keys).withColumn(
        "rank_in_country", F.rank().over(rank_window).cast("bigint")
    )
    return first_rows(ranked, n, *sort_keys).transform(with_double_amounts)


def all_customer_country_ranks(lines: DataFrame) -> DataFrame:
    """Rank all customers by revenue within each country. Ties share a rank and leave a gap.

    Customers are heavily skewed towards one country, so ranks are derived from the revenue
    distribution instead of a window partitioned by country.
    """
    totals = materialize(_revenue_by_country(lines))
    ranks = value_distribution(totals, "total_revenue", within=["country"]).select(
        "country",
        "total_revenue",
        (F.col("population") - F.col("at_or_below") + 1).alias("rank_in_country"),
    )
    return join_groups(totals, ranks, ["country", "total_revenue"]).transform(
        with_double_amounts
    )


def customer_tenure(lines: DataFrame) -> DataFrame:
    """Return order count, first and last purchase and calendar-day tenure, most orders first."""
    return (
        lines.groupBy("customer_id", "country")
        .agg(
            measures.count_orders().alias("purchase_frequency"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
        .withColumn("tenure_days", F.datediff("last_purchase", "first_purchase"))
        .orderBy(F.desc("purchase_frequency"), "customer_id", "country")
    )


def customer_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank all customers by revenue and compute cumulative revenue and customer shares."""
    ranked = with_running_totals(
        lines.groupBy("customer_id").agg(measures.revenue().alias("revenue")),
        order=[F.desc("revenue"), "customer_id"],
        amounts={"place": F.lit(1), "cumulative_revenue": F.col("revenue")},
    )
    running_revenue = F.col("cumulative_revenue")
    total_revenue = F.col("cumulative_revenue_total")
    return ranked.select(
        "customer_id",
        "revenue",
        "place",
        running_revenue,
        ratio(running_revenue, total_revenue).alias("cumulative_share"),
        ratio(F.col("place"), F.col("place_total")).alias("customer_share"),
    ).transform(with_double_amounts)


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute purchase interval statistics and days since the last purchase for repeat customers.

    Lines are first deduplicated by customer and date, so even the most active customer's window
    partition has at most one row per calendar day.
    """
    purchase_dates = lines.select(
        "customer_id", F.col("invoice_date").cast("date").alias("day")
    )
    max_date = purchase_dates.agg(F.max("day")).scalar()
    previous_date = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        purchase_dates.distinct()
        .withColumn("gap", F.datediff("day", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("day"),
        )
        .filter(F.col("purchase_days") >= 2)
        .withColumn("days_silent", F.datediff(max_date, "day"))
        .drop("day")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each acquisition cohort.

    In both windows, each partition has at most one row per calendar month.
    """
    month = F.col("month")
    cohort = F.col("cohort_month")
    months_since = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    return (
        measures.preaggregate_lines(
            lines, "customer_id", month_start(F.col("invoice_date")).alias("month")
        )
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), measures.revenue().alias("revenue")
        )
        # The whole cohort is active in its first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy(cohort))
        )
        .select(
            cohort,
            "months_since",
            "cohort_size",
            "active_customers",
            ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
            F.col("revenue").cast("double"),
        )
    )
