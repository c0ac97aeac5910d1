"""Product performance.

Products are keyed by stock code and description, so a code with two descriptions counts as two
products. ``product_identity_groups`` resolves these to a single group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import ratio, rounded_ratio, with_double_amounts
from tillroll.plans.components import find_connected_components
from tillroll.plans.joins import join_groups
from tillroll.plans.ranking import first_rows, filter_top_groups, with_running_totals
from tillroll.workspace import materialize

PRODUCT_KEYS = ("stock_code", "description")


def _product_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_KEYS).agg(measures.revenue().alias("total_revenue"))


def top_products_by_units(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` products by units sold, with their order count and revenue."""
    totals = (
        filter_top_groups(lines, PRODUCT_KEYS, measures.units(), n)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            measures.units().alias("total_units_sold"),
            measures.count_orders().alias("transaction_count"),
            measures.revenue().alias("total_revenue"),
        )
    )
    top_n = first_rows(totals, n, F.desc("total_units_sold"), *PRODUCT_KEYS)
    return top_n.transform(with_double_amounts)


def high_revenue_products(lines: DataFrame, above: float | None = 10_000) -> DataFrame:
    """Return products with revenue exceeding ``above`` pounds (None for all), highest first."""
    totals = lines.groupBy(*PRODUCT_KEYS).agg(
        measures.revenue().alias("total_revenue"), measures.units().alias("total_units")
    )
    if above is not None:
        totals = totals.filter(F.col("total_revenue") > above)
    return totals.orderBy(F.desc("total_revenue"), *PRODUCT_KEYS).transform(
        with_double_amounts
    )


def bottom_products(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the ``n`` products with the lowest revenue, in ascending order."""
    bottom_n = first_rows(_product_revenue(lines), n, "total_revenue", *PRODUCT_KEYS)
    return bottom_n.transform(with_double_amounts)


def priciest_products(
    lines: DataFrame, units_above: int = 100, n: int | None = 15
) -> DataFrame:
    """Return the top ``n`` products by mean price among those with over ``units_above`` units sold.

    The mean is not weighted by quantity. Prices are rounded to six decimal places, and NaN and
    infinite values are excluded. A price of 1e18 or more overflows the decimal type, so that
    product falls back to a rounded floating-point mean.
    """
    finite_price = F.when(F.abs("unit_price") < float("inf"), F.col("unit_price"))
    decimal_price = F.col("unit_price").try_cast("decimal(24,6)")
    totals = lines.groupBy(*PRODUCT_KEYS).agg(
        F.sum(decimal_price).alias("price_sum"),
        F.count(decimal_price).alias("price_count"),
        (F.count(finite_price) > F.count(decimal_price)).alias("beyond_decimals"),
        F.avg(finite_price).alias("rough_mean"),
        measures.units().alias("total_sold"),
    )
    mean_price = F.when(F.col("beyond_decimals"), F.bround("rough_mean", 2)).otherwise(
        rounded_ratio(F.col("price_sum"), F.col("price_count")).cast("double")
    )
    eligible_products = totals.filter(F.col("total_sold") > units_above).select(
        *PRODUCT_KEYS, mean_price.alias("avg_unit_price"), "total_sold"
    )
    return first_rows(eligible_products, n, F.desc("avg_unit_price"), *PRODUCT_KEYS)


def product_revenue_per_order(lines: DataFrame) -> DataFrame:
    """Compute each product's revenue per order containing it, or null if it has no invoices."""
    return (
        lines.groupBy(*PRODUCT_KEYS)
        .agg(
            measures.revenue().alias("total_revenue"),
            measures.count_orders().alias("order_count"),
        )
        .withColumn(
            "revenue_per_order",
            rounded_ratio(F.col("total_revenue"), F.col("order_count")),
        )
        .transform(with_double_amounts)
    )


def product_revenue_ranking(lines: DataFrame) -> DataFrame:
    """Rank products by revenue and flag the top earners that together exceed half of the total."""
    revenue = F.col("total_revenue")
    cumulative = F.col("earned")
    total = F.col("earned_total")
    ranked = with_running_totals(
        _product_revenue(lines),
        order=[revenue.desc(), *PRODUCT_KEYS],
        amounts={"place": F.lit(1), "earned": revenue},
    )
    return ranked.select(
        *PRODUCT_KEYS,
        revenue.cast("double"),
        "place",
        ratio(cumulative, total).alias("cumulative_share"),
        ((cumulative - revenue) * 2 <= total).alias("top_earner"),
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group stock codes that are linked by shared descriptions, and sum each group's revenue.

    Each group is a connected component, identified by its minimum stock code. Linking each code to
    the minimum code for its description gives the same components as linking all pairs.
    """
    lines_with_code = lines.filter(F.col("stock_code").isNotNull())
    products = materialize(_product_revenue(lines_with_code))
    described = products.filter(F.col("description") != "")
    min_codes = described.groupBy("description").agg(
        F.min("stock_code").alias("first_code")
    )
    edges = join_groups(described, min_codes, ["description"]).select(
        "stock_code", "first_code"
    )

    code_totals = (
        products.groupBy("stock_code")
        .agg(F.sum("total_revenue").alias("code_revenue"))
        .join(
            find_connected_components(edges).toDF("stock_code", "root"),
            "stock_code",
            "left",
        )
        .withColumn("group_code", F.coalesce("root", "stock_code"))
    )
    group_totals = code_totals.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("code_revenue").alias("group_revenue")
    )
    return (
        join_groups(code_totals, group_totals, ["group_code"])
        .select(
            "stock_code", "group_code", "group_size", "code_revenue", "group_revenue"
        )
        .transform(with_double_amounts)
    )
