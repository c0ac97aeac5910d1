"""Dashboard aggregates with subtotals: an exact cube and cheaper approximations."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.clock import month_start, year_month
from tillroll.functions.money import with_double_amounts
from tillroll.plans.joins import join_groups
from tillroll.workspace import materialize

CUBE_DIMENSIONS = ("country", "stock_code", "month")


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_start(F.col("invoice_date")))


def revenue_cube(lines: DataFrame) -> DataFrame:
    """Build a cube of orders, customers, units and revenue by country, stock code and month.

    ``total_level`` is a bitmask of the rolled-up dimensions (country 4, stock code 2, month 1) that
    distinguishes subtotals from null dimension values. Distinct counts are exact at every level.
    """
    facts = materialize(
        measures.preaggregate_lines(
            _with_month(lines), "customer_id", "invoice_no", *CUBE_DIMENSIONS
        )
    )
    sums = (
        measures.preaggregate_lines(facts, *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            measures.units().alias("units"),
            measures.revenue().alias("revenue"),
        )
    )
    order_counts = _count_distinct_per_cell(facts, "invoice_no", "order_count")
    customer_counts = _count_distinct_per_cell(facts, "customer_id", "customer_count")
    measure_columns = ("order_count", "customer_count", "units", "revenue")
    return (
        sums.unionByName(order_counts, allowMissingColumns=True)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("total_level", *CUBE_DIMENSIONS)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measure_columns)
        )
        .withColumn("month", year_month(F.col("month")))
        .withColumnRenamed("month", "year_month")
        .transform(with_double_amounts)
    )


def _count_distinct_per_cell(facts: DataFrame, column: str, alias: str) -> DataFrame:
    """Return partial counts that sum to the distinct count of ``column`` in each cube cell.

    ``cube`` with distinct counts would shuffle each line once per level. Instead, each value is
    shuffled once per stock code and once across all codes, with the bounded set of (country, month)
    pairs it occurs in (``footprint``). Values with identical sets are counted together, and only
    those sets are exploded into subtotal cells.
    """
    non_null = facts.filter(F.col(column).isNotNull())
    country_months = F.sort_array(F.collect_set(F.struct("country", "month"))).alias(
        "footprint"
    )
    per_code = non_null.groupBy(column, "stock_code").agg(
        country_months, F.lit(0).alias("code_level")
    )
    all_codes = (
        non_null.select(column, "country", "month")
        .distinct()
        .groupBy(column)
        .agg(country_months, F.lit(2).alias("code_level"))
    )

    def expand_grouping_sets(country_month: Column) -> Column:
        country = country_month["country"]
        month = country_month["month"]
        null = F.lit(None)
        cells = [
            (0, country, month),
            (1, country, null),
            (4, null, month),
            (5, null, null),
        ]
        return F.array(
            *(
                F.struct(
                    F.lit(level).alias("level"),
                    country_key.alias("country"),
                    month_key.alias("month"),
                )
                for level, country_key, month_key in cells
            )
        )

    cells = F.array_distinct(F.flatten(F.transform("footprint", expand_grouping_sets)))
    return (
        per_code.unionByName(all_codes, allowMissingColumns=True)
        .groupBy("code_level", "stock_code", "footprint")
        .agg(F.count("*").alias(alias))
        .select("*", F.inline(cells))
        .select(
            (F.col("level") + F.col("code_level")).alias("total_level"),
            *CUBE_DIMENSIONS,
            alias,
        )
    )


def approx_distinct_counts(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct customers, orders and products per country-month, per country and overall.

    HyperLogLog sketches are built in a single scan and merged for subtotals. The standard
    error is about ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default.
    """
    source_columns = {
        "customer_count": "customer_id",
        "order_count": "invoice_no",
        "product_count": "stock_code",
    }
    # Sketches ignore empty strings, which are valid values here, so hash the values first.
    hashed = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in source_columns.items()
    }
    sketches = (
        _with_month(lines)
        .groupBy("country", "month")
        .agg(
            *(
                F.hll_sketch_agg(hashed[name], precision_bits).alias(name)
                for name in source_columns
            )
        )
    )
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("month") == 1, "country")
        .otherwise("country_month")
    )
    return (
        sketches.rollup("country", "month")
        .agg(
            grain.alias("grain"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
        .select(
            "grain",
            "country",
            year_month(F.col("month")).alias("year_month"),
            *source_columns,
        )
    )


def approx_value_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate percentiles of line and basket values per country.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    baskets = measures.preaggregate_lines(lines, "country", "invoice_no")
    probabilities = [percent / 100 for percent in percentiles]

    def compute_quantiles(df: DataFrame, value_kind: str) -> DataFrame:
        estimates = F.percentile_approx(
            F.col("total_line_value").cast("double"), probabilities, accuracy
        )
        return df.groupBy("country").agg(
            F.lit(value_kind).alias("value_kind"),
            F.count("*").alias("value_count"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )

    return compute_quantiles(lines, "line").unionByName(
        compute_quantiles(baskets, "basket")
    )


def best_sellers(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the stock codes that account for at least ``min_share`` of a month's units sold.

    ``estimated_units`` is exact. Partial aggregation reduces each task's input to one row per month
    and stock code before the shuffle, which is cheaper than a heavy-hitter sketch.
    """
    sales = lines.filter(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
    product_totals = (
        _with_month(sales)
        .groupBy("month", "stock_code")
        .agg(measures.units().alias("estimated_units"))
    )
    monthly_totals = product_totals.groupBy("month").agg(
        F.sum("estimated_units").alias("month_units")
    )
    return (
        join_groups(product_totals, monthly_totals, ["month"])
        .filter(
            F.col("estimated_units") >= F.col("month_units") * Decimal(str(min_share))
        )
        .select(
            year_month(F.col("month")).alias("year_month"),
            "stock_code",
            "estimated_units",
            "month_units",
        )
    )
