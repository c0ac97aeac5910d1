"""Recency, frequency and monetary (RFM) scores, and the retention segments built on them.

Scores are based on how many of a measure's four quintile cut points are strictly below the
customer's value. Unlike ``ntile``, this gives ties the same score and needs no global sort.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import with_double_amounts
from tillroll.operators.baskets import mean_basket_value
from tillroll.plans.ranking import value_at_rank, value_distribution
from tillroll.workspace import materialize

RFM_MEASURES = ("recency", "frequency", "monetary")
QUINTILE_CUTS = (1, 2, 3, 4)
NOT_YET_CUSTOMER = "Not Yet Customer"

# Takes customers and measure column names; returns one row with each measure's four cut points.
CutPointsFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def exact_cut_points(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact 20th, 40th, 60th and 80th percentiles of each measure."""
    decimal_cols = [F.col(name).cast("decimal(38,2)").alias(name) for name in columns]
    unpivoted = customers.select(*decimal_cols).unpivot(
        [], list(columns), "measure", "value"
    )
    cuts = [value_at_rank("value", F.col("population") * q / 5) for q in QUINTILE_CUTS]
    return (
        value_distribution(unpivoted, "value", within=["measure"])
        .groupBy("measure")
        .agg(F.array(*cuts).alias("cuts"))
        .groupBy()
        .pivot("measure", list(columns))
        .agg(F.first("cuts"))
    )


def approximate_cut_points(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate cut points with mergeable sketches, within a relative rank error of 1/10,000."""
    quantiles = [q / 5 for q in QUINTILE_CUTS]
    return customers.agg(
        *(F.percentile_approx(c, quantiles, 10_000).alias(c) for c in columns)
    )


def _recency_days(customers: DataFrame, last_purchase_col: str) -> Column:
    """Count calendar days from a customer's last purchase to the day after the latest overall."""
    latest_purchase = customers.agg(F.max(last_purchase_col)).scalar()
    return F.datediff(latest_purchase, last_purchase_col) + 1


def customer_rfm(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute each customer's days since last purchase, order count and exact spend.

    ``as_of`` is the reference date for recency; sales on or after it are excluded. It defaults to
    the day after the last sale.
    """
    if as_of is not None:
        lines = lines.filter(F.col("invoice_date") < F.lit(as_of).cast("timestamp_ntz"))
    customers = materialize(
        lines.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_purchase"),
            measures.count_orders().alias("frequency"),
            measures.revenue().alias("monetary"),
        )
    )
    if as_of is None:
        recency = _recency_days(customers, "last_purchase")
    else:
        recency = F.datediff(F.lit(as_of), "last_purchase")
    return customers.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def _with_cut_points(
    customers: DataFrame, columns: Sequence[str], cut_points: CutPointsFn
) -> DataFrame:
    cuts = cut_points(customers, columns).select(F.struct(*columns))
    return customers.withColumn("cuts", cuts.scalar())


def _build_score_columns(
    recency: str, frequency: str, monetary: str
) -> dict[str, Column]:
    def count_cuts_below(name: str) -> Column:
        return F.size(F.filter(F.col("cuts")[name], lambda cut: cut < F.col(name)))

    return {
        "r_score": 5 - count_cuts_below(recency),
        "f_score": 1 + count_cuts_below(frequency),
        "m_score": 1 + count_cuts_below(monetary),
    }


def _with_scores(
    customers: DataFrame, cut_points: CutPointsFn = exact_cut_points
) -> DataFrame:
    with_cuts = _with_cut_points(customers, RFM_MEASURES, cut_points)
    return with_cuts.withColumns(_build_score_columns(*RFM_MEASURES)).drop("cuts")


def _assign_segment(frequency_col: str = "frequency") -> Column:
    """Assign a retention segment from the customer's scores, using the first matching rule."""
    r_score = F.col("r_score")
    f_score = F.col("f_score")
    min_score = F.least(r_score, f_score, "m_score")
    return (
        F.when((r_score >= 4) & (F.col(frequency_col) == 1), "New Customers")
        .when(min_score >= 4, "Champions")
        .when(min_score >= 3, "Loyal Customers")
        .when(r_score >= 3, "Potential Loyalists")
        .when(f_score >= 3, "At-Risk")
        .otherwise("Lost / Lapsed")
    )


def rfm_scores(
    lines: DataFrame,
    as_of: str | None = None,
    cut_points: CutPointsFn = exact_cut_points,
) -> DataFrame:
    """Score every customer from 1 (worst) to 5 (best) on recency, frequency and spend."""
    return _with_scores(customer_rfm(lines, as_of), cut_points).transform(
        with_double_amounts
    )


def rfm_segments(
    lines: DataFrame,
    as_of: str | None = None,
    cut_points: CutPointsFn = exact_cut_points,
) -> DataFrame:
    """Score every customer and assign one of the six retention segments."""
    return rfm_scores(lines, as_of, cut_points).withColumn("segment", _assign_segment())


def rfm_segment_migration(lines: DataFrame, days: int = 90) -> DataFrame:
    """Count customers per segment transition over the last ``days`` days.

    The starting segment and its cut points are computed from the sales before that period.
    ``recent_revenue`` is what the customers spent within the period.
    """
    invoice_date = F.col("invoice_date")
    cutoff = lines.agg(
        F.date_sub(F.max(invoice_date), days - 1).cast("timestamp_ntz")
    ).scalar()
    before_cutoff = F.col("early")
    invoices = (
        lines.withColumn("early", invoice_date < cutoff)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.max(invoice_date).alias("last_purchase"),
            F.max(F.when(before_cutoff, invoice_date)).alias("early_last_purchase"),
            measures.revenue().alias("monetary"),
            F.sum(F.when(before_cutoff, F.col("total_line_value"))).alias(
                "early_monetary"
            ),
            F.bool_or(before_cutoff & F.col("invoice_no").isNotNull()).alias(
                "early_order"
            ),
        )
    )
    totals = materialize(
        invoices.groupBy("customer_id").agg(
            *(
                F.max(name).alias(name)
                for name in ("last_purchase", "early_last_purchase")
            ),
            *(F.sum(name).alias(name) for name in ("monetary", "early_monetary")),
            F.count("invoice_no").alias("frequency"),
            F.when(F.count("early_monetary") > 0, F.count_if("early_order")).alias(
                "early_frequency"
            ),
        )
    )
    customers = totals.withColumns(
        {
            "recency": _recency_days(totals, "last_purchase"),
            "early_recency": _recency_days(totals, "early_last_purchase"),
        }
    )

    prior_measures = [f"early_{name}" for name in RFM_MEASURES]
    prior_spend = F.col("early_monetary")
    prior_segment = F.when(prior_spend.isNull(), NOT_YET_CUSTOMER).otherwise(
        _assign_segment("early_frequency")
    )
    return (
        _with_cut_points(customers, [*RFM_MEASURES, *prior_measures], exact_cut_points)
        .withColumns(_build_score_columns(*prior_measures))
        .withColumn("from_segment", prior_segment)
        .withColumns(_build_score_columns(*RFM_MEASURES))
        .withColumn("to_segment", _assign_segment())
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(F.col("monetary") - F.coalesce(prior_spend, F.lit(0))).alias(
                "recent_revenue"
            ),
        )
        .transform(with_double_amounts)
    )


def _top_value_by_revenue(lines: DataFrame, column: str) -> DataFrame:
    """Return each customer's top-revenue value and distinct count of ``column``, ignoring nulls."""
    top_entry = F.min(F.struct(-F.col("revenue"), column))
    return (
        lines.filter(F.col(column).isNotNull())
        .groupBy("customer_id", column)
        .agg(measures.revenue().alias("revenue"))
        .groupBy("customer_id")
        .agg(top_entry[column].alias(column), F.count("*").alias(f"{column}_count"))
    )


def customer_mart(lines: DataFrame) -> DataFrame:
    """Build one row per customer for campaigns: value, baskets, country, top product, segment."""
    baskets = lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        measures.revenue().alias("total_line_value"),
    )
    totals = materialize(
        baskets.groupBy("customer_id").agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.count("invoice_no").alias("frequency"),
            measures.revenue().alias("monetary"),
            mean_basket_value().alias("avg_basket_value"),
        )
    )
    return (
        _with_scores(
            totals.withColumn("recency", _recency_days(totals, "last_purchase"))
        )
        .join(_top_value_by_revenue(lines, "country"), "customer_id", "left")
        .join(_top_value_by_revenue(lines, "stock_code"), "customer_id", "left")
        .select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            F.col("frequency").alias("order_count"),
            F.col("monetary").alias("lifetime_value"),
            "avg_basket_value",
            F.coalesce("stock_code_count", F.lit(0)).alias("product_count"),
            F.col("country").alias("main_country"),
            F.col("stock_code").alias("top_stock_code"),
            _assign_segment().alias("segment"),
        )
        .transform(with_double_amounts)
    )
