"""Match cancellations to sales. They have their own invoice number and no reference to the sale."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_value
from tillroll.operators import cleaning
from tillroll.plans.joins import join_as_of
from tillroll.plans.ranking import with_running_sum_and_minima
from tillroll.schema import LINE_COLUMNS, RAW_COLUMNS
from tillroll.workspace import materialize

_PURCHASE_KEYS = ["customer_id", "stock_code"]


class ReturnAllocation(NamedTuple):
    """Clean sales with ``returned_units`` and ``net_value``; returns with ``unsettled_units``."""

    net_sales: DataFrame
    unsettled: DataFrame


def _get_cancelled_lines(raw: DataFrame) -> DataFrame:
    return (
        raw.filter(cleaning.is_cancellation() & F.col("stock_code").isNotNull())
        .transform(cleaning.drop_anonymous)
        .transform(cleaning.coerce_numbers)
        .transform(cleaning.parse_timestamps)
        .transform(cleaning.normalize_text)
    )


def aggregate_cancelled_items(raw: DataFrame) -> DataFrame:
    """Sum returned units by cancellation, customer, stock code and timestamp."""
    return (
        _get_cancelled_lines(raw)
        .withColumnsRenamed({"invoice_no": "cancel_no", "invoice_date": "cancelled_at"})
        .groupBy("cancel_no", "customer_id", "stock_code", "cancelled_at")
        .agg(
            F.sum(F.abs(F.coalesce("quantity", F.lit(0)).cast("bigint"))).alias(
                "units_returned"
            )
        )
    )


def match_cancellations(raw: DataFrame) -> DataFrame:
    """As-of join each cancelled item to the customer's latest purchase of that stock code.

    Timestamp ties are broken by the highest invoice number. One sale can match multiple
    cancellations. Items with no sale at or before the cancellation are kept with null sale columns.
    """
    sales = cleaning.accepted_lines(raw).select(
        "customer_id",
        "stock_code",
        F.col("invoice_date").alias("sold_at"),
        F.col("invoice_no").alias("sale_no"),
    )
    cancelled_items = materialize(aggregate_cancelled_items(raw))
    matched = join_as_of(
        cancelled_items, sales, _PURCHASE_KEYS, "cancelled_at", "sold_at"
    )
    return matched.select(
        *cancelled_items.columns,
        "sale_no",
        "sold_at",
        F.datediff("cancelled_at", "sold_at").alias("days_since_sale"),
    )


def settle_returns(raw: DataFrame) -> ReturnAllocation:
    """Allocate returned units to prior sales in LIFO order, per customer and stock code.

    ``level`` is the running balance of units sold minus units returned. A sale's returned units
    are its balance minus the minimum balance from that row onward, capped at its quantity. A return
    is unsettled by the amount it takes the balance below both zero and the previous minimum.
    """
    returns = materialize(get_returned_lines(raw))
    return_keys = returns.select(
        *_PURCHASE_KEYS, F.lit(True).alias("has_returns")
    ).distinct()
    # Line value and calendar columns derive from the raw columns, so add them after allocation.
    cleaned = cleaning.clean_lines(raw, together=_PURCHASE_KEYS).select(*RAW_COLUMNS)
    sales = materialize(
        cleaned.join(return_keys.hint("shuffle_hash"), _PURCHASE_KEYS, "left")
    )
    units = F.col("quantity").cast("bigint")
    movements = (
        sales.filter("has_returns")
        .drop("has_returns")
        .withColumns({"is_return": F.lit(False), "change": units})
        .unionByName(
            returns.withColumns({"is_return": F.lit(True), "change": -F.abs(units)}),
            allowMissingColumns=True,
        )
    )
    # Within a timestamp, sort sales ascending and then returns descending by the tiebreaker, so
    # the highest of each is allocated first.
    is_return = F.col("is_return")
    tiebreaker = F.struct(
        "invoice_no", "unit_price", "quantity", "description", "country"
    )
    sort_keys = [
        "invoice_date",
        is_return,
        F.when(~is_return, tiebreaker),
        F.when(is_return, tiebreaker).desc(),
    ]
    balances = materialize(
        with_running_sum_and_minima(movements, sort_keys, "change", _PURCHASE_KEYS)
    )

    balance = F.col("level")
    returned_units = F.least(balance - F.col("lowest_from"), units).cast("int")
    settled_sales = balances.filter(~is_return).select(
        *RAW_COLUMNS, returned_units.alias("returned_units")
    )
    unaffected_sales = sales.filter(F.isnull("has_returns")).select(
        *RAW_COLUMNS, F.lit(0)
    )
    lines = cleaning.add_calendar(
        cleaning.add_line_value(settled_sales.union(unaffected_sales))
    )
    net_value = line_value(
        F.col("quantity") - F.col("returned_units"), F.col("unit_price")
    )
    unsettled_units = (F.least("lowest_before", F.lit(0)) - balance).alias(
        "unsettled_units"
    )
    return ReturnAllocation(
        lines.select(*LINE_COLUMNS, "returned_units", net_value.alias("net_value")),
        balances.select(*RAW_COLUMNS, unsettled_units).filter(
            F.col("unsettled_units") > 0
        ),
    )


def get_returned_lines(raw: DataFrame) -> DataFrame:
    """Return distinct cancellation lines with a customer, stock code, quantity and timestamp."""
    return (
        _get_cancelled_lines(raw)
        .dropna(subset="quantity")
        .select(*RAW_COLUMNS)
        .distinct()
    )
