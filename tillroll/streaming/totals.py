"""Streaming aggregates by hour, basket, customer and feed date, upserted into stored tables.

Streaming aggregations don't support exact distinct counts. Instead, the values are deduplicated
and unioned into the stream as separate rows, which the aggregation counts. No state entry holds
a set, so entry size is the same for any basket or customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import measures
from tillroll.functions.clock import hour_start
from tillroll.operators import cleaning
from tillroll.streaming.ingest import clean_and_deduplicate_feed
from tillroll.streaming.runtime import deduplicate_stream, start_upsert_stream


def start_hourly_revenue_stream(
    lines: DataFrame, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain line count, units and revenue by country and hour from a stream of clean lines."""
    totals = lines.groupBy(
        "country", hour_start(F.col("invoice_date")).alias("hour_start")
    ).agg(
        F.count("*").alias("line_count"),
        measures.units().alias("units"),
        measures.revenue().alias("revenue"),
    )
    return start_upsert_stream(
        totals, "hourly_revenue", table_path, ["country", "hour_start"], interval
    )


def start_basket_totals_stream(
    lines: DataFrame, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each invoice's time range, basket size and value from a stream of clean lines."""
    invoiced_lines = lines.filter(F.col("invoice_no").isNotNull())
    amounts = invoiced_lines.select(
        "invoice_no", "invoice_date", "quantity", "total_line_value"
    )
    distinct_products = deduplicate_stream(
        invoiced_lines.select("invoice_no", "stock_code").dropna()
    )
    totals = (
        amounts.unionByName(distinct_products, allowMissingColumns=True)
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("first_time"),
            F.max("invoice_date").alias("last_time"),
            F.count_if(F.col("stock_code").isNull()).alias("line_count"),
            measures.units().alias("basket_units"),
            F.count("stock_code").alias("unique_products"),
            measures.revenue().alias("basket_value"),
        )
    )
    return start_upsert_stream(
        totals, "basket_totals", table_path, ["invoice_no"], interval
    )


def start_customer_totals_stream(
    feed: DataFrame, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's first and last purchase, order count and spend from the raw feed."""
    amounts = cleaning.add_line_value(clean_and_deduplicate_feed(feed)).select(
        "customer_id", "invoice_date", "total_line_value"
    )
    invoices = (
        cleaning.accepted_lines(feed).select("customer_id", "invoice_no").dropna()
    )
    totals = (
        amounts.unionByName(deduplicate_stream(invoices), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            F.count("invoice_no").alias("order_count"),
            measures.revenue().alias("total_spend"),
        )
    )
    return start_upsert_stream(
        totals, "customer_totals", table_path, ["customer_id"], interval
    )


def start_feed_health_stream(
    feed: DataFrame,
    table_path: str,
    interval: str | None = None,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Maintain counts of messages, redeliveries, rejections and late lines by sent date.

    All counts except redeliveries are deduplicated by message ID. A line is late if it passes
    validation and was sent more than ``late_after_hours`` after the sale.
    """
    deadline = cleaning.parse_sale_time(feed) + F.make_dt_interval(
        F.lit(0), F.lit(late_after_hours)
    )
    delivery_status = F.when(F.col("sent_at") > deadline, "late").otherwise("on_time")
    sent_date = F.col("sent_at").cast("date").alias("sent_date")
    classified = cleaning.with_rejection_reason(feed).select(
        "message_id", sent_date, F.coalesce("reason", delivery_status).alias("outcome")
    )
    distinct_messages = deduplicate_stream(classified, identity=F.col("message_id"))

    outcome = F.col("outcome")
    totals = (
        feed.select(sent_date)
        .unionByName(distinct_messages, allowMissingColumns=True)
        .groupBy("sent_date")
        .agg(
            F.count(outcome).alias("message_count"),
            (F.count_if(outcome.isNull()) - F.count(outcome)).alias(
                "redelivered_count"
            ),
            *(
                F.count_if(outcome == outcome_name).alias(f"{outcome_name}_count")
                for outcome_name in (*cleaning.REJECTION_REASONS, "late")
            ),
        )
    )
    return start_upsert_stream(
        totals, "feed_health", table_path, ["sent_date"], interval
    )
