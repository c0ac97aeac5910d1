"""Incremental updates to the analysis table and its monthly summary.

Each job is idempotent and updates its table atomically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import with_double_amounts
from tillroll.functions.text import strip
from tillroll.operators import cleaning
from tillroll.plans.joins import join_groups
from tillroll.schema import (
    FEED_SCHEMA,
    LINE_COLUMNS,
    RAW_COLUMNS,
    SALE_DATE,
    require_columns,
)
from tillroll.sources.line_table import PARTITION_COLUMNS, LineTable
from tillroll.sources.stored_table import StoredTable
from tillroll.workspace import materialize

MISSING_INVOICE_NO_DIR = "_unnumbered"

# A batch with more distinct sale dates than this is compared against the whole table.
MAX_FILTER_DAYS = 1_000
# Maximum batch size, in lines, for broadcasting its key hashes to prefilter the table scan.
MAX_FILTER_LINES = 1_000_000

_MONTH_COLUMNS = list(PARTITION_COLUMNS)
_SOURCE_VERSION_KEY = "line_table_version"


def append_new_lines(batch_df: DataFrame, table_path: str) -> DataFrame:
    """Clean a batch of raw lines, then append and return those not already in the table.

    A line is a duplicate if it matches a stored line on all eight source columns, so an amended
    line counts as new. Existing lines are never updated.
    """
    table = LineTable(batch_df.sparkSession, table_path)
    incoming_df = materialize(cleaning.clean_lines(batch_df))
    if table.exists:
        candidates_df = (
            table.lines(SALE_DATE)
            .filter(_build_date_filter(incoming_df))
            .select(*RAW_COLUMNS)
        )
        candidates_df = _prefilter_stored_lines(candidates_df, incoming_df)
        # This join order lets Spark broadcast a small batch and avoids shuffling the table.
        duplicates_df = join_groups(
            candidates_df, incoming_df.select(*RAW_COLUMNS), RAW_COLUMNS, "left_semi"
        ).distinct()
        incoming_df = materialize(
            join_groups(incoming_df, duplicates_df, RAW_COLUMNS, "left_anti")
        )
    table.append_lines(incoming_df)
    return table.last_batch().select(*LINE_COLUMNS)


def _prefilter_stored_lines(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep stored lines whose hash of invoice, stock code and customer occurs in ``incoming_df``.

    Hashes can be broadcast even when full rows are too large, which avoids shuffling the table.
    The filter is skipped for batches larger than ``MAX_FILTER_LINES``.
    """
    if incoming_df.count() > MAX_FILTER_LINES:
        return stored_df
    key_fields = stored_df.select("invoice_no", "stock_code", "customer_id").schema
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_fields)
    )
    hashes_df = F.broadcast(incoming_df.select(key_hash.alias("digest")))
    return stored_df.join(hashes_df, key_hash == F.col("digest"), "left_semi")


def _build_date_filter(lines_df: DataFrame) -> Column:
    """Build a predicate that selects stored lines with the sale dates found in ``lines_df``."""
    sale_date = F.col("invoice_date").cast("date").cast("string")
    dates = [
        date
        for (date,) in lines_df.select(sale_date).distinct().take(MAX_FILTER_DAYS + 1)
    ]
    if not dates:
        return F.lit(False)
    # Parquet predicate pushdown shifts the dates skipped by the 1582 Gregorian calendar reform.
    if len(dates) > MAX_FILTER_DAYS or any(
        date.startswith("1582-10") for date in dates
    ):
        return F.lit(True)
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"{SALE_DATE} IN ({literals})")


def replay_quarantine(
    spark: SparkSession,
    table_path: str,
    quarantine_path: str,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Move quarantined lines whose timestamps parse with one of the given formats to the table.

    The table is written before the quarantine and skips duplicates, so a rerun completes a run that
    failed between the two writes. Returns the recovered, added and still-quarantined row counts.
    """
    cleaning.validate_time_formats(spark, time_formats)
    LineTable(spark, table_path).require()
    quarantine = StoredTable(spark, quarantine_path)
    normalized_df = cleaning.normalize_timestamps(
        quarantine.read().withColumn("entered", F.col("invoice_date")), time_formats
    )
    is_recovered = (F.col("reason") == "bad_date") & cleaning.parse_sale_time(
        normalized_df
    ).isNotNull()
    recovered_df = normalized_df.filter(is_recovered)

    added_df = append_new_lines(recovered_df, table_path)
    remaining_df = normalized_df.filter(~is_recovered).withColumn(
        "invoice_date", F.col("entered")
    )
    quarantine.replace(remaining_df.drop("entered"))
    return recovered_df.agg(F.count("*").alias("recovered_count")).withColumns(
        {
            "added_count": added_df.agg(F.count("*")).scalar(),
            "quarantined_count": quarantine.read().agg(F.count("*")).scalar(),
        }
    )


def upsert_resent_invoices(feed_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert the latest version of each invoice in ``feed_df``, replacing its stored lines.

    A version is the set of rows sharing an invoice number and ``sent_at``. The latest is selected
    before cleaning, so a version with no valid lines voids its invoice. Versions older than the
    last applied one are ignored, and a version split across batches is merged with its stored
    lines. Rows without an invoice number are written to ``<table>/_unnumbered``. Returns the
    table's lines with their ``sent_at``.
    """
    spark = feed_df.sparkSession
    table = LineTable(spark, table_path)
    messages_df = require_columns(feed_df, FEED_SCHEMA.names, "the feed").select(
        *FEED_SCHEMA.names
    )
    invoice_no = F.nullif(strip(F.col("invoice_no")), F.lit(""))
    missing_key_df = messages_df.filter(invoice_no.isNull()).distinct()
    StoredTable(spark, f"{table_path}/{MISSING_INVOICE_NO_DIR}").upsert(
        missing_key_df, key=["message_id"]
    )

    version_key = ["invoice_no", "sent_at"]
    keyed_df = messages_df.withColumn("number", invoice_no).filter(
        F.col("number").isNotNull()
    )
    latest_df = keyed_df.groupBy("number").agg(F.max("sent_at")).toDF(*version_key)
    pending_df = materialize(
        _drop_superseded(latest_df, table) if table.exists else latest_df
    )

    updates_df = keyed_df.join(
        pending_df.toDF("number", "sent_at"), ["number", "sent_at"], "left_semi"
    )
    lines_df = cleaning.clean_lines(updates_df)
    if table.exists:
        existing_df = (
            table.lines("sent_at")
            .join(pending_df, version_key, "left_semi")
            .drop("sent_at")
        )
        lines_df = lines_df.unionByName(existing_df).distinct()
    table.replace_invoices(pending_df, lines_df)
    return table.lines("sent_at")


def _drop_superseded(versions_df: DataFrame, table: LineTable) -> DataFrame:
    applied_df = table.read().filter(F.col("sent_at").isNotNull())
    latest_applied_df = applied_df.groupBy("invoice_no").agg(
        F.max("sent_at").alias("in_force")
    )
    return (
        versions_df.join(latest_applied_df, "invoice_no", "left")
        .filter(F.col("in_force").isNull() | (F.col("sent_at") >= F.col("in_force")))
        .drop("in_force")
    )


def refresh_monthly_summary(
    spark: SparkSession, table_path: str, summary_path: str
) -> DataFrame:
    """Incrementally refresh the stored monthly summary from the analysis table and return it.

    The summary records the table version it was built from. Only months with lines added or removed
    since that version are reread. Each is recomputed in full, because distinct order counts are not
    additive. ``new_line_count`` is the net change in a month's lines since the summary was created.
    """
    table = LineTable(spark, table_path)
    summary = StoredTable(spark, summary_path)
    lines_df = table.lines()
    metadata = {_SOURCE_VERSION_KEY: table.version.number}
    if not summary.exists:
        initial_df = _aggregate_by_month(lines_df).withColumn(
            "first_line_count", F.col("line_count")
        )
        summary.replace(_with_running_total(initial_df), metadata)
    elif summary.version.marks != metadata:
        is_stale = _build_month_filter(
            table.changed_since(summary.version.marks[_SOURCE_VERSION_KEY])
        )
        summary.upsert(
            _recompute_changed_months(summary.read(), lines_df, is_stale),
            _MONTH_COLUMNS,
            metadata,
        )

    return (
        summary.read()
        .filter(F.col("line_count") > 0)
        .select(
            *_MONTH_COLUMNS,
            "line_count",
            (F.col("line_count") - F.col("first_line_count")).alias("new_line_count"),
            "order_count",
            "revenue",
            "cumulative_revenue",
        )
        .orderBy(*_MONTH_COLUMNS)
        .transform(with_double_amounts)
    )


def _aggregate_by_month(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(*_MONTH_COLUMNS).agg(
        F.count("*").alias("line_count"),
        measures.count_orders().alias("order_count"),
        measures.revenue().alias("revenue"),
    )


def _with_running_total(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumn(
        "cumulative_revenue", F.sum("revenue").over(Window.orderBy(*_MONTH_COLUMNS))
    )


def _build_month_filter(changed_df: DataFrame | None) -> Column:
    """Build a partition filter for the months in ``changed_df``, or all months if it is None."""
    if changed_df is None:
        return F.lit(True)
    month_key = F.concat_ws("-", *_MONTH_COLUMNS)
    return month_key.isin(
        [month for (month,) in changed_df.select(month_key).distinct().collect()]
    )


def _recompute_changed_months(
    summary_df: DataFrame, lines_df: DataFrame, is_stale: Column
) -> DataFrame:
    """Recompute the months matching ``is_stale`` and return the new or changed summary rows."""
    metric_columns = ["line_count", "order_count", "revenue", "first_line_count"]
    recomputed_df = (
        _aggregate_by_month(lines_df.filter(is_stale))
        .join(
            summary_df.filter(is_stale).select(*_MONTH_COLUMNS, "first_line_count"),
            _MONTH_COLUMNS,
            "full",
        )
        .select(
            *_MONTH_COLUMNS,
            *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_columns),
        )
    )
    updated_df = _with_running_total(
        summary_df.filter(~is_stale)
        .select(*_MONTH_COLUMNS, *metric_columns)
        .union(recomputed_df)
    )
    return updated_df.subtract(summary_df.select(*updated_df.columns))
