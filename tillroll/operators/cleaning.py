"""Transform raw invoice lines into the clean 15-column table.

Step order matters. Filters run on raw values: an invoice number with a space before its ``C`` is not
a cancellation, a blank customer ID passes the null check, and a quantity of 0.5 counts as positive.
Deduplication runs after filtering and normalisation.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tillroll.errors import ConfigurationError
from tillroll.functions.clock import parse_timestamp, normalize_timestamp, weekday_name
from tillroll.functions.money import line_value
from tillroll.functions.text import strip, title_case, zero_pad
from tillroll.plans.sizing import repartition_for_grouping
from tillroll.schema import RAW_COLUMNS, require_columns

CANCELLATION_PREFIX = "C"
CUSTOMER_ID_WIDTH = 5

# Rejection reasons, in rule evaluation order.
REJECTION_REASONS = ("cancelled", "no_customer", "not_positive", "bad_date")


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Return whether the raw invoice number has the cancellation prefix. Never null."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def parse_sale_time(raw: DataFrame, time_format: str | None = None) -> Column:
    """Convert a string or timestamp ``invoice_date`` to ``timestamp_ntz``, or null if invalid."""
    if isinstance(raw.schema["invoice_date"].dataType, StringType):
        return parse_timestamp(F.col("invoice_date"), time_format)
    return F.col("invoice_date").cast("timestamp_ntz")


def _has_valid_amounts() -> Column:
    quantity = F.col("quantity").try_cast("double")
    price = F.col("unit_price").try_cast("double")
    # Spark orders NaN above every number, so "> 0" alone would not filter it out.
    is_valid = (
        (quantity > 0)
        & quantity.try_cast("int").isNotNull()
        & (price > 0)
        & ~F.isnan(price)
    )
    return F.coalesce(is_valid, F.lit(False))


def drop_cancelled(raw: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Drop cancellation lines. Lines with a null invoice number are kept."""
    return raw.filter(~is_cancellation(prefix))


def drop_anonymous(raw: DataFrame) -> DataFrame:
    """Drop lines with a null customer ID."""
    return raw.filter(F.col("customer_id").isNotNull())


def keep_positive(raw: DataFrame) -> DataFrame:
    """Keep lines with a positive price and a positive quantity within integer range."""
    return raw.filter(_has_valid_amounts())


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Cast the price to double and the quantity to integer, truncating fractional quantities."""
    quantity = F.col("quantity")
    if not isinstance(raw.schema["quantity"].dataType, IntegerType):
        quantity = quantity.try_cast("double").try_cast("int")
    return raw.withColumns(
        {"quantity": quantity, "unit_price": F.col("unit_price").try_cast("double")}
    )


def normalize_timestamps(raw: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Convert non-standard timestamp strings matching ``time_formats`` to the standard format.

    The first matching format is used. Strings that match no format are left unchanged.
    """
    if not time_formats or not isinstance(
        raw.schema["invoice_date"].dataType, StringType
    ):
        return raw
    raw_timestamp = F.col("invoice_date")
    reformatted = (
        normalize_timestamp(raw_timestamp, time_format) for time_format in time_formats
    )
    standard = F.when(parse_timestamp(raw_timestamp).isNotNull(), raw_timestamp)
    return raw.withColumn(
        "invoice_date", F.coalesce(standard, *reformatted, raw_timestamp)
    )


def validate_time_formats(spark: SparkSession, time_formats: Sequence[str]) -> None:
    """Fail fast on invalid formats, which Spark would otherwise detect only when parsing a row."""
    for time_format in time_formats:
        try:
            spark.sql("SELECT try_to_timestamp('', ?)", [time_format]).first()
        except PySparkException:
            raise ConfigurationError(
                f"Not a valid time format: {time_format!r}"
            ) from None


def parse_timestamps(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse ``invoice_date`` as a timestamp and drop lines that fail to parse."""
    timestamp = parse_sale_time(raw, time_format)
    # The filter already validates the standard format, so a cast avoids validating it twice.
    parsed = (
        timestamp if time_format else F.col("invoice_date").try_cast("timestamp_ntz")
    )
    return raw.filter(timestamp.isNotNull()).withColumn("invoice_date", parsed)


def normalize_text(raw: DataFrame) -> DataFrame:
    """Trim strings, zero-pad customer IDs, uppercase stock codes and title-case descriptions."""
    text_columns = ("invoice_no", "stock_code", "description", "customer_id", "country")
    return raw.withColumns(
        {name: strip(F.col(name)) for name in text_columns}
    ).withColumns(
        {
            "stock_code": F.upper("stock_code"),
            "description": title_case(F.col("description")),
            "customer_id": zero_pad(F.col("customer_id"), CUSTOMER_ID_WIDTH),
        }
    )


def add_line_value(lines: DataFrame) -> DataFrame:
    """Add ``total_line_value``, the amount booked for the line."""
    return lines.withColumn(
        "total_line_value", line_value(F.col("quantity"), F.col("unit_price"))
    )


def add_calendar(lines: DataFrame) -> DataFrame:
    """Add the calendar year, month, weekday, hour and ISO week of the sale."""
    timestamp = F.col("invoice_date")
    return lines.withColumns(
        {
            "invoice_year": F.year(timestamp).cast("smallint"),
            "invoice_month": F.month(timestamp).cast("tinyint"),
            "month_name": F.monthname(timestamp),
            "day_of_week": weekday_name(timestamp),
            "invoice_hour": F.hour(timestamp).cast("tinyint"),
            "week_no": F.weekofyear(timestamp).cast("tinyint"),
        }
    )


def dedupe_lines(
    lines: DataFrame,
    together: Sequence[str] = (),
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    ``preprocess`` can filter and normalise rows first. Large inputs are repartitioned by the columns
    in ``together`` (all by default), so a later join or aggregation on them can avoid a shuffle.
    """
    return repartition_for_grouping(
        lines, together or lines.columns, preprocess
    ).distinct()


def accepted_lines(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Return valid lines with the eight raw columns cast and normalised. Duplicates are kept."""
    return (
        require_columns(raw, RAW_COLUMNS, "the raw lines")
        .select(*RAW_COLUMNS)
        .transform(drop_cancelled)
        .transform(drop_anonymous)
        .transform(keep_positive)
        .transform(coerce_numbers)
        .transform(parse_timestamps, time_format)
        .transform(normalize_text)
    )


def clean_lines(
    raw: DataFrame,
    time_format: str | None = None,
    together: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Filter, normalise and deduplicate raw lines, then add line value and calendar columns.

    The seven derived columns depend only on the eight raw columns and don't affect deduplication,
    so they are computed after the single shuffle to reduce its size. ``together`` lists the raw
    columns to partition by, as in ``dedupe_lines``.
    """
    return (
        dedupe_lines(raw, together, partial(accepted_lines, time_format=time_format))
        .transform(add_line_value)
        .transform(add_calendar)
    )


def with_rejection_reason(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Add ``reason``: the first validation rule the line fails, or null if it passes them all."""
    require_columns(raw, RAW_COLUMNS, "the raw lines")
    cancelled, no_customer, not_positive, bad_date = REJECTION_REASONS
    return raw.withColumn(
        "reason",
        F.when(is_cancellation(), cancelled)
        .when(F.col("customer_id").isNull(), no_customer)
        .when(~_has_valid_amounts(), not_positive)
        .when(parse_sale_time(raw, time_format).isNull(), bad_date),
    )


def rejected_lines(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Return the unmodified lines that fail validation, each with its rejection ``reason``."""
    return with_rejection_reason(raw, time_format).filter(F.col("reason").isNotNull())
