"""Test cleaning and its reports against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows
from tests.support.rows import (
    HANDWRITTEN_LINES,
    DST_GAP_TIME,
    make_raw_line,
    make_raw_df,
)
from tillroll.errors import SchemaError
from tillroll.operators import cancellations, cleaning
from tillroll.schema import LINE_SCHEMA


@pytest.fixture
def entered(spark):
    return make_raw_df(spark, HANDWRITTEN_LINES)


def test_clean_lines_match_line_schema(entered):
    assert cleaning.clean_lines(entered).dtypes == [
        (field.name, field.dataType.simpleString()) for field in LINE_SCHEMA
    ]


def test_deduplicates_lines_after_normalization(entered):
    cleaned_df = cleaning.clean_lines(entered).filter(F.col("stock_code") == "10A")
    invoice_date = datetime(2011, 1, 2, 10)
    assert rows(cleaned_df) == [
        ("100001", "10A", "Red T-Light 3D", 2, invoice_date, 5.0, "00123", "Germany")
        + (Decimal("10.00"), 2011, 1, "Jan", "Sunday", 10, 52)
    ]


def test_filters_apply_before_normalization(spark):
    dirty_lines = [
        make_raw_line(invoice_no=" C1"),
        make_raw_line(invoice_no="c2", customer_id=" "),
        make_raw_line(invoice_no=None),
    ]
    assert_same_rows(
        rows(
            cleaning.clean_lines(make_raw_df(spark, dirty_lines)),
            "invoice_no",
            "customer_id",
        ),
        [("C1", "12345"), ("c2", "00000"), (None, "12345")],
    )


def test_quantities_are_validated_before_truncation(spark):
    quantities_df = spark.createDataFrame(
        [("2.9",), ("0.5",), ("3e9",), ("NaN",), ("many",), ("-1",)], "quantity string"
    )
    defaults = {
        name: F.lit(value) for name, value in make_raw_line(unit_price="2.5").items()
    }
    del defaults["quantity"]
    cleaned_df = cleaning.clean_lines(quantities_df.withColumns(defaults))
    assert sorted(rows(cleaned_df, "quantity", "total_line_value")) == [(0, 0), (2, 5)]


def test_accepts_typed_timestamps_and_custom_formats(spark):
    typed_df = make_raw_df(
        spark, [make_raw_line(invoice_date=DST_GAP_TIME)]
    ).withColumn("invoice_date", F.col("invoice_date").cast("timestamp_ntz"))
    day_first_df = make_raw_df(
        spark, [make_raw_line(invoice_date="27.03.2011 01:30"), make_raw_line()]
    )
    for input_df, time_format in [(typed_df, None), (day_first_df, "dd.MM.yyyy HH:mm")]:
        cleaned_df = cleaning.clean_lines(input_df, time_format)
        assert rows(cleaned_df, "invoice_date", "invoice_hour") == [
            (datetime(2011, 3, 27, 1, 30), 1)
        ]


def test_schema_error_lists_missing_columns(entered):
    with pytest.raises(SchemaError, match="quantity, country"):
        cleaning.clean_lines(entered.drop("country", "quantity"))


def test_rejected_lines_report_first_failed_rule(spark):
    invalid_line = make_raw_line(
        invoice_no="C9", customer_id=None, quantity=0, invoice_date=""
    )
    rejected_df = cleaning.rejected_lines(
        make_raw_df(spark, [*HANDWRITTEN_LINES, invalid_line])
    )
    assert dict(rows(rejected_df, "invoice_no", "reason")) == {
        "C9": "cancelled",
        "C100007": "cancelled",
        "100008": "no_customer",
        **dict.fromkeys(["100009", "100010", "100011"], "not_positive"),
        "100012": "bad_date",
    }


def test_cancellation_matches_latest_sale_as_of_its_timestamp(spark):
    raw_lines = [
        make_raw_line(invoice_no="1", invoice_date="2011-01-01 23:00:00"),
        make_raw_line(invoice_no="2", invoice_date="2011-01-02 23:00:00"),
        make_raw_line(invoice_no="3", invoice_date="2011-01-02 23:00:00"),
        make_raw_line(
            invoice_no="4", invoice_date="2011-01-03 00:30:00", unit_price=0.0
        ),
        make_raw_line(invoice_no="5", invoice_date="2011-01-03 01:00:01"),
        make_raw_line(
            invoice_no="C6",
            invoice_date="2011-01-03 01:00:00",
            stock_code="10a ",
            quantity=-2,
        ),
        make_raw_line(invoice_no="C6", invoice_date="2011-01-03 01:00:00", quantity=3),
        make_raw_line(invoice_no="C7", stock_code="99", quantity=None),
    ]
    matched_df = cancellations.match_cancellations(make_raw_df(spark, raw_lines))
    assert sorted(
        rows(matched_df, "cancel_no", "units_returned", "sale_no", "days_since_sale")
    ) == [
        ("C6", 5, "3", 1),
        ("C7", 0, None, None),
    ]
