"""Test what the SQL comparisons can't cover: hand-computed results, row order and parameters."""

from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.rows import (
    HANDWRITTEN_LINES,
    UK,
    line,
    make_line_df,
    generate_edge_case_lines,
    make_raw_df,
)
from tillroll.operators import (
    baskets,
    charts,
    customers,
    extracts,
    markets,
    products,
    trends,
)
from tillroll.operators.cleaning import clean_lines
from tillroll.workspace import materialize


@pytest.fixture(scope="module")
def lines(spark):
    return materialize(clean_lines(make_raw_df(spark, HANDWRITTEN_LINES)))


@pytest.fixture(scope="module")
def odd(spark):
    return make_line_df(spark, generate_edge_case_lines())


def test_preview_shows_stored_lines(lines):
    preview_rows = rows(extracts.preview(lines, 4))
    assert len(set(preview_rows)) == 4 and set(preview_rows) <= set(rows(lines))


def test_high_value_threshold_is_exclusive(lines):
    assert rows(extracts.high_value_lines(lines), "invoice_no") == [("100004",)]


def test_time_range_ends_at_start_of_last_day(lines):
    invoices = [
        invoice_no
        for (invoice_no,) in rows(extracts.lines_between(lines), "invoice_no")
    ]
    assert invoices == ["100005", "100005", "100002", "c100006", "100003"]
    assert (
        extracts.lines_between(lines, "2011-12-31", datetime(2011, 12, 31, 10)).count()
        == 2
    )


def test_weekday_customers(lines):
    assert rows(extracts.weekday_customers(lines)) == [("00123", "Germany")]


def test_run_sql_uses_custom_view_name(lines):
    assert rows(extracts.run_sql(lines, "SELECT count(*) FROM sold", view="sold")) == [
        (9,)
    ]


def test_weekday_order_starts_on_monday(lines):
    assert rows(trends.weekday_revenue(lines)) == [
        ("Monday", 1, 1.01),
        ("Tuesday", 1, 1.01),
        ("Friday", 1, 10.0),
        ("Saturday", 2, 1005.0),
        ("Sunday", 1, 60.0),
    ]


def test_unknown_weekdays_sort_first_in_report_and_last_in_chart(odd):
    assert rows(trends.weekday_revenue(odd), "day_of_week")[:2] == [
        ("Holiday",),
        ("Monday",),
    ]
    assert rows(charts.weekday_transactions(odd), "day_of_week")[-2:] == [
        ("Sunday",),
        ("Holiday",),
    ]


def test_start_and_end_of_year_can_share_week_number(lines):
    assert rows(trends.weekly_revenue(lines)) == [
        (2011, 44, 2, 11.01),
        (2011, 45, 1, 1.01),
        (2011, 52, 3, 1065.0),
    ]


def test_cumulative_revenue(lines):
    cumulative_df = trends.cumulative_revenue(lines)
    assert rows(cumulative_df, "monthly_revenue", "cumulative_revenue") == [
        (60.0, 60.0),
        (12.02, 72.02),
        (1005.0, 1077.02),
    ]


def test_country_basket_value_is_weighted_by_lines(lines):
    assert rows(markets.country_basket_value(lines)) == [
        ("France", 502.5, 2),
        ("Germany", 47.5, 1),
    ]
    assert markets.country_basket_value(lines, above=47.5).count() == 1


def test_revenue_share_denominator_includes_all_countries(lines):
    shares = markets.country_revenue_share(lines, n=2)
    assert rows(shares) == [("France", 1005.0, 93.31), ("Germany", 70.0, 6.5)]


def test_customers_are_split_by_country_in_report_but_not_in_chart(lines):
    assert rows(
        customers.top_customers(lines, 4), "customer_id", "country", "lifetime_value"
    ) == [
        ("123456", "France", 505.0),
        ("00123", "France", 500.0),
        ("00123", "Germany", 70.0),
        ("20000", UK, 1.01),
    ]
    leaderboard = charts.customer_leaderboard(lines, 2)
    assert rows(leaderboard) == [(1, "123456", 505.0), (2, "00123", 570.0)]


def test_product_labels_are_truncated_after_grouping(lines):
    leaderboard = charts.product_leaderboard(lines, n=2, label_width=3)
    assert rows(leaderboard) == [(1, "Mug", 505.0), (2, "Mug", 541.01)]


@pytest.mark.parametrize("n", [50, None])
def test_revenue_ties_get_same_rank(lines, n):
    assert rows(
        customers.customer_country_rank(lines, n), "customer_id", "rank_in_country"
    ) == [
        ("123456", 1),
        ("00123", 2),
        ("00123", 1),
        ("20000", 1),
        ("20001", 1),
    ]


def test_tenure(lines):
    tenures = rows(
        customers.customer_tenure(lines), "country", "purchase_frequency", "tenure_days"
    )
    assert tenures[0] == ("Germany", 2, 306)


def test_invoice_is_split_by_timestamp_in_top_baskets_but_not_in_summary(lines):
    assert baskets.top_baskets(lines, n=None).count() == 7
    assert rows(baskets.basket_summary(lines)) == [(6, 179.5, 1.01, 505.0, 26.83)]


def test_basket_value_rounds_half_even_and_units_round_half_up(spark):
    zero_value_lines = [
        line("0.00", invoice_no=str(number), quantity=0) for number in range(7)
    ]
    all_lines = [*zero_value_lines, line("1.00")]
    summary = baskets.basket_summary(make_line_df(spark, all_lines))
    assert rows(summary, "mean_basket_value", "mean_basket_units") == [(0.12, 0.13)]


def test_revenue_per_order(lines):
    assert ("30", "Mug", 41.01, 3, 13.67) in rows(
        products.product_revenue_per_order(lines)
    )


def test_lists_all_products_without_threshold(lines):
    assert products.high_revenue_products(lines, above=None).count() == 7


def test_includes_prices_outside_decimal_range(spark):
    sales = [
        line(quantity=101, unit_price=1e30),
        line(quantity=101, stock_code="B", unit_price=3.0),
    ]
    result = products.priciest_products(make_line_df(spark, sales))
    assert_same_rows(
        rows(result, "stock_code", "avg_unit_price"), [("10A", 1e30), ("B", 3.0)]
    )


@pytest.mark.parametrize(
    ("analysis", "column", "descending"),
    [
        (extracts.country_lines, "invoice_date", True),
        (extracts.high_value_lines, "total_line_value", True),
        (extracts.lines_between, "invoice_date", False),
        (markets.country_summary, "total_revenue", True),
        (markets.country_breakdown, "total_revenue", True),
        (markets.country_basket_value, "avg_basket_value", True),
        (
            lambda lines: customers.frequent_customers(lines, above=2),
            "purchase_frequency",
            True,
        ),
        (customers.customer_profiles, "lifetime_value", True),
        (customers.customer_tenure, "purchase_frequency", True),
        (baskets.top_baskets, "basket_value", True),
        (baskets.customer_basket_stats, "avg_basket_value", True),
        (products.top_products_by_units, "total_units_sold", True),
        (products.high_revenue_products, "total_revenue", True),
        (products.bottom_products, "total_revenue", False),
        (products.priciest_products, "avg_unit_price", True),
        (trends.top_months, "revenue", True),
    ],
)
def test_reports_are_sorted(odd, as_on_a_cluster, analysis, column, descending):
    values = rows(analysis(odd), column)
    assert len(values) > 2 and values == sorted(values, reverse=descending)
