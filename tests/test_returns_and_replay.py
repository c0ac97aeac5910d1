"""Tests for matching returns to sales and replaying quarantined lines."""

import random
from collections import defaultdict

import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.rows import generate_dirty_raw_lines, make_raw_line, make_raw_df
from tillroll.jobs.clean import UNMATCHED_RETURNS_DIR, publish_net_sales
from tillroll.operators import cancellations
from tillroll.operators.cleaning import clean_lines
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.stored_table import StoredTable
from tillroll.workspace import materialize

FORMATS = ("dd/MM/yyyy HH:mm", "M/d/yyyy H:mm")


def reference_match_returns(
    sales: list[dict], returns: list[dict]
) -> tuple[list, list]:
    def sort_key(value):
        """Return a key that sorts nulls first and NaN last."""
        return (0,) if value is None else (2,) if value != value else (1, value)

    def tiebreak_key(row):
        columns = ("invoice_no", "unit_price", "quantity", "description", "country")
        return [sort_key(row[column]) for column in columns]

    sales_by_key, unmatched = defaultdict(list), []
    for sale in sorted(
        sales, key=lambda row: (row["invoice_date"], tiebreak_key(row)), reverse=True
    ):
        sales_by_key[sale["customer_id"], sale["stock_code"]].append(
            sale | {"returned_units": 0}
        )
    for return_row in sorted(
        sorted(returns, key=tiebreak_key, reverse=True),
        key=lambda row: row["invoice_date"],
    ):
        remaining_units = abs(return_row["quantity"])
        for sale in sales_by_key[return_row["customer_id"], return_row["stock_code"]]:
            if sale["invoice_date"] <= return_row["invoice_date"]:
                matched_units = min(
                    remaining_units, sale["quantity"] - sale["returned_units"]
                )
                sale["returned_units"] += matched_units
                remaining_units -= matched_units
        unmatched += [(*return_row.values(), remaining_units)] * (remaining_units > 0)
    return [
        tuple(sale.values()) for group in sales_by_key.values() for sale in group
    ], unmatched


def test_returns_are_matched_to_latest_sales_first(spark, tmp_path):
    def make_row(day: int, invoice_no: str, quantity: int) -> dict:
        return make_raw_line(
            invoice_date=f"2011-01-0{day} 10:00:00",
            invoice_no=invoice_no,
            quantity=quantity,
        )

    raw_lines = [
        make_row(1, "C0", -1),
        make_row(2, "1", 5),
        make_row(3, "2", 2),
        *[make_row(3, "C3", -4)] * 2,
        make_row(4, "4", 1),
    ]
    assert publish_net_sales(make_raw_df(spark, []), str(tmp_path)).isEmpty()
    net_sales_df = publish_net_sales(make_raw_df(spark, raw_lines), str(tmp_path))
    actual = sorted(rows(net_sales_df, "invoice_no", "returned_units", "net_value"))
    assert actual == [("1", 2, 7.5), ("2", 2, 0), ("4", 0, 2.5)]
    unmatched_df = StoredTable(spark, f"{tmp_path}/{UNMATCHED_RETURNS_DIR}").read()
    assert rows(unmatched_df, "invoice_no", "unsettled_units") == [("C0", 1)]


def test_settlement_matches_reference_when_hot_key_spans_partitions(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    hot_key_lines = [
        make_raw_line(
            invoice_no=rng.choice(["", "C"]) + str(rng.randrange(9)),
            quantity=rng.randint(1, 9),
            invoice_date=f"2011-03-{rng.randint(10, 30)} 10:00:00",
        )
        for _ in range(400)
    ]
    raw_df = make_raw_df(spark, [*generate_dirty_raw_lines(), *hot_key_lines])
    sales, returns = (
        df.select(*RAW_COLUMNS).toArrow().to_pylist()
        for df in (clean_lines(raw_df), cancellations.get_returned_lines(raw_df))
    )
    expected_sales, expected_unmatched = reference_match_returns(sales, returns)
    settlement = cancellations.settle_returns(raw_df)
    assert_same_rows(
        rows(settlement.net_sales, *RAW_COLUMNS, "returned_units"), expected_sales
    )
    assert_same_rows(rows(settlement.unsettled), expected_unmatched)


def test_sales_are_joined_to_returns_only_once(
    spark, capsys, monkeypatch, as_on_a_cluster
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in ("operators.cancellations", "plans.ranking"):
        monkeypatch.setattr(f"tillroll.{module}.materialize", explain_and_materialize)
    raw_lines = [
        make_raw_line(quantity=3),
        make_raw_line(stock_code=None),
        make_raw_line(invoice_no="C1", quantity=-1),
    ]
    net_sales_df = explain_and_materialize(
        cancellations.settle_returns(make_raw_df(spark, raw_lines)).net_sales
    )
    assert capsys.readouterr().out.count("Join [customer_id") == 1
    assert_same_rows(
        rows(net_sales_df, "stock_code", "returned_units"), [("10A", 1), (None, 0)]
    )
