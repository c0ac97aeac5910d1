"""Tests that incremental loads produce the same table despite batching, reruns or interruptions."""

from datetime import date, timedelta

import pytest

from tests.support.compare import rows
from tests.support.rows import (
    line,
    generate_dirty_feed,
    generate_edge_case_lines,
    make_raw_line,
    make_raw_df,
    write_data_dir,
)
from tillroll.jobs import incremental

POSTED = [*generate_edge_case_lines(200), line()]
FEED = generate_dirty_feed(200)
HALVES = [FEED[::2], FEED[1::2]]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_data_dir(tmp_path / "data", posted_lines=POSTED, line_feed=FEED)


def test_append_is_idempotent_when_batch_exceeds_max_filter_days(spark, tmp_path):
    table_path = str(tmp_path / "lines")
    days = [
        date(2010, 1, 1) + timedelta(step)
        for step in range(incremental.MAX_FILTER_DAYS + 9)
    ]
    batch_df = make_raw_df(
        spark, [make_raw_line(invoice_date=f"{day} 00:00:00") for day in days]
    )
    assert incremental.append_new_lines(batch_df, table_path).count() == len(days)
    assert incremental.append_new_lines(batch_df, table_path).isEmpty()


def test_append_is_idempotent_for_boundary_dates(spark, tmp_path):
    table_path = str(tmp_path / "lines")
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    batch_df = make_raw_df(spark, [make_raw_line(invoice_date=ts) for ts in timestamps])
    assert incremental.append_new_lines(batch_df, table_path).count() == 3
    assert incremental.append_new_lines(batch_df, table_path).isEmpty()
