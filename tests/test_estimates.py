"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import rows, run_in_duckdb
from tests.support.rows import generate_edge_case_lines, write_data_dir
from tillroll.queries import dashboards


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    lines = generate_edge_case_lines() if request.param == "odd" else []
    return write_data_dir(tmp_path_factory.mktemp(request.param), posted_lines=lines)


def test_distinct_counts(spark, data_dir):
    exact = run_in_duckdb(
        """
        SELECT ['country_month', 'country', NULL, 'all'][grouping(country, month) + 1],
            country, month,
            count(DISTINCT customer_id), count(DISTINCT invoice_no), count(DISTINCT stock_code)
        FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM posted_lines)
        GROUP BY ROLLUP (country, month) HAVING count(*) > 0
        """,
        data_dir,
    )
    result = dashboards.approx_distinct_counts(spark, data_dir)
    estimates = {row[:3]: row[3:] for row in rows(result)}
    assert len(estimates) == exact.num_rows
    for row in rows(exact):
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.04)


def test_quantiles(spark, data_dir):
    exact = run_in_duckdb(
        """
        SELECT country, kind, list(CAST(worth AS DOUBLE) ORDER BY worth) FROM (
            SELECT country, 'line' AS kind, total_line_value AS worth FROM posted_lines
            UNION ALL
            SELECT country, 'basket', sum(total_line_value) FROM posted_lines
            GROUP BY country, invoice_no)
        GROUP BY ALL
        """,
        data_dir,
    )
    result = dashboards.approx_value_quantiles(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in rows(result)}
    assert len(estimates) == exact.num_rows
    for country, kind, values in rows(exact):
        count, *quantiles = estimates[country, kind]
        assert count == len(values) and quantiles == sorted(quantiles)
        for prob, estimate in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            low_rank = bisect_left(values, estimate)
            high_rank = bisect_right(values, estimate)
            assert low_rank < high_rank
            assert (
                low_rank / count <= prob + 0.002 and high_rank / count >= prob - 0.002
            )
