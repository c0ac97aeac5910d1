"""Compare Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

LINE_TABLES = ("raw_lines", "posted_lines", "line_feed")


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, selecting only ``columns`` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns)))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-14) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` on copies of the tables, since Parquet statistics would hide their NaNs."""
    with duckdb.connect() as connection:
        for name in LINE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``query`` in DuckDB."""
    actual = result.toArrow()
    expected = run_in_duckdb(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(rows(actual), rows(expected))
