"""Tests for atomic commits to stored tables and file skipping in line table lookups."""

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.rows import line, make_line_df
from tillroll.errors import ConcurrentWriteError, MissingInputError, SchemaError
from tillroll.queries.tables import posted_lines
from tillroll.sources.line_table import read_lines
from tillroll.sources.stored_table import StoredTable


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, value int")


@pytest.fixture
def table(spark, tmp_path, pairs) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "table"))
    stored_table.replace(pairs(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    return stored_table


def read_persisted_rows(table: StoredTable) -> list[tuple]:
    return rows(StoredTable(table.spark, table.path).read())


def test_changes_apply_in_order_and_survive_compaction(table, pairs):
    table.upsert(pairs(("a", 5), (None, 6)), key=["key"])
    table.append(pairs(("a", 7), ("c", 8)))
    table.upsert(pairs(("c", 9)), key=["key"])
    table.upsert(pairs(), key=["key"])
    expected = [("a", 5), ("a", 7), ("b", 3), ("c", 9), (None, 6)]
    assert_same_rows(read_persisted_rows(table), expected)

    table.compact()
    assert len(table.version.batches) == 1
    assert_same_rows(read_persisted_rows(table), expected)


def test_changed_since_includes_superseded_rows(table, pairs):
    table.upsert(pairs(("a", 5)), key=["key"])
    assert sorted(rows(table.changed_since(1))) == [("a", 1), ("a", 2), ("a", 5)]
    assert table.changed_since(2).isEmpty()
    table.compact()
    assert table.changed_since(2) is None


def test_adopted_files_are_read_in_place_until_compaction(table, pairs, tmp_path):
    source_dir = tmp_path / "source"
    pairs(("a", 1), ("b", 2)).write.parquet(str(source_dir))
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}

    table.adopt(str(source_dir))
    table.upsert(pairs(("a", 5)), key=["key"])
    assert sorted(read_persisted_rows(table)) == [("a", 5), ("b", 2)]
    assert any("/source/" in path for path in table.read().inputFiles())

    table.compact()
    assert sorted(read_persisted_rows(table)) == [("a", 5), ("b", 2)]
    assert not any("/source/" in path for path in table.read().inputFiles())
    assert original_files == {path: path.read_bytes() for path in source_dir.iterdir()}


def test_reads_have_snapshot_isolation(table, pairs):
    snapshot_df = table.read()
    table.replace(pairs(("z", 0)))
    assert snapshot_df.count() == 4 and read_persisted_rows(table) == [("z", 0)]


def test_uncommitted_write_is_not_visible(table, pairs, stop_at_commit):
    with stop_at_commit():
        table.append(pairs(("lost", 0)))
    table.append(pairs(("kept", 0)))
    assert [key for key, value in read_persisted_rows(table) if value == 0] == ["kept"]


def test_concurrent_write_is_rejected(spark, table, pairs):
    StoredTable(spark, table.path).replace(pairs(("first", 0)))
    with pytest.raises(ConcurrentWriteError):
        table.append(pairs(("second", 0)))
    assert read_persisted_rows(table) == [("first", 0)]


def test_upsert_rejects_different_key_columns(table, pairs):
    table.upsert(pairs(("a", 5)), key=["key"])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(pairs(("a", 5)), key=["value"])


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    path = str(tmp_path / "lines")
    for read in (lambda: read_lines(spark, path), StoredTable(spark, path).read):
        with pytest.raises(MissingInputError, match="lines"):
            read()
    make_line_df(spark, [line()]).drop("week_no").write.parquet(path)
    with pytest.raises(SchemaError, match="week_no"):
        read_lines(spark, path)


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_merge_appends_limits_batch_count_and_skips_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.stored_table.MERGE_WIDTH", 3)
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    StoredTable(spark, str(tmp_path)).upsert(spark.range(1), ["id"])
    batch_counts = []
    for i in range(1, 11):
        table = StoredTable(spark, str(tmp_path))
        table.append(spark.range(i, i + 1))
        table.merge_appends()
        batch_counts.append(len(table.version.batches) - 2)
    assert batch_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(rows(table.read())) == [(i,) for i in range(11)]
