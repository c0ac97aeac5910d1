"""End-to-end tests for the batch jobs. The corrupt input files are synthetic."""

import pytest

from tests.support.compare import rows
from tests.support.files import make_zip, make_workbook_from_lines, write_files
from tests.support.rows import HANDWRITTEN_LINES, UK
from tillroll.jobs import clean, refresh, reports
from tillroll.operators.cleaning import clean_lines


def test_refresh_recovers_after_interrupted_commit(spark, tmp_path, stop_at_commit):
    archives = {
        "1.zip": make_zip(
            [
                ("a.xlsx", make_workbook_from_lines(HANDWRITTEN_LINES[:9])),
                ("~$a.xlsx", "lock"),
            ]
        ),
        "2.zip": make_zip(
            [("a.xlsx", make_workbook_from_lines(HANDWRITTEN_LINES[5:]))]
        ),
        "3.zip": b"cut off",
    }
    input_dir = write_files(tmp_path / "in", archives)
    output_dir = tmp_path / "out"
    with stop_at_commit("table/_versions"):
        refresh.refresh_from_archives(spark, input_dir, str(output_dir))

    assert sorted(
        rows(refresh.refresh_from_archives(spark, input_dir, str(output_dir)))
    ) == [
        ("France", 2011, 12, 2, 2, 2, 151, 1005.0),
        ("Germany", 2011, 1, 3, 1, 1, 6, 60.0),
        ("Germany", 2011, 11, 1, 1, 1, 1, 10.0),
        (UK, 2011, 11, 3, 2, 2, 3, 2.02),
    ]
    assert len(list((output_dir / "reports").glob("*/"))) == 25
    assert {path.name for path in (output_dir / "charts").glob("*/")} == set(
        reports.CHARTS
    )
    failed_df = spark.read.parquet(str(output_dir / "audit" / "failed_archives"))
    assert rows(failed_df, "name", "status") == [("3.zip", "unreadable")]
