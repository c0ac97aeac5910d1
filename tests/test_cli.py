"""End-to-end tests of command-line usage."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tillroll
from tests.support.compare import rows
from tests.support.files import make_zip, make_workbook_from_lines, write_files
from tests.support.rows import HANDWRITTEN_LINES, line
from tillroll.sources.database import read_table


def test_tasks_run_without_package_installed_on_workers(tmp_path):
    write_files(
        tmp_path / "in",
        {"a.zip": make_zip([("a.xlsx", make_workbook_from_lines(HANDWRITTEN_LINES))])},
    )
    script = (
        f"import sys; sys.path.append({str(Path(tillroll.__file__).parent.parent)!r});"
        "from pyspark.sql import SparkSession;"
        "from tillroll.jobs.unpack import unpack_archives;"
        "from tillroll.sources.workbooks import read_workbooks;"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', 1).getOrCreate();"
        "unpack_archives(spark, 'in', 'out');"
        "print(read_workbooks(spark, 'out').lines.count())"
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        timeout=300,
    )
    assert result.stdout.split()[-1:] == [b"16"], result.stderr[-2_000:]
