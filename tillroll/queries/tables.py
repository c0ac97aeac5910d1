"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``.

``raw_lines``
    Raw invoice lines.
``posted_lines``
    Cleaned lines from previous loads.
``line_feed``
    Raw lines as messages, with ``message_id`` and ``sent_at``.
``source_archives``, ``workbook_files``, ``csv_files``
    Source files, one per row, with a unique id and their ``content``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import FEED_SCHEMA, LINE_SCHEMA, RAW_COLUMNS, require_columns
from tillroll.sources import folders
from tillroll.sources.line_table import read_lines
from tillroll.sources.task_files import land_files
from tillroll.streaming.runtime import read_parquet_stream
from tillroll.workspace import new_scratch_path


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, name: str, columns: list[str]
) -> DataFrame:
    path = get_table_path(data_dir, name)
    folders.require_input(spark, path, f"table {name}")
    return require_columns(spark.read.parquet(path), columns, path)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return _read(spark, data_dir, "raw_lines", list(RAW_COLUMNS))


def posted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned lines from previous loads."""
    return read_lines(spark, get_table_path(data_dir, "posted_lines"))


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw line feed."""
    return _read(spark, data_dir, "line_feed", FEED_SCHEMA.names)


def read_posted_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned lines from previous loads as a stream."""
    return read_parquet_stream(
        spark, get_table_path(data_dir, "posted_lines"), LINE_SCHEMA
    )


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw line feed as a stream."""
    return read_parquet_stream(
        spark, get_table_path(data_dir, "line_feed"), FEED_SCHEMA
    )


def _write_landing_files(
    spark: SparkSession, data_dir: str, name: str, id_column: str, suffix: str
) -> str:
    """Write a table's files to a new directory, named by id since file names may not be unique."""
    files_df = _read(spark, data_dir, name, [id_column, "content"])
    landing_dir = new_scratch_path(spark, name)
    land_files(
        files_df.withColumn("name", F.concat(id_column, F.lit(suffix))), landing_dir
    )
    return landing_dir


def stage_archives(spark: SparkSession, data_dir: str) -> str:
    """Stage the source archives in a new directory and return its path."""
    return _write_landing_files(
        spark, data_dir, "source_archives", "archive_id", ".zip"
    )


def stage_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Stage the source workbooks in a new directory and return its path."""
    return _write_landing_files(
        spark, data_dir, "workbook_files", "workbook_id", ".xlsx"
    )


def csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Stage the source CSV files in a new directory and return its path."""
    return _write_landing_files(spark, data_dir, "csv_files", "file_id", ".csv")


def file_id(path_column: str) -> Column:
    """Extract the file id from the path of a staged file."""
    return F.regexp_extract(path_column, r"(-?\d+)\.\w+$", 1).cast("bigint")
