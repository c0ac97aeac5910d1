"""Cleaning job that converts workbooks to clean CSV files and data quality reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.load import publish_lines
from tillroll.operators import cancellations, cleaning, quality
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.csv_lines import write_csv
from tillroll.sources.results import SKIPPED_FILES, report_skipped, save_results
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.workbooks import DecodedWorkbooks, read_workbooks
from tillroll.workspace import materialize

UNMATCHED_RETURNS_DIR = "_unsettled_returns"


class CleanOutput(NamedTuple):
    """Location of the clean CSV files, and the saved reports keyed by name."""

    csv_folder: str
    reports: dict[str, DataFrame]


def clean_workbooks_to_csv(
    spark: SparkSession,
    workbook_folder: str,
    output_folder: str,
    time_formats: Sequence[str] = (),
    allow_empty: bool = False,
) -> CleanOutput:
    """Clean all workbooks together into ``<output>/csv``, with reports in ``<output>/quality``.

    Timestamp strings may use the standard format or any of ``time_formats``.
    """
    cleaning.validate_time_formats(spark, time_formats)
    workbooks = read_workbooks(spark, workbook_folder, allow_empty)
    report_skipped(workbooks.skipped, f"{output_folder}/{SKIPPED_FILES}")
    return export_clean_lines(workbooks, output_folder, time_formats)


def export_clean_lines(
    workbooks: DecodedWorkbooks, output_folder: str, time_formats: Sequence[str] = ()
) -> CleanOutput:
    """Clean decoded workbooks and write CSV files and quality reports, overwriting prior output."""
    normalized_df = cleaning.normalize_timestamps(workbooks.lines, time_formats)
    raw_df = normalized_df.select(*RAW_COLUMNS)
    clean_df = materialize(cleaning.clean_lines(raw_df))
    csv_folder = f"{output_folder}/csv"
    write_csv(clean_df, csv_folder)

    def summarize_values_before_dedup() -> DataFrame:
        return quality.value_summary(
            cleaning.add_line_value(cleaning.accepted_lines(raw_df))
        )

    report_builders = {
        "unreadable_workbooks": lambda: workbooks.unreadable,
        "baseline_profile": lambda: quality.column_profile(raw_df),
        "cleaning_funnel": lambda: quality.cleaning_funnel(raw_df),
        "rejected_lines": lambda: cleaning.rejected_lines(normalized_df),
        "value_summary": summarize_values_before_dedup,
        "residual_nulls": lambda: quality.residual_nulls(clean_df),
        "dataset_summary": lambda: quality.dataset_summary(clean_df),
    }
    saved_reports = save_results(
        raw_df.sparkSession, report_builders, f"{output_folder}/quality"
    )
    return CleanOutput(csv_folder, saved_reports)


def publish_clean_lines(raw_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the analysis table with the cleaned lines and return the stored rows.

    The table writer scans its input three times, so the source columns are materialized first.
    Lines with the same timestamp are colocated, so they compress as well as they did in ``raw_df``.
    """
    clean_df = cleaning.clean_lines(raw_df, together=["invoice_date"])
    staged_df = materialize(clean_df.select(*RAW_COLUMNS))
    return publish_lines(
        cleaning.add_calendar(cleaning.add_line_value(staged_df)), table_path
    )


def quarantine_rejected_lines(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines and their rejection reasons."""
    quarantine = StoredTable(raw_df.sparkSession, path)
    quarantine.replace(cleaning.rejected_lines(raw_df))
    return quarantine.read()


def publish_net_sales(raw_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with the cleaned lines net of returns, and return the stored rows.

    Returns with units not matched to a sale are written to ``<table>/_unsettled_returns``.
    """
    spark = raw_df.sparkSession
    settlement = cancellations.settle_returns(raw_df)
    StoredTable(spark, f"{table_path}/{UNMATCHED_RETURNS_DIR}").replace(
        settlement.unsettled
    )
    table = StoredTable(spark, table_path)
    table.replace(settlement.net_sales)
    return table.read()
