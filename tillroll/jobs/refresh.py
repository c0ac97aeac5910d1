"""End-to-end pipeline from source archives to the analysis table, reports and chart datasets."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.jobs.clean import export_clean_lines
from tillroll.jobs.load import load_csv_to_table
from tillroll.jobs.reports import publish_chart_datasets, run_analysis_report
from tillroll.jobs.unpack import unpack_archives
from tillroll.operators.cleaning import validate_time_formats
from tillroll.sources.archives import EXTRACTED
from tillroll.sources.line_table import read_lines
from tillroll.sources.results import save_result
from tillroll.sources.workbooks import decode_workbooks, require_readable
from tillroll.workspace import run_concurrently

log = logging.getLogger(__name__)


class Warehouse(NamedTuple):
    """Output paths of the refresh pipeline."""

    workbooks: str
    clean: str
    table: str
    reports: str
    charts: str
    audit: str

    @classmethod
    def under(cls, folder: str) -> "Warehouse":
        """Build the output paths as subfolders of ``folder``, each named after its field."""
        return cls(*(f"{folder}/{field}" for field in cls._fields))


def refresh_from_archives(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    time_formats: Sequence[str] = (),
    allow_empty: bool = False,
) -> DataFrame:
    """Extract, clean, load and report on all archives, and return sales by country and month.

    Extraction is resumable and every later stage fully overwrites its output, so an interrupted run
    can be restarted without losing or duplicating data. Unless ``allow_empty`` is set, the job
    fails without overwriting anything if the archives contain no readable workbook.
    """
    validate_time_formats(spark, time_formats)
    warehouse = Warehouse.under(output_folder)
    log.info("Unpacking %s into %s", archive_folder, warehouse.workbooks)
    manifest_df = unpack_archives(
        spark, archive_folder, warehouse.workbooks, allow_empty
    )
    is_extracted = F.col("status") == EXTRACTED

    # List files from the manifest, since the folder may still hold workbooks from removed archives.
    files_df = (
        manifest_df.filter(is_extracted)
        .select("workbook", "byte_count")
        .toDF("path", "size")
    )
    log.info("Cleaning the workbooks into %s", warehouse.clean)
    workbooks = decode_workbooks(files_df)
    if not allow_empty:
        require_readable(workbooks, files_df, archive_folder)
    clean_output = export_clean_lines(workbooks, warehouse.clean, time_formats)
    log.info("Loading %s", warehouse.table)
    load_summary_df = load_csv_to_table(
        spark, clean_output.csv_folder, warehouse.table, allow_empty=True
    )

    log.info("Saving %s and %s", warehouse.reports, warehouse.charts)
    run_concurrently(
        spark,
        [
            lambda: run_analysis_report(spark, warehouse.table, warehouse.reports),
            lambda: publish_chart_datasets(spark, warehouse.table, warehouse.charts),
            lambda: save_result(load_summary_df, f"{warehouse.audit}/load_summary"),
            lambda: save_result(
                manifest_df.filter(~is_extracted), f"{warehouse.audit}/failed_archives"
            ),
        ],
    )
    return (
        read_lines(spark, warehouse.table)
        .groupBy("country", "invoice_year", "invoice_month")
        .agg(
            F.count("*").alias("line_count"),
            measures.count_orders().alias("order_count"),
            measures.customers().alias("customer_count"),
            measures.units().alias("units"),
            measures.revenue().cast("double").alias("revenue"),
        )
    )
