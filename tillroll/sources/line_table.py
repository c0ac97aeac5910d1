"""The analysis table: cleaned invoice lines in a file layout optimized for data skipping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sizing import estimate_num_partitions
from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA, SALE_DATE, require_columns
from tillroll.sources import folders
from tillroll.sources.stored_table import StoredTable
from tillroll.workspace import materialize

PARTITION_COLUMNS = ("invoice_year", "invoice_month")

_PARQUET_OPTIONS = {
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.page.row.count.limit": "5000",
}


class LineTable(StoredTable):
    """A versioned table of cleaned invoice lines.

    Besides the 15 line columns, each row has a ``sale_date`` and the ``sent_at`` of the invoice
    version it came from, if any. A voided invoice leaves a tombstone with only ``invoice_no`` and
    ``sent_at``, so a late-arriving older version can't restore it.
    """

    def lines(self, *extra_columns: str) -> DataFrame:
        """Return the stored lines, excluding tombstones for voided invoices."""
        is_line = F.col("invoice_year").isNotNull()
        return self.read().filter(is_line).select(*LINE_COLUMNS, *extra_columns)

    def create_empty(self) -> None:
        """Create an empty table if it doesn't exist."""
        self.create(
            _to_storage_schema(
                self.spark.createDataFrame([], LINE_SCHEMA), F.lit(None)
            ).schema
        )

    def replace_lines(self, lines_df: DataFrame) -> None:
        """Overwrite the table with ``lines_df``."""
        self.replace(_to_storage_schema(lines_df, sent_at=F.lit(None)))

    def append_lines(
        self, lines_df: DataFrame, marks: dict[str, int] | None = None
    ) -> None:
        """Append ``lines_df`` without deduplicating."""
        self.append(_to_storage_schema(lines_df, sent_at=F.lit(None)), marks)

    def replace_invoices(self, versions_df: DataFrame, lines_df: DataFrame) -> None:
        """Upsert lines or a tombstone per invoice in ``versions_df`` (``invoice_no, sent_at``)."""
        updates_df = materialize(lines_df.join(versions_df, "invoice_no"))
        tombstones_df = versions_df.join(
            updates_df.select("invoice_no").distinct(), "invoice_no", "left_anti"
        )
        changes_df = updates_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.upsert(
            _to_storage_schema(changes_df, sent_at=F.col("sent_at")), key=["invoice_no"]
        )

    def read_adopted(self, source_path: str) -> DataFrame:
        """Read external Parquet lines in the storage schema. Compaction applies the file layout."""
        return _to_storage_schema(
            self.spark.read.parquet(source_path), sent_at=F.lit(None)
        )

    def write_files(self, df: DataFrame, output_dir: str) -> None:
        """Write a batch so that every lookup column supports data skipping, in place of an index.

        Directories are partitioned by month. Files are range-partitioned by day, country and
        customer to keep min/max statistics selective. Bloom filters prune files for invoice
        lookups. Rows are sorted by stock code within each file so the page index can locate a code.

        The last range key is the input partition id, which splits skewed groups of identical
        lines. Unlike a random salt, it is deterministic across task retries.
        """
        range_keys = [
            *PARTITION_COLUMNS,
            SALE_DATE,
            "country",
            "customer_id",
            "stock_code",
            "_origin",
        ]
        (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(
                estimate_num_partitions(self.spark, df.count()), *range_keys
            )
            .drop("_origin")
            .sortWithinPartitions(*PARTITION_COLUMNS, "stock_code")
            .write.partitionBy(*PARTITION_COLUMNS)
            .options(**_PARQUET_OPTIONS)
            .parquet(output_dir)
        )


def _to_storage_schema(lines_df: DataFrame, sent_at: Column) -> DataFrame:
    return require_columns(lines_df, LINE_COLUMNS, "the lines to store").select(
        *LINE_COLUMNS,
        F.col("invoice_date").cast("date").alias(SALE_DATE),
        sent_at.cast("timestamp_ntz").alias("sent_at"),
    )


def read_lines(
    spark: SparkSession, path: str, *, with_sale_date: bool = False
) -> DataFrame:
    """Read cleaned lines from the ``LineTable`` or plain Parquet table at ``path``.

    ``with_sale_date`` includes ``sale_date`` if it is stored, so time filters can skip data.
    """
    folders.require_input(spark, path, "table of clean lines")
    if any(
        folders.exists(spark, f"{path}/{subdir}") for subdir in ("_versions", "rows")
    ):
        table = LineTable(spark, path)
        return table.lines(SALE_DATE) if with_sale_date else table.lines()
    return require_columns(spark.read.parquet(path), LINE_COLUMNS, path).select(
        *LINE_COLUMNS
    )
