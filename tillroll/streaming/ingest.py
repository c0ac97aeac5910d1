"""Streaming ingestion into the analysis table from the raw feed or a CSV landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions import measures
from tillroll.operators import cleaning
from tillroll.schema import RAW_COLUMNS
from tillroll.sources import folders
from tillroll.sources.csv_lines import CsvLines, malformed_count, read_csv_files
from tillroll.sources.line_table import LineTable
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming import runtime
from tillroll.workspace import materialize, run_concurrently

REJECTED_DIR = "_rejected"
MALFORMED_DIR = "_malformed_arrivals"
LOAD_LOG_DIR = "_load_log"
SKIPPED_DIR = "_skipped_arrivals"

FILES_PER_TRIGGER = 2_000

_LOAD_LOG_SCHEMA = (
    "file string, loaded_count long, malformed_count long, revenue decimal(28,2)"
)


def clean_and_deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Return the distinct valid lines of a raw stream. State holds a SHA-256 digest per line."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))
    return runtime.deduplicate_stream(cleaning.accepted_lines(feed), identity=digest)


def _append_batch_idempotently(
    spark: SparkSession,
    table_path: str,
    stream_name: str,
    batch_id: int,
    lines: DataFrame,
    side_outputs: dict[str, DataFrame],
) -> None:
    """Append a micro-batch to the line and side output tables, skipping any that committed it."""
    commit_markers = {stream_name: batch_id}

    def append_lines() -> None:
        table = LineTable(spark, table_path)
        if not runtime.is_batch_committed(table, stream_name, batch_id):
            table.append_lines(lines, commit_markers)
        table.merge_appends()

    def append_side_outputs() -> None:
        for table_name, df in side_outputs.items():
            table = StoredTable(spark, f"{table_path}/{table_name}")
            if not runtime.is_batch_committed(table, stream_name, batch_id):
                table.append(df, commit_markers)
            table.merge_appends()

    run_concurrently(spark, [append_lines, append_side_outputs])


def clean_feed_into_table(
    feed: DataFrame, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Clean a raw stream and append each distinct line to the analysis table exactly once.

    Rejected rows are written unchanged to ``<table>/_rejected`` with their rejection reason.
    """
    spark = feed.sparkSession
    stream_name = "clean_lines"
    LineTable(spark, table_path).create_empty()
    accepted = clean_and_deduplicate_feed(feed).select(F.struct("*").alias("accepted"))
    rejected = cleaning.rejected_lines(feed).select(F.struct("*").alias("rejected"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch_df)

        def extract_rows(struct_col: str) -> DataFrame:
            return materialized.filter(F.col(struct_col).isNotNull()).select(
                f"{struct_col}.*"
            )

        lines = cleaning.add_calendar(cleaning.add_line_value(extract_rows("accepted")))
        _append_batch_idempotently(
            spark,
            table_path,
            stream_name,
            batch_id,
            lines,
            {REJECTED_DIR: extract_rows("rejected")},
        )

    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    return runtime.start(
        combined, stream_name, table_path, write_batch, interval=interval
    )


def load_arriving_csv(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    interval: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append each new CSV file in ``landing_folder`` to the analysis table exactly once.

    Malformed records are written to ``<table>/_malformed_arrivals``. Each loaded file is logged in
    ``<table>/_load_log`` and each non-CSV file in ``<table>/_skipped_arrivals``. The stream only
    discovers new files, at most ``files_per_trigger`` per micro-batch. The batch reader parses
    them, so that a large file is still split across tasks.
    """
    folders.require_input(spark, landing_folder, "landing folder")
    runtime.limit_listing_parallelism(spark)
    stream_name = "csv_load"
    LineTable(spark, table_path).create_empty()
    StoredTable(spark, f"{table_path}/{LOAD_LOG_DIR}").create(
        StructType.fromDDL(_LOAD_LOG_SCHEMA)
    )
    new_files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            maxFilesPerTrigger=files_per_trigger, maxFileAge=runtime.UNLIMITED_FILE_AGE
        )
        .option("recursiveFileLookup", True)
        .load(landing_folder)
        .select("path")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [path for (path,) in batch_df.collect()]
        records = read_csv_files(spark, paths)
        side_outputs = {
            MALFORMED_DIR: records.malformed,
            LOAD_LOG_DIR: _load_log(records),
        }
        if skipped := [
            (path, "not .csv") for path in paths if not path.lower().endswith(".csv")
        ]:
            side_outputs[SKIPPED_DIR] = spark.createDataFrame(
                skipped, "path string, reason string"
            )
        _append_batch_idempotently(
            spark, table_path, stream_name, batch_id, records.lines, side_outputs
        )

    return runtime.start(
        new_files, stream_name, table_path, write_batch, interval=interval
    )


def _load_log(records: CsvLines) -> DataFrame:
    loaded = records.lines.select("file", "total_line_value")
    return (
        loaded.unionByName(
            records.malformed.select("file", "part"), allowMissingColumns=True
        )
        .groupBy("file")
        .agg(
            F.count("total_line_value").alias("loaded_count"),
            malformed_count().alias("malformed_count"),
            measures.revenue_or_zero().alias("revenue"),
        )
    )
