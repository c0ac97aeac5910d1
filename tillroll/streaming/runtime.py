"""Shared streaming utilities: file sources, exact deduplication and exactly-once batch writes.

Lines can arrive months late and must still be counted, so no stream sets a watermark. State
therefore grows with the number of keys, and is stored in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.sources import folders
from tillroll.sources.stored_table import StoredTable
from tillroll.workspace import is_local_mode

BYTES_PER_TRIGGER = 64 * 2**30

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Compact an aggregate table once readers would have to merge this many batches.
COMPACTION_BATCH_THRESHOLD = 50

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to one task per core, unless its parallelism is already configured.

    By default, Spark starts one task per file, and each result is far larger than the file's
    metadata. The setting is not restored, because file sources reread it from the session on
    every micro-batch.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(
            LISTING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    folders.require_input(spark, path, "stream input")
    limit_listing_parallelism(spark)
    if folders.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(path)


def deduplicate_stream(stream: DataFrame, identity: Column | None = None) -> DataFrame:
    """Deduplicate a stream, regardless of how far apart duplicates arrive.

    State is keyed by ``identity`` if given, otherwise by the whole row. Streaming deduplication
    has no map-side step, so duplicates within each Arrow batch are dropped first. This keeps a
    heavily duplicated row from causing skew.
    """
    columns = stream.columns

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(columns, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    pre_deduped = stream.mapInArrow(deduplicate_within_batches, stream.schema)
    if identity is None:
        return pre_deduped.dropDuplicates()
    return (
        pre_deduped.withColumn("_identity", identity)
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )


def is_batch_committed(table: StoredTable, stream_name: str, batch_id: int) -> bool:
    """Return whether ``table`` committed this batch. Spark may replay the last one on restart."""
    return table.version.marks.get(stream_name, -1) >= batch_id


def start(
    stream: DataFrame,
    stream_name: str,
    table_path: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start ``stream``, triggering every ``interval`` or using ``availableNow`` if none is given.

    The checkpoint is stored in the table's directory to keep the two in sync.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table_path}/_checkpoints/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _default_state_settings(stream.sparkSession):
        return writer.start()


def start_upsert_stream(
    totals: DataFrame,
    stream_name: str,
    table_path: str,
    key_cols: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregate into a stored table on each micro-batch."""
    spark = totals.sparkSession
    StoredTable(spark, table_path).create(totals.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(spark, table_path)
        if is_batch_committed(table, stream_name, batch_id):
            # A replayed batch must still be executed, or its state would never be committed.
            batch_df.write.format("noop").mode("append").save()
            return
        table.upsert(batch_df, key_cols, marks={stream_name: batch_id})
        if len(table.version.batches) >= COMPACTION_BATCH_THRESHOLD:
            table.compact()

    return start(totals, stream_name, table_path, upsert_batch, "update", interval)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition opens its own state stores, and AQE can't coalesce stateful partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
