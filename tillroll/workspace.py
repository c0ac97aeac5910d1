"""Spark session utilities for shared scratch storage, materialization and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local mode falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory.

    Paths are grouped by application ID and date, so that a retention policy can identify expired
    data: paths from finished applications, and from earlier days of a long-running stream.
    """
    run_subdir = f"{spark.sparkContext.applicationId}/{datetime.now(UTC):%Y-%m-%d}"
    return (
        f"{get_shared_folder(spark)}/tillroll/{run_subdir}/{prefix}-{uuid.uuid4().hex}"
    )


class ScratchTable:
    """A materialized DataFrame, exposed as ``rows``, that can be deleted before the job ends."""

    def __init__(
        self, df: DataFrame, compression: str | None = None, **options: str | int
    ):
        spark = df.sparkSession
        self._path = new_scratch_path(spark, "step")
        df.write.options(**options).parquet(self._path, compression=compression)
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete this table's scratch directory. ``rows`` can't be read afterwards."""
        spark = self.rows.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(
    df: DataFrame, compression: str | None = None, **options: str | int
) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back to avoid recomputation.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics and supports column pruning. ``options`` are passed to
    Spark's Parquet writer.
    """
    return ScratchTable(df, compression, **options).rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave cores idle.

    Results are returned in input order. The actions inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
