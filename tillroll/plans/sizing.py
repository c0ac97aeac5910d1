"""Size shuffle partitions by row count to bound memory use per task.

Spark sizes tasks by bytes on disk. An invoice line takes under ten bytes on disk but hundreds in a
hash table or sort buffer, so a default-sized task would need gigabytes of memory.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

MIN_ROWS_PER_TASK = 50_000
ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_000_000

# Up to this many partitions, Spark writes shuffle output directly instead of buffering it.
_SHUFFLE_BYPASS_THRESHOLD = 200
_SAMPLES_PER_PARTITION = 200

# Spark normalises floating-point values in grouping keys, which would trigger a second shuffle.
_UNSUPPORTED_KEY_TYPES = (FloatType, DoubleType, ArrayType, MapType, StructType)


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the partition count for a stage that holds ``num_rows`` rows in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // MIN_ROWS_PER_TASK
    )
    target_partitions = min(
        math.ceil(num_rows / ROWS_PER_TASK), _SHUFFLE_BYPASS_THRESHOLD
    )
    return max(
        1, parallelism, target_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK)
    )


def repartition_for_grouping(
    source: DataFrame,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Split ``prepare(source)`` into bounded partitions for a grouping that includes all ``keys``.

    By default, Spark partially aggregates each input partition, which saves nothing if most keys
    are distinct. Repartitioning first lets the aggregation run without another shuffle. If a sample
    shows a key too large for one task, its rows are spread across partitions and the aggregation
    merges the partial results. Sampling affects only the partitioning, never the rows returned.

    ``prepare`` must be a row-wise transform. It is passed separately to keep counting and sampling
    cheap.
    """
    df = prepare(source)
    if source.isStreaming or (num_rows := source.count()) <= ROWS_PER_TASK:
        return df
    num_tasks = estimate_num_partitions(source.sparkSession, num_rows)
    if key_cols := _get_partition_keys(df, keys):
        fraction = min(1.0, _SAMPLES_PER_PARTITION / ROWS_PER_TASK)
        key_counts = (
            prepare(source.sample(fraction, seed=0))
            .groupBy(F.xxhash64(*key_cols))
            .count()
        )
        if key_counts.filter(
            F.col("count") > fraction * MAX_ROWS_PER_TASK / 2
        ).isEmpty():
            return df.repartition(num_tasks, *key_cols)
    # Unlike a random salt, the input partition ID is stable across task retries.
    return df.repartition(
        num_tasks, *_get_partition_keys(df, df.columns), F.spark_partition_id()
    )


def _get_partition_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    supported = (
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, _UNSUPPORTED_KEY_TYPES)
    )
    return [F.col("`" + name.replace("`", "``") + "`") for name in supported]
