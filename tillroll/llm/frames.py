"""DataFrame utilities shared by several operators."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.components import find_connected_components
from tillroll.plans.joins import join_groups
from tillroll.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCAN_TASK_BYTES = "spark.sql.files.maxPartitionBytes"


def settle(
    df: DataFrame, compression: str | None = None, **options: str | int
) -> DataFrame:
    """Materialize ``df`` to the shared directory and clean up its shuffle files immediately.

    Otherwise shuffle files from every step of an operator would accumulate and fill the disks.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, compression, **options)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP, "true")


def arrow_batch_limit(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python tasks to ``n_bytes`` plus one row."""
    return _override_conf(spark, _ARROW_BATCH_BYTES, str(n_bytes))


def scan_partition_per_core(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark split file scans by size into about one partition per core."""
    return _override_conf(spark, _SCAN_TASK_BYTES, "1p")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def take_sample(
    df: DataFrame, n: int, draw: Column, stratum_size: Column | None = None
) -> DataFrame:
    """Sample up to ``n`` rows by a ``deterministic_uniform`` value, sorted by a new ``draw`` column.

    If ``stratum_size`` gives the size of each row's stratum, the sample is allocated equally across
    strata, subject to the rows available in each.
    """
    scaled = df.withColumn(
        "draw", draw * (df.count() if stratum_size is None else stratum_size)
    )
    # Filter first: a limit alone would collect n rows from every partition in one place.
    return scaled.filter(F.col("draw") <= 2 * n + 100).orderBy("draw").limit(n)


def row_identity(documents: DataFrame) -> Column:
    """Build a compact key that identifies distinct rows even if ``doc_id`` is duplicated or null.

    Keys sort by ``doc_id``, nulls last.
    """
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in documents.columns]
    parts = (
        part for column in columns for part in (column.isNull(), column.cast("string"))
    )
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(*parts).alias("digest")
    )


def replicate_rows(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each distinct row of ``documents`` according to ``copy_counts``, with all columns.

    ``copy_counts`` has the columns ``identity`` (see ``row_identity``) and ``copies``, which is
    summed per identity.
    """
    totals = (
        copy_counts.groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    # The join key types must match, including nullability, or the text would be shuffled twice.
    identity = row_identity(documents).cast(totals.schema["identity"].dataType)
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows don't
    # cause skew.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        documents.select(identity.alias("identity"), F.struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .join(totals, "identity")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in the connected component of each ``node``."""
    with_roots = materialize(
        nodes.join(find_connected_components(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return join_groups(with_roots, component_ids, ["root"]).drop("root")
