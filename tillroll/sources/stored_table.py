"""Versioned Parquet tables with atomic commits, so an interrupted job can safely be rerun.

Spark's file writer can't overwrite or upsert atomically. Here each change is written as plain
Parquet to its own directory, a *batch*, and is committed by a small version file that lists it::

    <table>/rows/batch=000000000002-1f0c9a7e/...
    <table>/_versions/000000000002.json

Write cost depends only on the size of the change: upserts are merge-on-read, so readers filter out
superseded rows until ``compact`` drops them. Files are never deleted; a retention policy may remove
batches that the latest version doesn't reference, but version files must be kept. A table supports
one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.errors import ConcurrentWriteError, MissingInputError
from tillroll.sources import folders

MERGE_WIDTH = 8


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot.

    ``adopted`` maps external batches to their paths. ``marks`` holds high-water marks that track
    each writer's progress through its input. ``generations`` holds each batch's compaction level.
    """

    number: int = 0
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    adopted: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    generations: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A snapshot of the table at ``path`` when opened, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = TableVersion()
        if latest_version := self._newest_version():
            version_json = folders.read_text(spark, self._version_file(latest_version))
            self.version = TableVersion(**json.loads(version_json))

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version.number > 0

    def require(self) -> None:
        """Raise ``MissingInputError`` if the table doesn't exist."""
        if not self.exists:
            raise MissingInputError(f"No stored table at {self.path}")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        self.require()
        df = self._scan(self.version.batches)
        if self.version.upserts:
            df = self._join_superseding(df, self.version.upserts, "left_anti")
        return df.drop("batch")

    def last_batch(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._scan(self.version.batches[-1:]).drop("batch")

    def changed_since(self, version_number: int) -> DataFrame | None:
        """Return rows added or superseded after a version, or None if the table was rewritten."""
        older_batches = [
            batch
            for batch in self.version.batches
            if _parse_batch_version(batch) <= version_number
        ]
        if not older_batches:
            return None
        changed_df = self._scan(
            [batch for batch in self.version.batches if batch not in older_batches]
        )
        if upserts := [
            batch for batch in self.version.upserts if batch not in older_batches
        ]:
            changed_df = changed_df.union(
                self._join_superseding(self._scan(older_batches), upserts, "left_semi")
            )
        return changed_df.drop("batch")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self._commit(None, schema=schema.jsonValue())

    def replace(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        """Overwrite the table with ``df``."""
        batch = self._write_batch(df)
        self._commit(
            marks, schema=df.schema.jsonValue(), batches=[batch], upserts=[], adopted={}
        )

    def adopt(self, source_path: str) -> None:
        """Overwrite the table with a zero-copy reference to the Parquet table at ``source_path``.

        The source files aren't modified and must remain until the next compaction or overwrite.
        """
        folders.require_input(self.spark, source_path, "table to adopt")
        batch = self._new_batch()
        schema = self.read_adopted(source_path).schema.jsonValue()
        external_paths = {batch: folders.qualify_path(self.spark, source_path)}
        self._commit(
            None, schema=schema, batches=[batch], upserts=[], adopted=external_paths
        )

    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.version.batches:
            return self.replace(df, marks)
        batch = self._write_batch(self._conform(df))
        self._commit(marks, batches=[*self.version.batches, batch])

    def upsert(
        self, df: DataFrame, key: Sequence[str], marks: Mapping[str, int] | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key``."""
        if not self.version.batches:
            return self.replace(df, marks)
        if self.version.upserts and self.version.key != list(key):
            raise ValueError(
                f"{self.path} is keyed by {self.version.key}, not by {list(key)}"
            )
        batch = self._write_batch(self._conform(df))
        self._commit(
            marks,
            key=list(key),
            batches=[*self.version.batches, batch],
            upserts=[*self.version.upserts, batch],
        )

    def compact(self) -> None:
        """Rewrite the table as a single batch to remove the merge-on-read overhead."""
        self.replace(self.read())

    def merge_appends(self) -> None:
        """Merge the last ``MERGE_WIDTH`` appended batches while they share a compaction level.

        When called after every append, this keeps both the batch count and the write amplification
        logarithmic in the number of appends.
        """
        while len(latest_batches := self.version.batches[-MERGE_WIDTH:]) == MERGE_WIDTH:
            generations = {
                self.version.generations.get(batch, 0) for batch in latest_batches
            }
            if len(generations) > 1 or {
                *self.version.upserts,
                *self.version.adopted,
            } & {*latest_batches}:
                return
            merged_batch = self._write_batch(self._scan(latest_batches).drop("batch"))
            self._commit(
                None,
                batches=[*self.version.batches[:-MERGE_WIDTH], merged_batch],
                generations=self.version.generations
                | {merged_batch: generations.pop() + 1},
            )

    def write_files(self, df: DataFrame, output_dir: str) -> None:
        """Write one batch. Subclasses override this to customize the file layout."""
        df.write.parquet(output_dir)

    def read_adopted(self, source_path: str) -> DataFrame:
        """Read an external batch. Subclasses override this to add their storage columns."""
        return self.spark.read.parquet(source_path)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012d}.json"

    def _newest_version(self) -> int:
        """Binary search the contiguous version numbers for the latest, avoiding a file listing."""

        def is_missing(version_number: int) -> bool:
            return not folders.exists(self.spark, self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _new_batch(self) -> str:
        return f"{self.version.number + 1:012d}-{uuid.uuid4().hex[:8]}"

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self.version.schema)
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )

    def _write_batch(self, df: DataFrame) -> str:
        batch = self._new_batch()
        self.write_files(df, f"{self.path}/rows/batch={batch}")
        return batch

    def _commit(self, marks: Mapping[str, int] | None, **changes) -> None:
        next_version = self.version.number + 1
        state = asdict(self.version) | changes
        state |= {
            "number": next_version,
            "marks": {**self.version.marks, **(marks or {})},
        }
        generations = state["generations"]
        state["generations"] = {
            batch: generations[batch]
            for batch in state["batches"]
            if batch in generations
        }
        if not folders.create_text(
            self.spark, self._version_file(next_version), json.dumps(state)
        ):
            raise ConcurrentWriteError(
                f"Another job wrote version {next_version} of {self.path}"
            )
        self.version = TableVersion(**state)

    def _scan(self, batches: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.version.schema).add("batch", StringType())
        external_paths = self.version.adopted
        dfs = [
            self.read_adopted(external_paths[batch]).withColumn("batch", F.lit(batch))
            for batch in batches
            if batch in external_paths
        ]
        if managed_paths := [
            f"{self.path}/rows/batch={batch}"
            for batch in batches
            if batch not in external_paths
        ]:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/rows"
            )
            dfs.append(reader.parquet(*managed_paths).select(*schema.names))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], schema)
        )

    def _join_superseding(
        self, df: DataFrame, upserts: Sequence[str], how: str
    ) -> DataFrame:
        """Semi- or anti-join ``df`` against newer batches in ``upserts`` on the table key."""
        key = self.version.key
        latest_df = self._scan(upserts).groupBy(*key).agg(F.max("batch").alias("batch"))
        key_conditions = [
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key
        ]
        is_older = F.col("old.batch") < F.col("new.batch")
        return df.alias("old").join(
            latest_df.alias("new"), [*key_conditions, is_older], how
        )


def _parse_batch_version(batch: str) -> int:
    return int(batch.partition("-")[0])
