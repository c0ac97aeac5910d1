"""Aggregate word or n-gram counts across the corpus and join them back to their source blocks.

This is a ``groupBy`` on the key followed by a join, with an array of keys per row instead of one.
Each block pre-aggregates its counts, so even the most frequent key is shuffled only once per block.
The partial counts are split into messages by key range, and each range is summed in a group of
bounded size. Replies preserve the key order of the original message, so they can omit the keys.

Splitting counts into too many ranges would make the messages too small to compress. Above
``FAN_OUT`` ranges, a tree aggregation is used instead, with narrower key ranges at each level.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.arrays import (
    factorize_keys,
    lengths_to_offsets,
    release_memory,
    run_offsets,
    hash_integers,
)
from tillroll.llm.blocks import Block, compress, expand, read_block, to_arrow_table
from tillroll.llm.frames import settle

# Use one key range per shuffle partition, subject to these bounds on the number of words per range.
MIN_RANGE_WORDS = 100_000
MAX_RANGE_WORDS = 1_500_000
FAN_OUT = 1024

_MESSAGE_SCHEMA = "sender long, receiver long, arrays array<binary>"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {"sender": pa.int64(), "receiver": pa.int64(), "arrays": pa.list_(pa.binary())}
)

Values = np.ndarray | pa.Array


class KeyCounts(NamedTuple):
    """Distinct 64-bit hashes in ascending order, their counts, and optionally the original words."""

    keys: np.ndarray
    counts: np.ndarray
    words: pa.Array | None = None


def tally_of(
    keys: np.ndarray, counts: np.ndarray, words: pa.Array | None = None
) -> tuple[KeyCounts, np.ndarray]:
    """Sum counts by key. Return the totals and the index of each input key within them."""
    first_indices, inverse = factorize_keys(keys)
    totals = np.bincount(inverse, counts, len(first_indices)).astype(np.int64)
    return (
        KeyCounts(
            keys[first_indices],
            totals,
            None if words is None else words.take(first_indices),
        ),
        inverse,
    )


def corpus_size(
    blocks: DataFrame, count_fn: Callable[[Block], KeyCounts]
) -> tuple[int, int]:
    """Return the sum of all counts and the number of distinct keys with a positive count."""

    def summarize_range(messages: pa.Table) -> pa.Table:
        counts = _merge_counts(messages)[0].counts
        return pa.table(
            {"total": [int(counts.sum())], "keys": [int((counts > 0).sum())]}
        )

    key_ranges = _tree_aggregate(blocks, count_fn)[-1].groupBy("receiver")
    range_sizes = key_ranges.applyInArrow(summarize_range, "total long, keys long")
    total, n_keys = range_sizes.agg(F.sum("total"), F.sum("keys")).first()
    return total or 0, n_keys or 0


def compute_key_results(
    blocks: DataFrame,
    count_fn: Callable[[Block], KeyCounts],
    result_fn: Callable[[KeyCounts], Sequence[Values]] = lambda totals: [totals.counts],
) -> DataFrame:
    """Sum counts across blocks and materialize the output of ``result_fn`` for ``map_answered``.

    ``result_fn`` receives each key in the corpus exactly once and returns arrays with one value per
    key.
    """

    def compute_range_results(messages: pa.Table) -> pa.Table:
        totals, key_indices = _merge_counts(messages)
        replies = _build_replies(messages, key_indices, result_fn(totals))
        release_memory()
        return replies

    def propagate_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            messages,
            _merge_counts(messages)[1],
            _decode_arrays(replies.sort_by("sender")),
        )

    *intermediate_levels, final_level = _tree_aggregate(blocks, count_fn)
    replies = final_level.groupBy("receiver").applyInArrow(
        compute_range_results, _MESSAGE_SCHEMA
    )
    for level_df in reversed(intermediate_levels):
        cogrouped = level_df.groupBy("receiver").cogroup(replies.groupBy("receiver"))
        replies = cogrouped.applyInArrow(propagate_replies, _MESSAGE_SCHEMA)
    return settle(replies)


def to_block_results(df: DataFrame) -> DataFrame:
    """Pack rows by ``block`` for ``map_answered``. All other columns must hold counts or indices."""

    def pack_block(block_rows: pa.Table) -> pa.Table:
        arrays = [
            compress(column.to_numpy())
            for column in block_rows.drop_columns("block").columns
        ]
        reply = {
            "sender": 0,
            "receiver": block_rows["block"][0].as_py(),
            "arrays": arrays,
        }
        return pa.Table.from_pylist([reply], _ARROW_MESSAGE_SCHEMA)

    return df.groupBy("block").applyInArrow(pack_block, _MESSAGE_SCHEMA)


def select_result_arrays(results: DataFrame, *places: int) -> DataFrame:
    """Select the arrays at the given indices so that ``map_answered`` does not shuffle the others."""
    return results.withColumn(
        "arrays", F.array(*(F.col("arrays")[index] for index in places))
    )


def map_answered(
    blocks: DataFrame,
    result_dfs: Sequence[DataFrame],
    map_fn: Callable[..., Mapping[str, object]],
    schema_ddl: str,
    *,
    with_document: bool = True,
) -> DataFrame:
    """Apply ``map_fn`` to each block and all its result arrays, whose values follow its key order.

    A block with no counted keys receives no arrays. ``map_fn`` must return an array for each column
    in ``schema_ddl``, plus each row's ``document`` if ``with_document`` is true.
    """
    schema = StructType.fromDDL(schema_ddl)
    if with_document:
        schema.add("document", blocks.schema["documents"].dataType.elementType)
    arrow_schema = to_arrow_schema(schema)
    topics = range(len(result_dfs))

    def compute_block(row: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("sender")
        replies_by_topic = (
            replies.filter(replies["topic"].to_numpy() == topic) for topic in topics
        )
        arrays = [
            array for messages in replies_by_topic for array in _decode_arrays(messages)
        ]
        result = to_arrow_table(map_fn(read_block(row), *arrays), arrow_schema)
        release_memory()
        return result

    tagged_dfs = (
        df.withColumn("topic", F.lit(topic)) for topic, df in enumerate(result_dfs)
    )
    replies = reduce(DataFrame.union, tagged_dfs).groupBy("receiver")
    return blocks.groupBy("block").cogroup(replies).applyInArrow(compute_block, schema)


def _tree_aggregate(
    blocks: DataFrame, count_fn: Callable[[Block], KeyCounts]
) -> list[DataFrame]:
    """Return the messages for each aggregation level. At the final level, each key has one receiver."""
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(
        2, n_words // MAX_RANGE_WORDS, min(n_partitions, n_words // MIN_RANGE_WORDS)
    )
    depth = math.ceil(math.log(n_ranges, FAN_OUT))
    radix = math.ceil(n_ranges ** (1 / depth))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = read_block(row)
            node_id = int(hash_integers(np.array([block.first_id]))[0]) % radix**depth
            yield from _partition_counts(
                count_fn(block), block.first_id, node_id, radix, 0
            ).to_batches()
        release_memory()

    def make_combiner(level: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_partition(messages: pa.Table) -> pa.Table:
            node_id = messages["receiver"][0].as_py()
            return _partition_counts(
                _merge_counts(messages)[0], node_id, node_id, radix, level
            )

        return merge_and_partition

    levels = [blocks.mapInArrow(emit_partial_counts, _MESSAGE_SCHEMA)]
    for level in range(1, depth):
        levels.append(
            levels[-1]
            .groupBy("receiver")
            .applyInArrow(make_combiner(level), _MESSAGE_SCHEMA)
        )
    return levels


def _partition_counts(
    key_counts: KeyCounts, sender: int, node_id: int, radix: int, level: int
) -> pa.Table:
    """Partition counts into one message per key range.

    Each message's receiver is ``node_id`` with the digit at ``level`` replaced by the key's digit.
    """
    digits = ((key_counts.keys >> 32) * np.uint64(radix ** (level + 1)) >> 32) % radix
    stride = radix**level
    receiver_base = node_id - node_id // stride % radix * stride
    boundaries = run_offsets(digits).tolist()
    rows = []
    for start, stop in zip(boundaries, boundaries[1:]):
        keys, *payload = (
            values[start:stop] for values in key_counts if values is not None
        )
        arrays = [
            compress(values)
            for values in (np.diff(keys, prepend=np.uint64(0)), *payload)
        ]
        receiver = receiver_base + int(digits[start]) * stride
        rows.append({"sender": sender, "receiver": receiver, "arrays": arrays})
    return pa.Table.from_pylist(rows, _ARROW_MESSAGE_SCHEMA)


def _merge_counts(messages: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
    """Merge partial counts. Return the totals and the indices of each message's keys within them."""
    key_deltas, *payload = zip(
        *([*map(expand, arrays)] for arrays in messages["arrays"].to_pylist())
    )
    keys = np.concatenate([np.cumsum(deltas) for deltas in key_deltas]).view(np.uint64)
    totals, inverse = tally_of(keys, *map(_concat_arrays, payload))
    return totals, np.split(
        inverse, lengths_to_offsets([len(deltas) for deltas in key_deltas])[1:-1]
    )


def _build_replies(
    messages: pa.Table, places: list[np.ndarray], results: Sequence[Values]
) -> pa.Table:
    arrays = [
        [compress(values.take(indices)) for values in results] for indices in places
    ]
    columns = {
        "sender": messages["receiver"],
        "receiver": messages["sender"],
        "arrays": arrays,
    }
    return to_arrow_table(columns, _ARROW_MESSAGE_SCHEMA)


def _decode_arrays(messages: pa.Table) -> list[Values]:
    return [
        _concat_arrays([*map(expand, chunks)])
        for chunks in zip(*messages["arrays"].to_pylist())
    ]


def _concat_arrays(chunks: Sequence[Values]) -> Values:
    return (
        pa.concat_arrays(chunks)
        if isinstance(chunks[0], pa.Array)
        else np.concatenate(chunks)
    )
