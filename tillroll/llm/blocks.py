"""Store a corpus as a table of word blocks, for operators that scan all texts several times.

Texts are tokenized once. Each row holds a few thousand documents as compressed arrays of
dictionary-encoded words, which take less than half the space of the original text.
"""

import struct
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    release_memory,
    stable_argsort,
)
from tillroll.llm.frames import settle
from tillroll.llm.words import Words, iter_text_slices, sanitize_text

BLOCK_BYTES = 8 * 2**20

# IDs reserved for each input partition. Its blocks use one ID per byte and one per document.
_IDS_PER_PARTITION = 2**38

# Header fields: bytes per integer, integer count, their compressed size, and string data size.
_HEADER = "<BIIq"
_NO_STRINGS = -1


class Block(NamedTuple):
    """A batch of tokenized documents. ``documents`` holds all input columns except the text.

    Each block reserves a unique ID range from ``first_id``: one ID per byte and one per document.
    """

    first_id: int
    documents: pa.StructArray
    words: Words


def compress(values: np.ndarray | pa.Array) -> bytes:
    """Serialize non-negative integers or Arrow strings to zstd-compressed bytes."""
    string_payload, data_size = b"", _NO_STRINGS
    if isinstance(values, pa.Array):
        data, offsets = to_byte_buffers(values)
        values = np.diff(offsets)
        string_payload = pa.compress(data, "zstd", True)
        data_size = len(data)
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    # Group bytes by significance to improve compression, since the high bytes rarely vary.
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    int_payload = pa.compress(byte_planes, "zstd", True)
    return (
        struct.pack(
            _HEADER, downcast.itemsize, len(downcast), len(int_payload), data_size
        )
        + int_payload
        + string_payload
    )


def expand(compressed: bytes) -> np.ndarray | pa.Array:
    """Decompress the output of ``compress``, returning integers as int64 and strings as binary."""
    itemsize, count, int_payload_size, data_size = struct.unpack_from(
        _HEADER, compressed
    )
    payload = memoryview(compressed)[struct.calcsize(_HEADER) :]
    byte_planes = np.frombuffer(
        pa.decompress(payload[:int_payload_size], itemsize * count, "zstd"), np.uint8
    )
    int64_bytes = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes.reshape(itemsize, count)):
        int64_bytes[:, byte_index] = plane
    values = int64_bytes.view(np.int64).ravel()
    if data_size == _NO_STRINGS:
        return values
    return from_byte_buffers(
        pa.decompress(payload[int_payload_size:], data_size, "zstd"),
        lengths_to_offsets(values),
    )


def build_word_blocks(
    documents: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    block_bytes: int = BLOCK_BYTES,
    *,
    keep_order: bool = True,
) -> DataFrame:
    """Tokenize ``text`` and store it in blocks, along with the other columns of ``documents``.

    If ``keep_order`` is false, each document's words are sorted, which reduces storage by a third.
    """
    metadata = F.struct(*(name for name in documents.columns if name != "text"))
    input_df = documents.select(
        metadata.alias("document"), sanitize_text("text").alias("text")
    )
    schema = StructType.fromDDL(
        "block long, n_words long, vocabulary binary, codes binary, lengths binary"
    ).add("documents", ArrayType(input_df.schema["document"].dataType))
    arrow_schema = to_arrow_schema(schema)

    def encode_block(first_id: int, texts: pa.Array, metadata: pa.Array) -> pa.Table:
        words = _renumber_by_frequency(tokenize(texts))
        if not keep_order:
            _, codes, counts = words.bags()
            words = words._replace(codes=np.repeat(codes, counts))
        row = {
            "block": [first_id],
            "n_words": [len(words.codes)],
            "vocabulary": [compress(words.vocabulary)],
            "codes": [compress(words.codes)],
            "lengths": [compress(np.diff(words.offsets))],
            "documents": pa.ListArray.from_arrays([0, len(texts)], metadata),
        }
        return to_arrow_table(row, arrow_schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], block_bytes):
                texts = batch["text"][row_slice]
                yield from encode_block(
                    first_id, texts, batch["document"][row_slice]
                ).to_batches()
                first_id += len(to_byte_buffers(texts)[0]) + len(texts)
        release_memory()

    return settle(input_df.mapInArrow(encode_partition, schema))


def read_block(row: pa.Table | pa.RecordBatch) -> Block:
    """Decode one row of ``build_word_blocks`` output into a ``Block``."""
    vocabulary, codes, lengths = (
        expand(row[name][0].as_py()) for name in ("vocabulary", "codes", "lengths")
    )
    words = Words(vocabulary, codes, lengths_to_offsets(lengths))
    return Block(row["block"][0].as_py(), row["documents"][0].values, words)


def to_arrow_table(columns: Mapping[str, object], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from named arrays, selecting and casting them to match ``schema``."""
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def _renumber_by_frequency(words: Words) -> Words:
    """Renumber the words so that frequent ones get small codes, which compress better."""
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    order = stable_argsort(len(words.codes) - counts)
    new_codes = np.empty(len(order), np.int32)
    new_codes[order] = np.arange(len(order))
    return Words(words.vocabulary.take(order), new_codes[words.codes], words.offsets)
