"""Dictionary-encode texts as words, processing them in slices to bound task memory."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
    run_offsets,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one value per vocabulary entry, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bag-of-words arrays (text index, word code, frequency), ordered by text."""
        pairs = np.sort(
            offsets_to_segment_ids(self.offsets).astype(np.int64) << 32 | self.codes
        )
        runs = run_offsets(pairs)
        pairs = pairs[runs[:-1]]
        return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), np.diff(runs)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def dictionary_encode_words(
    words: pa.Array, offsets: np.ndarray, mask: np.ndarray | None = None
) -> Words:
    """Dictionary-encode ``words``, optionally keeping only those where ``mask`` is true."""
    if mask is not None and not mask.all():
        words = words.filter(mask)
        offsets = lengths_to_offsets(segment_sums(mask, offsets))
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
    )


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace into words matching ``WORD_PATTERN``."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    return dictionary_encode_words(
        words, parts.offsets.to_numpy(), pc.binary_length(words).to_numpy() > 0
    )


def split_lowered_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split each text into words."""
    return split_words(pc.ascii_lower(texts))


def split_before(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split text buffers before each ``is_start`` byte. Return the parts and their offsets."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, bounds).view(pa.large_string()), np.searchsorted(
        bounds, offsets
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return evenly sized slices of whole texts, each at most ``slice_bytes`` plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_slices = -(-offsets[-1] // slice_bytes)
    bounds = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    ).tolist()
    return map(slice, bounds, bounds[1:])


def sanitize_text(text: str | Column) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF that returns ``return_type``."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic, or a filter on the result would be pushed down and rerun the UDF.
    return F.arrow_udf(compute_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )
