"""Pack related documents together into training sequences.

Each sequence starts with a seed document and is filled with the seed's unused BM25 neighbours from
the whole corpus, highest score first. A document that doesn't fit is split, and its remainder seeds
another sequence. This follows Zhao et al., "Analysing The Impact of Sequence Composition on
Language Model Pre-Training" (2024).

Many sequences are open at once, so one corpus scan serves all their seeds. The driver assigns hits
to sequences, which requires holding a few numbers per document. Once all documents are assigned,
the open sequences are concatenated, so only the final sequence can be shorter than the window.
"""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import retrieval
from tillroll.llm.arrays import (
    from_byte_buffers,
    byte_lookup_table,
    to_byte_buffers,
    factorize_keys,
    lengths_to_offsets,
    run_offsets,
    stable_argsort,
    span_indices,
)
from tillroll.llm.blocks import BLOCK_BYTES, Block, build_word_blocks
from tillroll.llm.frames import eager_shuffle_cleanup, settle
from tillroll.llm.tallies import (
    KeyCounts,
    to_block_results,
    compute_key_results,
    map_answered,
    select_result_arrays,
    tally_of,
)
from tillroll.llm.words import Words, hash_strings, split_words
from tillroll.workspace import ScratchTable

# One in every OPEN_ONE_IN sequences is open at a time, capped at SEEDS_PER_PASS.
OPEN_ONE_IN, SEEDS_PER_PASS = 16, 4096
# Search page size. A seed whose hits run out before its sequence fills gets more in the next pass.
HITS_PER_PASS = 1024

ID_BYTES = 4
_TERMS_PER_CALL = 64
_PIECES_PER_WRITE = 2**18
# Terms that fit in the Parquet dictionary page take less space and are faster to scan.
_TERM_PARQUET_OPTIONS = {"parquet.dictionary.page.size": 8 * 2**20}
_CLAUSE_MARKS = b".,;:!?"
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_PROBE_TEXT = "Words,  spaced\tin\nseveral ways: one; two!? See example.org..."
_NO_COUNTS = np.zeros(0, np.int64)
_NO_IDS = pa.array([], pa.large_binary())

# A token span within a document: (row ID, start offset, length).
_Piece = tuple[int, int, int]


class _CorpusIndex(NamedTuple):
    """Corpus blocks, per-word token IDs, each block's first ``row_id``, and bags of words."""

    blocks: DataFrame
    word_ids: DataFrame
    first_rows: dict[int, int]
    bags: DataFrame
    discard_bags: Callable[[], None]


@dataclass
class _Sequence:
    """An open sequence: its pieces (seed first), remaining capacity and search cursor."""

    pieces: list[_Piece]
    room: int
    last_hit: int = -1


class _UnusedTextPool:
    """Tracks the texts not yet assigned to a sequence.

    ``original`` maps each row ID to the first row with the same content. ``unused`` maps each such
    first row to its next unused copy; all other entries are -1.
    """

    def __init__(self, content_hashes: np.ndarray):
        first_rows, groups = factorize_keys(content_hashes.view(np.uint64))
        self.original = first_rows[groups]
        order = stable_argsort(groups)
        self.unused, self.next_copy = np.full((2, len(content_hashes)), -1)
        self.unused[first_rows] = first_rows
        self.next_copy[order[:-1]] = np.where(
            np.diff(groups[order]) == 0, order[1:], -1
        )
        row_ids = _order_by_duplicate_rank(content_hashes)
        self.waiting = (
            row_id for row_id in row_ids if self.unused[self.original[row_id]] == row_id
        )

    def take(self, row_id: int) -> int:
        """Mark the next unused copy of a text as used and return its row ID."""
        copy_id = self.unused[self.original[row_id]]
        self.unused[self.original[row_id]] = self.next_copy[copy_id]
        return copy_id


class _TermEncoder:
    """Encodes terms independently, which matches in-context encoding for a word-level tokenizer."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            end_ids = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
            self.ends_word[end_ids] = True

        terms = _split_terms(pa.array([_PROBE_TEXT]))
        text_ids, *term_ids = self._encode(
            [_PROBE_TEXT, *terms.vocabulary.take(terms.codes).to_pylist()]
        )
        if text_ids != list(chain.from_iterable(term_ids)):
            raise ValueError(
                f"The tokenizer in {tokenizer_file} doesn't encode word by word"
            )

    def ids_of(self, terms: pa.Array) -> pa.Array:
        """Return each term's token IDs as bytes."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        terms = terms.view(pa.large_string())
        is_alpha = pc.utf8_is_alpha(terms).to_numpy(zero_copy_only=False)
        groups = {
            self._together: np.flatnonzero(is_alpha),
            self._apart: np.flatnonzero(~is_alpha),
        }
        encoded = []
        for encode, indices in groups.items():
            strings = terms.take(indices).to_numpy(zero_copy_only=False).tolist()
            starts = range(0, len(strings), _TERMS_PER_CALL)
            encoded += (
                encode(strings[start : start + _TERMS_PER_CALL]) for start in starts
            )
        ids, lengths = map(np.concatenate, zip(*encoded))
        input_order = stable_argsort(np.concatenate(list(groups.values())))
        return from_byte_buffers(ids, ID_BYTES * lengths_to_offsets(lengths)).take(
            input_order
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _apart(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode(terms)
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.array(
            [*map(len, encoded)]
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, which is twice as fast as ``_apart``.

        Falls back to ``_apart`` unless there is one end-of-word token per word.
        """
        ids = np.array(*self._encode([" ".join(words)]), "<u4")
        ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._apart(words)
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces that fill sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    (token offset in the sequence). ``row_id`` distinguishes input rows that share a ``doc_id``.

    Each distinct word in the corpus is encoded once, so the tokenizer must drop whitespace and
    split words from punctuation. A null or empty text produces only the EOS token. Duplicate rows
    and null IDs are packed normally, but identical texts are not retrieved as neighbours of each
    other. Score ties are broken by input order. Texts may have any length, other columns are
    ignored, and empty input returns no rows.

    The search is exact, so runtime is quadratic in corpus size.
    """
    if window < 4:
        raise ValueError(f"A window needs at least 4 tokens, not {window}")
    index = _build_index(documents, _TermEncoder(tokenizer_file), block_bytes)
    first_rows = index.first_rows

    def pack_block(
        block: Block,
        row_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        word_ids: pa.Array = _NO_IDS,
    ) -> dict:
        key_indices = factorize_keys(hash_strings(block.words.vocabulary))[1]
        ids, offsets = _token_ids(block.words, word_ids.take(key_indices), eos_id)
        doc_indices = row_ids - first_rows[block.first_id]
        piece_starts = (offsets[doc_indices] + starts).tolist()
        packed = np.concatenate(
            [ids[start : start + n] for start, n in zip(piece_starts, lengths)]
        )
        return {
            "document": block.documents.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": from_byte_buffers(packed, ID_BYTES * lengths_to_offsets(lengths)),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": positions // window,
            "offset": positions % window,
            "row_id": row_ids,
        }

    schema = (
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "row_id long"
    )
    try:
        plan_df = to_block_results(_plan(index, window))
    finally:
        index.discard_bags()
    pieces_df = map_answered(
        index.blocks, [plan_df, index.word_ids], pack_block, schema
    )
    return pieces_df.select("document.doc_id", "*").drop("document")


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def _build_index(
    documents: DataFrame, encoder: _TermEncoder, block_bytes: int
) -> _CorpusIndex:
    """Build the corpus index, assigning row IDs in input order.

    Each bag of words also stores its text's token count (``size``) and hash (``content``).
    """
    blocks_df = build_word_blocks(
        documents.select("doc_id", "text"), _split_terms, block_bytes
    )
    block_sizes = sorted(
        blocks_df.select(
            "block", F.size("documents").alias("texts"), "n_words"
        ).collect()
    )
    *row_offsets, n_documents = lengths_to_offsets(
        [row.texts for row in block_sizes]
    ).tolist()
    if n_documents > retrieval.MAX_TEXTS:
        raise ValueError(
            f"At most {retrieval.MAX_TEXTS:,} documents can be packed together"
        )
    first_rows = {row.block: offset for row, offset in zip(block_sizes, row_offsets)}
    n_words = sum(row.n_words for row in block_sizes)

    def count_doc_freqs(block: Block) -> KeyCounts:
        vocabulary = block.words.vocabulary
        return tally_of(
            hash_strings(vocabulary), np.bincount(block.words.bags()[1]), vocabulary
        )[0]

    def encode_terms(totals: KeyCounts) -> list:
        word_ids = encoder.ids_of(totals.words)
        return [
            totals.counts,
            np.diff(to_byte_buffers(word_ids)[1]) // ID_BYTES,
            word_ids,
        ]

    def build_bm25_bags(
        block: Block,
        doc_freqs: np.ndarray = _NO_COUNTS,
        token_counts: np.ndarray = _NO_COUNTS,
    ) -> dict:
        words = block.words
        hashes = hash_strings(block.words.vocabulary)
        key_indices = factorize_keys(hashes)[1]
        idf = np.log1p(
            (n_documents - doc_freqs[key_indices] + 0.5)
            / (doc_freqs[key_indices] + 0.5)
        )
        mean_length = max(n_words, 1) / n_documents
        columns = {
            "row_id": first_rows[block.first_id] + np.arange(len(block.documents)),
            "size": words.per_text(token_counts[key_indices]) + 1,
            "content": words.per_text(hashes.view(np.int64)),
            **retrieval.build_weighted_bags(
                words, hashes, idf, mean_length, doc_freqs[key_indices] > 1
            ),
        }
        # Scoring is faster when texts with many common words are stored next to each other.
        doc_indices, terms, _ = words.bags()
        order = np.argsort(
            -np.bincount(
                doc_indices, doc_freqs[key_indices][terms], len(block.documents)
            )
        )
        return {name: values.take(order) for name, values in columns.items()}

    results_df = compute_key_results(blocks_df, count_doc_freqs, encode_terms)
    counts_df = select_result_arrays(results_df, 0, 1)
    word_ids_df = select_result_arrays(results_df, 2)
    schema = (
        "row_id long, size long, content long, terms array<long>, weights array<float>"
    )
    bags_df = map_answered(
        blocks_df, [counts_df], build_bm25_bags, schema, with_document=False
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        bags_table = ScratchTable(bags_df, "zstd", **_TERM_PARQUET_OPTIONS)
    return _CorpusIndex(
        blocks_df, word_ids_df, first_rows, bags_table.rows, bags_table.discard
    )


def _plan(index: _CorpusIndex, window: int) -> DataFrame:
    """Compute the packing plan, with one row per piece.

    Returns ``block``, ``row_id``, ``start``, ``length`` and ``position`` (global token offset).
    """
    spark = index.bags.sparkSession
    schema = "block long, row_id long, start long, length long, position long"
    batch_dfs = [spark.createDataFrame([], schema)]
    position = 0
    block_ids = np.array([*index.first_rows])
    first_rows = np.array([*index.first_rows.values()])

    doc_stats = index.bags.select(
        "row_id", "size", "content", F.size("terms").alias("n_terms")
    )
    doc_stats = doc_stats.toArrow().sort_by("row_id")
    search = partial(
        retrieval.search_in_parts, index.bags, doc_stats["n_terms"].to_numpy()
    )
    pieces = _fill_windows(
        search, doc_stats["size"].to_numpy(), doc_stats["content"].to_numpy(), window
    )
    while batch := list(islice(pieces, _PIECES_PER_WRITE)):
        row_ids, starts, lengths = np.array(batch).T
        positions = position + lengths_to_offsets(lengths)
        piece_blocks = block_ids[np.searchsorted(first_rows, row_ids, "right") - 1]
        position = positions[-1]
        table = pa.table(
            [piece_blocks, row_ids, starts, lengths, positions[:-1]],
            batch_dfs[0].columns,
        )
        batch_dfs.append(settle(spark.createDataFrame(table)))
    return reduce(DataFrame.union, batch_dfs)


def _split_terms(texts: pa.Array) -> Words:
    """Split on whitespace, and before clause punctuation that follows an ASCII letter."""
    data, offsets = to_byte_buffers(texts)
    splits = np.flatnonzero(
        np.logical_or.reduce([data == mark for mark in _CLAUSE_MARKS])
    )
    splits = splits[_IS_LETTER[data[splits - 1]]]
    buffers = np.insert(data, splits, ord(" ")), offsets + np.searchsorted(
        splits, offsets
    )
    return split_words(from_byte_buffers(*buffers).view(pa.large_string()))


def _token_ids(
    words: Words, word_ids: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs, with ``eos_id`` after each text, and the text offsets."""
    data, word_offsets = to_byte_buffers(word_ids.take(words.codes))
    offsets = word_offsets[words.offsets] // ID_BYTES
    return np.insert(data.view("<u4"), offsets[1:], eos_id), offsets + np.arange(
        len(offsets)
    )


def _order_by_duplicate_rank(content_hashes: np.ndarray) -> np.ndarray:
    """Return row IDs sorted by duplicate rank (first copies first), then by input order."""
    order = stable_argsort(content_hashes.view(np.uint64))
    group_sizes = np.diff(run_offsets(content_hashes[order]))
    duplicate_rank = np.empty_like(order)
    duplicate_rank[order] = span_indices(np.zeros_like(group_sizes), group_sizes)
    return stable_argsort(duplicate_rank)


def _fill_windows(
    search: Callable[..., Iterator[np.ndarray]],
    sizes: np.ndarray,
    content_hashes: np.ndarray,
    window: int,
) -> Iterator[_Piece]:
    """Yield document pieces in the order they are packed into the context windows."""
    pool = _UnusedTextPool(content_hashes)
    completed = []

    def open_sequence(*remainders: tuple[int, int]) -> _Sequence | None:
        """Open a sequence with the remainder of a split text, or else the next unused text."""
        for row_id, consumed in chain(
            remainders, ((pool.take(row_id), 0) for row_id in pool.waiting)
        ):
            tail = (sizes[row_id] - consumed) % window
            completed.extend(
                (row_id, offset, window)
                for offset in range(consumed, sizes[row_id] - tail, window)
            )
            if tail:
                return _Sequence([(row_id, sizes[row_id] - tail, tail)], window - tail)
        return None

    def fill_sequence(sequence: _Sequence, hits: np.ndarray) -> _Sequence | None:
        """Append unused hits and return the sequence, or the next one (if any) once it is full."""
        hit_ids = retrieval.hits_to_row_ids(hits)
        packed_ids = {pool.original[row_id] for row_id, _, _ in sequence.pieces}
        neighbours = (
            row_id
            for row_id in hit_ids[pool.unused[hit_ids] >= 0]
            if row_id not in packed_ids
        )
        if has_more := len(hits) == HITS_PER_PASS:
            sequence.last_hit = hits[-1]
        for row_id in map(
            pool.take, chain(neighbours, () if has_more else pool.waiting)
        ):
            length = min(sequence.room, sizes[row_id])
            sequence.pieces.append((row_id, 0, length))
            sequence.room -= length
            if sequence.room == 0:
                completed.extend(sequence.pieces)
                return open_sequence((row_id, length))
        return sequence

    n_open = np.clip(sizes.sum() // (window * OPEN_ONE_IN), 1, SEEDS_PER_PASS)
    sequences = [*filter(None, (open_sequence() for _ in range(n_open)))]
    while (is_available := pool.unused >= 0).any():
        seeds = pool.original[[sequence.pieces[0][0] for sequence in sequences]]
        last_hits = np.array([sequence.last_hit for sequence in sequences])
        pages = search(seeds, last_hits, is_available, HITS_PER_PASS)
        sequences = [*filter(None, map(fill_sequence, sequences, pages))]
        yield from completed
        completed.clear()
    yield from completed

    capacity = window
    for row_id, start, remaining in chain.from_iterable(
        sequence.pieces for sequence in sequences
    ):
        while remaining:
            length = min(capacity, remaining)
            yield row_id, start, length
            start = start + length
            remaining = remaining - length
            capacity = capacity - length or window
