"""Exact BM25 search over a corpus, using a subset of its texts (the seeds) as queries.

The corpus is a bag-of-words table: ``row_id``, the hashes of a text's distinct ``terms``, and their
``weights``. Each batch of seeds is broadcast to every shard, and Spark merges the per-shard hits.
A task indexes the seeds once, then streams its texts against that index. Every seed is scored
against every text, so the cost is O(seeds * texts).

A hit is encoded as one integer that sorts by descending score, then by the ``row_id`` in its low
32 bits.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
    run_offsets,
    span_indices,
)
from tillroll.llm.blocks import compress, expand, to_arrow_table
from tillroll.llm.frames import (
    arrow_batch_limit,
    eager_shuffle_cleanup,
    scan_partition_per_core,
)
from tillroll.llm.words import Words, dictionary_encode_words

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

MAX_TEXTS = 2**32

# Weights are quantized to multiples of this value so that sums do not depend on summation order.
_WEIGHT_STEP = 2.0**-30
# Sentinel value: encoded hits at or above it have a score of 0.
_NO_HIT = (2**31 - 1) * MAX_TEXTS
# For terms in more than these fractions of text-seed pairs and of seeds, dense scoring is faster.
_DENSE_PAIRS, _DENSE_SEEDS = 1 / 30, 1 / 16
_SHARD_TERMS, _BYTES_PER_TERM = 1_000_000, 12
# Approximate chunk sizes within a task. They bound memory usage and do not affect results.
_SEEDS_PER_STEP = 64
_TEXTS_PER_STEP = 128
_ROWS_PER_STEP = 256
_TERMS_PER_STEP = _HITS_PER_STEP = 2**16
# Number of seed terms (64-bit hashes) that a single task dictionary-encodes and compresses.
TERMS_PER_SEARCH = 2_000_000
# A posting takes only two bytes, so one corpus scan can handle four times as many seed terms.
TERMS_PER_SCAN = 4 * TERMS_PER_SEARCH

_HITS_SCHEMA = (
    StructType().add("seed", IntegerType()).add("hits", ArrayType(LongType(), False))
)
_PACKED_TERMS_SCHEMA = "part long, vocabulary binary, gaps binary, offsets binary"


class _Request(NamedTuple):
    """The query terms and pagination cursor (last returned hit) of each seed."""

    queries: Words
    after: np.ndarray


class _PackedRequest(_Request):
    """A request stored in compressed form, because broadcast files remain on executor disks."""

    @property
    def queries(self) -> Words:
        vocabulary, deltas, offsets = self[0]
        hashes = np.frombuffer(vocabulary, np.int64)
        codes = expand(deltas).cumsum() % len(hashes)
        return Words(pa.array(hashes), codes.astype(np.int32), expand(offsets))


class _SeedIndex:
    """An inverted index from terms to seeds: posting lists, plus dense boolean rows for common terms.

    Term 0 is reserved for out-of-vocabulary terms, and row 0 for all terms that are not common.
    """

    def __init__(self, queries: Words):
        self.vocabulary = pd.Index(queries.vocabulary.to_numpy())
        n_seeds = len(queries.offsets) - 1
        seed_counts = np.append(0, np.bincount(queries.codes))
        is_common = seed_counts > _DENSE_SEEDS * n_seeds
        self.row_of = _number_marked(is_common)
        self.demand = np.append(0, seed_counts[is_common] / n_seeds)
        self.rows = np.zeros((len(self.demand), n_seeds), bool)

        self.seed_type = np.min_scalar_type(n_seeds)
        offsets = lengths_to_offsets(seed_counts)
        postings = np.empty(offsets[-1], self.seed_type)
        write_offsets = offsets[:-1].copy()
        for seed, codes in enumerate(np.split(queries.codes, queries.offsets[1:-1])):
            terms = codes + np.intp(1)
            self.rows[self.row_of[terms], seed] = True
            postings[write_offsets[terms]] = seed
            write_offsets[terms] += 1
        self.lists = from_byte_buffers(postings, postings.itemsize * offsets)

    def scores(self, bags: pa.RecordBatch) -> np.ndarray:
        """Return the score matrix for a small batch, with one row per bag and one column per seed."""
        terms = self.vocabulary.get_indexer(bags["terms"].flatten().to_numpy()) + 1
        weights = bags["weights"].flatten().to_numpy()
        offsets = _term_offsets(bags["terms"])
        rows = self.row_of.take(terms).astype(np.intp)
        doc_freqs = np.bincount(rows, minlength=len(self.rows))
        is_dense = (doc_freqs * self.demand > _DENSE_PAIRS * len(bags)) & (
            doc_freqs > 1
        )
        dense_rows = np.flatnonzero(is_dense)
        columns = _number_marked(is_dense).take(rows)

        dense_weights = np.zeros((len(bags), 1 + len(dense_rows)))
        dense_weights.ravel()[
            offsets_to_segment_ids(offsets) * np.intp(dense_weights.shape[1]) + columns
        ] = weights
        scores = np.zeros((len(bags), self.rows.shape[1]))
        for start in range(0, len(dense_rows), _ROWS_PER_STEP):
            chunk = slice(start, start + _ROWS_PER_STEP)
            scores += dense_weights[:, 1:][:, chunk] @ self.rows[
                dense_rows[chunk]
            ].astype(float)

        sparse_indices = np.flatnonzero(columns == 0)
        postings, posting_offsets = to_byte_buffers(
            self.lists.take(terms.take(sparse_indices))
        )
        postings = postings.view(self.seed_type)
        posting_offsets = posting_offsets // self.seed_type.itemsize
        weights = weights.take(sparse_indices).astype(float)
        counts = np.diff(posting_offsets)
        offsets = np.searchsorted(sparse_indices, offsets)
        for row, term_slice, posting_slice in zip(
            scores, _slices(offsets), _slices(posting_offsets[offsets])
        ):
            row += np.bincount(
                postings[posting_slice],
                weights[term_slice].repeat(counts[term_slice]),
                len(row),
            )
        return scores


class _TopHitsBuffer:
    """A buffer of the top hits per seed. Each row has spare capacity to keep pruning infrequent."""

    def __init__(self, cursors: np.ndarray, page: int):
        self.after, self.page = cursors, page
        self.hits = np.full((len(cursors), page + 3 * _TEXTS_PER_STEP), _NO_HIT)
        self.counts = np.zeros(len(cursors), np.int64)
        self.too_low = np.zeros(len(cursors))

    def add(self, row_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the buffer with the scores of up to ``_TEXTS_PER_STEP`` texts."""
        n_seeds, capacity = self.hits.shape
        row_starts = capacity * np.arange(n_seeds)
        candidates = np.flatnonzero((scores > self.too_low).T)
        for start in range(0, len(candidates), _HITS_PER_STEP):
            flat_indices = candidates[start : start + _HITS_PER_STEP]
            seeds = flat_indices // len(row_ids)
            text_indices = flat_indices - seeds * len(row_ids)
            # The bit patterns of non-negative floats sort in the same order as their values.
            score_bits = (
                scores.take(text_indices * n_seeds + seeds)
                .astype(np.float32)
                .view(np.int32)
            )
            hits = (_NO_HIT + row_ids).take(text_indices) - score_bits * np.int64(
                MAX_TEXTS
            )
            is_new = hits > self.after.take(seeds)
            n_added = np.bincount(seeds[is_new], minlength=n_seeds)
            self.hits.ravel()[span_indices(row_starts + self.counts, n_added)] = hits[
                is_new
            ]
            self.counts += n_added

        full_rows = np.flatnonzero(self.counts > capacity - _TEXTS_PER_STEP)
        for seed in full_rows:
            self.hits[seed].partition(self.page - 1)
        self.hits[full_rows, self.page :], self.counts[full_rows] = _NO_HIT, self.page
        # A hit that ties with the page's lowest score can still win the tie-break on row_id.
        min_score_bits = (
            _NO_HIT // MAX_TEXTS - self.hits[full_rows, self.page - 1] // MAX_TEXTS
        )
        self.too_low[full_rows] = (min_score_bits - 1).astype(np.int32).view(np.float32)

    def in_order(self) -> np.ndarray:
        """Return a sorted page of hits for each seed, padded with ``_NO_HIT``."""
        self.hits.sort()
        return self.hits[:, : self.page]


def build_weighted_bags(
    words: Words,
    hashes: np.ndarray,
    idf: np.ndarray,
    mean_length: float,
    is_shared: np.ndarray | None = None,
) -> dict:
    """Build each text's ``terms`` and BM25 ``weights`` from the hash and ``idf`` of each distinct word.

    ``is_shared`` marks words that occur in multiple texts of the corpus. Other words cannot affect
    the score between two texts, so they count towards text length but are not stored.
    """
    lengths = np.diff(words.offsets)
    text_ids, terms, term_freqs = words.bags()
    if is_shared is not None:
        mask = is_shared[terms]
        text_ids = text_ids[mask]
        terms = terms[mask]
        term_freqs = term_freqs[mask]
    length_norms = K1 * (1 - B + B * lengths / mean_length)
    weights = idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norms[text_ids])
    weights = (np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP).astype(np.float32)
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(lengths)))
    return {
        "terms": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)[terms]),
        "weights": pa.ListArray.from_arrays(offsets, weights),
    }


def search(
    bags: DataFrame,
    seeds: np.ndarray,
    cursors: np.ndarray,
    is_eligible: np.ndarray,
    page: int,
    n_terms: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return each seed's next ``page`` hits among the eligible texts that share a term with it.

    ``cursors`` holds the last hit of each seed's previous page, or -1 for the first page. A partial
    page marks the end of the results. Duplicate page requests are searched only once. If
    ``n_terms`` (the size of each text's bag) is given, seeds are broadcast in batches of at most
    ``TERMS_PER_SEARCH`` terms plus one additional seed.
    """
    spark = bags.sparkSession
    (seeds, cursors), inverse = np.unique([seeds, cursors], axis=1, return_inverse=True)
    broadcasts = [
        *map(
            spark.sparkContext.broadcast, _build_requests(bags, seeds, cursors, n_terms)
        )
    ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = _best_hits(
            batches,
            _merge_requests([broadcast.value for broadcast in broadcasts]),
            page,
        )
        for start in range(0, len(top_hits), _SEEDS_PER_STEP):
            chunk = np.arange(start, min(start + _SEEDS_PER_STEP, len(top_hits)))
            is_hit = top_hits[chunk] < _NO_HIT
            hits = pa.ListArray.from_arrays(
                lengths_to_offsets(is_hit.sum(axis=1)), top_hits[chunk][is_hit]
            )
            yield from to_arrow_table(
                {"seed": chunk, "hits": hits}, to_arrow_schema(_HITS_SCHEMA)
            ).to_batches()
        del top_hits
        release_memory()

    merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, page).alias(
        "hits"
    )
    shard_bytes = _SHARD_TERMS * _BYTES_PER_TERM
    with eager_shuffle_cleanup(spark), scan_partition_per_core(
        spark
    ), arrow_batch_limit(spark, shard_bytes):
        # Each task emits a page for every seed, so use few partitions, which must be evenly sized.
        shards = _wanted(bags, is_eligible).coalesce(
            2 * spark.sparkContext.defaultParallelism
        )
        pages = _collect_lists_by_key(
            shards.mapInArrow(search_partition, _HITS_SCHEMA)
            .groupBy("seed")
            .agg(merged)
        )
    for broadcast in broadcasts:
        broadcast.destroy()
    return [pages.get(seed, np.zeros(0, np.int64)) for seed in inverse.ravel().tolist()]


def search_in_parts(
    bags: DataFrame,
    n_terms: np.ndarray,
    seeds: np.ndarray,
    cursors: np.ndarray,
    is_eligible: np.ndarray,
    page: int,
) -> Iterator[np.ndarray]:
    """Yield the pages of ``search``, batching the seeds to bound memory usage.

    ``n_terms`` is the size of each text's bag. A batch has at most ``TERMS_PER_SCAN`` terms plus one
    additional seed, and is searched lazily when its first page is requested.
    """
    for batch in _batch_by_size(n_terms[seeds], TERMS_PER_SCAN):
        yield from search(
            bags, seeds[batch], cursors[batch], is_eligible, page, n_terms
        )


def hits_to_row_ids(hits: np.ndarray) -> np.ndarray:
    """Extract the ``row_id`` from each encoded hit."""
    return hits % MAX_TEXTS


def _collect_lists_by_key(df: DataFrame) -> dict[int, np.ndarray]:
    """Collect (key, list) rows into a dict, without copying the lists again on the driver."""
    release_memory()
    keys, lists = df.toArrow().columns
    return {
        key: list_scalar.values.to_numpy()
        for key, list_scalar in zip(keys.to_pylist(), lists)
    }


def _build_requests(
    bags: DataFrame, seeds: np.ndarray, cursors: np.ndarray, n_terms: np.ndarray | None
) -> list[_Request]:
    """Build one request per batch of seeds. Terms are compressed before they reach the driver."""
    spark = bags.sparkSession
    sizes = np.zeros_like(seeds) if n_terms is None else n_terms[seeds]
    batch_ids = lengths_to_offsets(sizes)[:-1] // TERMS_PER_SEARCH
    seed_table = pa.table(
        {"row_id": seeds, "seed": np.arange(len(seeds)), "part": batch_ids}
    )
    seed_terms = bags.select("row_id", "terms").join(
        F.broadcast(spark.createDataFrame(seed_table)), "row_id"
    )
    with eager_shuffle_cleanup(spark), scan_partition_per_core(spark):
        packed = (
            seed_terms.groupBy("part")
            .applyInArrow(_pack_terms, _PACKED_TERMS_SCHEMA)
            .toArrow()
        )
    rows = sorted(zip(*packed.to_pydict().values()))
    return [
        _PackedRequest(terms, cursors[batch_ids == batch_id])
        for batch_id, *terms in rows
    ]


def _pack_terms(own: pa.Table) -> pa.Table:
    """Dictionary-encode a batch of seed terms, then delta-encode and compress each seed's sorted codes."""
    terms = own.sort_by("seed")["terms"].combine_chunks()
    vocabulary, codes, offsets = dictionary_encode_words(
        terms.flatten(), _term_offsets(terms)
    )
    codes = np.concatenate(
        [np.sort(codes[seed_slice]) for seed_slice in _slices(offsets)]
    )
    deltas = np.diff(codes, prepend=np.int32(0)) % len(vocabulary)
    packed = {
        "part": own["part"][0].as_py(),
        "vocabulary": vocabulary.to_numpy().tobytes(),
        "gaps": compress(deltas),
        "offsets": compress(offsets),
    }
    return pa.Table.from_pylist([packed])


def _merge_requests(requests: Sequence[_Request]) -> _Request:
    """Merge requests into a single request with a shared vocabulary."""
    vocabulary = np.zeros(0, np.int64)
    codes = []
    lengths = []
    for queries in (request.queries for request in requests):
        prev_vocab_size = len(vocabulary)
        code_map, vocabulary = pd.factorize(np.append(vocabulary, queries.vocabulary))
        codes.append(code_map[prev_vocab_size:].astype(np.int32)[queries.codes])
        lengths.append(np.diff(queries.offsets))
    merged = Words(
        pa.array(vocabulary),
        np.concatenate(codes),
        lengths_to_offsets(np.concatenate(lengths)),
    )
    return _Request(merged, np.concatenate([request.after for request in requests]))


def _wanted(bags: DataFrame, is_eligible: np.ndarray) -> DataFrame:
    """Filter ``bags`` to the eligible texts using a broadcast bitmap with one bit per text."""
    bitmap = np.packbits(is_eligible, bitorder="little")
    bitmap = np.pad(bitmap, (0, -len(bitmap) % 8)).view("<i8")
    masks = pa.table({"word": np.arange(len(bitmap)), "bits": bitmap})
    masks = F.broadcast(bags.sparkSession.createDataFrame(masks))
    joined_df = bags.join(masks, F.shiftright("row_id", 6) == F.col("word"))
    return joined_df.where("bit_get(bits, int(row_id % 64)) = 1").select(
        "row_id", "terms", "weights"
    )


def _term_offsets(terms: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(terms.value_lengths().to_numpy())


def _slices(offsets: np.ndarray) -> Iterator[slice]:
    boundaries = offsets.tolist()
    return map(slice, boundaries, boundaries[1:])


def _batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size is at most ``limit`` plus one additional element."""
    return _slices(run_offsets(lengths_to_offsets(sizes)[:-1] // limit))


def _number_marked(mask: np.ndarray) -> np.ndarray:
    """Assign sequential IDs starting at 1 where ``mask`` is true, and 0 elsewhere."""
    return np.cumsum(mask, dtype=np.int32) * mask


def _best_hits(
    batches: Iterator[pa.RecordBatch], request: _Request, page: int
) -> np.ndarray:
    """Return each seed's top ``page`` hits in ``batches``, sorted and padded with ``_NO_HIT``."""
    release_memory()
    index = _SeedIndex(request.queries)
    cursors = request.after
    del request
    release_memory()
    top_hits = _TopHitsBuffer(cursors, page)
    for batch in batches:
        term_starts = _term_offsets(batch["terms"])[:-1]
        for chunk in _slices(run_offsets(term_starts // _TERMS_PER_STEP)):
            for start in range(chunk.start, chunk.stop, _TEXTS_PER_STEP):
                bags = batch[start : min(start + _TEXTS_PER_STEP, chunk.stop)]
                top_hits.add(bags["row_id"].to_numpy(), index.scores(bags))
        release_memory()
    return top_hits.in_order()
