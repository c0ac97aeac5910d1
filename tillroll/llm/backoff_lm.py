"""Score documents with an n-gram language model represented as a weighted backoff automaton.

Each history seen in training is a state. Each observed n-gram is an arc weighted by its smoothed log
probability, and a failure arc leads from a state to that of the next shorter history (Allauzen,
Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models", 2003).

The model is unpruned, so it is never held on a single machine. Each block of documents looks up
the corpus counts of its own n-grams, then builds and traverses the reachable part of the automaton.

Smoothing is Jelinek-Mercer interpolation over add-alpha unigrams. Interpolation weights depend on
the history's length and count, and are fitted by leave-one-document-out cross-validation.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    chain,
    factorize_keys,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    hash_integers,
    segment_sums,
    stable_argsort,
)
from tillroll.llm.blocks import BLOCK_BYTES, Block, build_word_blocks
from tillroll.llm.tallies import (
    KeyCounts,
    compute_key_results,
    corpus_size,
    map_answered,
    tally_of,
)
from tillroll.llm.words import hash_strings, split_lowered_words

_START, _END = hash_integers(np.array([1, 2]))
_LANE_TOKENS = 64

# Histories share an interpolation weight if their counts have the same bit length.
_COUNT_CLASSES = 64
_INTERPOLATION_WEIGHT_GRID = np.linspace(0.01, 0.99, 99)

# Half-bit bins for the gain: the ratio of a token's higher-order to lower-order probability.
_GAIN_GRID = 2.0 ** (np.arange(-32, 96) / 2)


class _Tokens(NamedTuple):
    """A block's concatenated tokens. Each text ends with the end token, which has the highest code."""

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    in_training: np.ndarray


class _Automaton(NamedTuple):
    """Backoff automaton with arcs keyed by ``source * n_codes + code``.

    State 0 is the empty history and has an arc for every code.
    """

    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray
    n_codes: int
    start: int

    def step(
        self, states: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token in each state and return the next states and accumulated weights."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        arc_indices = self.arcs.get_indexer(states * self.n_codes + codes)
        while len(unmatched := np.flatnonzero(arc_indices < 0)):
            weights[unmatched] += self.failure_weight[states[unmatched]]
            states[unmatched] = self.failure_target[states[unmatched]]
            arc_indices[unmatched] = self.arcs.get_indexer(
                states[unmatched] * self.n_codes + codes[unmatched]
            )
        return self.arc_target[arc_indices], weights + self.arc_weight[arc_indices]


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    alpha: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the ``text`` of the rows that are not ``held_out``, then score every row.

    Tokens are ASCII-lowercased words, followed by one end token. N-grams are compared by their
    64-bit hashes. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``base_score``) and under the full model (``score``).

    Null text is treated as empty, and a null ``held_out`` as true. Duplicate rows are each trained
    on and scored. With no training rows, every score is 0. Texts may have any length, other
    columns are ignored, and empty input returns no rows.
    """
    input_df = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
    )
    blocks_df = build_word_blocks(input_df, split_lowered_words, block_bytes)
    count_fns = [
        partial(_count_ngrams, length=length) for length in range(1, order + 1)
    ]
    train_tokens, vocab_size = corpus_size(blocks_df, count_fns[0])
    ngram_counts = [compute_key_results(blocks_df, count_fn) for count_fn in count_fns]

    def unigram_prob(counts: np.ndarray) -> np.ndarray:
        return (counts + alpha) / (train_tokens + alpha * (vocab_size + 1))

    def compute_gain_bins(block: Block, *counts: np.ndarray) -> dict:
        histogram = _gain_histogram(
            _tokenize_block(block), counts, unigram_prob
        ).ravel()
        return {"cell": np.flatnonzero(histogram), "tokens": histogram[histogram > 0]}

    histogram_df = map_answered(
        blocks_df,
        ngram_counts,
        compute_gain_bins,
        "cell int, tokens long",
        with_document=False,
    )
    interpolation_weights = _fit_trust(histogram_df, order)

    def score_block(block: Block, *counts: np.ndarray) -> dict:
        tokens = _tokenize_block(block)
        word_counts = counts[0][factorize_keys(tokens.hashes)[1]]
        automaton = _build_automaton(
            tokens, counts, unigram_prob(counts[0]), interpolation_weights
        )
        sum_by_document = partial(segment_sums, offsets=tokens.offsets)
        return {
            "document": block.documents,
            "n_tokens": np.diff(tokens.offsets),
            "n_known": sum_by_document((word_counts > 0)[tokens.codes]),
            "base_score": sum_by_document(
                np.log10(unigram_prob(word_counts))[tokens.codes]
            ),
            "score": sum_by_document(_score_tokens(automaton, tokens.codes, order)),
        }

    score_schema = "n_tokens long, n_known long, base_score double, score double"
    return map_answered(blocks_df, ngram_counts, score_block, score_schema).select(
        "document.*",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokenize_block(block: Block) -> _Tokens:
    words = block.words
    lengths = np.diff(words.offsets) + 1
    held_out = block.documents.field("held_out").to_numpy(zero_copy_only=False)
    return _Tokens(
        codes=np.insert(
            words.codes.astype(np.int32), words.offsets[1:], len(words.vocabulary)
        ),
        offsets=lengths_to_offsets(lengths),
        hashes=np.append(hash_strings(words.vocabulary), _END),
        in_training=np.repeat(~held_out, lengths),
    )


def _before(values: np.ndarray, tokens: _Tokens, fill_value) -> np.ndarray:
    """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = fill_value
    return shifted


def _iter_ngram_hashes(tokens: _Tokens) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 2, 3 and so on."""
    hashes = tokens.hashes[tokens.codes]
    while True:
        hashes = chain(_before(hashes, tokens, _START), tokens.hashes[tokens.codes])
        yield hashes


def _count_ngrams(block: Block, length: int) -> KeyCounts:
    """Return all of a block's n-grams of the given length, counting only training occurrences."""
    tokens = _tokenize_block(block)
    if length == 1:
        return tally_of(tokens.hashes, np.bincount(tokens.codes, tokens.in_training))[0]
    return tally_of(
        next(islice(_iter_ngram_hashes(tokens), length - 2, None)), tokens.in_training
    )[0]


def _gain_histogram(
    tokens: _Tokens, counts: Sequence[np.ndarray], unigram_prob
) -> np.ndarray:
    """Count training tokens by history length, count class and gain.

    Each token's own document is excluded from the n-gram counts used to bin it.
    """
    doc_indices = offsets_to_segment_ids(tokens.offsets)

    def count_in_other_documents(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        order = stable_argsort(keys)
        keys = keys[order]
        in_doc_counts = np.diff(run_offsets(keys, doc_indices[order]))
        other_counts = np.empty(len(keys), np.float32)
        other_counts[order] = np.repeat(totals, np.diff(run_offsets(keys))) - np.repeat(
            in_doc_counts, in_doc_counts
        )
        return other_counts * tokens.in_training

    word_counts = counts[0][factorize_keys(tokens.hashes)[1]]
    ngram_counts = count_in_other_documents(tokens.codes, word_counts)
    lower_order_probs = unigram_prob(ngram_counts)
    histogram = np.zeros((len(counts) - 1, _COUNT_CLASSES * len(_GAIN_GRID)), np.int64)
    for bin_counts, totals, keys in zip(
        histogram, counts[1:], _iter_ngram_hashes(tokens)
    ):
        history_counts = _before(ngram_counts, tokens, word_counts[-1] - 1)
        ngram_counts = count_in_other_documents(keys, totals)
        valid = np.flatnonzero((history_counts > 0) & tokens.in_training)
        gain = ngram_counts[valid] / history_counts[valid] / lower_order_probs[valid]
        gain_bins = np.rint(
            2 * np.log2(np.clip(gain, _GAIN_GRID[0], _GAIN_GRID[-1]) / _GAIN_GRID[0])
        ).astype(int)
        bin_indices = _count_class(history_counts[valid]) * len(_GAIN_GRID) + gain_bins
        bin_counts += np.bincount(bin_indices, minlength=len(bin_counts))
        # Compare the next order against an equal-weight mixture, so one pass covers all orders.
        lower_order_probs[valid] *= (1 + gain) / 2
    return histogram


def _count_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _fit_trust(histogram_df: DataFrame, order: int) -> np.ndarray:
    """Fit the maximum a posteriori interpolation weight per history length and count class.

    Classes with no observations default to 0.5, and unseen histories get a weight of 0.
    """
    histogram = np.zeros((order - 1, _COUNT_CLASSES, len(_GAIN_GRID)))
    for bin_index, token_count in histogram_df.groupBy("cell").sum("tokens").collect():
        histogram.flat[bin_index] = token_count
    log_likelihood = histogram @ np.log1p(
        np.outer(_GAIN_GRID - 1, _INTERPOLATION_WEIGHT_GRID)
    )
    log_prior = np.log(_INTERPOLATION_WEIGHT_GRID * (1 - _INTERPOLATION_WEIGHT_GRID))
    weights = _INTERPOLATION_WEIGHT_GRID[(log_likelihood + log_prior).argmax(axis=-1)]
    weights[:, 0] = 0
    return weights


def _build_automaton(
    tokens: _Tokens,
    counts: Sequence[np.ndarray],
    probs: np.ndarray,
    interpolation_weights: np.ndarray,
) -> _Automaton:
    """Build the states and arcs reachable by ``tokens`` from their n-grams' corpus counts.

    After state 0, states are numbered by increasing history length. For each length, the block's
    n-grams come first, followed by the start-of-document state.
    """
    n_codes = len(tokens.hashes)
    state_offsets = 1 + lengths_to_offsets([len(totals) + 1 for totals in counts[:-1]])
    start_state = int(state_offsets[-1]) - 1

    codes, ranks = factorize_keys(tokens.hashes)
    n_documents = counts[0][ranks[-1]]
    ngram_ids = ranks[tokens.codes]
    sources = suffix_states = np.zeros(n_codes, np.int64)
    has_arc = np.ones(n_codes, bool)
    arcs = []
    failure_arcs = [(np.zeros(1), np.zeros(1, np.int32))]
    ngram_hashes = _iter_ngram_hashes(tokens)
    for level, totals in enumerate(counts):
        is_highest_order = level == len(counts) - 1
        targets = (
            suffix_states
            if is_highest_order
            else state_offsets[level] + np.arange(len(totals))
        )
        targets = np.where(
            codes == n_codes - 1, start_state, targets * (totals > 0)
        ).astype(np.int32)
        arc_keys = sources * n_codes + codes
        arcs.append((arc_keys[has_arc], np.log10(probs[has_arc]), targets[has_arc]))
        if is_highest_order:
            break

        history_counts = np.append(totals, n_documents)
        weights = interpolation_weights[level][_count_class(history_counts)]
        backoff_states = np.append(suffix_states, state_offsets[level] - 1).astype(
            np.int32
        )
        failure_arcs.append((np.log10(1 - weights), backoff_states))

        first_indices, next_ngram_ids = factorize_keys(next(ngram_hashes))
        history_ids = _before(ngram_ids, tokens, len(totals))[first_indices]
        suffix_ids = ngram_ids[first_indices]
        weight_per_count = weights / np.maximum(history_counts, 1)
        probs = (1 - weights)[history_ids] * probs[suffix_ids]
        probs += weight_per_count[history_ids] * counts[level + 1]
        sources = state_offsets[level] + history_ids
        suffix_states = state_offsets[level] + suffix_ids
        codes = tokens.codes[first_indices]
        ngram_ids = next_ngram_ids
        has_arc = counts[level + 1] > 0

    arc_keys, *arc_columns = map(np.concatenate, zip(*arcs))
    failure_columns = map(np.concatenate, zip(*failure_arcs))
    return _Automaton(
        pd.Index(arc_keys, copy=False),
        *arc_columns,
        *failure_columns,
        n_codes,
        start_state,
    )


def _score_tokens(automaton: _Automaton, codes: np.ndarray, order: int) -> np.ndarray:
    """Compute the log probability of each token in a single left-to-right pass.

    The sequence is split into fixed-size lanes that advance together in vectorised steps. A state
    depends on fewer than ``order`` tokens, so each lane reaches its correct initial state by first
    consuming the preceding ``order`` tokens.
    """
    n_lanes = -(-len(codes) // _LANE_TOKENS)
    padding = (order, n_lanes * _LANE_TOKENS - len(codes))
    padded = np.pad(codes, padding, constant_values=automaton.n_codes - 1)
    states = np.full(n_lanes, automaton.start)
    weights = np.empty((order + _LANE_TOKENS, n_lanes))
    for step in range(len(weights)):
        states, weights[step] = automaton.step(
            states, padded[step::_LANE_TOKENS][:n_lanes]
        )
    return weights[order:].T.ravel()[: len(codes)]
