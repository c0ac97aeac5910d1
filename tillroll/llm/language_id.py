"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases found in a language's
reference text. Encoding a phrase costs log2(reference length) bits, so the total cost estimates
the text's cross entropy. The language with the lowest cost is the prediction. A suffix automaton
of each reference finds the longest matches with one transition per byte.
"""

import math
import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import byte_lookup_table, to_byte_buffers
from tillroll.llm.words import map_texts, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_SPACE, _END = ord(" "), 0
_IS_WORD_BYTE = byte_lookup_table(
    string.ascii_lowercase.encode() + bytes(range(128, 256))
)


class SuffixAutomaton(NamedTuple):
    """An automaton that matches every substring of a reference text, stored as an edge list.

    ``symbol_of`` maps each byte to its edge label, or to 0 if the byte is not in the reference.
    """

    symbol_of: np.ndarray
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    bits_per_phrase: float

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the positions in ``data`` where a new longest match starts.

        The bytes are split into chunks and parsed in one vectorized pass that assumes each chunk
        starts a phrase. Each chunk is then reparsed from its actual initial state until the states
        converge with those of the first pass.
        """
        table, n_symbols = self._parsing_table()
        chunk_size = math.isqrt(len(data)) + 1
        chunks = (
            np.pad(data, (0, -len(data) % chunk_size)).reshape(-1, chunk_size).T.copy()
        )
        states = np.empty(chunks.shape, np.int32)
        current = 0
        for step, step_bytes in enumerate(chunks):
            current = states[step] = table.take(
                current + self.symbol_of.take(step_bytes)
            )

        table_view, symbol_of, chunk_view, state_view = map(
            memoryview, (table, self.symbol_of, chunks, states)
        )
        for chunk in range(1, chunks.shape[1]):
            state = state_view[chunk_size - 1, chunk - 1]
            for step in range(chunk_size):
                state = table_view[state + symbol_of[chunk_view[step, chunk]]]
                if state == state_view[step, chunk]:
                    break
                state_view[step, chunk] = state
        return np.flatnonzero((states < n_symbols**2).T.ravel()[: len(data)])

    def _parsing_table(self) -> tuple[np.ndarray, int]:
        """Return a flattened dense transition table and the number of symbols.

        Each entry is the offset of the next state's row. The first rows, one per symbol, represent
        the start of a new phrase; missing edges fall back to them.
        """
        n_symbols = int(self.symbol_of.max()) + 1
        n_rows = n_symbols + int(self.targets.max(initial=0)) + 1
        table = np.tile(np.arange(n_symbols, dtype=np.int32) * n_symbols, (n_rows, 1))
        table[n_symbols + self.sources, self.symbols] = (
            n_symbols + self.targets
        ) * n_symbols
        from_root = self.sources == 0
        table[self.symbols[from_root]] = table[n_symbols + self.targets[from_root]]
        return table.ravel(), n_symbols


def build_suffix_automaton(reference: bytes) -> SuffixAutomaton:
    """Build a suffix automaton incrementally, one byte at a time (Blumer et al., 1985)."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte], state = clone, suffix_links[state]

    is_present = byte_lookup_table(bytes(set(reference)))
    symbol_of = np.cumsum(is_present) * is_present
    edge_list = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    sources, labels, targets = np.array(edge_list, np.int32).reshape(-1, 3).T
    symbols = symbol_of[labels].astype(np.uint8)
    return SuffixAutomaton(
        symbol_of, sources, symbols, targets, math.log2(len(reference) + 2)
    )


def fit_languages(
    labelled_df: DataFrame, sample_rows: int = 256, excerpt_chars: int = 256
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each non-null ``lang`` from a bounded sample of ``text``.

    A language's reference text concatenates one excerpt of ``excerpt_chars`` characters from each
    of up to ``sample_rows`` rows. Rows and excerpts are sampled by hash, and identical excerpts are
    deduplicated. Texts with no letters are ignored.
    """
    text = F.col("text").cast("string")
    n_starts = F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1
    excerpt = F.substring(text, F.pmod(F.xxhash64(text), n_starts) + 1, excerpt_chars)
    excerpt_hash = F.xxhash64("excerpt")
    sample_df = (
        labelled_df.filter(F.col("lang").isNotNull() & text.rlike(_LETTER))
        .select(F.col("lang").cast("string"), sanitize_text(excerpt).alias("excerpt"))
        .groupBy("lang", F.pmod(excerpt_hash, F.lit(sample_rows)))
        .agg(F.min_by("excerpt", excerpt_hash).alias("excerpt"))
    )
    reference_text = F.array_join(F.sort_array(F.collect_list("excerpt")), " ")
    references = (
        sample_df.groupBy("lang")
        .agg(reference_text)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(references) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    return {
        language: build_suffix_automaton(
            _normalize(pa.array([reference]))[:-1].tobytes()
        )
        for language, reference in references
    }


def predict_language(
    text: str | Column, automata: Mapping[str, SuffixAutomaton]
) -> Column:
    """Predict the language of the full ``text``, as a struct of ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the predicted language's normalized likelihood times the fraction of
    the text's bytes that occur in its reference. Ties are broken by language name. Returns ``und``
    and 0 if the text is null or has no letters, or if ``automata`` is empty. The result depends
    only on the text, so duplicate rows get the same prediction.
    """
    labels = np.array([*sorted(automata), UNDETERMINED], object)
    # Unknown bytes get the same penalty in every language, above the highest per-phrase cost.
    unknown_bits = 8 + max(
        (model.bits_per_phrase for model in automata.values()), default=0
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if automata and has_letter.any():
            data = _normalize(texts.filter(has_letter))
            ends = np.flatnonzero(data == _END)
            costs = [
                _encoding_cost(automata[label], data, ends, unknown_bits)
                for label in labels[:-1]
            ]
            bits, coverage = map(np.array, zip(*costs))
            label_indices[has_letter] = best = bits.argmin(axis=0)
            normalizer = np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            score[has_letter] = coverage[best, np.arange(len(best))] / normalizer
        languages = pa.array(labels[label_indices], pa.string())
        return pa.StructArray.from_arrays([languages, score], ["lang_pred", "score"])

    return map_texts(text, predict_batch, "lang_pred string, score double")


def filter_by_language_score(
    documents: DataFrame,
    automata: Mapping[str, SuffixAutomaton],
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows whose ``text`` has a language prediction score of at least ``min_score``."""
    prediction = predict_language("text", automata).alias("predicted")
    scored_df = documents.select(F.struct("*").alias("row"), prediction)
    return scored_df.filter(F.col("predicted.score") >= min_score).select("row.*")


def _normalize(texts: pa.Array) -> np.ndarray:
    """Return lowercased words as bytes, with a space after each and ``_END`` after each text."""
    suffix = pa.scalar("  ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), suffix, separator)
    )
    in_word = _IS_WORD_BYTE[data]
    data = np.where(in_word, data, np.uint8(_SPACE))
    data[offsets[1:] - 1] = _END
    return data[(data != _SPACE) | np.roll(in_word, 1)]


def _encoding_cost(
    automaton: SuffixAutomaton, data: np.ndarray, ends: np.ndarray, unknown_bits: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cost in bits and its fraction of known bytes for one language."""

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, ends), prepend=-1) - 1

    n_unknown = count_per_text(np.flatnonzero((automaton.symbol_of == 0)[data]))
    n_matches = count_per_text(automaton.phrase_starts(data)) - n_unknown
    lengths = np.diff(ends, prepend=-1) - 1
    return (
        n_matches * automaton.bits_per_phrase + n_unknown * unknown_bits,
        1 - n_unknown / lengths,
    )
