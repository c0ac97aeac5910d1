"""Count tokens per document under a unigram model, without encoding the documents.

The best segmentation of a string can be computed from those of its prefixes. The distinct
pre-tokens of the corpus are therefore partitioned across tasks and inserted into tries, where each
node's forward score is computed once, however many pre-tokens share it. A pre-token's terminal
node stores its token count.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillroll.llm.arrays import to_byte_buffers, factorize_keys
from tillroll.llm.blocks import BLOCK_BYTES, Block, build_word_blocks
from tillroll.llm.tallies import KeyCounts, compute_key_results, map_answered, tally_of
from tillroll.llm.words import (
    Words,
    split_before,
    hash_strings,
    dictionary_encode_words,
)

# SentencePiece's space marker, and the penalty for unknown characters relative to the rarest piece.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Reset the trie above this size. Pre-tokens are sorted, so very little prefix reuse is lost.
MAX_TRIE_NODES = 200_000

_NO_COUNTS = np.zeros(0, np.int64)


class PrefixTrie:
    """A trie of pre-tokens. Each node stores the best score and token count for its prefix."""

    def __init__(self, pieces: Mapping[str, float]):
        # Index every suffix of every piece, so a backward search can stop at the first miss.
        suffixes = (piece[start:] for piece in pieces for start in range(1, len(piece)))
        self.endings = dict.fromkeys(suffixes, -math.inf) | dict(pieces)
        self.unknown_score = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        """Reset the trie. Each node is a (forward score, token count, children) tuple."""
        self.root, self.n_nodes = (0.0, 0, {}), 0

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count."""
        node = self.root
        path = [node]
        for character in pre_token:
            children = node[2]
            node = children.get(character)
            if node is None:
                node = children[character] = self._next_node(pre_token, path)
            path.append(node)
        return node[1]

    def _next_node(self, pre_token: str, path: list[tuple]) -> tuple[float, int, dict]:
        """Build the next node on ``path`` from the best piece ending at its character."""
        self.n_nodes += 1
        end, get_score = len(path), self.endings.get
        best_score = path[-1][0] + self.unknown_score
        n_tokens = path[-1][1] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = get_score(pre_token[start:end])
            if score is None:
                break
            prefix_score, n_prefix_tokens, _ = path[start]
            score += prefix_score
            if score > best_score or score == best_score and n_prefix_tokens < n_tokens:
                best_score, n_tokens = score, n_prefix_tokens + 1
        return best_score, n_tokens, {}


def read_pieces(model_file: str) -> dict[str, float]:
    """Load the normal pieces of a SentencePiece model with their log probabilities.

    BPE models store integer merge ranks instead, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(
    documents: DataFrame, pieces: Mapping[str, float], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for each row of ``documents``.

    ``pieces`` maps the vocabulary to log probabilities. Each ``text`` is prefixed with a space and
    split into pre-tokens before each run of spaces and around each line feed. Each pre-token uses
    its most likely segmentation, with ties broken by fewest tokens. An out-of-vocabulary character
    counts as one token per UTF-8 byte.

    Null or empty texts have no tokens. Duplicate rows and null ids are counted like any others.
    Texts may have any length, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "text")
    blocks = build_word_blocks(texts, _split_pre_tokens, block_bytes, keep_order=False)

    def count_pre_tokens(block: Block) -> KeyCounts:
        vocabulary = block.words.vocabulary
        return tally_of(
            hash_strings(vocabulary), np.bincount(block.words.codes), vocabulary
        )[0]

    def compute_token_counts(key_counts: KeyCounts) -> list[np.ndarray]:
        order = pc.sort_indices(key_counts.words).to_numpy()
        trie, ordered_counts = PrefixTrie(pieces), []
        for pre_token in key_counts.words.take(order).to_numpy(zero_copy_only=False):
            if trie.n_nodes > MAX_TRIE_NODES:
                trie.clear()
            ordered_counts.append(trie.insert(pre_token.decode()))
        counts = np.empty(len(order), np.int64)
        counts[order] = ordered_counts
        return [counts]

    def sum_per_document(block: Block, counts: np.ndarray = _NO_COUNTS) -> dict:
        key_indices = factorize_keys(hash_strings(block.words.vocabulary))[1]
        return {
            "document": block.documents,
            "n_pre_tokens": np.diff(block.words.offsets),
            "n_tokens": block.words.per_text(counts[key_indices]),
        }

    key_results = [compute_key_results(blocks, count_pre_tokens, compute_token_counts)]
    totals = map_answered(
        blocks, key_results, sum_per_document, "n_pre_tokens long, n_tokens long"
    )
    return totals.select("document.doc_id", "n_pre_tokens", "n_tokens")


def _split_pre_tokens(texts: pa.Array) -> Words:
    prefix = pc.if_else(pc.equal(texts, ""), "", " ").cast(texts.type)
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(prefix, texts, pa.scalar("", texts.type))
    )
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_start = (
        is_space & ~np.roll(is_space, 1) | is_line_feed | np.roll(is_line_feed, 1)
    )
    return dictionary_encode_words(*split_before(data, offsets, is_start))
