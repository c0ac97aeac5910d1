import re

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sorted_rows
from tillroll.llm import token_counts
from tillroll.llm.queries import vocabulary_file
from tillroll.llm.token_counts import PrefixTrie, count_tokens, read_pieces


def viterbi_count(word, pieces, unknown_score):
    """Count the tokens in one word's Viterbi segmentation, without prefix sharing."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[-1][0] + unknown_score, best[-1][1] - len(word[end - 1].encode()))
        ]
        for start in range(max(end - 16, 0), end):
            if word[start:end] in pieces:
                candidates.append(
                    (best[start][0] + pieces[word[start:end]], best[start][1] - 1)
                )
        best.append(max(candidates))
    return -best[-1][1]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abé😀", max_size=9)),
)
def test_prefix_sharing_preserves_token_counts(pieces, words):
    trie = PrefixTrie(pieces)
    unknown_score = min(pieces.values()) - 10
    assert [*map(trie.insert, words)] == [
        viterbi_count(word, pieces, unknown_score) for word in words
    ]
    assert trie.n_nodes == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_document_token_count_is_sum_over_pre_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRIE_NODES", 200)
    model_file = vocabulary_file("piece_bpe_32k.model")
    pieces = read_pieces(model_file)
    rows = [
        *enumerate(
            [
                *(generate_text(seed, 80, "cc") for seed in range(20)),
                *EDGE_CASE_TEXTS,
                "  a   b ",
            ]
        )
    ]
    rows += [rows[3], (None, "no id")]
    result = count_tokens(documents(spark, rows), pieces, block_bytes=4000).collect()

    unknown_score = min(pieces.values()) - 10
    expected = []
    for key, text in rows:
        pre_tokens = re.findall(r" *[^ \n]+| +|\n", " " + text) if text else []
        expected.append(
            (
                key,
                len(pre_tokens),
                sum(viterbi_count(p, pieces, unknown_score) for p in pre_tokens),
            )
        )
    assert sorted_rows(result) == sorted_rows(expected)

    encoded = sentencepiece.SentencePieceProcessor(model_file).encode(
        [t for _, t in rows[:20]]
    )
    assert sum(row[2] for row in expected[:20]) == pytest.approx(
        sum(map(len, encoded)), rel=0.05
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_text_has_no_tokens(spark, texts):
    result = count_tokens(documents(spark, texts), {"a": -1.0})
    assert [row.n_tokens for row in result.collect()] == [0] * len(texts)
