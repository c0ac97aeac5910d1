import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_lowercase_words,
    generate_text,
)
from tillroll.llm import backoff_lm
from tillroll.llm.backoff_lm import score_documents

START, END = "start of text", "end of text"


def reference_interpolated_scores(rows, is_held_out, weights):
    """Score documents with a recursive, pure Python version of the interpolated n-gram model."""
    order = len(weights) + 1
    ngram_counts = Counter()
    context_counts = Counter()

    def extract_ngrams(text):
        tokens = [START] * (order - 1) + reference_lowercase_words(text) + [END]
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    for ngram in (
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text)
    ):
        for length in range(1, order + 1):
            ngram_counts[ngram[-length:]] += 1
            context_counts[ngram[-length:-1]] += 1
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (total_tokens + 0.1 * (vocab_size + 1))
        context_count = context_counts[ngram[:-1]]
        weight = weights[len(ngram) - 2][context_count.bit_length()]
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    for doc_id, text in rows:
        ngrams = extract_ngrams(text)
        n_in_vocab = sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        yield doc_id, is_held_out(doc_id), len(
            ngrams
        ), n_in_vocab, total_tokens, base_score, score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_interpolation(spark, monkeypatch, order):
    weights = np.random.default_rng(0).uniform(0.1, 0.9, (order - 1, 64)) * (
        np.arange(64) > 0
    )
    monkeypatch.setattr(backoff_lm, "_fit_trust", lambda *_: weights)
    rng = random.Random(order)
    small_vocab_texts = (
        " ".join(rng.choices("abcDd", k=rng.randint(1, 30))) for _ in range(40)
    )
    duplicate_texts = (generate_text(seed % 7, 60) for seed in range(20))
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *small_vocab_texts, *duplicate_texts, *EDGE_CASE_TEXTS]
        )
    ]
    rows += [rows[20], (None, "a b unseen c")]

    result = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 == 0, order, 0.1, 5000
    )
    expected = reference_interpolated_scores(
        rows, lambda doc_id: doc_id is None or doc_id % 4 == 0, weights
    )
    for actual_row, expected_row in zip(
        *(
            sorted(side, key=lambda row: str(row[0]))
            for side in (result.collect(), expected)
        ),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:])


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 3) for seed in range(60)]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(60)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    result = score_documents(
        documents(spark, [shuffled_text, *texts]), F.col("doc_id") < 2
    )
    shuffled_row, original_row = result.filter("held_out").orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > 0.5 * original_row.base_score > shuffled_row.score


def test_fitted_weights_ignore_uninformative_contexts(spark):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(200)) for _ in range(60)]
    scored_df = score_documents(documents(spark, texts), F.col("doc_id") < 10).filter(
        "held_out"
    )
    score, base_score = scored_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score == pytest.approx(base_score, rel=0.005)


def test_scores_are_zero_without_training_rows(spark):
    (row,) = score_documents(documents(spark, ["a b"]), F.lit(True)).collect()
    assert tuple(row) == (0, True, 3, 0, 0, 0.0, 0.0)


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
