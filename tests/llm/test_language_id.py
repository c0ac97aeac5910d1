import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tillroll.llm.language_id import (
    fit_languages,
    filter_by_language_score,
    predict_language,
    build_suffix_automaton,
)


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    duplicates = [(99, generate_text(99, 60), "aa")] * 300
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_text(2, 60), None),
    ]
    return fit_languages(documents(spark, rows + duplicates + edge_cases))


def collect_predictions(spark, texts, automata):
    predictions_df = documents(spark, texts).select(
        "doc_id", predict_language("text", automata)
    )
    return [tuple(row) for _, row in sorted(predictions_df.collect())]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=60), st.text("abcd", min_size=1, max_size=400))
@example("aaab", "a" * 5000)
def test_phrases_are_longest_matches_in_reference(reference, text):
    expected, start = [], 0
    while start < len(text):
        expected.append(start)
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start = end
    actual = build_suffix_automaton(reference.encode()).phrase_starts(
        np.frombuffer(text.encode(), "u1")
    )
    assert actual.tolist() == expected


def test_predicts_language_of_unseen_texts(spark, automata):
    labels = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(1000 + seed, 8, lang).title() for seed, lang in enumerate(labels)
    ]
    predictions = collect_predictions(spark, texts, automata)
    assert sorted(automata) == sorted(SYLLABLES)
    assert [lang for lang, _ in predictions] == labels
    assert min(score for _, score in predictions) > 0.9


def test_prediction_uses_full_text(spark, automata):
    text = (
        generate_text(1, 5000, "aa")
        + generate_text(2, 30_000, "bb")
        + generate_text(3, 5000, "aa")
    )
    assert collect_predictions(spark, [text], automata)[0][0] == "bb"


def test_only_texts_without_letters_are_undetermined(spark, automata):
    predictions = collect_predictions(
        spark, [*EDGE_CASE_TEXTS, "漢字のテキスト"], automata
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert all(lang in SYLLABLES and 0 <= score <= 1 for lang, score in predictions[4:])
    assert predictions[-1][1] < 0.5


def test_ties_are_broken_alphabetically(spark):
    identical_automata = fit_languages(
        documents(spark, [(1, "same words", "y"), (2, "same words", "x")])
    )
    assert collect_predictions(spark, ["same"], identical_automata) == [("x", 0.5)]


def test_identifies_no_language_for_empty_model_or_input(spark, automata):
    assert collect_predictions(
        spark, ["words"], fit_languages(documents(spark, []))
    ) == [("und", 0.0)]
    assert collect_predictions(spark, [], automata) == []


def test_filter_returns_identified_rows_unchanged(spark, automata):
    identifiable_row = (None, generate_text(500, 40, "cc"), None, "web")
    input_df = documents(
        spark,
        [
            identifiable_row,
            identifiable_row,
            (1, None),
            (2, "404"),
            (3, "漢字のテキスト"),
        ],
    )
    assert (
        filter_by_language_score(input_df, automata).collect() == input_df.collect()[:2]
    )
