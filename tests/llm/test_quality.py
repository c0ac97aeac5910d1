import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
    reference_words,
)
from tillroll.llm import quality

LABEL_COLUMNS = "doc_id long, quality int"


def reference_statistics(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def corpus():
    """Return rows and labels, corrupting every tenth text with symbols or menu separators."""
    texts = [generate_text(key, 80 + key % 13 * 40) for key in range(400)]
    for key in range(0, 400, 10):
        texts[key] = ("### " if key % 20 else " | ").join(texts[key].split())
    return list(enumerate(texts)), [(key, int(key % 10 > 0)) for key in range(200)]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é#\n\r\t\xa0", max_size=60), min_size=1))
def test_statistics_match_reference_implementation(texts):
    statistics = quality._count(pa.array(texts)).to_pylist()
    assert [tuple(row.values())[:5] for row in statistics] == [
        reference_statistics(text) for text in texts
    ]


def test_edge_cases_use_only_base_rules_without_labels(spark):
    half_repeated = " ".join(f"w{n % 13 if n < 26 else n}" for n in range(52))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated[:-4],
    ]
    rows = [*enumerate(texts), (None, generate_text(2, 60)), (11, texts[11])]
    assessed_df = quality.assess_quality(
        documents(spark, rows), table(spark, [], LABEL_COLUMNS)
    )
    passes = [False] * 11 + [True, True, False, True, True]
    expected = [
        (key, *reference_statistics(text), not ok, ok)
        for (key, text), ok in zip(rows, passes)
    ]
    result = assessed_df.select(
        "doc_id", *quality.STATISTICS[:5], "base_failed", "kept"
    )
    assert sorted_rows(result.collect()) == sorted_rows(expected)


def test_forest_rejects_unlabelled_low_quality_text_despite_duplicates(spark):
    rows, labels = corpus()
    rows += [(None, generate_text(1000, 100)), rows[1]]
    rows += [(key, rows[10][1]) for key in range(1000, 3000, 10)]
    labels = table(spark, [*labels, (None, 0), (3, None), labels[0]], LABEL_COLUMNS)
    input_df = documents(spark, rows)
    filtered_df = quality.filter_by_quality(input_df, labels)
    assert filtered_df.columns == input_df.columns
    expected = [row for row in rows if row[0] is None or row[0] % 10]
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_threshold_is_midpoint_of_best_gap():
    assert quality.best_threshold([(399, 50, 1), (600, 1, 9)]) == pytest.approx(0.5)
    assert quality.best_threshold([(399, 50, 0)]) == math.inf


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_keeps_all_documents_when_no_split_exists(spark, copies):
    input_df = documents(spark, [generate_text(1, 100)] * copies)
    assessed_df = quality.assess_quality(
        input_df, table(spark, [(0, 1)], LABEL_COLUMNS)
    )
    assert [row.kept for row in assessed_df.collect()] == [True] * copies
