import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, reference_words
from tillroll.llm.mixing import (
    capped_targets,
    mix_documents,
    plan_mix,
    repeating_weights,
)

WEIGHTS = repeating_weights(5, 2, 1)


def corpus():
    """Generate test rows. Source weights in code point order: Z: 5, a: 2, big: 1, é: 5, null: 2."""
    rng = random.Random(0)
    source_specs = [
        ("Z", 150, 3.0),
        ("a", 100, 4.0),
        ("big", 500, 4.0),
        ("é", 5, 3.0),
        (None, 200, 3.5),
    ]
    lengths = [
        (source, rng.lognormvariate(mean, 0.8))
        for source, n, mean in source_specs
        for _ in range(n)
    ]
    return [
        (doc_id, "w " * math.ceil(size), None, source)
        for doc_id, (source, size) in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, corpus()), WEIGHTS).collect()


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([5, 2, 1, 2, 0])
    caps = np.array([30, 300, 2000, 0, 50.0])
    assert capped_targets(weights, caps, 800).tolist() == [30, 300, 470, 0, 0]
    assert capped_targets(weights, caps, 5000).tolist() == [30, 300, 2000, 0, 0]


def test_integer_copy_counts_approximate_source_targets(plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
        assert row.copies <= 3
    remaining_budget = (
        source_sizes.total() - 3 * source_sizes["Z"] - 3 * source_sizes["é"]
    )
    targets = {
        "a": 0.4 * remaining_budget,
        "big": 0.2 * remaining_budget,
        None: 0.4 * remaining_budget,
    }
    targets |= {source: 3 * source_sizes[source] for source in "Zé"}
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=10)


def test_shared_exponential_tilt_preserves_mean_log_length(plan):
    def mean_log_length(weight_fn):
        return np.average(
            [math.log(row.size) for row in plan], weights=[*map(weight_fn, plan)]
        )

    def fit_slope(source):
        uncapped = [
            (row.size, row.rate)
            for row in plan
            if row.source == source and row.rate < 3
        ]
        return np.polyfit(*np.log(uncapped).T, 1)[0]

    original = mean_log_length(lambda row: row.size)
    untilted = mean_log_length(lambda row: row.size * row.target / row.source_size)
    tilted = mean_log_length(lambda row: row.size * row.rate)
    assert abs(tilted - original) < 0.1 * abs(untilted - original)
    assert fit_slope("a") == pytest.approx(fit_slope("big")) == fit_slope(None)
    expected_words = sum(row.rate * row.size for row in plan)
    assert expected_words == pytest.approx(sum(row.size for row in plan), rel=1e-5)


def test_plan_is_independent_of_partitioning_and_row_order(
    spark, plan, as_on_a_cluster
):
    rerun_df = plan_mix(documents(spark, corpus()[::-1]).repartition(5), WEIGHTS)
    assert sorted_rows(rerun_df.collect()) == sorted_rows(plan)


def test_edge_case_and_duplicate_rows_are_separate_documents(spark):
    rows = [(doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "w " * 100, None, "same")] * 300
    plan = plan_mix(documents(spark, rows), {"same": 1}, share=0.25).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(reference_words(row[1])) for row in rows
    )
    assert Counter((row.source, row.copies) for row in plan) == {
        ("odd", 0): len(EDGE_CASE_TEXTS),
        ("same", 0): 150,
        ("same", 1): 150,
    }


def test_upsampling_repeats_entire_rows(spark):
    rows = [(1, "a b", "x", "up"), (1, "a b", "x", "up"), (None, "c d", None, "up")]
    input_df = documents(
        spark, [*rows, (1, "e f g h i j", None, "down"), (2, None, None, "up")]
    )
    mixed_df = mix_documents(input_df, {"up": 1})
    assert sorted_rows(mixed_df.collect()) == sorted_rows(input_df.collect()[:3] * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_corpus_without_words(spark, texts):
    plan = plan_mix(documents(spark, texts), WEIGHTS).collect()
    assert [(row.target, row.taken) for row in plan] == [(0, 0)] * len(texts)


def test_source_targets_are_met_when_mean_length_is_infeasible(spark):
    rows = [(doc_id, "w " * (5 + doc_id % 20), None, "short") for doc_id in range(2000)]
    rows += [
        (doc_id, "w " * (doc_id - 1000), None, "long") for doc_id in range(2000, 2030)
    ]
    plan = plan_mix(documents(spark, rows), {"short": 9, "long": 1}).collect()
    for source in ("short", "long"):
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        assert min(row.rate for row in source_rows) > 0.1


def test_many_short_documents_offset_rounding_error_of_long_document(spark):
    sizes = [6000, *(1 + i % 3 for i in range(3000))]
    rows = [
        (doc_id, "w " * size, None, source)
        for source in "abcdef"
        for doc_id, size in enumerate(sizes)
    ]
    plan = plan_mix(documents(spark, rows), repeating_weights(1), share=0.4)
    sampled_sizes = dict(plan.groupBy("source").sum("taken").collect())
    assert sampled_sizes == pytest.approx(dict.fromkeys("abcdef", 4800), abs=1)
