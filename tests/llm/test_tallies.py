from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, reference_words
from tillroll.llm import tallies
from tillroll.llm.arrays import factorize_keys, stable_argsort
from tillroll.llm.blocks import compress, expand, build_word_blocks
from tillroll.llm.words import hash_strings, iter_text_slices, split_words

hypothesis_settings = settings(deadline=None, database=None)
keys = st.lists(
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@hypothesis_settings
@given(keys)
def test_stable_argsort_matches_numpy(values):
    values = np.array(values, np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


@hypothesis_settings
@given(keys, st.lists(st.binary()))
def test_compression_is_lossless(numbers, strings):
    assert (
        expand(compress(np.array(numbers, np.uint64))).view(np.uint64).tolist()
        == numbers
    )
    assert (
        expand(compress(pa.array(strings, pa.binary())[1:])).to_pylist() == strings[1:]
    )


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé")), st.integers(1, 30))
def test_text_slices_preserve_all_words(texts, slice_bytes):
    column, actual = pa.array(texts, pa.string()), []
    for text_slice in iter_text_slices(column, slice_bytes):
        words = split_words(column[text_slice])
        decoded = words.vocabulary.take(words.codes).to_pylist()
        actual += [
            decoded[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
        ]
    assert actual == [reference_words(text) for text in texts]


@pytest.mark.parametrize("fan_out", [tallies.FAN_OUT, 2], ids=["direct", "as a tree"])
def test_each_block_receives_global_word_counts(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    monkeypatch.setattr(tallies, "MAX_RANGE_WORDS", 4000)
    texts = [*(generate_text(seed, 40) for seed in range(30)), *EDGE_CASE_TEXTS]
    blocks = build_word_blocks(
        documents(spark, texts).select("doc_id", "text"), split_words, 2000
    )

    def count_words(block, tally_of=tallies.tally_of):
        vocabulary = block.words.vocabulary
        return tally_of(
            hash_strings(vocabulary), np.bincount(block.words.codes), vocabulary
        )[0]

    def sum_counts(
        block, counts=np.zeros(0, int), words=pa.array([], pa.large_binary())
    ):
        indices = factorize_keys(hash_strings(block.words.vocabulary))[1]
        words_match = words.take(indices).equals(block.words.vocabulary)
        total = block.words.per_text(counts[indices])
        return {"document": block.documents, "total": total * words_match}

    key_results = tallies.compute_key_results(
        blocks, count_words, lambda total: [total.counts, total.words]
    )
    result = tallies.map_answered(blocks, [key_results], sum_counts, "total long")

    counts = Counter(word for text in texts for word in reference_words(text))
    expected = {
        doc_id: sum(map(counts.get, reference_words(text)))
        for doc_id, text in enumerate(texts)
    }
    assert dict(result.select("document.doc_id", "total").collect()) == expected
    assert tallies.corpus_size(blocks, count_words) == (counts.total(), len(counts))
