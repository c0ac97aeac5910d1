"""Filter documents by quality using two heuristic rules followed by an isolation forest.

Random splits isolate an outlier in fewer steps than a typical document, so a short mean path length
across many random trees indicates an anomaly (Liu, Ting and Zhou, "Isolation Forest", 2008).
Training is unsupervised. Labels are only used to calibrate the rejection threshold.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    byte_lookup_table,
    to_byte_buffers,
    chain,
    factorize_keys,
    offsets_to_segment_ids,
    hash_integers,
    segment_sums,
)
from tillroll.llm.frames import take_sample, deterministic_uniform
from tillroll.llm.words import Words, map_texts, dictionary_encode_words, split_words
from tillroll.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Number of histogram bins used to select a threshold on the anomaly score, which ranges from 0 to 1.
SCORE_STEPS = 1000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_upper_words",
    "n_letterless_words",
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")
_IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode() + bytes(range(128, 256)))


class IsolationForest(NamedTuple):
    """An isolation forest stored as arrays, with one tree per row in binary heap layout.

    Node ``i`` routes values below its split value ``cut`` to ``2i`` and the rest to ``2i + 1``.
    Unsplit nodes have an infinite ``cut``. ``path_length`` is stored for the bottom-level nodes.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    usual_length: float
    threshold: float = math.inf

    def anomaly(self, features: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: 0.5 for an average path, approaching 1 for short paths."""
        row_indices = np.arange(len(features))
        total_length = np.zeros(len(features))
        for split_features, split_values, path_lengths in zip(
            self.feature, self.cut, self.path_length
        ):
            nodes = np.ones(len(features), np.int64)
            for _ in range(len(split_values).bit_length() - 1):
                nodes = 2 * nodes + (
                    features[row_indices, split_features[nodes]] >= split_values[nodes]
                )
            total_length += path_lengths[nodes - len(split_values)]
        return np.exp2(-total_length / len(self.cut) / self.usual_length)


def rule_statistics(text: str | Column) -> Column:
    """Compute a struct of the ``STATISTICS`` counts over the full ``text``. Null text yields zeros.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``,
    and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words that belong to a repeated trigram.
    """
    return map_texts(text, _count, _STATISTICS_SCHEMA)


def fit_forest(
    stats_df: DataFrame,
    labels: DataFrame,
    trees: int = 256,
    tree_rows: int = 64,
    seed: int = 0,
) -> IsolationForest:
    """Fit and calibrate a forest on the ``statistics`` of documents with at least ``MIN_WORDS`` words.

    Each tree trains on ``tree_rows`` rows from a deduplicated, hash-based sample of
    ``trees * tree_rows`` rows. Similar low-quality documents form clusters, which larger trees
    would treat as normal.

    The threshold minimizes misclassifications over all rows in ``labels`` (``doc_id``, and
    ``quality`` as 1 or 0) that pass the heuristic rules. Ties resolve to the middle candidate. If
    none of those rows is labelled as low quality, the forest rejects nothing.
    """
    eligible_df = stats_df.filter(F.col("statistics.n_words") >= MIN_WORDS)
    sample_key = deterministic_uniform("statistics", F.lit(seed))
    sample_df = take_sample(
        eligible_df.select("statistics").distinct(), trees * tree_rows, sample_key
    )
    statistics = sample_df.select("statistics").toArrow()["statistics"].combine_chunks()
    forest = _grow_forest(
        _build_features(statistics), trees, tree_rows, np.random.default_rng(seed)
    )

    is_good = F.col("quality").cast("int") > 0
    label_counts = labels.groupBy("doc_id").agg(
        F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad")
    )
    histogram = (
        stats_df.filter(~_fails_rules())
        .groupBy("doc_id", "statistics")
        .agg(F.count("*").alias("copies"))
        .join(label_counts, "doc_id")
        .withColumn("step", F.floor(_anomaly_score(forest) * SCORE_STEPS))
        .groupBy("step")
        .agg(*(F.sum(F.col(label) * F.col("copies")) for label in ("good", "bad")))
    )
    return forest._replace(threshold=best_threshold(histogram.collect()))


def assess_quality(
    documents: DataFrame, labels: DataFrame, **forest_params
) -> DataFrame:
    """Return ``doc_id``, the rule statistics, ``base_failed``, ``anomaly`` and ``kept`` per row.

    A document fails the heuristic rules if it has fewer than ``MIN_WORDS`` words (including null or
    empty text) or too many repeated words. Otherwise it is kept if its anomaly score is below the
    threshold. Duplicate rows get the same result. Rows with null IDs are also assessed, but null
    labels are ignored during calibration. Texts may have any length, other columns are ignored, and
    empty input returns no rows.
    """
    stats_df = _measure(documents)
    forest = fit_forest(stats_df, labels, **forest_params)
    assessed_df = _with_quality_flags(
        stats_df.withColumn("anomaly", _anomaly_score(forest)), forest
    )
    return assessed_df.select(
        "doc_id", "statistics.*", "base_failed", "anomaly", "kept"
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, **forest_params
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, computing statistics twice to avoid a shuffle."""
    forest = fit_forest(_measure(documents), labels, **forest_params)

    # Compute statistics and scores in a single UDF, since each UDF needs its own Python worker.
    def score_texts(texts: pa.Array) -> pa.Array:
        counts = _count(texts)
        scores = forest.anomaly(_build_features(counts))
        return pa.StructArray.from_arrays([counts, scores], ["statistics", "anomaly"])

    assessment = map_texts(
        "text", score_texts, f"statistics struct<{_STATISTICS_SCHEMA}>, anomaly double"
    )
    scored_df = documents.select(
        F.struct("*").alias("row"), assessment.alias("assessed")
    )
    return (
        _with_quality_flags(scored_df.select("row", "assessed.*"), forest)
        .filter("kept")
        .select("row.*")
    )


def best_threshold(histogram: list[tuple[int, int, int]]) -> float:
    """Return the threshold with the fewest misclassifications, given good and bad counts per bin."""
    good_counts, bad_counts = np.zeros((2, SCORE_STEPS + 2), np.int64)
    for score_bin, n_good, n_bad in histogram:
        good_counts[score_bin + 1], bad_counts[score_bin + 1] = n_good, n_bad
    if not bad_counts.any():
        return math.inf
    errors = good_counts.sum() - np.cumsum(good_counts) + np.cumsum(bad_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)


def _measure(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select("doc_id", rule_statistics("text").alias("statistics"))
    )


def _fails_rules() -> Column:
    n_words = F.col("statistics.n_words")
    n_repeated = F.col("statistics.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_build_features(statistics)))

    return F.arrow_udf(score, "double")("statistics")


def _with_quality_flags(scored_df: DataFrame, forest: IsolationForest) -> DataFrame:
    is_kept = ~_fails_rules() & (F.col("anomaly") < forest.threshold)
    return scored_df.withColumns({"base_failed": _fails_rules(), "kept": is_kept})


def _count(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocab_bytes, offsets = to_byte_buffers(words.vocabulary)
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    lines = dictionary_encode_words(
        raw_lines.flatten(), raw_lines.offsets.to_numpy(), has_word
    )
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": words.per_text(segment_sums(_IS_SYMBOL[vocab_bytes], offsets)),
        "n_dup_lines": np.diff(lines.offsets)
        - np.bincount(lines.bags()[0], minlength=len(texts)),
        "n_repeat_words": segment_sums(_in_repeated_trigram(words), words.offsets),
        "n_lines": np.diff(lines.offsets),
        "n_punctuation": words.per_text(
            segment_sums(_IS_PUNCTUATION[vocab_bytes], offsets)
        ),
        "n_upper_words": words.per_text(is_upper),
        "n_letterless_words": words.per_text(
            segment_sums(_IS_LETTER[vocab_bytes], offsets) == 0
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    hashes = hash_integers(words.codes)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = chain(
        chain(chain(hash_integers(~text_ids[2:]), hashes[:-2]), hashes[1:-1]),
        hashes[2:],
    )
    trigram_ids = factorize_keys(trigram_hashes[starts])[1]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    for shift in range(3):
        is_repeated[repeated_starts + shift] = True
    return is_repeated


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    """Normalize the statistics to ratios so that length alone does not make a document an outlier.

    Per-word ratios are smoothed, since a single address could otherwise make a short text an
    outlier. Duplicate lines are omitted because the repeated word count already reflects them.
    """
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    ratio_fields = (
        "n_symbols",
        "n_upper_words",
        "n_letterless_words",
        "n_repeat_words",
    )
    ratios = (counts[name] / (n_words + MIN_WORDS) for name in ratio_fields)
    return np.column_stack(
        [n_chars / n_words, counts["n_punctuation"] / n_chars, *ratios]
    )


def _average_path_length(n_rows: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, n_rows + 1))


def _grow_forest(
    sample: np.ndarray, trees: int, tree_rows: int, rng: np.random.Generator
) -> IsolationForest:
    tree_rows = min(tree_rows, len(sample))
    max_depth = max(tree_rows - 1, 1).bit_length()
    shape = (trees, 2**max_depth)
    avg_path_length = max(_average_path_length(tree_rows), 1.0)
    forest = IsolationForest(
        np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), avg_path_length
    )
    for tree in range(trees):
        stack = [(1, 0, rng.choice(sample, tree_rows, replace=False))]
        while stack:
            node, depth, rows = stack.pop()
            candidate_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if depth == max_depth or len(candidate_features) == 0:
                leaf_index = (node << (max_depth - depth)) - 2**max_depth
                forest.path_length[tree, leaf_index] = depth + _average_path_length(
                    len(rows)
                )
                continue
            forest.feature[tree, node] = feature = rng.choice(candidate_features)
            values = rows[:, feature]
            forest.cut[tree, node] = split_value = rng.uniform(
                values.min(), values.max()
            )
            stack.append((2 * node, depth + 1, rows[values < split_value]))
            stack.append((2 * node + 1, depth + 1, rows[values >= split_value]))
    return forest
