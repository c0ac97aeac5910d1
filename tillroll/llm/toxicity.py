"""Multi-label toxicity classification with a linear classifier chain (Read et al., 2011).

Each category has a logistic model over the words of a text and the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, so that later classifiers learn how
reliable the earlier ones are on unseen data.

Features are binary indicators for words and stems, so a few insults count as much in a long text
as in a short one.
"""

import string
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    byte_lookup_table,
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from tillroll.llm.frames import take_sample, deterministic_uniform
from tillroll.llm.words import (
    split_before,
    hash_strings,
    map_texts,
    dictionary_encode_words,
)
from tillroll.plans.joins import join_groups
from tillroll.workspace import materialize

FEATURE_BITS = 24
STEM_CHARS = (3, 5, 7)

# Feature selection thresholds: the minimum G statistic, and the minimum ratio of a word's rate in
# positive rows to its rate in negative rows.
MIN_G_STATISTIC, MIN_LIFT = 15.0, 4.0

# 0 for whitespace, 1 for ASCII punctuation and 2 for word bytes.
_BYTE_KIND = (
    2
    - byte_lookup_table(string.punctuation.encode())
    - 2 * byte_lookup_table(string.whitespace.encode())
).astype(np.uint8)
_OTHER_PUNCTUATION = "“”‘’«»„…–—¡¿"


class ChainClassifier(NamedTuple):
    """A logistic model with ``weights`` for ``features``, preceding categories and an intercept."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, chain_probs: np.ndarray
    ):
        """Predict from (row, feature) pairs and each row's preceding category probabilities."""
        return _logistic(
            _build_design_matrix(self.features, rows, features, chain_probs).times(
                self.weights
            )
        )


class _DesignMatrix(NamedTuple):
    """A sparse matrix with ones at (``rows``, ``columns``), followed by ``dense`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    n_sparse: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.rows, weights[self.columns], len(self.dense))
        return sparse + self.dense @ weights[self.n_sparse :]

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.columns, row_values[self.rows], self.n_sparse)
        return np.concatenate([sparse, row_values @ self.dense])


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    reg_param: float = 0.1,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 * 2**20,
) -> dict[str, ChainClassifier]:
    """Fit a classifier for each of ``categories``, in order, on a bounded sample.

    ``labels`` has ``doc_id`` and a 0/1 column per category. The sample is hash-based, stratified
    evenly by label combination, and capped at ``sample_rows`` texts or ``sample_bytes`` of text.
    Rows are reweighted to restore the original label distribution.

    A null label excludes the row from that category only, and conflicting labels resolve to
    positive. Duplicate texts share a fold. A category without labels predicts 0.
    """
    sample = _sample_training_data(
        documents, labels, categories, sample_rows, sample_bytes
    )
    feature_lists = sample["features"].combine_chunks()
    rows = offsets_to_segment_ids(feature_lists.offsets.to_numpy())
    features = feature_lists.flatten().to_numpy()
    targets = (
        sample["truths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
    )
    fold_ids = sample["digest"].to_numpy() % folds

    chain = {}
    chain_probs = np.zeros((len(sample), 0))
    for category, target in zip(categories, targets.T):
        weight = sample["weight"].to_numpy() * (target >= 0)
        chain[category] = _fit_link(
            rows, features, chain_probs, target > 0, weight, reg_param
        )
        if len(chain) < len(categories):
            oof_probs = np.zeros(len(sample))
            for fold in range(folds):
                is_holdout = fold_ids == fold
                model = _fit_link(
                    rows,
                    features,
                    chain_probs,
                    target > 0,
                    weight * ~is_holdout,
                    reg_param,
                )
                oof_probs[is_holdout] = model.probabilities(
                    rows, features, chain_probs
                )[is_holdout]
            chain_probs = np.column_stack([chain_probs, oof_probs])
    return chain


def predict_categories(
    text: str | Column, chain: Mapping[str, ChainClassifier]
) -> Column:
    """Return a struct of category probabilities computed from the full ``text``.

    Null or empty texts are scored like a text with no selected features. Predictions depend only
    on the text, so duplicate rows get the same result.
    """
    selected_features = np.unique(
        np.concatenate([model.features for model in chain.values()])
    )

    def predict(texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts, selected_features)
        probs = np.zeros((len(texts), 0))
        for model in chain.values():
            probs = np.column_stack([probs, model.probabilities(rows, features, probs)])
        return pa.StructArray.from_arrays(list(probs.T), list(chain))

    return map_texts(
        text, predict, ", ".join(f"`{category}` double" for category in chain)
    )


def _extract_features(
    texts: pa.Array, selected: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, feature) pairs by hashing words, punctuation runs and their stems."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    kinds = _BYTE_KIND[data]
    parts, offsets = split_before(
        data, offsets, (kinds > 0) & (kinds != np.roll(kinds, 1))
    )
    words = dictionary_encode_words(pc.ascii_rtrim_whitespace(parts), offsets)
    trimmed = pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION)

    rows, codes, _ = words.bags()
    pairs = []
    for terms in (
        trimmed,
        *(pc.utf8_slice_codeunits(trimmed, 0, length) for length in STEM_CHARS),
    ):
        features = (hash_strings(terms) >> (64 - FEATURE_BITS)).astype(np.int64)
        mask = slice(None) if selected is None else np.isin(features, selected)[codes]
        pairs.append(rows[mask].astype(np.int64) << 32 | features[codes[mask]])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs.astype(np.int32)


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows, features = _extract_features(texts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), features
    )


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_rows: int,
    n_bytes: int,
) -> pa.Table:
    """Sample rows with ``features``, ``truths`` (-1 if unlabelled), ``weight`` and ``digest``."""
    label_exprs = (
        F.coalesce(F.max(F.col(name).cast("int")), F.lit(-1)) for name in categories
    )
    doc_labels = labels.groupBy("doc_id").agg(F.array(*label_exprs).alias("truths"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(
        "doc_id", F.xxhash64(text).alias("digest"), text.alias("text")
    )
    labelled = materialize(
        texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= n_bytes)
        .distinct()
        .join(doc_labels, "doc_id")
    )

    strata = labelled.groupBy("truths").agg(F.count("*").alias("stratum"))
    stratified = join_groups(labelled, materialize(strata), ["truths"])
    sampled = (
        take_sample(
            stratified,
            n_rows,
            deterministic_uniform("doc_id", "digest"),
            F.col("stratum"),
        )
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(F.col("bytes") <= n_bytes)
        .withColumn(
            "weight", F.col("stratum") / F.count("*").over(Window.partitionBy("truths"))
        )
    )
    features = map_texts("text", _feature_lists, "array<int>").alias("features")
    return (
        texts.join(F.broadcast(sampled), ["doc_id", "digest"])
        .distinct()
        .select("draw", "digest", "truths", "weight", features)
        .toArrow()
        .sort_by("draw")
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_design_matrix(
    selected: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    chain_probs: np.ndarray,
):
    is_selected = np.isin(features, selected, kind="table")
    columns = np.searchsorted(selected, features[is_selected])
    dense = np.column_stack([chain_probs, np.ones(len(chain_probs))])
    return _DesignMatrix(rows[is_selected], columns, len(selected), dense)


def _select_features(
    rows: np.ndarray,
    features: np.ndarray,
    is_positive: np.ndarray,
    is_training: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly more common in positive rows, and conservative log lifts."""
    class_masks = (is_training & is_positive, is_training & ~is_positive)
    candidates, pos_counts = np.unique(
        features[class_masks[0][rows]], return_counts=True
    )
    neg_features = np.sort(features[class_masks[1][rows]])
    neg_counts = np.searchsorted(neg_features, candidates, "right") - np.searchsorted(
        neg_features, candidates
    )

    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    feature_counts = np.array([pos_counts, neg_counts])
    g_statistic = np.zeros(len(candidates))
    for observed in (feature_counts, class_sizes - feature_counts):
        expected = class_sizes * observed.sum(axis=0) / max(class_sizes.sum(), 1)
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        g_statistic += 2 * (observed * np.log(ratio)).sum(axis=0)
    has_min_lift = pos_counts * class_sizes[1] >= MIN_LIFT * neg_counts * class_sizes[0]
    is_selected = has_min_lift & (g_statistic >= MIN_G_STATISTIC)
    # sqrt(count) has a standard error of 0.5. With this many words, 4 sigma can occur by chance.
    lower_bounds = np.maximum(np.sqrt(pos_counts[is_selected]) - 2, 0) ** 2
    lifts = (
        lower_bounds / class_sizes[0] / ((neg_counts[is_selected] + 1) / class_sizes[1])
    )
    return candidates[is_selected], np.log(np.maximum(lifts, 1))


def _fit_link(
    rows: np.ndarray,
    features: np.ndarray,
    chain_probs: np.ndarray,
    is_positive: np.ndarray,
    weight: np.ndarray,
    reg_param: float,
) -> ChainClassifier:
    """Fit an L2-regularised logistic regression on the rows with positive weight.

    Each word's coefficient is shrunk towards its log lift instead of 0. Otherwise co-occurring
    insults would split the weight between them, and none would be enough on its own.
    """
    selected, log_lifts = _select_features(rows, features, is_positive, weight > 0)
    design = _build_design_matrix(selected, rows, features, chain_probs)
    prior_weights = np.append(log_lifts, np.zeros(design.dense.shape[1]))
    if not weight.any():
        return ChainClassifier(selected, np.append(prior_weights[:-1], -np.inf))
    weight = weight / weight[weight > 0].mean()

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design.times(weights)
        loss = weight @ (np.logaddexp(0, logits) - is_positive * logits)
        grad = design.transposed_times(weight * (_logistic(logits) - is_positive))
        delta = weights - prior_weights
        return loss + reg_param * (delta @ delta) / 2, grad + reg_param * delta

    return ChainClassifier(selected, _minimize_lbfgs(loss_and_grad, prior_weights))


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 100,
    history_size: int = 10,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(x)
    history = []
    scale = 1 / (1 + np.linalg.norm(grad))
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = scale * direction
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_and_grad(x + direction))[0] > loss:
            direction = direction / 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        grad_diff = trial[1] - grad
        history = [*history[1 - history_size :], (direction, grad_diff)]
        scale = direction @ grad_diff / (grad_diff @ grad_diff)
        x, (loss, grad) = x + direction, trial
    return x
