import math

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_component_ids,
    sorted_rows,
    table,
    with_conflicting_columns,
)
from tillroll.llm import embedding_dedup
from tillroll.llm.embedding_dedup import learn_rotation, near_duplicate_vectors


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(table(spark, rows, schema))


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_dedup_and_brute_force(spark, vectors, labels, **kwargs):
    """Return the deduplication results sorted by ID and the brute-force adjacency matrix."""
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    return (
        sorted(near_duplicate_vectors(embeddings(spark, rows), **kwargs).collect()),
        adjacency,
    )


@pytest.mark.parametrize(
    "length, offset", [(64, 0.0), (200, 1.0)], ids=["even", "lopsided"]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, length, offset):
    rng = np.random.default_rng(0)
    originals = units(rng.normal(offset, size=(600, length)))
    neighbours = [
        rotate_to_cosine(originals[:400], 0.9301, rng),
        rotate_to_cosine(originals[400:], 0.9299, rng),
    ]
    actual, adjacency = run_dedup_and_brute_force(
        spark, np.vstack([originals, *neighbours]), np.arange(1200) % 2
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.95 * adjacency.sum() > 0


@pytest.mark.parametrize("with_cliques", [True, False])
def test_links_in_dense_cluster_are_counted_once(spark, monkeypatch, with_cliques):
    original_cliques = embedding_dedup._cliques
    clique_dfs = []

    def record_cliques(*args):
        clique_dfs.append(original_cliques(*args))
        return clique_dfs[0] if with_cliques else clique_dfs[0].limit(0)

    monkeypatch.setattr(embedding_dedup, "_cliques", record_cliques)
    rng = np.random.default_rng(1)
    random_vectors = units(rng.normal(size=(50, 32)))
    cluster = rotate_to_cosine(np.repeat(random_vectors[:1], 150, axis=0), 0.998, rng)
    angles = np.arange(8)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    border_vectors = rotate_to_cosine(
        np.repeat(random_vectors[:1], 3, axis=0), 0.975, rng
    )
    vectors = np.vstack(
        [chain, random_vectors, border_vectors, cluster, cluster[:20], 3 * cluster[:5]]
    )
    labels = (np.arange(len(vectors)) > 220).astype(int)
    actual, adjacency = run_dedup_and_brute_force(spark, vectors, labels, tile_rows=32)
    ids = list(range(len(vectors)))
    component_ids = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    is_kept = np.equal(ids, component_ids).tolist()
    assert [*map(tuple, actual)] == list(
        zip(ids, adjacency.sum(axis=1).tolist(), component_ids, is_kept)
    )
    assert clique_dfs[0].count() == 151


def test_invalid_vectors_are_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    unlinked = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e200, 2e200], 1),
        (None, [1.0, 2.01], 1),
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    result = near_duplicate_vectors(embeddings(spark, rows))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted_rows(result.collect()) == sorted_rows(unlinked + linked)


@pytest.mark.parametrize("rows", [[], [(4, [2.0], 1)]])
def test_empty_or_single_vector_input_has_no_links(spark, rows):
    result = near_duplicate_vectors(embeddings(spark, rows))
    assert sorted_rows(result.collect()) == [(4, 0, 4, True)] * len(rows)


def test_learned_rotation_has_lower_quantisation_error_than_random_rotation():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 16)) * np.linspace(3, 0.2, 16)
    points = rng.choice(centroids, 1000) + rng.normal(0, 0.2, (1000, 16))
    points -= points.mean(axis=0)
    learned_rotation = learn_rotation(points, rng)
    random_rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(points @ learned_rotation).mean()
        > 1.1 * np.abs(points @ random_rotation).mean()
    )
    assert np.abs((points @ learned_rotation > 0).mean(axis=0) - 0.5).max() < 0.25
