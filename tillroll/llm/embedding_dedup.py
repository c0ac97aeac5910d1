"""Near-duplicate detection for embeddings using learned binary codes.

Iterative quantisation (ITQ; Gong and Lazebnik, 2011) rotates the principal components of the
vectors so that their signs give balanced bits. Each code is split into substrings, each of which
keys one hash table (multi-index hashing; Norouzi, Punjani and Fleet, 2012). Vectors that share a
bucket and whose full codes are close in Hamming distance are candidates, which are then verified by
the cosine similarity of the original vectors.

Pairs are never materialized as rows. Buckets are split into tiles, and a task that compares two
tiles returns only each vector's link count and one edge to the smallest node it is connected to. In
a dense cluster of near-duplicates, vectors within half the threshold angle of the centroid form a
clique by the triangle inequality, so their pairwise comparisons are skipped.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import factorize_keys, stable_argsort
from tillroll.llm.frames import (
    take_sample,
    settle,
    deterministic_uniform,
    with_component_ids,
)
from tillroll.plans.joins import join_groups
from tillroll.plans.ranking import first_in_groups
from tillroll.workspace import materialize

BITS_PER_ROTATION = 64
ROTATION_STEPS = 20

# The substring length is chosen so that about BUCKET_ROWS unrelated vectors share a bucket.
BUCKET_ROWS = 8
MIN_SUBSTRING_BITS, MAX_SUBSTRING_BITS = 12, 31
MAX_TABLES = 1024

# Keep the code book centre well inside the unit sphere, because the codes of vectors near it would
# be pure noise.
MAX_CENTRE_NORM = 0.5

# Sample size for estimating a cluster's centroid. An inaccurate centroid never causes false links.
CENTRE_ROWS = 64

VALUES_PER_TASK = 4_000_000


class CodeBook(NamedTuple):
    """Encodes vectors as substrings of ``bits`` bits. ``radius`` is the Hamming distance cutoff."""

    projection: np.ndarray
    centre: np.ndarray
    bits: int
    radius: int = 0

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a row of substrings per unit vector, folding or padding mismatched dimensions."""
        projection = self.projection[
            np.arange(unit_vectors.shape[1]) % len(self.projection)
        ]
        signs = unit_vectors @ projection > self.centre @ self.projection
        bit_values = 1 << np.arange(self.bits, dtype=np.int32)
        return signs.reshape(len(unit_vectors), -1, self.bits) @ bit_values


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 4096,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and dimension, the index finds the pair, and
    the cosine similarity of their ``embedding`` is at least ``threshold``. The index is fitted on a
    hash-based sample of ``sample_rows`` vectors and covers all vectors. It finds a pair exactly at
    the threshold with probability ``recall``, and more similar pairs with higher probability.
    ``component_id`` is the minimum ``vec_id`` in the connected component, and rows with that id are
    marked as ``kept``.

    A row has no links if its label is null, or if its vector is null, empty, zero, or contains a
    null or non-finite value. Duplicate rows are linked to each other. ``component_id`` is null only
    if all ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    digests = (
        F.xxhash64(F.lit(half), "label", vector).alias(half) for half in ("high", "low")
    )
    fingerprinted = embeddings.select(
        "vec_id",
        F.when(is_valid, F.struct(*digests)).alias("fingerprint"),
        F.xxhash64("label", F.size(vector)).alias("kind"),
        "embedding",
    )
    has_fingerprint = F.col("fingerprint").isNotNull()
    vectors = settle(
        fingerprinted.filter(has_fingerprint)
        .groupBy("fingerprint", "kind")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
        )
    )

    result = fingerprinted.filter(~has_fingerprint).select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )
    if not vectors.isEmpty():
        matches = _find_similar_vectors(
            vectors, threshold, recall, sample_rows, tile_rows, seed
        )
        nodes = vectors.select("fingerprint", "node", "least_id", "copies").join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        components = with_component_ids(nodes, matches.select("node", "root"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        linked = join_groups(
            fingerprinted.filter(has_fingerprint), components, ["fingerprint"]
        )
        result = result.union(linked.select("vec_id", n_links, "component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def learn_rotation(components: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation from a random start by alternately optimizing codes and rotation."""
    rotation, _ = np.linalg.qr(rng.normal(size=(components.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):
        codes = np.where(components @ rotation > 0, 1.0, -1.0)
        # Directions that the sample doesn't span keep their random initialization.
        u, _, vt = np.linalg.svd(components.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def fit_code_book(
    unit_vectors: np.ndarray,
    bits: int,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> CodeBook:
    """Fit a code book, adding hash tables until it reaches ``recall`` on pairs at the threshold."""
    centre = unit_vectors.mean(axis=0)
    centre *= MAX_CENTRE_NORM / max(np.linalg.norm(centre), MAX_CENTRE_NORM)
    centred = unit_vectors - centre
    pca_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -BITS_PER_ROTATION:]
    pairs = _sample_calibration_pairs(unit_vectors, threshold, rng)

    projection = np.zeros((len(centre), 0))
    is_found = np.zeros(len(pairs[0]), bool)
    distances = np.zeros(len(pairs[0]))
    for n_tables in range(1, MAX_TABLES + 1):
        while projection.shape[1] < n_tables * bits:
            projection = np.hstack(
                [projection, pca_axes @ learn_rotation(centred @ pca_axes, rng)]
            )
        table_encoder = CodeBook(
            projection[:, (n_tables - 1) * bits : n_tables * bits], centre, bits
        )
        diff_bits = np.bitwise_xor(*map(table_encoder.substrings, pairs)).ravel()
        is_found |= diff_bits == 0
        distances += np.bitwise_count(diff_bits)
        if is_found.mean() >= recall:
            radius = math.ceil(distances.max() + distances.std())
            return CodeBook(projection[:, : n_tables * bits], centre, bits, radius)
    raise ValueError(
        f"{MAX_TABLES} tables don't reach a recall of {recall} at cosine {threshold}"
    )


def _sample_calibration_pairs(
    unit_vectors: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
    n_pairs: int = 4096,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a copy rotated to the given cosine similarity.

    The direction of rotation is an equal mix of another sampled vector and a random direction.
    """
    anchors, targets = (rng.choice(unit_vectors, n_pairs) for _ in range(2))
    tangents = targets + _normalize_rows(rng.normal(size=anchors.shape))
    tangents = _normalize_rows(
        tangents - (tangents * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the corresponding unit vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _normalize_rows(
            _to_scaled_matrix(vectors.filter(dims == dim))
        )


def _find_similar_vectors(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    tile_rows: int,
    seed: int,
) -> DataFrame:
    """Return rows of ``node``, a partial count of its ``links``, and a ``root`` in its component."""
    kind_counts = vectors.groupBy("kind", "length").count()
    n_vectors, (max_count, dim) = kind_counts.agg(
        F.sum("count"), F.max(F.struct("count", "length"))
    ).first()
    bits = math.ceil(math.log2(max_count / BUCKET_ROWS))
    bits = min(max(bits, MIN_SUBSTRING_BITS), MAX_SUBSTRING_BITS)
    training_vectors = vectors.filter(F.col("length") == dim)
    sample_df = take_sample(
        training_vectors, sample_rows, deterministic_uniform("fingerprint")
    )
    sample = _to_scaled_matrix(
        sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    code_book = fit_code_book(
        _normalize_rows(sample), bits, threshold, recall, np.random.default_rng(seed)
    )
    n_tables = code_book.projection.shape[1] // bits

    def group_by_task(members: DataFrame, n_values: int):
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(4 * n_cores, n_values // VALUES_PER_TASK)
        return members.withColumn("task", F.pmod("cell", F.lit(n_tasks))).groupBy(
            "task", "length"
        )

    def filter_candidates(members: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(members), bool)
        for left, right in _iter_candidate_pairs(members, code_book.radius):
            is_candidate[left] = is_candidate[right] = True
        return members.filter(is_candidate).drop_columns("task")

    def rerank(members: pa.Table) -> pa.Table:
        return _rerank(members, code_book.radius, threshold)

    encoded = _encode(vectors, code_book)
    cliques = _cliques(encoded, vectors, threshold, tile_rows)
    # Shuffle only codes to all hash tables. Full vectors go to the few cells where they have a
    # candidate.
    cells = _cells(encoded.join(cliques, "node", "left"), tile_rows)
    candidates = settle(
        group_by_task(cells, n_vectors * n_tables**2).applyInArrow(
            filter_candidates, cells.schema
        )
    )
    candidate_vectors = candidates.join(
        vectors.select("node", "copies", "embedding"), "node"
    )
    task_groups = group_by_task(
        candidate_vectors, candidates.count() * (dim + n_tables)
    )
    matches = settle(
        task_groups.applyInArrow(rerank, "node long, links long, root long")
    )

    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    n_links = F.col("all") - F.col("copies")
    return matches.union(
        join_groups(cliques, totals, ["clique"]).select("node", n_links, "root")
    )


def _encode(vectors: DataFrame, code_book: CodeBook) -> DataFrame:
    def encode(embeddings: pa.Array) -> pa.Array:
        codes = np.empty(
            (len(embeddings), code_book.projection.shape[1] // code_book.bits), np.int32
        )
        for mask, unit_vectors in _unit_vectors_by_dimension(embeddings):
            codes[mask] = code_book.substrings(unit_vectors)
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )

    code = F.arrow_udf(encode, "array<int>")("embedding").alias("code")
    return materialize(vectors.select("node", "kind", "length", code))


def _explode_buckets(encoded: DataFrame) -> DataFrame:
    """Return one row per vector and hash ``table``, with the vector's ``bucket`` in that table."""
    return encoded.select(
        "*", F.posexplode("code").alias("table", "substring")
    ).withColumn("bucket", F.xxhash64("kind", "table", "substring"))


def _cliques(
    encoded: DataFrame, vectors: DataFrame, threshold: float, hot_bucket_rows: int
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for vectors near a dense cluster's centroid."""
    entries = _explode_buckets(encoded).select("node", "bucket")
    hot_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > hot_bucket_rows)
    )
    members = materialize(entries.join(hot_buckets, "bucket"))

    # A dense cluster has a hot bucket in every table. Propagate the largest as the cluster's label.
    labelled = members.withColumn("largest", F.struct("count", "bucket"))
    for key in ("node", "bucket"):
        largest_buckets = labelled.groupBy(key).agg(F.max("largest").alias("largest"))
        labelled = join_groups(members, largest_buckets, [key])
    clusters = labelled.groupBy("node").agg(F.max("largest")["bucket"].alias("clique"))

    def compute_centroid(sample: pa.Table) -> pa.Table:
        centroid = _normalize_rows(
            _to_scaled_matrix(sample["embedding"].combine_chunks())
        ).mean(axis=0)
        return pa.table({"clique": sample["bucket"][:1], "centre": [centroid]})

    def is_within_half_angle(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.empty(len(embeddings))
        for (mask, unit_vectors), (_, unit_centroids) in zip(
            _unit_vectors_by_dimension(embeddings),
            _unit_vectors_by_dimension(centroids),
        ):
            cosines[mask] = np.einsum("ij,ij->i", unit_vectors, unit_centroids)
        return pa.array(cosines > math.sqrt((1 + threshold) / 2) + 1e-9)

    node_vectors = vectors.select("node", "copies", "embedding")
    centroids = (
        first_in_groups(members, "bucket", CENTRE_ROWS, F.xxhash64("node"))
        .join(node_vectors, "node")
        .groupBy("bucket")
        .applyInArrow(compute_centroid, "clique long, centre array<double>")
    )
    return settle(
        clusters.join(node_vectors, "node")
        .join(materialize(centroids), "clique")
        .filter(F.arrow_udf(is_within_half_angle, "boolean")("embedding", "centre"))
        .select("node", "copies", "clique")
    )


def _cells(encoded: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per vector and ``cell``, which is a bucket or a pair of tiles in a hot bucket.

    A hot bucket's largest clique gets dedicated tiles, which are paired only with the other tiles.
    """
    entries = _explode_buckets(encoded)
    clique_size = F.when(F.col("clique").isNotNull(), F.col("count")).otherwise(0)
    hot_buckets = materialize(
        entries.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("clique", clique_size).alias("major"),
            F.ceil(F.max(clique_size) / tile_rows).alias("inner_tiles"),
            F.ceil((F.sum("count") - F.max(clique_size)) / tile_rows).alias(
                "outer_tiles"
            ),
        )
        .filter(F.col("size") > tile_rows)
    )
    n_inner = F.coalesce("inner_tiles", F.lit(0))
    n_outer = F.greatest("outer_tiles", F.lit(1))
    is_inner = F.col("clique") == F.col("major")
    salt = F.xxhash64("node")
    tile = F.when(is_inner, n_outer + F.pmod(salt, n_inner)).otherwise(
        F.pmod(salt, n_outer)
    )
    n_paired_tiles = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    own_tile = F.col("own")
    other_tile = F.col("other")
    return (
        entries.join(hot_buckets, "bucket", "left")
        .withColumn("own", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_tile, other_tile),
                F.greatest(own_tile, other_tile),
            ).alias("cell"),
            F.sign(own_tile - other_tile).cast("byte").alias("side"),
            F.coalesce("clique", "node").alias("clique"),
            "table",
            "node",
            "length",
            "code",
        )
    )


def _iter_candidate_pairs(
    members: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a cell and are within the Hamming ``radius``.

    Rows must be in different cliques and, in a two-tile cell, in different tiles. A pair is emitted
    only for the first hash table in which it collides, so it appears once across the whole index.
    """
    cells, sides, tables, cliques = (
        members[name].to_numpy() for name in ("cell", "side", "table", "clique")
    )
    codes = (
        members["code"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    )
    order = stable_argsort(cells.view(np.uint64))
    positions = np.arange(len(members))
    for offset in range(1, len(members)):
        positions = positions[positions + offset < len(members)]
        positions = positions[
            cells[order[positions]] == cells[order[positions + offset]]
        ]
        if len(positions) == 0:
            return
        left = order[positions]
        right = order[positions + offset]
        should_compare = (sides[left] == -sides[right]) & (
            cliques[left] != cliques[right]
        )
        left = left[should_compare]
        right = right[should_compare]
        diff_bits = codes[left] ^ codes[right]
        is_first_collision = (diff_bits == 0).argmax(axis=1) == tables[left]
        in_radius = (
            np.bitwise_count(diff_bits[is_first_collision]).sum(axis=1) <= radius
        )
        yield left[is_first_collision][in_radius], right[is_first_collision][in_radius]


def _rerank(members: pa.Table, radius: int, threshold: float) -> pa.Table:
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    matrix = _to_scaled_matrix(members["embedding"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    first_indices, local_ids = factorize_keys(nodes)
    link_counts = np.zeros(len(first_indices), np.int64)
    parents = np.arange(len(first_indices))
    for left, right in _iter_candidate_pairs(members, radius):
        dot_products = np.einsum("ij,ij->i", matrix[left], matrix[right])
        is_similar = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, local_ids[left], copies[right])
        np.add.at(link_counts, local_ids[right], copies[left])
        _union_pairs(parents, local_ids[left], local_ids[right])
    linked = np.flatnonzero(link_counts)
    nodes = nodes[first_indices]
    roots = _find_roots(parents, linked)
    return pa.table(
        {"node": nodes[linked], "links": link_counts[linked], "root": nodes[roots]}
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to ``parents`` in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, keeping the root with the lower index."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
