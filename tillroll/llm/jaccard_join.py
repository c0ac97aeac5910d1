"""Exact near-duplicate grouping using a size-aware Jaccard similarity join on word shingles.

Shingles are sorted by ascending document frequency. Two sets that meet the threshold must share two
shingles near the start of that order, so only these prefixes are indexed (prefix filtering).
Following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018), sets
are then split by size. *Small* sets enumerate the two-element subsets of their prefix and are joined
on those subsets. *Large* sets scan the posting lists of their prefix for sets that co-occur at least
twice. The size boundary minimizes the combined cost. Every candidate pair is verified against the
full sets.

The cost of duplicate groups stays linear: identical sets are deduplicated up front, members of a
long posting list are first compared with a single pivot, and sets already known to be in the same
group are never paired again.
"""

from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    chain,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    hash_integers,
    segment_sums,
    stable_argsort,
    span_indices,
)
from tillroll.llm.blocks import BLOCK_BYTES, Block, build_word_blocks
from tillroll.llm.frames import replicate_rows, row_identity, settle, with_component_ids
from tillroll.llm.tallies import KeyCounts, compute_key_results, map_answered
from tillroll.llm.words import Words, hash_strings, split_lowered_words
from tillroll.plans.components import find_connected_components
from tillroll.plans.joins import join_groups

# A posting list is long if more than this many of its sets are outside its largest known group.
LONG_LIST_THRESHOLD = 16

# Posting lists are joined in tiles of this many sets per side.
TILE_SETS = 1024

# Shuffling one row costs about as much as scanning this many posting list entries.
ROW_COST = 10

_NO_COUNTS = np.zeros(0, np.int64)


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    boundary: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    Each document is represented by the set of shingles of ``shingle_words`` words in its ``text``,
    with ASCII letters lowercased; a shorter text forms a single shingle. Shingles are compared by
    64-bit hash. Two documents are linked if the Jaccard similarity of their sets is at least
    ``threshold``, which must be above 0.5. ``component_id`` is the minimum ``doc_id`` in the
    connected component.

    Null or blank text has an empty set and no links. Duplicate rows are linked like any other
    copies, and rows that share only their id remain separate documents. ``component_id`` is null
    only if all ids in the component are null. ``boundary`` overrides the maximum size of a small set
    and does not affect the result. Texts may have any length, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0.5 and at most 1, not {threshold}"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    blocks = build_word_blocks(
        documents.select("doc_id", "text"), split_lowered_words, block_bytes
    )
    doc_sets = settle(_build_shingle_sets(blocks, shingle_words, similarity))

    has_fingerprint = F.col("fingerprint").isNotNull()
    sets = settle(_deduplicate_sets(doc_sets.filter(has_fingerprint)))
    edges = _links(sets, similarity, boundary)
    components = with_component_ids(
        sets.select("fingerprint", "node", "least_id"), edges
    )

    output_columns = ["doc_id", F.col("size").alias("n_shingles")]
    linked = join_groups(doc_sets.filter(has_fingerprint), components, ["fingerprint"])
    return linked.select(*output_columns, "component_id").union(
        doc_sets.filter(~has_fingerprint).select(*output_columns, "doc_id")
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, choosing the smallest ``doc_id``."""
    keyed = documents.select(row_identity(documents).alias("doc_id"), "text")
    groups = near_duplicate_groups(keyed, **kwargs)
    representatives = groups.select(F.col("component_id").alias("identity")).distinct()
    return replicate_rows(documents, representatives.withColumn("copies", F.lit(1)))


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and document indices of each document's distinct shingles, in hash order."""
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[span_indices(padded_offsets[:-1], lengths)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    window_hashes = hashes
    for shift in range(1, width):
        window_hashes = chain(window_hashes[:-1], hashes[shift:])

    n_shingles = np.where(lengths > 0, np.diff(padded_offsets) - width + 1, 0)
    keys = window_hashes[span_indices(padded_offsets[:-1], n_shingles)]
    order = stable_argsort(keys)
    keys = keys[order]
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_shingles))[order]
    run_starts = run_offsets(keys, doc_indices)[:-1]
    return keys[run_starts], doc_indices[run_starts]


def _build_shingle_sets(
    blocks: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return each document's set ``size`` and the shingles ``shared`` with others, rarest first.

    A document that shares too few shingles to meet the threshold gets an empty ``shared`` and a null
    ``fingerprint``. The first ``n_rarest`` shared shingles have document frequency ``rarest``.
    """

    def count_shingles(block: Block) -> KeyCounts:
        keys, _ = _hash_shingles(block.words, width)
        offsets = run_offsets(keys)
        return KeyCounts(keys[offsets[:-1]], np.diff(offsets))

    def build_sorted_sets(block: Block, totals: np.ndarray = _NO_COUNTS) -> dict:
        n_docs = len(block.documents)
        keys, doc_indices = _hash_shingles(block.words, width)
        doc_freq = np.repeat(totals, np.diff(run_offsets(keys)))
        size = np.bincount(doc_indices, minlength=n_docs)
        n_shared = np.bincount(doc_indices[doc_freq > 1], minlength=n_docs)
        n_shared[n_shared * similarity.denominator < size * similarity.numerator] = 0

        selected = np.flatnonzero((doc_freq > 1) & (n_shared > 0)[doc_indices])
        selected = selected[stable_argsort(doc_freq[selected])]
        selected = selected[stable_argsort(doc_indices[selected])]
        keys, doc_indices, doc_freq = (
            keys[selected],
            doc_indices[selected],
            doc_freq[selected],
        )
        offsets = lengths_to_offsets(n_shared)
        min_doc_freq = np.append(doc_freq, 0)[offsets[:-1]]

        nodes = block.first_id + np.arange(n_docs)
        # A set that contains a unique shingle cannot be identical to any other set.
        owner = np.where(n_shared < size, nodes, -1)
        sums = [
            segment_sums(hash_integers(bits).view(np.int64), offsets)
            for bits in (keys, ~keys)
        ]
        return {
            "document": block.documents,
            "node": nodes,
            "size": size,
            "fingerprint": pa.StructArray.from_arrays(
                [*sums, owner], ["high", "low", "owner"], mask=pa.array(n_shared == 0)
            ),
            "shared": pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
            "rarest": min_doc_freq,
            "n_rarest": segment_sums(doc_freq == min_doc_freq[doc_indices], offsets),
        }

    schema = (
        "node long, size long, fingerprint struct<high: long, low: long, owner: long>, "
        "shared array<long>, rarest long, n_rarest int"
    )
    sets = map_answered(
        blocks, [compute_key_results(blocks, count_shingles)], build_sorted_sets, schema
    )
    return sets.select("*", "document.doc_id").drop("document")


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Merge identical sets into one row, dropping shingles that occur only in those duplicates."""
    set_aggs = [
        F.any_value(name).alias(name)
        for name in ("size", "shared", "rarest", "n_rarest")
    ]
    deduplicated = doc_sets.groupBy("fingerprint").agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
        *set_aggs,
    )
    n_exclusive = F.when(
        F.col("rarest") == F.col("copies"), F.col("n_rarest")
    ).otherwise(0)
    shared = F.slice("shared", n_exclusive + 1, F.size("shared")).alias("shared")
    return deduplicated.select("fingerprint", "node", "least_id", "size", shared)


def _meets_threshold(overlap: Column, size_sum: Column, similarity: Fraction) -> Column:
    """Check whether two sets with the given overlap meet the Jaccard similarity threshold."""
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _links(sets: DataFrame, similarity: Fraction, boundary: int | None) -> DataFrame:
    """Return enough edges between nodes to connect every near-duplicate group."""
    postings, known_edges = _cluster_long_lists(
        _prefix_postings(sets, similarity), sets, similarity
    )
    # A set in only one posting list can't co-occur twice with another. Filtering these out removes
    # the near misses around each dense cluster.
    n_lists = F.count("*").over(Window.partitionBy("node"))
    postings = settle(
        postings.withColumn("in_lists", n_lists).filter(F.col("in_lists") >= 2)
    )
    if boundary is None:
        boundary = choose_size_boundary(postings)

    subsets = _filter_active_postings(
        _subset_postings(postings.filter(F.col("size") <= boundary)), similarity
    )
    small_set_pairs = (
        _generate_candidate_pairs(subsets, similarity)
        .select("left", "right")
        .distinct()
    )

    can_match_large_set = (
        F.col("size") * similarity.denominator > boundary * similarity.numerator
    )
    large_set_pairs = (
        _generate_candidate_pairs(postings.filter(can_match_large_set), similarity)
        .filter(F.col("larger_size") > boundary)
        .groupBy("left", "right")
        .count()
        .filter(F.col("count") >= 2)
        .drop("count")
    )
    return _verify_pairs(
        small_set_pairs.union(large_set_pairs), sets, similarity
    ).union(known_edges)


def _prefix_postings(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one posting per set and prefix shingle (``key``), with each set in its own ``group``.

    ``reach`` is an upper bound on the overlap with any set for which this is the first or second
    common shingle.
    """
    n_shared = F.size("shared")
    min_overlap = F.ceil(F.col("size") * similarity.numerator / similarity.denominator)
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 2).cast("int"))
    return (
        sets.filter(n_shared >= min_overlap)
        .select("node", "size", n_shared.alias("n_shared"), prefix.alias("prefix"))
        .select(
            "node", "size", "n_shared", F.posexplode("prefix").alias("place", "key")
        )
        .select(
            "key",
            "node",
            "size",
            (F.col("n_shared") - F.col("place") + 1).alias("reach"),
            F.col("node").alias("group"),
            (F.col("size") - F.col("n_shared")).alias("pivot_rank"),
        )
    )


def _subset_postings(postings: DataFrame) -> DataFrame:
    """Return one posting per set and pair of its indexed shingles, in ``_prefix_postings`` format."""
    prefixes = postings.groupBy("node", "size", "group").agg(
        F.sort_array(F.collect_list(F.struct("key", "reach"))).alias("prefix")
    )
    return (
        prefixes.select("*", F.posexplode("prefix").alias("place", "second"))
        .withColumn("first", F.explode(F.slice("prefix", 1, "place")))
        .select(
            F.xxhash64("first.key", "second.key").alias("key"),
            "node",
            "size",
            F.least("first.reach", "second.reach").alias("reach"),
            "group",
            F.lit(0).alias("pivot_rank"),
        )
    )


def _filter_active_postings(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the postings that could still link two groups, and add posting list statistics.

    These are the list's ``length``, its largest group (``major``), the number of sets outside that
    group (``outsiders``), a ``min_hash`` of its sets, and the node with the lowest ``pivot_rank``
    (``pivot``).
    """
    # Break ties with a fractional hash so that all posting lists of a cluster pick the same pivot.
    rank = F.col("pivot_rank") + F.xxhash64("node") / 2.0**64
    group_stats = postings.groupBy("key", "group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.min(F.xxhash64("node")).alias("min_hash"),
        F.min(rank).alias("rank"),
        F.min_by("node", rank).alias("pivot"),
    )
    list_stats = group_stats.groupBy("key").agg(
        F.sum("members").alias("length"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max_by("group", F.col("members") + F.xxhash64("group") / 2.0**64).alias(
            "major"
        ),
        F.min("smallest").alias("smallest"),
        F.min("min_hash").alias("min_hash"),
        F.min_by("pivot", "rank").alias("pivot"),
    )
    return settle(
        join_groups(postings, list_stats.filter(F.col("outsiders") > 0), ["key"])
        .filter(
            _meets_threshold(
                F.col("reach"), F.col("size") + F.col("smallest"), similarity
            )
        )
        .drop("smallest", "pivot_rank")
    )


def _cluster_long_lists(
    postings: DataFrame, sets: DataFrame, similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Cluster sets in long posting lists around pivots while each pass halves the remaining pairs.

    A list's first pivot is the set with the fewest unique shingles, which tends to be the original
    in a cluster of near-duplicates; later pivots are chosen by hash. Returns the active postings and
    the edges found.
    """
    known_edges = postings.select("node", F.col("group").alias("root")).limit(0)
    prev_n_pairs = float("inf")
    for iteration in count():
        active_postings = _filter_active_postings(postings, similarity)
        long_lists = active_postings.filter(F.col("outsiders") > LONG_LIST_THRESHOLD)
        n_pairs = long_lists.agg(F.sum(F.col("outsiders").cast("double"))).first()[0]
        if not n_pairs or n_pairs > prev_n_pairs / 2:
            return active_postings, known_edges
        prev_n_pairs = n_pairs

        is_merged = (F.col("group") == F.col("major")) & (
            F.col("length") > F.col("outsiders") + 1
        )
        unmerged = long_lists.filter(~is_merged & (F.col("node") != F.col("pivot")))
        pivot_pairs = unmerged.select("node", "pivot").distinct()
        known_edges = find_connected_components(
            _verify_pairs(pivot_pairs, sets, similarity).union(known_edges)
        )
        postings = active_postings.join(known_edges, "node", "left").select(
            "key",
            "node",
            "size",
            "reach",
            F.coalesce("root", "node").alias("group"),
            F.hash("node", F.lit(iteration)).alias("pivot_rank"),
        )


def choose_size_boundary(postings: DataFrame) -> int:
    """Return the size cutoff at which subset enumeration saves most over list scans, or 0 if none.

    A subset saves no scanning if its two shingles have identical posting lists, as shingles from the
    same passage do. Matching min-hashes of the lists estimate how often this happens.
    """
    n_candidates = F.when(
        F.col("group") == F.col("major"), F.col("outsiders")
    ).otherwise(F.col("length") - 1)
    per_min_hash = postings.groupBy("node", "size", "min_hash").agg(
        F.count("*").alias("listed"), F.sum(n_candidates).alias("scanned")
    )
    n_lists = F.col("listed")
    n_scanned = F.col("scanned")
    per_set = per_min_hash.groupBy("node", "size").agg(
        F.sum(n_lists).alias("listed"),
        F.sum(n_scanned - n_scanned * (n_lists - 1) / 2).alias("spared"),
    )
    saving = F.col("spared") + (n_lists - n_lists * (n_lists - 1) / 2) * ROW_COST
    # With eight bins per doubling in size, at most a few hundred rows are collected.
    per_bin = per_set.groupBy(F.floor(8 * F.log2("size"))).agg(
        F.max("size").alias("size"), F.sum(saving).alias("saving")
    )
    size_bins = sorted(per_bin.select("size", "saving").collect())
    total_savings = list(accumulate((row.saving for row in size_bins), initial=0.0))
    return [0, *(row.size for row in size_bins)][
        total_savings.index(max(total_savings))
    ]


def _generate_candidate_pairs(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair sets from different groups that could meet the threshold, once per shared posting list."""

    def assign_tiles(df: DataFrame, own: str, other: str) -> DataFrame:
        n_tiles = {side: F.ceil(F.col(side) / TILE_SETS) for side in (own, other)}
        return df.withColumn(
            f"{own}_tile", F.pmod(F.hash("node"), n_tiles[own])
        ).withColumn(
            f"{other}_tile", F.explode(F.sequence(F.lit(0), n_tiles[other] - 1))
        )

    probes = assign_tiles(
        postings.filter(F.col("group") != F.col("major")), "outsiders", "length"
    )
    entries = assign_tiles(postings, "length", "outsiders")
    nodes = (F.col("a.node"), F.col("b.node"))
    sizes = (F.col("a.size"), F.col("b.size"))
    return (
        probes.alias("a")
        .join(entries.alias("b"), ["key", "outsiders_tile", "length_tile"])
        .filter(F.col("a.group") != F.col("b.group"))
        .filter((F.col("b.group") == F.col("b.major")) | (nodes[0] < nodes[1]))
        .filter(
            _meets_threshold(
                F.least("a.reach", "b.reach", *sizes), sizes[0] + sizes[1], similarity
            )
        )
        .select(
            F.least(*nodes).alias("left"),
            F.greatest(*nodes).alias("right"),
            F.greatest(*sizes).alias("larger_size"),
        )
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the node pairs whose full sets meet the Jaccard similarity threshold."""
    pairs = pairs.toDF("left", "right")
    for side in ("left", "right"):
        side_sets = sets.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        pairs = pairs.join(side_sets, side)
    overlap = F.size(F.array_intersect("left_set", "right_set")).cast("long")
    is_similar = _meets_threshold(
        overlap, F.col("left_size") + F.col("right_size"), similarity
    )
    return settle(pairs.filter(is_similar).select("left", "right"))
