"""Frequent pair and itemset mining with exact support counts.

The input has one row per ``basket`` and integer ``item``. Callers should first filter out items
below the minimum support. All baskets are counted, regardless of size.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.joins import join_groups
from tillroll.plans.ranking import first_in_groups
from tillroll.workspace import materialize

# Baskets with more items than this count as large and are split into tiles to generate pairs.
TILE_WIDTH = 512

# Each pruned basket costs one lookup per candidate pair. The rest are tiled, which is also exact.
MAX_PRUNED_BASKETS = 4

_PAIR_KEYS = ["item_a", "item_b"]


def frequent_pairs(
    items_df: DataFrame, min_baskets: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return pairs (``item_a`` < ``item_b``) whose ``baskets`` count is at least ``min_baskets``.

    Pairs are generated within tiles of bounded width and partially aggregated in the same task.
    """
    basket_sizes = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > tile_width))
    if large_baskets.isEmpty():
        pairs = _count_pairs(_build_small_basket_tiles(items_df))
    else:
        pairs = _count_pairs_with_prefix_filter(
            items_df, large_baskets, min_baskets, tile_width
        )
    return pairs.filter(F.col("baskets") >= min_baskets)


def _count_pairs_with_prefix_filter(
    items_df: DataFrame, large_baskets: DataFrame, min_baskets: int, tile_width: int
) -> DataFrame:
    """Return exact counts for a superset of the pairs that reach ``min_baskets``.

    For each item, up to ``min_baskets - 1`` large baskets are pruned, largest first. The smallest
    basket of a frequent pair is never pruned for either item, so the pair is still a candidate
    (prefix filtering; Chaudhuri et al., 2006). Only candidates are checked against the pruned
    baskets, which avoids generating any pairs from the largest baskets.
    """
    small_df = items_df.join(large_baskets, "basket", "left_anti")
    large_df = materialize(items_df.join(large_baskets, "basket"))
    prune_limit = min(min_baskets - 1, MAX_PRUNED_BASKETS)
    pruned = materialize(
        first_in_groups(large_df, "item", prune_limit, F.desc("size"), "basket")
    )
    remaining = large_df.join(pruned, ["basket", "item"], "left_anti")
    tiles = _build_small_basket_tiles(small_df).unionByName(
        _build_block_tiles(remaining, tile_width)
    )

    pruned_by_item = pruned.groupBy("item").agg(F.collect_list("basket"))
    unchecked = F.array_union(
        F.coalesce("aside_a", F.array()), F.coalesce("aside_b", F.array())
    )
    candidates = materialize(
        _count_pairs(tiles)
        .transform(
            join_groups, pruned_by_item.toDF("item_a", "aside_a"), ["item_a"], "left"
        )
        .transform(
            join_groups, pruned_by_item.toDF("item_b", "aside_b"), ["item_b"], "left"
        )
        .select(*_PAIR_KEYS, "baskets", unchecked.alias("unchecked"))
        .filter(F.col("baskets") + F.size("unchecked") >= min_baskets)
    )
    item_lookup = large_df.select("basket", "item")
    verified = (
        candidates.select(*_PAIR_KEYS, F.explode("unchecked").alias("basket"))
        .join(item_lookup.toDF("basket", "item_a"), ["basket", "item_a"], "left_semi")
        .join(item_lookup.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi")
        .select(*_PAIR_KEYS, F.lit(1).alias("baskets"))
    )
    return (
        candidates.drop("unchecked")
        .unionByName(verified)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _build_small_basket_tiles(items_df: DataFrame) -> DataFrame:
    """Build one tile per small basket. Null ``others`` means pairs are formed within ``items``."""
    return items_df.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items"),
        F.lit(None).cast("array<bigint>").alias("others"),
    )


def _build_block_tiles(items_df: DataFrame, tile_width: int) -> DataFrame:
    """Split each basket into blocks of about ``tile_width`` items, with one tile per block pair.

    Grouping by tile coordinates distributes a single basket across the cluster.
    """
    item = F.col("item")
    block = F.col("block")
    other_block = F.col("partner")
    num_blocks = F.ceil(F.col("size") / tile_width)
    return (
        items_df.withColumn("block", F.pmod(F.xxhash64(item), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy(
            "basket",
            F.least(block, other_block).alias("row"),
            F.greatest(block, other_block).alias("column"),
        )
        .agg(
            F.sort_array(F.collect_list(F.when(block <= other_block, item))).alias(
                "items"
            ),
            F.collect_list(F.when(block > other_block, item)).alias("others"),
        )
        .select(
            "basket",
            "items",
            F.when(F.col("row") < F.col("column"), F.col("others")).alias("others"),
        )
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count the tiles in which each pair occurs."""
    following_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        tiles.select("items", "others", F.posexplode("items").alias("position", "item"))
        .select("item", F.explode(F.coalesce("others", following_items)).alias("other"))
        .groupBy(
            F.least("item", "other").alias("item_a"),
            F.greatest("item", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("baskets"))
    )


def frequent_sets(items_df: DataFrame, min_baskets: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets (``items``) and their support (``baskets``) for each size from two.

    Starting from the frequent pairs, itemsets grow by one item per iteration (pattern growth). A
    *projection* holds a frequent itemset and the higher-numbered items in one basket that can
    extend it; infrequent extensions are pruned. Counts are aggregated map-side, whereas MLlib's
    FP-growth shuffles all baskets containing an item to one task.
    """
    extensions = frequent_pairs(items_df, min_baskets).select(
        F.array("item_a").alias("items"), F.col("item_b").alias("item"), "baskets"
    )
    projections = (
        items_df.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("addable"))
        .select(F.array().cast("array<bigint>").alias("items"), "addable")
    )
    while not (extensions := materialize(extensions)).isEmpty():
        yield extensions.select(
            F.array_append("items", F.col("item")).alias("items"), "baskets"
        )

        frequent_items = extensions.groupBy("items").agg(
            F.collect_list("item").alias("frequent")
        )
        projections = materialize(
            join_groups(_extend_itemsets(projections), frequent_items, ["items"])
            .select("items", F.array_intersect("addable", "frequent").alias("addable"))
            .filter(F.size("addable") > 1)
        )
        extensions = (
            _extend_itemsets(projections)
            .select("items", F.explode("addable").alias("item"))
            .groupBy("items", "item")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Emit one extended itemset per ``addable`` item, keeping the following items as candidates."""
    return projections.select(
        "*", F.posexplode("addable").alias("position", "item")
    ).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("addable", F.col("position") + 2, F.size("addable")).alias("addable"),
    )
