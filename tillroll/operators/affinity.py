"""Market basket analysis. A basket is the set of stock codes on one invoice."""

import math
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import ratio
from tillroll.plans.cooccurrence import TILE_WIDTH, frequent_pairs, frequent_sets
from tillroll.workspace import materialize


class _EncodedBaskets(NamedTuple):
    """Baskets filtered to the ``codes`` that occur in at least ``threshold`` of ``total`` baskets.

    Each frequent code is encoded as an integer ID, ``item``, which is cheaper to pair than a string.
    """

    members: DataFrame
    codes: DataFrame
    total: int
    threshold: int


def _encode_baskets(
    lines: DataFrame, min_baskets: int, min_support: float = 0
) -> _EncodedBaskets:
    basket_items = materialize(
        lines.select("invoice_no", "stock_code").dropna().distinct()
    )
    total_baskets = basket_items.select("invoice_no").distinct().count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    codes = materialize(
        basket_items.groupBy("stock_code")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= threshold)
        .withColumn("item", F.monotonically_increasing_id())
    )
    members = basket_items.join(codes, "stock_code").select(
        F.col("invoice_no").alias("basket"), "item"
    )
    return _EncodedBaskets(members, codes, total_baskets, threshold)


def product_pair_affinity(
    lines: DataFrame, min_baskets: int = 5, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Compute confidence and lift for stock code pairs in at least ``min_baskets`` baskets."""
    baskets = _encode_baskets(lines, min_baskets)
    item_lookup = baskets.codes.select("item", F.struct("stock_code", "baskets"))
    product_a = F.least("about_a", "about_b")
    product_b = F.greatest("about_a", "about_b")
    pair_count = F.col("baskets")
    count_a = product_a["baskets"]
    count_b = product_b["baskets"]
    return (
        frequent_pairs(baskets.members, min_baskets, tile_width)
        .join(item_lookup.toDF("item_a", "about_a"), "item_a")
        .join(item_lookup.toDF("item_b", "about_b"), "item_b")
        .select(
            product_a["stock_code"].alias("code_a"),
            product_b["stock_code"].alias("code_b"),
            pair_count.alias("pair_baskets"),
            count_a.alias("baskets_a"),
            count_b.alias("baskets_b"),
            ratio(pair_count, count_a).alias("confidence_a_to_b"),
            ratio(pair_count, count_b).alias("confidence_b_to_a"),
            ratio(
                pair_count * float(baskets.total), count_a.cast("double") * count_b
            ).alias("lift"),
        )
    )


def frequent_product_sets(
    lines: DataFrame, min_baskets: int = 10, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of any size that meet both ``min_baskets`` and ``min_support``.

    At most ``mean basket size / min_support`` stock codes can be frequent, which bounds the size of
    even the largest basket after filtering.
    """
    baskets = _encode_baskets(lines, min_baskets, min_support)
    singletons = baskets.codes.select(F.array("item").alias("items"), "baskets")
    itemsets = reduce(
        DataFrame.union, frequent_sets(baskets.members, baskets.threshold), singletons
    )
    return (
        itemsets.withColumn("item", F.explode("items"))
        .join(baskets.codes.drop("baskets"), "item")
        .groupBy("items", "baskets")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("stock_codes"))
        .select(
            "stock_codes",
            F.size("stock_codes").alias("set_size"),
            F.col("baskets").alias("basket_count"),
            ratio(F.col("baskets"), F.lit(baskets.total)).alias("support"),
        )
    )
