"""Test product pairs and frequent itemsets against brute-force counts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tillroll.operators import affinity


def make_basket_lines(spark, baskets):
    items = [
        (str(number), code) for number, codes in enumerate(baskets) for code in codes
    ]
    edge_cases = [*items[:20], (None, "S01"), ("0", None)]
    return spark.createDataFrame(
        items + edge_cases, "invoice_no string, stock_code string"
    )


def random_baskets(n_codes: int, sizes: list[int]) -> list[list[str]]:
    rng = random.Random(5)
    codes = [f"S{number:02d}" for number in range(n_codes)]
    return [sorted(rng.sample(codes, size)) for size in sizes]


@pytest.mark.parametrize(
    ("min_baskets", "tile_width"), [(5, 4), (5, 128), (2, 6), (1, 3)]
)
def test_pair_counts_are_exact_regardless_of_tile_width(
    spark, as_on_a_cluster, min_baskets, tile_width
):
    baskets = random_baskets(40, [40, 30, 30, 22, 15, 15, 9, 9] + [1, 2, 3, 4, 5] * 20)
    counts = Counter(pair for codes in baskets for pair in combinations(codes, 2))
    pairs = affinity.product_pair_affinity(
        make_basket_lines(spark, baskets), min_baskets, tile_width
    )
    actual = rows(pairs, "code_a", "code_b", "pair_baskets")
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    """Four 60,000-item baskets have 7 billion pairs; only those in a fifth, small basket qualify."""
    codes = spark.range(60_000).select(
        F.format_string("S%05d", "id").alias("stock_code"),
        (F.col("id") / 2).cast("int").alias("two"),
    )
    invoices = F.array(*map(F.lit, "ABCD"), F.col("two").cast("string"))
    pairs = affinity.product_pair_affinity(
        codes.withColumn("invoice_no", F.explode(invoices))
    )
    assert rows(pairs.groupBy("pair_baskets").count()) == [(5, 30_000)]


@pytest.mark.parametrize(
    ("min_baskets", "min_support", "needed"), [(4, 0.0, 4), (1, 0.07, 7)]
)
def test_frequent_itemsets_of_all_sizes_are_exact(
    spark, as_on_a_cluster, min_baskets, min_support, needed
):
    baskets = (
        random_baskets(12, [12, 12, 9] + [1, 2, 3, 5] * 23)
        + random_baskets(12, [6]) * 5
    )
    counts = Counter(
        subset
        for codes in baskets
        for size in range(1, len(codes) + 1)
        for subset in combinations(codes, size)
    )
    itemsets = affinity.frequent_product_sets(
        make_basket_lines(spark, baskets), min_baskets, min_support
    )
    assert sorted(rows(itemsets)) == sorted(
        (list(codes), len(codes), n, n / 100)
        for codes, n in counts.items()
        if n >= needed
    )
