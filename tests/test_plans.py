"""Tests comparing skew-safe query plans with brute-force results on heavily partitioned input."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows
from tillroll.plans import components
from tillroll.plans.joins import join_groups, join_as_of
from tillroll.plans.ranking import (
    filter_top_groups,
    value_at_rank,
    value_distribution,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["cold", None]
    return [
        (rng.choice(groups), key, rng.choice([5, 5, 5, -2, key])) for key in range(400)
    ]


def test_running_totals_accumulate_across_partitions(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "grp string, key int, amount int")
    result = with_running_totals(
        df, [F.desc("amount"), "key"], {"so_far": F.col("amount")}, within=["grp"]
    )
    expected = []
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (-amount, key) for grp, key, amount in skewed_rows if grp == group
        )
        sums = list(accumulate(-negated for negated, _ in group_rows))
        expected += [
            (key, cumsum, sums[-1]) for (_, key), cumsum in zip(group_rows, sums)
        ]
    assert_same_rows(rows(result, "key", "so_far", "so_far_total"), expected)


def test_order_statistics_are_exact(spark, skewed_rows):
    values = sorted(amount for _, _, amount in skewed_rows)
    df = spark.createDataFrame([(value,) for value in [*values, None]], "amount int")
    ranks = [1, 80, 81, 333, 399, 400]
    result = value_distribution(df, "amount").agg(
        *(value_at_rank("amount", F.lit(rank)) for rank in ranks)
    )
    assert list(result.first()) == [values[rank - 1] for rank in ranks]


def test_top_groups_keep_all_their_rows_and_break_ties_by_key(spark):
    df = spark.createDataFrame(
        [("b", 3), (None, 1), (None, 2), ("a", 3)], "key string, n int"
    )
    top_groups_df = filter_top_groups(df, ["key"], F.sum("n"), 2)
    assert Counter(rows(top_groups_df)) == Counter([(None, 1), (None, 2), ("a", 3)])


def test_join_groups_is_null_safe(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 9)], "key string, y int")
    joined_df = join_groups(left_df, right_df, ["key"], "left")
    assert_same_rows(rows(joined_df), [(None, 1, 9), ("a", 2, None)])


def test_as_of_join_matches_latest_event_within_and_across_days(spark):
    rng = random.Random(2)

    def sample_key_and_time():
        key = rng.choice(["hot"] * 5 + [f"k{rng.randrange(30)}"])
        return key, datetime(2011, 3, 1) + timedelta(hours=5 * rng.randrange(200))

    events = [
        (*sample_key_and_time(), rng.choice([None, "a", "b"])) for _ in range(200)
    ]
    probes = [sample_key_and_time() for _ in range(300)] + [
        (None, datetime(2012, 1, 1))
    ]
    joined_df = join_as_of(
        spark.createDataFrame(probes, "key string, asked timestamp_ntz"),
        spark.createDataFrame(events, "key string, seen timestamp_ntz, tag string"),
        ["key"],
        "asked",
        "seen",
    )

    def get_latest_event(key, as_of):
        candidates = [
            (ts, tag)
            for event_key, ts, tag in events
            if event_key == key and ts <= as_of
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or ""),
            default=(None, None),
        )

    expected = [(*probe, *get_latest_event(*probe)) for probe in probes]
    assert_same_rows(rows(joined_df, "key", "asked", "seen", "tag"), expected)


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = random.Random(3).sample(range(1_000, 2_000), 300)
    star_edges = [(99, leaf) for leaf in range(10, 90)]
    edges = [*zip(chain, chain[1:]), *star_edges, (5, 5), (7, 6), (6, 7)]
    calls = []
    real_materialize = components.materialize
    monkeypatch.setattr(
        components, "materialize", lambda df: calls.append(df) or real_materialize(df)
    )

    roots = dict(
        rows(
            components.find_connected_components(
                spark.createDataFrame(edges, "a int, b int")
            )
        )
    )

    expected = {node: min(chain) for node in chain if node != min(chain)}
    assert roots == expected | dict.fromkeys([*range(11, 90), 99], 10) | {7: 6}
    assert len(calls) <= 10
