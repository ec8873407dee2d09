"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, when

from tests.expected import assert_same_rows
from tillworks.operators import joins, ordering, ranking
from tillworks.operators.components import connected_components
from tillworks.operators.cooccurrence import BLOCK_ITEMS, find_top_partners
from tillworks.operators.dedupe import first_per_key, last_per_key


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small test data."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def series(spark, many_tasks):
    """Return a skewed (group, place, value) DataFrame and each group's ordered (place, value) pairs."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), position, rng.randrange(-50, 50))
        for position in range(500)
    ]
    groups = defaultdict(list)
    for group, position, value in rows:
        groups[group].append((position, value))
    return (
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "group string, place long, value long"
        ),
        groups,
    )


def test_row_numbers_are_contiguous_across_partitions(series):
    df, groups = series
    expected = [
        (group, *row, index)
        for group, rows in groups.items()
        for index, row in enumerate(reversed(rows))
    ]
    assert_same_rows(
        ordering.number_rows(df, ["group"], [desc("place")], "number").collect(),
        expected,
    )


@pytest.mark.parametrize("block", [None, "place div 16"])
@pytest.mark.parametrize(
    "operator, step", [(ordering.running_sum, int.__add__), (ordering.running_max, max)]
)
def test_running_aggregates_carry_across_blocks(series, operator, step, block):
    df, groups = series
    expected = [
        (group, *row, running_value)
        for group, rows in groups.items()
        for row, running_value in zip(
            rows, accumulate((value for _, value in rows), step)
        )
    ]
    assert_same_rows(
        operator(
            df, ["group"], ["place"], "value", "so_far", block and expr(block)
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("count", [0, 3, 70, 2000])
def test_top_rows_per_group(series, count):
    df, groups = series
    expected = [
        (group, *row, rank)
        for group, rows in groups.items()
        for rank, row in enumerate(rows[:count], 1)
    ]
    assert_same_rows(
        ranking.top_per_group(df, ["group"], ["place"], count, "rank").collect(),
        expected,
    )


def test_applies_separate_limit_to_each_group(series):
    df, groups = series
    with_limits_df = df.withColumn("most", when(isnull("group"), 3).otherwise(1_500))
    result_df = ranking.limit_per_group(
        with_limits_df, ["group"], ["place"], "most", "index"
    ).drop("most")

    expected = {
        group: rows[: 3 if group is None else 1_500] for group, rows in groups.items()
    }
    assert_same_rows(
        result_df.collect(),
        [
            (group, *row, n)
            for group in expected
            for n, row in enumerate(expected[group])
        ],
    )


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, "later"), ("k", 1, None), (None, 3, "x")],
        "key string, n int, value string",
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["n"]).collect(), [("k", 1, None), (None, 3, "x")]
    )
    latest_df = last_per_key(df, ["key"], ["n"], rows=F.count("*"))
    assert_same_rows(latest_df.collect(), [("k", 2, "later", 2), (None, 3, "x", 1)])


def test_null_join_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), (None, 2), ("", 3)], "key string, value int"
    )
    assert_same_rows(
        joins.lookup(df, lookup_df, "key").collect(),
        [("a", 1), ("b", None), (None, None)],
    )
    assert_same_rows(
        joins.lookup(df, lookup_df, "key", "inner", nulls_match=True).collect(),
        [("a", 1), (None, 2)],
    )
    assert_same_rows(joins.anti_join(df, lookup_df, "key").collect(), [("b",), (None,)])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(999, leaf) for leaf in range(800, 999)]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])

    result_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )

    assert_same_rows(
        result_df.collect(),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_cooccurrence_counts_are_exact_across_tiles(spark, many_tasks):
    rng = random.Random(6)
    item_count = 2 * BLOCK_ITEMS + 40
    items = rng.sample(range(item_count), 120)
    baskets = [items] + [rng.sample(items, rng.randrange(1, 12)) for _ in range(300)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        ranked = sorted(
            (-pair_counts[item, other], other)
            for other in items
            if pair_counts[item, other] >= 2
        )
        expected += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(ranked[:4], 1)
        ]
    rows = [(owner, item) for owner, basket in enumerate(baskets) for item in basket]

    result_df = find_top_partners(
        spark.createDataFrame(rows, "owner long, item long"),
        len(rows),
        item_count,
        4,
        2,
    )

    assert_same_rows(result_df.collect(), expected)
