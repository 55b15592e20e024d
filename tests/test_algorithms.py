"""Test operators against brute-force results and on their documented edge cases."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from orderloom.functions.amounts import conversion_ratio
from orderloom.operators import baskets, products
from orderloom.scaling.components import connected_components
from tests.comparing import make_df, collect_rows

pytestmark = pytest.mark.side_by_side


def make_basket_lines(spark, basket_skus):
    rows = [
        (order_id, sku) for order_id, skus in enumerate(basket_skus) for sku in skus
    ]
    return make_df(spark, rows, "order_id bigint, sku string")


def test_conversion_ratios_round_like_numpy(spark):
    pairs = spark.range(201 * 201).selectExpr("id DIV 201 AS part", "id % 201 AS whole")
    for numerator, denominator, ratio in collect_rows(
        pairs.withColumn("ratio", conversion_ratio("part", "whole"))
    ):
        assert ratio == (np.round(numerator / denominator, 4) if denominator else 0)


@pytest.mark.parametrize("min_orders", [1, 3])
def test_sku_pair_counts_are_exact_with_oversized_baskets(spark, min_orders):
    rng = random.Random(5)
    skus = [f"S{i}" for i in range(40)]
    sizes = [40, 39, 25, 12, 12, *rng.choices(range(1, 8), k=60)]
    basket_skus = [rng.sample(skus, size) * 2 for size in sizes]
    pair_counts = Counter(
        pair for basket in basket_skus for pair in combinations(sorted(set(basket)), 2)
    )
    pairs = baskets.sku_pairs(
        make_basket_lines(spark, basket_skus), min_orders, tile_skus=4
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    ]
    assert sorted(row[:3] for row in collect_rows(pairs)) == sorted(expected)


def test_large_baskets_avoid_quadratic_pair_enumeration(spark):
    """Two baskets hold 50,000 SKUs, all of them frequent: 2.5 billion pairs if enumerated."""
    lines = spark.range(50_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS order_id", "CAST(id AS STRING) AS sku"
    )
    assert collect_rows(baskets.sku_pairs(lines).groupBy("pair_orders").count()) == [
        (3, 25_000)
    ]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(7)
    basket_skus = [
        rng.choices(["", "a", "A", "b", "c", "é", "d"], k=5) for _ in range(101)
    ]
    itemset_counts = Counter(
        itemset
        for basket in basket_skus
        for size in range(2, 6)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        ("|".join(itemset), len(itemset), n, n / 101)
        for itemset, n in itemset_counts.items()
        if n >= 6
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        make_basket_lines(spark, basket_skus), one_in=20
    )
    assert sorted(collect_rows(itemsets_df)) == sorted(expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain, star = range(300), range(1000, 1100)
    edges = [
        *pairwise(chain),
        *((1099, leaf) for leaf in star),
        (-5, -6),
        (-6, -5),
        (2000, 2000),
    ]
    components = {}
    for node, label in collect_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-6, -5],
        list(chain),
        list(star),
    ]


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    """The median of 0.10 and 0.20 is slightly above 0.15 in floating point."""
    sales = [
        (2, "0.14"),
        (2, "0.15"),
        (3, "0.30"),
        (1, "0.20"),
        (7, "2.10"),
        (7, "2.11"),
    ]
    rows = [
        (order_id, "S", qty, Decimal(revenue))
        for order_id, (qty, revenue) in enumerate(sales)
    ]
    lines = make_df(
        spark, rows, "order_id bigint, sku string, qty bigint, revenue decimal(18,2)"
    )
    assert sorted(row[0] for row in collect_rows(products.price_outliers(lines))) == [
        0,
        5,
    ]
