"""Test frequent product pairs against a brute-force count of every pair in every order."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderlens.plans.baskets import find_frequent_pairs
from tests.support import assert_rows


@pytest.mark.parametrize(("min_orders", "large"), [(1, 3), (4, 3), (4, 100), (9, 0)])
def test_pair_counts_are_exact_for_large_orders(spark, min_orders, large):
    rng = random.Random(0)
    products = [f"P{i}" for i in range(14)] + ["p1", "é"]
    orders = {
        order_id: rng.sample(products, rng.choice([1, 2, 3, 3, 12]))
        for order_id in range(30)
    }
    lines = [
        (order_id, product) for order_id, basket in orders.items() for product in basket
    ]
    lines += [*lines[:9], (None, "P1"), (None, "P2"), (99, None)]
    rng.shuffle(lines)

    support = Counter(product for basket in orders.values() for product in basket)
    pair_support = Counter(
        pair for basket in orders.values() for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            n / support[a],
            n / support[b],
            n * 30 / (support[a] * support[b]),
        )
        for (a, b), n in pair_support.items()
        if n >= min_orders
    ]
    lines_df = spark.createDataFrame(lines, "order_id long, product_id string")
    assert_rows(find_frequent_pairs(lines_df, min_orders, large=large), expected)
