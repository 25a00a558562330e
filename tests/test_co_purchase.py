"""Test that co-purchase recommendations are exact on all code paths and never shuffle a typical buyer's candidates."""

from collections import defaultdict

import numpy as np

from shelfrank.operators import habits, joins
from shelfrank.scratch import create_summary_df
from tests.disk import measure_shuffle_bytes
from tests.shops import EDGE_CASE_PRODUCTS


def test_matches_brute_force_with_skewed_products_and_heavy_buyers(spark, monkeypatch):
    monkeypatch.setattr(joins, "POPULAR_KEYS", 8)
    monkeypatch.setattr(habits, "BASKET_PRODUCTS", 6)
    rng = np.random.default_rng(2)
    products = sorted({*EDGE_CASE_PRODUCTS, *(f"p{i}" for i in range(20))})

    def sample_products(n):
        return [products[i] for i in rng.permutation(len(products))[:n]]

    baskets = {user: sample_products(1 + user % 9) for user in range(60)}
    pools = [
        (source, candidate, int(rng.integers(1, 3)))
        for i, source in enumerate(products)
        for candidate in sample_products(i % 7)
    ]
    expected = []
    for user, basket in baskets.items():
        contributions = defaultdict(list)
        for source, candidate, overlap in pools:
            if source in basket and candidate not in basket:
                contributions[candidate].append((-overlap, source))
        ranked = sorted(
            (sum(neg_overlap for neg_overlap, _ in terms), candidate, min(terms)[1])
            for candidate, terms in contributions.items()
        )
        expected += [
            (user, slot, candidate, -neg_score, source)
            for slot, (neg_score, candidate, source) in enumerate(ranked[:5], 1)
        ]

    purchases = [
        (user, product) for user, basket in baskets.items() for product in basket
    ]
    recommendations_df = habits.recommend_co_purchases(
        create_summary_df(spark, purchases, "user_id bigint, product_id string"),
        create_summary_df(
            spark, pools, "because_of string, product_id string, overlap bigint"
        ),
        5,
    )
    assert sorted(map(tuple, recommendations_df.collect())) == expected


def test_shuffles_purchases_instead_of_candidates(spark, no_broadcast):
    purchases_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS user_id", "string(id % 101) AS product_id"
    )
    pools_df = spark.range(101 * 25).selectExpr(
        "string(id % 101) because_of", "md5(string(id)) product_id", "id overlap"
    )

    def recommend():
        assert (
            habits.recommend_co_purchases(purchases_df, pools_df, 5).toArrow().num_rows
            == 50_000
        )

    assert 0 < measure_shuffle_bytes(spark, recommend) < 20_000 * 25 * 2
