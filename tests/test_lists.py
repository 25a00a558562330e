"""Tests for filling slots with best-sellers and model recommendations."""

from random import Random

import pytest
from shelfrank.operators.best_sellers import SLOT_POOLS, best_seller_lists
from shelfrank.plans.preparation import best_seller_pools
from shelfrank.scratch import create_summary_df
from tests.helpers import collect_sorted_rows
from tests.shops import BOUNDARY_PURCHASES, EDGE_CASE_PRODUCTS


@pytest.mark.parametrize(
    "sizes", [(0, 0, 0), (3, 4, 0), (25, 25, 25), (62, 62, 1), (100, 130, 63)]
)
def test_best_seller_lists_match_reference_implementation(spark, sizes):
    rng = Random(sum(sizes))
    catalogue = (EDGE_CASE_PRODUCTS + [f"p{i}" for i in range(130)])[: max(sizes) + 5]
    pools = {
        pool_code: rng.sample(catalogue, size) for pool_code, size in zip("AQW", sizes)
    }
    segments = {user_id: rng.choice(list(SLOT_POOLS)) for user_id in range(300)}
    purchased = {
        user_id: rng.sample(catalogue, rng.randint(0, len(catalogue)))
        for user_id in segments
    }
    purchased |= {
        user_id: pools["A"][:user_id] + pools["Q"][:user_id]
        for user_id in range(max(sizes) + 1)
    }

    expected = []
    for user_id, segment in segments.items():
        recommended = []
        for pool_code in SLOT_POOLS[segment]:
            candidates = [
                product
                for product in pools[pool_code]
                if product not in purchased[user_id] + recommended
            ]
            recommended.append(candidates[0] if candidates else None)
        expected.append((user_id, segment, recommended))

    users_df = create_summary_df(
        spark, segments.items(), "user_id bigint, segment string"
    )
    pairs = [
        (user_id, product)
        for user_id, products in purchased.items()
        for product in products * 2
    ]
    history_df = create_summary_df(spark, pairs, "user_id bigint, product_id string")
    assert (
        collect_sorted_rows(best_seller_lists(users_df, history_df, pools)) == expected
    )
