"""Tests that the pruned top-N search exactly matches brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfrank.functions.kernels import ProductBlock
from shelfrank.operators.scoring import (
    RECOMMENDATIONS_TYPE,
    count_bands_to_search,
    with_top_products,
)
from shelfrank.scratch import create_summary_df
from tests.shops import EDGE_CASE_PRODUCTS


def make_random_case(seed, n_users, n_products):
    """Generate random user vectors, product vectors and per-user exclusions.

    Components are small integers, so scores are exact and often tie. Vector norms vary widely.
    """
    rng = np.random.default_rng(seed)
    product_ids = (EDGE_CASE_PRODUCTS + [f"p{i}" for i in range(n_products)])[
        :n_products
    ]
    products = {
        pid: (rng.integers(-2, 3, 4) * rng.choice([0.0, 1.0, 1.0, 8.0])).tolist()
        for pid in product_ids
    }
    users = {
        user_id: (rng.integers(-2, 3, 4) * float(user_id % 7 > 0)).tolist()
        for user_id in range(n_users)
    }
    users[-1] = None
    exclusions = {
        user_id: [pid for pid in product_ids if rng.random() < (user_id % 5) / 4]
        + ["unknown"]
        for user_id in users
    }
    return users, products, exclusions


def brute_force_top_n(features, products, excluded_ids, n):
    if features is None:
        return []
    scores = [
        (pid, float(np.dot(features, vector)))
        for pid, vector in products.items()
        if pid not in set(excluded_ids)
    ]
    return sorted(scores, key=lambda rec: (-rec[1], rec[0]))[:n]


def make_product_block(products):
    features = pa.array(list(products.values()), pa.list_(pa.float32()))
    return ProductBlock(
        pa.table(
            {"product_id": pa.array(list(products), pa.string()), "features": features}
        )
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_users=st.integers(0, 12),
    n_products=st.integers(0, 400),
    n=st.integers(1, 6),
)
def test_block_search_matches_brute_force(seed, n_users, n_products, n):
    users, products, exclusions = make_random_case(seed, n_users, n_products)
    actual = make_product_block(products).best(
        pa.array(users.values(), pa.list_(pa.float32())),
        pa.array(exclusions.values()),
        n,
    )
    assert [[tuple(rec.values()) for rec in recs] for recs in actual.to_pylist()] == [
        brute_force_top_n(users[user_id], products, exclusions[user_id], n)
        for user_id in users
    ]


def test_identical_vectors_tie_despite_floating_point_error():
    rng = np.random.default_rng(1)
    vector = (rng.normal(size=25) * 10.0 ** rng.integers(-6, 3, 25)).tolist()
    users = pa.array(rng.normal(size=(301, 25)).tolist(), pa.list_(pa.float32()))
    block = make_product_block({f"p{i:03d}": vector for i in rng.permutation(333)})
    actual = block.best(users, pa.array([[]] * 301, pa.list_(pa.string())), 2)
    assert actual.flatten().field("product_id").to_pylist() == ["p000", "p001"] * 301


@pytest.mark.parametrize(
    "block_size",
    [1000, 60, 11],
    ids=["head only", "head just full", "head and banded tail"],
)
def test_distributed_search_matches_brute_force(spark, block_size):
    users, products, exclusions = make_random_case(5, 50, 60)
    user_rows = [
        (user_id, features, exclusions[user_id][:2] + [None])
        for user_id, features in users.items()
    ]
    history_rows = [
        (user_id, pid)
        for user_id, product_ids in exclusions.items()
        for pid in product_ids[2:] * 2
    ]
    result_df = with_top_products(
        create_summary_df(
            spark,
            user_rows,
            "user_id bigint, features array<float>, shown array<string>",
        ),
        create_summary_df(
            spark, products.items(), "product_id string, features array<float>"
        ),
        n=3,
        history=create_summary_df(
            spark, history_rows, "user_id bigint, product_id string"
        ),
        avoid=col("shown"),
        block_size=block_size,
    )
    assert result_df.columns == ["user_id", "shown", "picks"]
    assert sorted(
        (row.user_id, list(map(tuple, row.picks))) for row in result_df.collect()
    ) == sorted(
        (user_id, brute_force_top_n(features, products, exclusions[user_id], 3))
        for user_id, features in users.items()
    )


def test_search_prunes_bands_that_cannot_improve_top_n(spark):
    # (features, current top recommendations, expected number of bands to search)
    cases = [
        ([2.0], [("b", 9.0)], 0),
        ([2.0], [("b", 5.0)], 1),
        ([2.0], [("b", 4.0)], 2),
        ([2.0], [("b", -1.0)], 3),
        ([2.0], [], 3),
        ([0.0], [("b", 0.0)], 0),
        ([0.0], [("z", 0.0)], 3),
        (None, [], 0),
    ]
    users_df = create_summary_df(
        spark,
        cases,
        f"features array<float>, picks {RECOMMENDATIONS_TYPE}, expected int",
    )
    actual = users_df.select(
        count_bands_to_search(1, [4.0, 2.0, 1.0], searched_up_to="m")
    ).collect()
    assert [row[0] for row in actual] == [expected for *_, expected in cases]
