"""Tests that warm-start training is exact across multiple blocks and does not shuffle a vector per purchase."""

import numpy as np
from pyspark import RDD

from shelfrank import AlsParams
from shelfrank.operators import alternation
from shelfrank.operators.factorization import continue_training, to_implicit_ratings
from shelfrank.scratch import create_summary_df
from tests.disk import measure_shuffle_bytes
from tests.test_alternation import many_buyers, create_ratings_df, make_skewed_pairs
from tests.test_models import assert_same_vectors, solve_least_squares, collect_vectors


def make_random_initial_factors(spark, product_ids, rank):
    vectors = np.random.default_rng(3).normal(size=(len(product_ids), rank)).tolist()
    return create_summary_df(
        spark, zip(product_ids, vectors), "product_id string, features array<float>"
    )


def test_multi_block_warm_start_matches_reference_als(spark, monkeypatch):
    monkeypatch.setattr(alternation, "MAX_BLOCK_RATINGS", 350)
    pairs = make_skewed_pairs()
    initial_df = make_random_initial_factors(
        spark, [f"p{i}" for i in range(0, 200, 2)], 4
    )
    initial_factors = collect_vectors(initial_df, "product_id")
    product_factors = {
        product: initial_factors.get(product, np.zeros(4)) for _, product in pairs
    }
    for _ in range(2):
        user_factors = solve_least_squares(pairs, product_factors)
        product_factors = solve_least_squares(
            [pair[::-1] for pair in pairs], user_factors
        )

    model = continue_training(
        initial_df, create_ratings_df(spark, pairs), AlsParams(iterations=2)
    )
    assert_same_vectors(collect_vectors(model.users, "user_id"), user_factors, 1e-9)
    assert_same_vectors(
        collect_vectors(model.products, "product_id"), product_factors, 1e-9
    )


def test_warm_start_shuffles_less_than_total_user_vector_size(spark):
    def refresh_model():
        initial_df = make_random_initial_factors(spark, list(map(str, range(200))), 16)
        assert (
            continue_training(
                initial_df, many_buyers(spark), AlsParams(iterations=1)
            ).users.count()
            == 30_000
        )

    assert 0 < measure_shuffle_bytes(spark, refresh_model) < 30_000 * 16 * 8


def test_user_vector_is_not_shuffled_once_per_rare_product(spark, monkeypatch):
    monkeypatch.setattr(alternation, "MAX_BLOCK_RATINGS", 6000)
    monkeypatch.setattr(RDD, "cleanShuffleDependencies", lambda rdd: None)
    # 400 products with 30 purchases each, by 200 users.
    purchases_df = spark.range(12_000).selectExpr(
        "pmod(xxhash64(id), 200) AS user_id", "string(id % 400) AS product_id"
    )
    initial_df = make_random_initial_factors(spark, list(map(str, range(400))), 64)

    def refresh_model():
        assert (
            continue_training(
                initial_df, to_implicit_ratings(purchases_df), AlsParams(iterations=1)
            ).products.count()
            == 400
        )

    assert 0 < measure_shuffle_bytes(spark, refresh_model) < 12_000 * 64 * 8 / 3
