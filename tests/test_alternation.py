"""Test that blocked ALS solves the same equations as standard ALS without shuffling the user factors."""

import numpy as np
import pytest
from pyspark import RDD

from shelfrank import AlsParams
from shelfrank.operators import alternation, joins
from shelfrank.operators.factorization import TrainingSet, to_implicit_ratings
from shelfrank.scratch import create_summary_df
from tests.disk import measure_shuffle_bytes
from tests.test_models import assert_same_vectors, solve_least_squares, collect_vectors


def make_skewed_pairs():
    """Generate user-product pairs with product skew, duplicates, and one user with more products than the rank."""
    rng = np.random.default_rng(7)
    samples = zip(rng.integers(0, 300, 900).tolist(), rng.zipf(1.4, 900) % 150)
    return [(user * 2**40, f"p{product}") for user, product in samples] + [
        (-1, f"p{i}") for i in range(40)
    ]


def create_ratings_df(spark, pairs):
    return to_implicit_ratings(
        create_summary_df(spark, pairs, "user_id bigint, product_id string")
    )


def many_buyers(spark):
    """Return implicit ratings for 30,000 users with two purchases each across 200 products."""
    purchases_df = spark.range(60_000).selectExpr(
        "id DIV 2 AS user_id", "string(pmod(hash(id), 200)) AS product_id"
    )
    return to_implicit_ratings(purchases_df)


@pytest.mark.parametrize(
    "pairs",
    [make_skewed_pairs(), [(1, "a"), (1, "b")] * 450],
    ids=["skewed", "empty blocks"],
)
def test_multi_block_iteration_solves_user_and_product_factors(
    spark, monkeypatch, pairs
):
    monkeypatch.setattr(alternation, "MAX_BLOCK_RATINGS", 350)
    monkeypatch.setattr(joins, "POPULAR_KEYS", 5)
    training_set = TrainingSet(create_ratings_df(spark, pairs))
    first_model, second_model = training_set.fit_each(AlsParams(rank=4), [1, 2])
    product_factors = collect_vectors(second_model.products, "product_id")

    assert training_set.blocks.n_blocks == 3
    expected = solve_least_squares(
        [pair[::-1] for pair in pairs], collect_vectors(first_model.users, "user_id")
    )
    assert_same_vectors(product_factors, expected, 1e-3)
    assert_same_vectors(
        collect_vectors(second_model.users, "user_id"),
        solve_least_squares(pairs, product_factors),
        1e-5,
    )


def test_training_handles_extra_partitions(spark, monkeypatch):
    original_partition_by = RDD.partitionBy
    pairs = make_skewed_pairs()
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, n_partitions: original_partition_by(rdd, n_partitions + 2),
    )
    model = TrainingSet(create_ratings_df(spark, pairs)).fit(
        AlsParams(rank=4, iterations=1)
    )
    expected = solve_least_squares(pairs, collect_vectors(model.products, "product_id"))
    assert_same_vectors(collect_vectors(model.users, "user_id"), expected, 1e-4)


def test_training_shuffles_fewer_bytes_than_user_factor_matrix(spark):
    def train():
        assert (
            TrainingSet(many_buyers(spark)).fit(AlsParams(iterations=3)).users.count()
            == 30_000
        )

    assert 0 < measure_shuffle_bytes(spark, train) < 30_000 * 25 * 4


def test_mllib_trainer_matches_least_squares_solution(spark):
    pairs = make_skewed_pairs()
    model = TrainingSet(create_ratings_df(spark, pairs)).fit(
        AlsParams(rank=4, iterations=1, blocks=2, trainer="mllib")
    )
    expected = solve_least_squares(pairs, collect_vectors(model.products, "product_id"))
    assert_same_vectors(collect_vectors(model.users, "user_id"), expected, 1e-4)
