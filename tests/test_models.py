"""Tests for ALS factor correctness, training limits, and the conditions for reusing a saved model."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from shelfrank import AlsParams
from shelfrank.operators import factorization
from shelfrank.operators.factorization import TrainingSet, to_implicit_ratings
from shelfrank.operators.least_squares import SideSolver
from shelfrank.plans.ingestion_sql import PARSED_RATINGS
from shelfrank.plans.preparation import open_log
from shelfrank.plans.preparation_sql import PREPARED_CTES
from shelfrank.scratch import create_summary_df
from shelfrank.sources.models import ModelStore, model_name, read_saved_model
from shelfrank.sources.tables import Workspace
from tests.helpers import fetch_sql_rows

FAST_ALS_PARAMS = AlsParams(rank=4, iterations=5, blocks=4)


def fetch_core_pairs(shop, condition="true"):
    return fetch_sql_rows(
        shop,
        f"WITH {PREPARED_CTES} SELECT user_id, product_id FROM core WHERE {condition}",
    )


def collect_vectors(df, key_col):
    return {row[key_col]: np.array(row.features) for row in df.collect()}


def collect_user_and_product_vectors(df):
    users, products = (
        collect_vectors(df.filter(df.side == side), "id")
        for side in ("user", "product")
    )
    return {int(user_id): vector for user_id, vector in users.items()}, products


def read_stored_vectors(spark, output_dir, name):
    model = ModelStore(Workspace(spark, output_dir)).load(name)
    return collect_vectors(model.users, "user_id"), collect_vectors(
        model.products, "product_id"
    )


def solve_least_squares(pairs, fixed_factors):
    """Solve for each ID's vector with the other side's factors fixed, given one (id, fixed_id) pair per purchase."""
    all_factors = np.array(list(fixed_factors.values()))
    factors_by_key = defaultdict(list)
    for key, fixed_id in pairs:
        factors_by_key[key].append(fixed_factors[fixed_id])
    solutions = {}
    for key, observed in factors_by_key.items():
        observed = np.array(observed)
        lhs = (
            all_factors.T @ all_factors
            + 60 * observed.T @ observed
            + 0.01 * len(observed) * np.eye(observed.shape[1])
        )
        solutions[key] = np.linalg.solve(lhs, 61 * observed.sum(axis=0))
    return solutions


def assert_same_vectors(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


def test_model_is_independent_of_parallelism_and_partitioning(
    spark, taste_shop, monkeypatch
):
    def train_user_factors(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        ratings_df = to_implicit_ratings(
            open_log(spark, taste_shop).purchases
        ).repartition(parallelism)
        return collect_vectors(
            TrainingSet(ratings_df).fit(replace(FAST_ALS_PARAMS, iterations=2)).users,
            "user_id",
        )

    assert_same_vectors(train_user_factors(1), train_user_factors(13), 1e-5)


def test_exceeding_mllib_id_limit_raises_instead_of_falling_back(
    spark, boundary_shop, monkeypatch
):
    monkeypatch.setattr(factorization, "MLLIB_MAX_IDS", 3)
    with pytest.raises(ValueError, match="trainer 'split'"):
        TrainingSet(to_implicit_ratings(open_log(spark, boundary_shop).purchases)).fit(
            FAST_ALS_PARAMS
        )


def test_model_is_reused_only_if_committed_with_same_data_and_params(spark, tmp_path):
    params = AlsParams(rank=2, iterations=1)
    rows = [(1, "a", 1.0), (2, "a", 1.0), (2, "b", 1.0)]

    def was_loaded(rows, params):
        training_set = TrainingSet(
            create_summary_df(
                spark, rows, "user_id bigint, product_id string, rating float"
            )
        )
        return (
            ModelStore(Workspace(spark, tmp_path))
            .load_or_train("model", training_set, params)
            .was_loaded
        )

    assert not was_loaded(rows, params)
    assert was_loaded(rows[::-1], params)
    next(tmp_path.glob("models/model/*/_COMMITTED")).unlink()
    assert not was_loaded(rows, params)
    assert not was_loaded(rows + rows[:1] * 2, params)
    assert not was_loaded(rows, replace(params, reg=0.0101))
    assert not was_loaded(rows, replace(params, blocks=2))
    assert was_loaded(rows, params)


def test_splitting_hot_keys_does_not_change_factors(spark, odd_shop, no_broadcast):
    products_df = read_saved_model(spark, odd_shop).products
    ratings_df = to_implicit_ratings(open_log(spark, odd_shop).purchases)
    unsplit_solver, split_solver = (
        SideSolver(ratings_df, "user_id", AlsParams(rank=16), part_size)
        for part_size in (1000, 3)
    )
    assert split_solver.has_split_ids and not unsplit_solver.has_split_ids
    expected = collect_vectors(unsplit_solver.solve(products_df), "user_id")
    assert_same_vectors(
        collect_vectors(split_solver.solve(products_df), "user_id"), expected, 1e-10
    )
