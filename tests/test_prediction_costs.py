"""Tests that prediction does not shuffle a copy of the user vector for every user-product pair."""

import pytest

from shelfrank.operators import joins
from shelfrank.operators.factorization import FactorModel
from tests.disk import measure_shuffle_bytes


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_predict_handles_popular_rare_and_unknown_products(
    spark, no_broadcast, monkeypatch, keep_unknown
):
    monkeypatch.setattr(joins, "POPULAR_KEYS", 3)
    users_df = spark.range(4).selectExpr(
        "id AS user_id", "array(float(id)) AS features"
    )
    products_df = spark.range(1, 6).selectExpr(
        "string(id) AS product_id", "array(float(id)) AS features"
    )
    pairs_df = spark.range(70).selectExpr(
        "id % 5 AS user_id", "string(id % 7) AS product_id"
    )
    expected = [
        (i % 5, str(i % 7), i % 5 * (i % 7) if i % 5 < 4 and 0 < i % 7 < 6 else None)
        for i in range(70)
    ]
    actual = (
        FactorModel(users_df, products_df).predict(pairs_df, keep_unknown).collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        row for row in expected if keep_unknown or row[2] is not None
    )


def test_pairs_are_shuffled_without_vectors(spark, no_broadcast):
    features_expr = "transform(sequence(1, 25), at -> float(hash(id, at))) AS features"
    users_df = spark.range(4000).selectExpr("id AS user_id", features_expr)
    model = FactorModel(
        users_df, spark.range(500).selectExpr("string(id) AS product_id", features_expr)
    )
    pairs_df = spark.range(20_000).selectExpr(
        "id % 4000 AS user_id", "string(pmod(hash(id), 500)) AS product_id"
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: model.predict(pairs_df).toArrow())
        < 20_000 * 60
    )
