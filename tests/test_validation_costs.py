"""Tests that model validation limits shuffle disk usage and that key filters retain all matching rows."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark import RDD

from shelfrank import AlsParams
from shelfrank.operators import holdout, joins
from shelfrank.operators.factorization import TrainingSet
from shelfrank.scratch import materialize
from tests.disk import measure_shuffle_bytes
from tests.test_alternation import many_buyers


def test_training_retains_less_than_one_iteration_of_shuffle_data(spark, monkeypatch):
    original_cleanup = RDD.cleanShuffleDependencies
    monkeypatch.setattr(
        RDD,
        "cleanShuffleDependencies",
        lambda rdd: original_cleanup(rdd, blocking=True),
    )
    training_set = TrainingSet(many_buyers(spark))
    models = []
    training_set.blocks.blocks.count()

    def train():
        models.append(training_set.fit(AlsParams(iterations=5)))
        assert models[0].users.count() == 30_000

    partial_sum_bytes_per_iteration = 200 * (25 * 26 // 2) * 4
    assert measure_shuffle_bytes(spark, train) < partial_sum_bytes_per_iteration


@pytest.mark.parametrize("max_words", [1, 2**20], ids=["overfull", "roomy"])
def test_key_filter_has_no_false_negatives(spark, monkeypatch, no_broadcast, max_words):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    input_df = spark.range(-6000, 6000).selectExpr(
        "int(nullif(id DIV 2, 7)) AS key", "id"
    )
    filtered_df = joins.build_key_filter(
        spark.range(-3000, 3001, 10).toDF("key"), "key"
    )(input_df)
    assert (
        filtered_df.columns == input_df.columns
        and filtered_df.exceptAll(input_df).isEmpty()
    )
    assert input_df.filter("key % 10 = 0").exceptAll(filtered_df).isEmpty()
