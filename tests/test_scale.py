"""Tests for scalability on large, skewed logs: skew-aware joins, predicate pushdown and partial limits."""

import re
from contextlib import redirect_stdout
from functools import partial
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.pairs import explode_purchases
from shelfrank.operators.profiling import fingerprint
from shelfrank.operators.ranking import with_global_row_number, top_k
from shelfrank.operators.strategies import (
    RecommendationListBuilder,
    explode_slots_with_source,
)
from shelfrank.plans.evaluation import evaluate_saved_model
from shelfrank.plans.preparation import open_log, prepare_purchases
from shelfrank.sources.models import read_saved_model
from tests.helpers import collect_sorted_rows


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where half of the rows share one hot key and some keys are null."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 5001, 1)) AS key"
    )


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing so small test datasets stay in multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def dimension(spark):
    return spark.range(4000).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, skewed_facts, dimension, how):
    salted_df = skew_aware_join(skewed_facts, dimension, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert fingerprint(salted_df) == fingerprint(
        skewed_facts.join(dimension, "key", how)
    )


def test_salting_handles_mixed_int_and_bigint_join_keys(
    no_broadcast, skewed_facts, dimension
):
    int_key_df = dimension.withColumn("key", col("key").cast("int"))
    assert (
        skew_aware_join(skewed_facts, int_key_df, "key").count()
        == skewed_facts.join(dimension, "key").count()
    )


def test_small_fact_table_prunes_large_dimension_before_shuffle(spark):
    facts_df = spark.range(6).selectExpr("nullif(id % 3, 0) AS key")
    joined_df = skew_aware_join(
        facts_df,
        spark.range(2, 2_000_000).selectExpr("id AS key", "-id AS value"),
        "key",
        "left",
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert (
        collect_sorted_rows(joined_df)
        == [(None, None)] * 2 + [(1, None)] * 2 + [(2, -2)] * 2
    )


def test_hot_key_is_spread_across_partitions(
    no_broadcast, no_coalescing, skewed_facts, dimension
):
    def get_max_partition_fraction(df):
        return (
            max(
                row["count"]
                for row in df.groupBy(spark_partition_id()).count().collect()
            )
            / 200_000
        )

    assert get_max_partition_fraction(skewed_facts.join(dimension, "key")) > 0.5
    assert (
        get_max_partition_fraction(skew_aware_join(skewed_facts, dimension, "key"))
        < 0.4
    )


def test_only_small_dimensions_are_broadcast(spark, skewed_facts, dimension):
    assert (
        count_nodes(
            get_physical_plan(skew_aware_join(skewed_facts, dimension, "key")),
            "Exchange",
        )
        == 0
    )
    large_df = spark.range(2_000_000).toDF("key")
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(large_df, large_df, "key")
    )


def test_top_k_applies_partial_group_limit_before_shuffle(skewed_facts):
    plan = get_physical_plan(
        top_k(
            skewed_facts.withColumn("n", F.hash("key")), 25, ["n"], "place", per=["key"]
        )
    )
    assert "row_number(), 25, Partial" in plan


def test_global_row_numbers_are_consecutive_without_single_partition(
    spark, no_coalescing
):
    numbered_df = with_global_row_number(
        spark.range(10_000).repartition(5), [desc("id")], "number"
    )
    assert (
        len(numbered_df.inputFiles()) > 1
        and numbered_df.where("number + id = 10000").count() == 10_000
    )


def test_year_filter_is_pushed_down_to_scan(spark, small_shop):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(epoch_s,\d+\)",
        get_physical_plan(open_log(spark, small_shop).recent),
    )


def test_hybrid_plan_has_no_cross_join_and_one_python_stage(
    spark, small_shop, no_broadcast
):
    builder = RecommendationListBuilder(open_log(spark, small_shop))
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(explode_slots_with_source(builder.by_segment())),
    )

    plan = get_physical_plan(
        explode_slots_with_source(builder.hybrid(read_saved_model(spark, small_shop)))
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
    assert count_nodes(plan, "MapInArrow") == 1
    # Users, vectors, pool masks, histories and activity are each shuffled once; the joins add no further shuffles.
    assert count_nodes(plan, "Exchange") == 5


def test_large_count_explodes_into_one_row_per_purchase(spark):
    pairs_df = spark.sql(
        "VALUES (1, 'a', 9, 8193L), (2, 'a', 9, 1L), (3, 'a', null, 5L)"
    )
    exploded_df = explode_purchases(
        pairs_df.toDF("user_id", "product_id", "epoch_s", "n"), "n"
    )
    assert collect_sorted_rows(exploded_df.groupBy("user_id").count()) == [
        (1, 8193),
        (2, 1),
    ]
