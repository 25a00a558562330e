"""Tests that recommendations are joined to purchases as whole lists rather than per slot."""

from shelfrank.operators import metrics
from shelfrank.scratch import create_summary_df
from tests.test_scale import count_nodes, get_physical_plan


def test_find_hits_shuffles_each_input_once_regardless_of_purchase_count(
    spark, no_broadcast
):
    recommended = [
        (1, ["9999", None, "x", "9999", "0", "5000", "1"]),
        (2, ["0"]),
        (3, None),
    ]
    recs_df = create_summary_df(
        spark, recommended, "user_id bigint, products array<string>"
    )
    actual_df = spark.range(10_001).selectExpr(
        "if(id < 10000, 1L, 3L) AS user_id", "string(id) AS product_id"
    )
    hits_df = metrics.find_hits(recs_df, actual_df, 6)
    assert count_nodes(get_physical_plan(hits_df), "Exchange") == 2
    assert sorted(map(tuple, hits_df.collect())) == [
        (1, 10_000, [1, 5, 6]),
        (2, 0, []),
        (3, 1, []),
    ]
