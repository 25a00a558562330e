"""Tests that searching a large catalogue uses little scratch space for users resolved by the head block."""

from pathlib import Path

from shelfrank.operators.scoring import with_top_products
from shelfrank.scratch import get_shared_scratch_dir


def test_users_resolved_by_head_block_are_stored_without_vectors(spark):
    def get_scratch_bytes():
        return sum(
            path.stat().st_size
            for path in Path(get_shared_scratch_dir(spark)).glob("scratch-*/*.parquet")
        )

    users_df = spark.range(5000).selectExpr(
        "id user_id", "transform(sequence(1, 75), at -> 2 + sin(id / at)) features"
    )
    products_df = spark.range(20).selectExpr(
        "string(id) AS product_id", "array_repeat(pow(0.5, id), 75) AS features"
    )
    bytes_before = get_scratch_bytes()
    recs_df = with_top_products(users_df, products_df, 2, block_size=5)
    assert recs_df.filter("picks.product_id = array('0', '1')").count() == 5000
    assert get_scratch_bytes() - bytes_before < 5000 * 75
