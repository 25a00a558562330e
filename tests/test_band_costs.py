"""Test that the per-user cost of band selection does not scale with the number of bands in the catalogue."""

from time import monotonic

from pyspark.sql import functions as F

from shelfrank.operators.scoring import count_bands_to_search
from shelfrank.scratch import materialize


def test_user_vector_norm_is_not_recomputed_per_band(spark):
    picks_expr = "array(named_struct('product_id', 'a', 'score', double(id))) AS picks"
    users_df = materialize(
        spark.range(100).selectExpr(
            "array_repeat(float(id + 1), 2000) AS features", picks_expr
        )
    )

    def measure_seconds(n_bands):
        start_time = monotonic()
        assert (
            users_df.agg(F.sum(count_bands_to_search(1, [1.0] * n_bands, ""))).first()[
                0
            ]
            == 100 * n_bands
        )
        return monotonic() - start_time

    single_band_seconds = measure_seconds(1)
    assert measure_seconds(10_000) < 10 * single_band_seconds + 5
