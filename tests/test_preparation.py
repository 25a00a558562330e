"""Tests for cutoffs, outliers, ID encoding and segmentation, using logs small enough to verify by hand."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pandas import DateOffset, Timestamp

from shelfrank import Rules
from shelfrank.functions.times import (
    epoch_seconds,
    months_before,
    utc_date,
    utc_hour,
    utc_time,
)
from shelfrank.operators.counts import count_by, count_histogram, describe_counts
from shelfrank.operators.preparation import PreparedLog
from shelfrank.plans import holdout, preparation
from shelfrank.plans.preparation_sql import PREPARED_CTES, build_pools_sql
from shelfrank.scratch import create_summary_df
from shelfrank.sources.inputs import SCHEMAS
from shelfrank.sources.tables import Workspace
from tests.helpers import assert_matches_sql, at, collect_sorted_rows
from tests.shops import HEAVY_BUYER


def make_log_with_counts(spark, counts, rules=Rules()):
    rows = [
        (100, user_id, "p")
        for user_id, count in enumerate(counts)
        for _ in range(count)
    ]
    return PreparedLog(create_summary_df(spark, rows, SCHEMAS["purchases"]), rules)


@given(st.integers(0, 9_000_000_000), st.integers(0, 24))
def test_months_before_matches_pandas(seconds, months):
    assert (
        months_before(seconds, months)
        == (Timestamp(seconds, unit="s") - DateOffset(months=months)).timestamp()
    )


def test_timestamps_stay_utc_across_session_timezone_dst_transitions(spark):
    timestamps = [
        "1970-01-01 00:00:00",
        "2014-03-09 02:30:00",
        "2014-11-02 01:30:00",
        "2286-11-20 17:46:39",
    ]
    times_df = create_summary_df(
        spark, [(at(ts),) for ts in timestamps], "epoch_s bigint"
    ).withColumn("ts", utc_time())
    parts_df = times_df.select(
        times_df.ts.cast("string"),
        utc_date().cast("string"),
        utc_hour(),
        epoch_seconds("ts"),
    )
    assert collect_sorted_rows(parts_df) == [
        (ts, ts[:10], int(ts[11:13]), at(ts)) for ts in timestamps
    ]


def test_months_before_clamps_day_and_preserves_time():
    assert months_before(at("2014-05-31 13:14:15"), 3) == at("2014-02-28 13:14:15")
    assert months_before(at("2016-02-29 23:59:59"), 12) == at("2015-02-28 23:59:59")


@pytest.mark.parametrize(
    ("counts", "sigma", "threshold", "outliers"),
    [
        pytest.param([1, 1, 1, 1, 6], 2, 6.0, [], id="on the threshold is no outlier"),
        pytest.param(
            [1, 1, 1, 1, 6], 1.9, 5.8, [(4, 6)], id="the deviation is the population's"
        ),
        pytest.param(
            [1] * 49 + [38], 7, 38.0, [], id="an exact tie survives floating point"
        ),
        pytest.param([1] * 50 + [52], 7, 51.497475, [(50, 52)], id="seven deviations"),
    ],
)
def test_outlier_detection(spark, counts, sigma, threshold, outliers):
    log = make_log_with_counts(spark, counts, Rules(sigma=sigma))
    assert log.threshold == pytest.approx(threshold)
    assert collect_sorted_rows(log.outliers) == outliers
    assert log.core.count() == sum(counts) - sum(count for _, count in outliers)


def test_quartiles_are_interpolated(spark):
    counts_df = count_by(
        make_log_with_counts(spark, [1, 2, 3, 10]).purchases, "user_id"
    )
    stats = describe_counts(count_histogram(counts_df)).first()
    assert tuple(stats) == pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10))


def test_segments_at_cutoff_boundaries(spark, boundary_shop):
    assert collect_sorted_rows(preparation.classify_users(spark, boundary_shop)) == [
        (0, "active", 3),
        (1, "inactive", 3),
        (2, "inactive", 3),
        (3, "new_user", 0),
        (4, "inactive", 3),
        (5, "active", 3),
    ]


def test_activity_window_ends_at_latest_non_outlier_purchase(spark):
    rows = [(at("2014-01-10") + second, 1, "p") for second in range(3)]
    rows += [(at("2014-01-01"), user_id, "p") for user_id in range(2, 80)] + [
        (at("2014-06-01"), 0, "p")
    ] * 200
    segments_df = PreparedLog(
        create_summary_df(spark, rows, SCHEMAS["purchases"])
    ).segments()
    assert collect_sorted_rows(segments_df.where("user_id < 2")) == [
        (0, "outlier", 200),
        (1, "active", 3),
    ]


def test_pools_at_cutoff_boundaries(spark, boundary_shop):
    def get_pool_products(pool_code, rules):
        ranked_rows = collect_sorted_rows(
            preparation.best_seller_pools(spark, boundary_shop, rules=rules)
        )
        return [product for code, _, product, _ in ranked_rows if code == pool_code]

    assert get_pool_products("Q", Rules()) == [
        "p1",
        "p2",
        "p3",
        "p4",
        "p5",
        "p6",
        "p8",
        "p9",
    ]
    assert (
        get_pool_products("W", Rules())
        == get_pool_products("W", Rules(as_of=date(2014, 6, 25)))
        == ["p3", "p4", "p9"]
    )
    assert get_pool_products("W", Rules(as_of=date(2014, 6, 24), pool_size=3)) == [
        "p3",
        "p4",
        "p6",
    ]


def test_supports_large_pool_size(spark, small_shop):
    pools_df = preparation.best_seller_pools(
        spark, small_shop, rules=Rules(as_of=date(2014, 6, 25), pool_size=100)
    )
    assert_matches_sql(
        pools_df,
        small_shop,
        f"WITH {PREPARED_CTES} {build_pools_sql('core', size=100)}",
    )


def test_splits_at_cutoff_boundaries(spark, boundary_shop):
    pivoted = (
        holdout.split_train_test(spark, boundary_shop)
        .groupBy("split_name")
        .pivot("side", ["train", "test"])
    )
    assert collect_sorted_rows(pivoted.count()) == [
        ("eval", 6, 9),
        ("shorteval", 10, 7),
    ]
    assert collect_sorted_rows(holdout.build_ground_truth(spark, boundary_shop)) == [
        (0, []),
        (1, []),
        (2, []),
        (4, ["p2"]),
    ]


@pytest.mark.parametrize(
    ("rules", "statuses", "outliers", "dormant"),
    [
        (Rules(), {"core", "outlier", "expired"}, [(HEAVY_BUYER,)], [(5000,)]),
        (Rules(only_last_year=False), {"core", "outlier"}, [(HEAVY_BUYER,)], []),
        (Rules(remove_outliers=False), {"core", "expired"}, [], [(5000,)]),
    ],
)
def test_prepared_tables_respect_filter_rules(
    spark, taste_shop, tmp_path, rules, statuses, outliers, dormant
):
    prepared_df = preparation.prepare_purchases(
        spark, taste_shop, tmp_path, rules=rules
    )
    workspace = Workspace(spark, tmp_path)
    assert {
        path.name.removeprefix("status=")
        for path in tmp_path.glob("prepared_purchases/*/status=*")
    } == statuses
    assert prepared_df.count() == 2801
    assert collect_sorted_rows(workspace.table("outlier_users").read()) == outliers
    assert collect_sorted_rows(workspace.table("dormant_users").read()) == dormant
    product_codes_df = prepared_df.select("product_id", "item").distinct()
    assert collect_sorted_rows(
        workspace.table("product_dictionary").read()
    ) == collect_sorted_rows(product_codes_df)


def test_rejects_zero_pool_size():
    with pytest.raises(ValueError, match="pool_size"):
        Rules(pool_size=0)
