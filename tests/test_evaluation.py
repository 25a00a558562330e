"""Tests for metrics on known cases, sampling, and the jobs that train and evaluate models."""

import numpy as np
import pytest

from shelfrank import SHORT_SPLIT, AlsParams, Rules
from shelfrank.operators.metrics import with_average_precision, compute_prediction_error
from shelfrank.operators.sampling import draw_with_replacement, draw_without_replacement
from shelfrank.plans import evaluation, holdout
from shelfrank.plans.evaluation_sql import (
    BASELINE_SCORE,
    SAVED_MODEL_SCORE,
    SEGMENT_SCORE,
)
from shelfrank.plans.holdout_sql import COHORT, GROUND_TRUTH
from shelfrank.plans.preparation_sql import DORMANT_USERS
from shelfrank.scratch import create_summary_df
from shelfrank.sources.results import ResultLog
from shelfrank.sources.tables import Workspace
from tests.helpers import (
    append_input_file,
    assert_same_rows,
    at,
    collect_sorted_rows,
    fetch_sql_rows,
    write_inputs,
)
from tests.shops import BOUNDARY_PURCHASES, make_preference_group_purchases

FAST_ALS_PARAMS = AlsParams(rank=4, iterations=5, blocks=4)
SCORE_QUERIES = (BASELINE_SCORE, SEGMENT_SCORE, SAVED_MODEL_SCORE)

# (actual, predicted, average precision at 5); a dot is an empty slot.
PRECISION_CASES = [
    ("abc", "axbyz", (1 + 2 / 3) / 3),
    ("a", "aaaaa", 1.0),
    ("ab", "aab", (1 + 2 / 3) / 2),
    ("", "abcde", 0.0),
    ("abcdefg", "abcde", 1.0),
    ("abc", "a", 1 / 3),
    ("f", "abcdef", 0.0),
    ("ab", "ax.by", 0.75),
    ("a", "", 0.0),
]


def read_results(spark, output_dir):
    return (
        ResultLog(Workspace(spark, output_dir)).read().orderBy("recorded_at").collect()
    )


@pytest.mark.parametrize("many_per_user", [False, True])
def test_average_precision(spark, many_per_user):
    cases = list(enumerate(PRECISION_CASES))
    recommended = [
        (user, [None if entry == "." else entry for entry in predicted])
        for user, (_, predicted, _) in cases
    ]
    purchased = [
        (user, product) for user, (actual, _, _) in cases for product in actual
    ]
    scored_df = with_average_precision(
        create_summary_df(spark, recommended, "user_id bigint, products array<string>"),
        create_summary_df(spark, purchased, "user_id bigint, product_id string"),
        many_per_user=many_per_user,
    )
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == pytest.approx(
        [ap for _, _, ap in PRECISION_CASES]
    )


def test_average_precision_of_long_lists(spark):
    recs_df = create_summary_df(
        spark,
        [(1, list(map(str, range(1, 121))))],
        "user_id bigint, products array<string>",
    )
    actual_df = create_summary_df(
        spark,
        [(1, "2"), (1, "70"), (1, "100"), (1, "101")],
        "user_id bigint, product_id string",
    )
    assert with_average_precision(
        recs_df, actual_df, k=100
    ).first().ap == pytest.approx((1 / 2 + 2 / 70 + 3 / 100) / 4)


def test_prediction_error_clips_predictions_weights_by_count_and_drops_nulls(spark):
    pairs_df = create_summary_df(
        spark,
        [(2, 0.5), (1, 1.3), (1, -0.2), (1, None)],
        "n_purchases bigint, prediction double",
    )
    assert tuple(compute_prediction_error(pairs_df).first()) == pytest.approx(
        (3, 1, 0.5773503, 0.6123724)
    )


def test_results_are_appended_and_ground_truth_is_reused_until_inputs_or_config_change(
    spark, tmp_path
):
    shop = write_inputs(tmp_path / "shop", purchases=BOUNDARY_PURCHASES)
    output_dir = tmp_path / "output"

    def list_ground_truth_commits():
        return sorted(
            path.parent.name for path in output_dir.glob("ground_truth/*/commit=*")
        )

    assert (
        evaluation.evaluate_baseline(spark, shop, output_dir).first().map_at_5 == 0.125
    )
    evaluation.evaluate_by_segment(spark, shop, output_dir)
    assert [
        (row.model_name, row.map_at_5, row.rmse)
        for row in read_results(spark, output_dir)
    ] == [
        ("baseline", 0.125, None),
        ("only_custom_BS", 0.125, None),
    ]
    assert list_ground_truth_commits() == ["eval_out_1yr"]

    holdout.build_ground_truth(
        spark, shop, output_dir, split=SHORT_SPLIT, rules=Rules(only_last_year=False)
    )
    append_input_file(shop, "purchases", [(at("2014-06-01"), 0, "p1")])
    assert collect_sorted_rows(holdout.build_ground_truth(spark, shop, output_dir))[
        0
    ] == (0, ["p1"])
    assert list_ground_truth_commits() == [
        "eval_out_1yr",
        "eval_out_1yr",
        "shorteval_out",
    ]


@pytest.mark.parametrize(
    "option", [{"split": "test"}, {"strategies": ["best"]}, {"metrics": ["auc"]}]
)
def test_rejects_unknown_options(spark, boundary_shop, option):
    with pytest.raises(ValueError, match="unknown"):
        evaluation.evaluate(spark, boundary_shop, **option)


def test_hybrid_outperforms_baseline_on_holdout_set(spark, medium_shop, tmp_path):
    scored_rows = evaluation.evaluate_hybrid(
        spark, medium_shop, tmp_path, include_rmse=True
    ).collect()
    ground_truth = dict(fetch_sql_rows(medium_shop, GROUND_TRUTH))
    assert sorted(row.user_id for row in scored_rows) == sorted(ground_truth)
    for row in scored_rows:
        hit_slots = [
            slot
            for slot, product in enumerate(row.products, 1)
            if product in ground_truth[row.user_id]
        ]
        expected = sum(
            n_hits / slot / min(5, len(ground_truth[row.user_id]))
            for n_hits, slot in enumerate(hit_slots, 1)
        )
        assert len(row.products) == 5 and row.ap == pytest.approx(expected)

    [(_, n_users, baseline_map, n_dormant, _)] = fetch_sql_rows(
        medium_shop, BASELINE_SCORE
    )
    [result] = read_results(spark, tmp_path)
    assert np.mean([row.ap for row in scored_rows]) > baseline_map
    assert result.map_at_5 == pytest.approx(
        sum(row.ap for row in scored_rows) / (n_users + n_dormant)
    )
    assert (
        result.model_name == "ALS_r25_i30_l1.0e-02_a6.0e+01_eval_out_1yr"
        and 0 < result.rmse < 0.95
    )


def test_evaluation_sample_is_drawn_uniformly_from_eligible_users(spark, medium_shop):
    sample_rows = collect_sorted_rows(
        holdout.sample_evaluation_users(spark, medium_shop)
    )
    cohort = sorted(row[0] for row in fetch_sql_rows(medium_shop, COHORT))
    sizes = {"cohort": 1000, "dormant": 150}
    assert [row[:2] for row in sample_rows] == [
        (stratum, n + 1) for stratum, size in sizes.items() for n in range(size)
    ]

    returning_ids = {row[2] for row in sample_rows[:1000]}
    dormant_ids = {row[2] for row in sample_rows[1000:]}
    assert len(returning_ids) == 1000 and returning_ids <= set(cohort)
    assert 440 < len(returning_ids & set(cohort[: len(cohort) // 2])) < 560
    assert dormant_ids <= {row[0] for row in fetch_sql_rows(medium_shop, DORMANT_USERS)}


@pytest.mark.parametrize("draw", [draw_without_replacement, draw_with_replacement])
def test_sampling_depends_on_seed_but_not_row_order(spark, draw):
    users_df = spark.range(5000).toDF("user_id")
    sample = collect_sorted_rows(draw(users_df, 50, 1))
    assert len(sample) == 50 and sample == collect_sorted_rows(
        draw(users_df.repartition(7), 50, 1)
    ) != collect_sorted_rows(draw(users_df, 50, 2))
    assert draw(users_df.where("user_id < 0"), 50, 1).count() == 0
    assert draw(users_df.where("user_id < 3"), 50, 1).count() == (
        50 if draw is draw_with_replacement else 3
    )


def test_sampled_evaluation_matches_full_evaluation_for_same_users(
    spark, taste_shop, tmp_path
):
    ap_by_user = dict(
        evaluation.evaluate_hybrid(spark, taste_shop, tmp_path, params=FAST_ALS_PARAMS)
        .select("user_id", "ap")
        .collect()
    )
    sample_df = holdout.sample_evaluation_users(spark, taste_shop, sample_size=100)
    sample_aps = [ap_by_user.get(row.user_id, 0.0) for row in sample_df.collect()]
    result_df = evaluation.evaluate_on_sample(
        spark,
        taste_shop,
        tmp_path,
        strategies=["hybrid"],
        sample_size=100,
        params=FAST_ALS_PARAMS,
    )
    assert tuple(result_df.first()) == pytest.approx(
        ("hybrid", 100, sum(sample_aps) / 100, 15, np.mean(sample_aps))
    )


def test_sampling_all_users_matches_full_evaluation(spark, odd_shop):
    expected = sorted(
        fetch_sql_rows(
            odd_shop, f"SELECT model_name, n_users, cohort_map FROM ({sql})"
        )[0]
        for sql in SCORE_QUERIES
    )
    assert_same_rows(
        evaluation.evaluate_on_sample(spark, odd_shop)
        .drop("n_dormant", "map_at_5")
        .collect(),
        expected,
    )


def test_sampled_map_estimates_approximate_full_map(spark, medium_shop):
    samples = evaluation.sampled_map_estimate(spark, medium_shop).toPandas()
    full_map = fetch_sql_rows(medium_shop, SEGMENT_SCORE)[0][2]
    assert sorted(samples.sample_no) == list(range(1, 21)) and set(samples.n_users) == {
        1000
    }
    assert (
        samples.sample_map.nunique() == 20
        and samples.sample_map.mean() == pytest.approx(full_map, rel=0.06)
    )
    np.testing.assert_allclose(samples.cohort_map, full_map)
    np.testing.assert_allclose(
        samples.deviation, abs(samples.sample_map / full_map - 1)
    )
