"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from shelfrank.operators.estimates import recommend_from_shortlist, shortlist_products
from shelfrank.operators.factorization import FactorModel
from shelfrank.plans import estimates
from shelfrank.plans.preparation_sql import LOG_CTE, PREPARED_CTES, build_pools_sql
from shelfrank.scratch import create_summary_df
from tests.helpers import collect_user_lists, collect_sorted_rows, fetch_sql_rows

HISTORY_SCHEMA = "user_id bigint, product_id string"


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def make_factor_model(spark, user_factors, product_factors):
    product_rows = [(f"p{i}", vector) for i, vector in enumerate(product_factors)]
    return FactorModel(
        create_summary_df(
            spark, enumerate(user_factors), "user_id bigint, features array<float>"
        ),
        create_summary_df(
            spark, product_rows, "product_id string, features array<float>"
        ),
    )


def test_approx_distinct_counts_are_within_tolerance(spark, shop):
    exact = fetch_sql_rows(
        shop,
        f"""WITH {LOG_CTE}, months AS (SELECT *, strftime(ts, '%Y-%m') AS month FROM log)
            SELECT coalesce(month, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT product_id)
            FROM months GROUP BY ROLLUP (month) ORDER BY 1""",
    )
    estimated = collect_sorted_rows(estimates.approx_distinct_profile(spark, shop))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in estimated], [row[2:] for row in exact], rtol=0.03
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, shop):
    rows = collect_sorted_rows(estimates.approx_count_quantiles(spark, shop))
    assert len(rows) == 10
    for entity, per_mille, n_ids, estimate in rows:
        counts = [
            n
            for (n,) in fetch_sql_rows(
                shop,
                f"WITH {LOG_CTE} SELECT count(*) FROM log GROUP BY {entity}_id ORDER BY 1",
            )
        ]
        rank_errors = [
            abs(rank - n_ids * per_mille / 1000)
            for rank, n in enumerate(counts, 1)
            if n == estimate
        ]
        assert n_ids == len(counts) and min(rank_errors) <= 0.0005 * n_ids + 1


def test_approx_best_sellers_finds_heavy_hitters(spark, shop):
    estimated = collect_sorted_rows(estimates.approx_best_sellers(spark, shop))
    exact = fetch_sql_rows(shop, f"WITH {LOG_CTE} {build_pools_sql('log', size=10**9)}")
    for pool_code, period in zip("AQW", ("all_time", "three_months", "one_week")):
        exact_counts = {
            product: n for pool, _, product, n in exact if pool == pool_code
        }
        total = sum(exact_counts.values())
        estimated_counts = {
            product: n
            for name, product, n_period, n in estimated
            if (name, n_period) == (period, total)
        }
        assert {
            product for product, n in exact_counts.items() if n > 0.005 * total
        } <= estimated_counts.keys()
        for product, estimate in estimated_counts.items():
            assert (
                exact_counts[product] >= 0.003 * total
                and abs(estimate - exact_counts[product]) <= 0.001 * total
            )


def test_approx_unseen_picks_meets_recall_target(spark, shop):
    user_factors = dict(fetch_sql_rows(shop, "FROM saved_user_factors"))
    product_ids, product_factors = zip(
        *fetch_sql_rows(shop, "FROM saved_product_factors")
    )
    scores = dict(
        zip(
            user_factors,
            np.array(list(user_factors.values())) @ np.array(product_factors).T,
        )
    )
    product_index = {product_id: i for i, product_id in enumerate(product_ids)}
    for user, product in fetch_sql_rows(
        shop, f"WITH {PREPARED_CTES} SELECT user_id, product_id FROM recent"
    ):
        if user in scores and product in product_index:
            scores[user][product_index[product]] = -np.inf

    recommendations = collect_sorted_rows(estimates.approx_unseen_picks(spark, shop))
    assert [row[:2] for row in recommendations] == [
        (user, slot) for user in sorted(user_factors) for slot in (1, 2)
    ]
    assert all(
        score == scores[user][product_index[product]]
        for user, _, product, score in recommendations
    )
    assert (
        np.mean(
            [
                score >= np.partition(scores[user], -2)[-2]
                for user, _, _, score in recommendations
            ]
        )
        >= 0.95
    )


def test_shortlist_prunes_products_only_when_user_factors_are_similar(spark):
    rng = np.random.default_rng(3)
    history_df = create_summary_df(spark, [], HISTORY_SCHEMA)
    vectors = rng.normal(size=(1000, 32))
    diverse_model = make_factor_model(spark, vectors.tolist(), vectors.tolist())
    similar_model = make_factor_model(
        spark, (vectors * 0.1 + 1).tolist(), vectors.tolist()
    )
    assert (
        shortlist_products(
            diverse_model, history_df, 2, 0.97, seed=1, n_pilots=100
        ).count()
        == 1000
    )
    assert (
        shortlist_products(
            similar_model, history_df, 2, 0.97, seed=1, n_pilots=100
        ).count()
        < 50
    )
    assert (
        shortlist_products(
            similar_model, history_df, 2, 0.97, seed=1, n_pilots=5000
        ).count()
        < 50
    )


def test_falls_back_to_full_catalogue_when_shortlist_is_exhausted(spark):
    model = make_factor_model(spark, [[1.0], [1.0]], [[4.0], [3.0], [2.0], [1.0]])
    shortlist_df = model.products.filter("product_id < 'p2'")
    recommendations_df = recommend_from_shortlist(
        model, shortlist_df, create_summary_df(spark, [(1, "p0")], HISTORY_SCHEMA), 2
    )
    assert collect_user_lists(recommendations_df) == {0: ["p0", "p1"], 1: ["p1", "p2"]}
