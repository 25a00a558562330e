"""Test that a backtest does not rematerialize the purchase log for each month."""

from datetime import date
from unittest.mock import Mock

from shelfrank.operators import preparation
from shelfrank.plans.comparisons import rolling_backtest


def test_backtest_scores_month_without_building_pair_summary(
    spark, boundary_shop, monkeypatch
):
    monkeypatch.setattr(
        preparation,
        "summarise_pairs",
        summarise_spy := Mock(wraps=preparation.summarise_pairs),
    )
    scores = rolling_backtest(
        spark, boundary_shop, first_month=date(2014, 6, 1), n_months=1
    ).collect()
    assert [score.n_users for score in scores] == [4, 4]
    assert summarise_spy.call_count == 0
