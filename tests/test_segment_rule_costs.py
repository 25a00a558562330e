"""Tests that comparing segment rules reuses rule-independent intermediate results."""

from unittest.mock import Mock

from shelfrank.operators import preparation
from shelfrank.plans.list_rules import compare_segment_rules


def test_pair_summary_is_computed_once_for_all_outlier_rules(
    spark, boundary_shop, monkeypatch
):
    monkeypatch.setattr(
        preparation,
        "summarise_pairs",
        summarise_spy := Mock(wraps=preparation.summarise_pairs),
    )
    assert (
        compare_segment_rules(
            spark, boundary_shop, min_pairs=[2], n_months=[3], outliers_as_new=[True]
        ).count()
        == 2
    )
    assert summarise_spy.call_count == 1
