"""Approximate jobs for logs and catalogues where exact computation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import estimates
from shelfrank.operators.joins import union_labelled
from shelfrank.plans.exploration import count_purchases_by_entity
from shelfrank.plans.preparation import open_log
from shelfrank.settings import CLOSED_LOG, MODEL_SLOTS, SEED, Rules
from shelfrank.sources.inputs import read_purchases
from shelfrank.sources.models import read_saved_model


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and product counts per month and overall, typically within 1%."""
    return estimates.estimate_distinct_ids_by_month(read_purchases(spark, data_dir))


def approx_count_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    per_milles: Sequence[int] = (250, 500, 750, 990, 999)
) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of purchase counts per user and per product."""
    counts = count_purchases_by_entity(read_purchases(spark, data_dir))
    quantiles = {
        entity: estimates.estimate_count_quantiles(df, per_milles)
        for entity, df in counts.items()
    }
    return union_labelled("entity", quantiles)


def approx_best_sellers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.004,
    rules: Rules = CLOSED_LOG
) -> DataFrame:
    """Return products that account for at least ``min_share`` of a period's purchases, with estimated counts."""
    log = open_log(spark, data_dir, rules)
    return estimates.estimate_frequent_products(log.purchases, log.as_of, min_share)


def approx_unseen_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    recall: float = 0.97,
    seed: int = SEED,
    rules: Rules = Rules()
) -> DataFrame:
    """Recommend each modelled user's top two unpurchased products from a shortlist calibrated to reach ``recall``."""
    model = read_saved_model(spark, data_dir)
    history = open_log(spark, data_dir, rules).recent
    shortlist = estimates.shortlist_products(model, history, MODEL_SLOTS, recall, seed)
    return estimates.recommend_from_shortlist(model, shortlist, history, MODEL_SLOTS)
