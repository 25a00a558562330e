"""Co-purchase and repeat-purchase recommendations. No training is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from shelfrank.operators.habits import (
    recommend_co_purchases,
    co_purchase_pools,
    recommend_repeat_purchases,
)
from shelfrank.operators.preparation import get_distinct_purchase_pairs
from shelfrank.operators.strategies import (
    RecommendationListBuilder,
    explode_slots_with_source,
    prepend_recommendations,
)
from shelfrank.plans.preparation import open_log
from shelfrank.scratch import materialize
from shelfrank.settings import CLOSED_LOG, LIST_LENGTH, Rules
from shelfrank.sources.tables import Workspace


def recommend_by_co_purchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = Rules()
) -> DataFrame:
    """Recommend five co-purchased products per recent buyer, each with the purchase that contributed most to it.

    Writes the per-product candidate pools to ``co_purchase_pools`` and the recommendations to ``lists/co_purchase``.
    """
    workspace = Workspace(spark, output_dir)
    log = open_log(spark, data_dir, rules)
    purchase_pairs = materialize(get_distinct_purchase_pairs(log.recent))
    pools = co_purchase_pools(log.without_outliers(purchase_pairs), rules.pool_size)
    recs = recommend_co_purchases(
        purchase_pairs, workspace.table("co_purchase_pools").replace(pools), LIST_LENGTH
    )
    return workspace.table("lists/co_purchase").replace(recs)


def recommend_buy_again(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_again: int = 2,
    rules: Rules = CLOSED_LOG
) -> DataFrame:
    """Recommend each user's most frequent purchases, then segment best-sellers, and write to ``lists/buy_again``."""
    log = open_log(spark, data_dir, rules)
    best_sellers = (
        RecommendationListBuilder(log)
        .by_segment()
        .withColumnRenamed("products", "best_sellers")
    )
    candidates = best_sellers.join(
        recommend_repeat_purchases(log.recent, n_again), "user_id", "left"
    )
    slots = explode_slots_with_source(
        prepend_recommendations(
            candidates.withColumn("picks", coalesce("picks", array())), n_again
        ),
        "again",
    )
    recs = slots.drop("segment").withColumnRenamed("score", "n_times")
    return Workspace(spark, output_dir).table("lists/buy_again").replace(recs)
