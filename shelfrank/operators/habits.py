"""Co-purchase and repeat-purchase recommendations based only on purchase history."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    min_by,
    sort_array,
    struct,
)

from shelfrank.functions.baskets import select_top_candidates
from shelfrank.operators.joins import join_cold_keys, skew_aware_join
from shelfrank.operators.ranking import top_k
from shelfrank.scratch import materialize

# Users with more distinct products than this have their candidates distributed across tasks.
BASKET_PRODUCTS = 5000


def co_purchase_pools(pairs: DataFrame, size: int) -> DataFrame:
    """Return (because_of, product_id, overlap, pool_rank) with each product's top co-purchases by shared buyers.

    ``pairs`` must be distinct (user_id, product_id) rows excluding heavy buyers, since cost is quadratic in a user's
    product count. Product pairs are aggregated map-side, so only their counts are shuffled.
    """
    co_purchases = pairs.withColumnRenamed("product_id", "because_of").join(
        pairs, "user_id"
    )
    grouped = co_purchases.filter("product_id != because_of").groupBy(
        "because_of", "product_id"
    )
    overlap_counts = grouped.agg(count("*").alias("overlap"))
    return top_k(
        overlap_counts,
        size,
        [desc("overlap"), "product_id"],
        "pool_rank",
        per=["because_of"],
    )


def recommend_co_purchases(pairs: DataFrame, pools: DataFrame, n: int) -> DataFrame:
    """Recommend each user's top ``n`` unpurchased products by co-purchase score.

    Returns (user_id, slot, product_id, score, because_of). ``pairs`` must be distinct (user_id, product_id) rows.
    The score sums a product's overlaps across the pools of the user's purchases, and ``because_of`` is the purchased
    product that contributes the most.
    """
    heavy_users = materialize(
        pairs.groupBy("user_id")
        .count()
        .filter(col("count") > BASKET_PRODUCTS)
        .hint("rebalance")
    )
    if heavy_users.isEmpty():
        return _recommend_by_basket(pairs, pools, n)
    regular, skewed = (
        skew_aware_join(pairs, heavy_users.drop("count"), "user_id", how, heavy_users)
        for how in ("left_anti", "left_semi")
    )
    return _recommend_by_basket(regular, pools, n).unionByName(
        _recommend_by_candidate(materialize(skewed), pools, n)
    )


def _recommend_by_basket(pairs: DataFrame, pools: DataFrame, n: int) -> DataFrame:
    """Score each user's basket in a single task, shuffling purchases instead of candidates.

    Pools for hot keys are broadcast; the rest are joined to the purchases and shuffled with them.
    """
    pool_lists = pools.groupBy("because_of").agg(
        collect_list(struct("product_id", "overlap")).alias("pool")
    )
    cold_joined, hot_pools = join_cold_keys(
        pairs.withColumnRenamed("product_id", "because_of"), pool_lists, "because_of"
    )
    broadcast_pools = pairs.sparkSession.sparkContext.broadcast(
        hot_pools.toArrow().combine_chunks()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from select_top_candidates(batch, broadcast_pools.value, n)

    # Repartition first, since partial aggregation with collect_list does not reduce the shuffle size.
    by_user = cold_joined.repartition("user_id").groupBy("user_id")
    baskets = by_user.agg(collect_list(struct("because_of", "pool")).alias("bought"))
    schema = "user_id {user_id}, slot int, product_id {product_id}, score bigint, because_of {product_id}"
    return baskets.mapInArrow(score_batches, schema.format(**dict(pairs.dtypes)))


def _recommend_by_candidate(pairs: DataFrame, pools: DataFrame, n: int) -> DataFrame:
    """Score candidates by shuffling one row per (purchase, candidate), which scales to any history size."""
    candidates = skew_aware_join(
        pairs.withColumnRenamed("product_id", "because_of"), pools, "because_of"
    )
    top_contributor = min_by("because_of", struct(-col("overlap"), "because_of")).alias(
        "because_of"
    )
    scored = candidates.groupBy("user_id", "product_id").agg(
        F.sum("overlap").alias("score"), top_contributor
    )
    unpurchased = scored.join(pairs, ["user_id", "product_id"], "left_anti")
    top_products = top_k(
        unpurchased, n, [desc("score"), "product_id"], "slot", per=["user_id"]
    )
    return top_products.select("user_id", "slot", "product_id", "score", "because_of")


def recommend_repeat_purchases(purchases: DataFrame, n: int) -> DataFrame:
    """Return (user_id, picks) with each user's top ``n`` products, scored by number of distinct purchase timestamps.

    Ties are broken by the most recent purchase.
    """
    pair_stats = purchases.groupBy("user_id", "product_id").agg(
        count_distinct("epoch_s").alias("score"), F.max("epoch_s").alias("last_s")
    )
    top_products = top_k(
        pair_stats,
        n,
        [desc("score"), desc("last_s"), "product_id"],
        "place",
        per=["user_id"],
    )
    sorted_recs = sort_array(
        collect_list(struct("place", struct("product_id", "score").alias("pick")))
    )
    return top_products.groupBy("user_id").agg(sorted_recs["pick"].alias("picks"))
