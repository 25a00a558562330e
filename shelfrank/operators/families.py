"""Content-based recommendations and affinities by product family, derived from the product id prefix.

Purchases are aggregated to one row per (user, family) before being collected per user, so a task's memory use per
user scales with the number of families rather than the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from shelfrank.functions.arrays import coalesce_to_empty_array
from shelfrank.functions.products import family_prefix
from shelfrank.operators.counts import count_by
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.ranking import best_seller_order, with_global_row_number, top_k
from shelfrank.scratch import materialize

# Family sets are processed in slices of this size to distribute very large sets across tasks.
FAMILIES_PER_SLICE = 32


def with_family(df: DataFrame) -> DataFrame:
    """Add the ``family`` of each row's product."""
    return df.withColumn("family", family_prefix())


def build_family_pools(purchases: DataFrame, size: int) -> DataFrame:
    """Return (product_id, n_purchases, family, pool_rank) for the top ``size`` best-sellers in each family."""
    return top_k(
        with_family(count_by(purchases, "product_id")),
        size,
        best_seller_order(),
        "pool_rank",
        per=["family"],
    )


def recommend_from_favourite_family(
    history: DataFrame, pools: DataFrame, k: int
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products from the pool of each user's most-purchased family.

    Returns (user_id, slot, family, product_id).
    """
    pools = materialize(pools)
    purchased = skew_aware_join(
        history, pools.select("product_id", "family"), "product_id"
    ).groupBy("user_id", "family")
    purchased = purchased.agg(collect_set("product_id").alias("bought"))
    ranked_products = sort_array(collect_list(struct("pool_rank", "product_id")))[
        "product_id"
    ]
    pool_lists = pools.groupBy("family").agg(ranked_products.alias("pool"))

    counts = count_by(with_family(history), "user_id", "family")
    favourites = top_k(
        counts, 1, best_seller_order("family"), "place", per=["user_id"]
    ).select("user_id", "family")
    candidates = skew_aware_join(
        favourites.join(purchased, ["user_id", "family"], "left"), pool_lists, "family"
    )
    top_products = F.slice(
        array_except("pool", coalesce_to_empty_array("bought")), 1, k
    )
    slots = candidates.select(
        "user_id", "family", posexplode(top_products).alias("index", "product_id")
    )
    return slots.select(
        "user_id", (col("index") + 1).alias("slot"), "family", "product_id"
    )


def recommend_from_unexplored_families(
    users: DataFrame, history: DataFrame, top_sellers: DataFrame, k: int
) -> DataFrame:
    """Recommend the best ``k`` per-family ``top_sellers`` from families each user has not purchased from.

    Returns (user_id, slot, family, product_id). For a user with purchases in f families, the results are always among
    the first f + k top sellers, so only those are considered.
    """
    ranked = with_global_row_number(
        top_sellers, best_seller_order(), "position"
    ).select("position", "family", "product_id")
    user_families = skew_aware_join(
        with_family(history).select("user_id", "family"),
        ranked.drop("product_id"),
        "family",
    )
    seen = (
        user_families.distinct()
        .groupBy("user_id")
        .agg(collect_list("position").alias("visited"))
    )
    excluded = coalesce("visited", array().cast("array<bigint>"))
    positions = F.slice(
        array_except(sequence(lit(1), F.size(excluded).cast("bigint") + k), excluded),
        1,
        k,
    )
    slots = users.join(seen, "user_id", "left").select(
        "user_id", posexplode(positions).alias("index", "position")
    )
    recs = skew_aware_join(slots, ranked, "position")
    return recs.select(
        "user_id", (col("index") + 1).alias("slot"), "family", "product_id"
    )


def compute_buyer_overlap(purchases: DataFrame) -> DataFrame:
    """Return (family_a, family_b, n_both, n_a, n_b, lift) for each pair of families with a buyer in common.

    Users with the same set of families are aggregated first. The pairs generated from a set are partially aggregated
    before the shuffle, and no set generates more pairs than there are result rows.
    """
    user_families = with_family(purchases).select("user_id", "family").distinct()
    per_user = user_families.groupBy("user_id").agg(
        sort_array(collect_list("family")).alias("families")
    )
    family_sets = materialize(
        per_user.groupBy("families").agg(count("*").alias("n_users"))
    )

    n_families = F.size("families")
    slice_starts = sequence(lit(1), n_families, lit(FAMILIES_PER_SLICE))
    slices = family_sets.filter(n_families > 1).withColumn(
        "start", explode(slice_starts)
    )
    exploded = slices.repartition("families", "start").select(
        "*",
        posexplode(F.slice("families", "start", FAMILIES_PER_SLICE)).alias(
            "offset", "family_a"
        ),
    )
    remaining_families = F.slice(
        "families", col("start") + col("offset") + 1, n_families
    )
    combinations = exploded.select(
        "family_a", explode(remaining_families).alias("family_b"), "n_users"
    )
    pairs = combinations.groupBy("family_a", "family_b").agg(
        F.sum("n_users").alias("n_both")
    )

    buyers = (
        family_sets.select(explode("families").alias("family"), "n_users")
        .groupBy("family")
        .sum("n_users")
    )
    pair_stats = pairs.join(buyers.toDF("family_a", "n_a"), "family_a").join(
        buyers.toDF("family_b", "n_b"), "family_b"
    )
    lift = (col("n_both") / col("n_a")) * (
        family_sets.agg(F.sum("n_users")).scalar() / col("n_b")
    )
    return pair_stats.select(
        "family_a", "family_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )
