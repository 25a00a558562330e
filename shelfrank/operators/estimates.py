"""Cheaper approximations of the most expensive operators, each with a known error."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.functions.times import utc_date
from shelfrank.operators.best_sellers import PERIOD_NAMES, pool_period_conditions
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.scoring import explode_recommendations, with_top_products
from shelfrank.scratch import materialize

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_PRECISION = 15
# Limits the quantile rank error to 1/10,000 of the number of ids.
QUANTILE_ACCURACY = 10_000
# Number of sketch counters. Keeps the count error below 0.03% of the rows.
FREQUENT_ITEMS_SKETCH_SIZE = 10_000
# Pre-merge sketches in this many buckets so that no single task merges one from every input partition.
MERGE_BUCKETS = 64

# Initial pilot sample size for building a shortlist, and the over-fetch factor for each pilot user's top products.
PILOT_USERS = 2000
PILOT_DEPTH = 3


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def estimate_distinct_ids_by_month(purchases: DataFrame) -> DataFrame:
    """Estimate distinct users and products per month and overall (``all``) with HyperLogLog sketches.

    Returns (period, n_purchases, est_users, est_products). Purchases are scanned once and only sketches are shuffled.
    The overall estimates come from the union of the monthly sketches.
    """
    id_cols = {"est_users": "user_id", "est_products": "product_id"}
    rows = purchases.select(
        "*", trunc(utc_date(), "month").alias("month"), _merge_bucket()
    )
    # Ids are hashed first because the sketch would skip an empty string.
    sketches = rows.groupBy("month", "lane").agg(
        count("*").alias("n_purchases"),
        *(
            hll_sketch_agg(xxhash64(key), DISTINCT_PRECISION).alias(name)
            for name, key in id_cols.items()
        ),
    )
    merge_aggs = [
        sum_or_zero("n_purchases").alias("n_purchases"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols),
    ]
    monthly_estimates = sketches.groupBy(
        date_format("month", "yyyy-MM").alias("period")
    ).agg(*merge_aggs)
    return monthly_estimates.unionByName(
        sketches.agg(lit("all").alias("period"), *merge_aggs)
    )


def estimate_count_quantiles(counts: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Return (per_mille, n_ids, est_count) with approximate ``n_purchases`` quantiles, each an observed value."""
    estimates = percentile_approx(
        "n_purchases", [per_mille / 1000 for per_mille in per_milles], QUANTILE_ACCURACY
    )
    summary = counts.agg(count("*").alias("n_ids"), estimates.alias("estimates"))
    rows = summary.select(
        "*", posexplode(lit(list(per_milles))).alias("index", "per_mille")
    )
    return rows.select(
        "per_mille", "n_ids", get("estimates", "index").alias("est_count")
    )


def estimate_frequent_products(
    purchases: DataFrame, as_of: date, min_share: float
) -> DataFrame:
    """Find products estimated to account for at least ``min_share`` of a period's purchases.

    Returns (period, product_id, n_period, est_purchases). A fixed-size frequent-items sketch replaces exact counts,
    which avoids shuffling a row per product.
    """
    periods = array(
        *(
            when(cond, PERIOD_NAMES[pool])
            for pool, cond in pool_period_conditions(as_of).items()
        )
    )
    rows = (
        purchases.select("product_id", explode(periods).alias("period"))
        .dropna()
        .select("*", _merge_bucket())
    )
    sketches = rows.groupBy("period", "lane").agg(
        count("*").alias("n_rows"),
        expr(
            f"approx_top_k_accumulate(product_id, {FREQUENT_ITEMS_SKETCH_SIZE}) AS sketch"
        ),
    )
    max_items = int(1 / min_share) + 1
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {FREQUENT_ITEMS_SKETCH_SIZE}), {max_items})"
    merged = sketches.groupBy("period").agg(
        F.sum("n_rows").alias("n_period"), expr(top_k_expr).alias("leaders")
    )
    estimates = merged.select(
        "period", "n_period", inline("leaders").alias("product_id", "est_purchases")
    )
    frequent_products = estimates.filter(
        col("est_purchases") >= min_share * col("n_period")
    )
    return frequent_products.select("period", "product_id", "n_period", "est_purchases")


def shortlist_products(
    model: FactorModel,
    history: DataFrame,
    n: int,
    min_recall: float,
    seed: int,
    n_pilots: int = PILOT_USERS,
) -> DataFrame:
    """Select a catalogue subset with an estimated recall of at least ``min_recall``.

    Recall is measured against each user's top ``n`` unpurchased products. A random pilot sample of users is scored
    exactly, and their top products form the shortlist. A holdout sample of about the same size is scored to measure
    recall. Both samples grow fourfold until the target is met or the pilot sample includes every user.
    """
    n_users = model.users.count()
    sample_key = (xxhash64(lit(seed), "user_id") / 2.0**64 + 0.5) * n_users
    while True:
        sample = materialize(
            model.users.filter(sample_key < 2 * n_pilots).select("user_id", "features")
        )
        sample_history = skew_aware_join(
            history, sample.select("user_id"), "user_id", "left_semi"
        )
        recs = materialize(
            explode_recommendations(
                with_top_products(
                    sample, model.products, PILOT_DEPTH * n, sample_history
                )
            )
        )
        shortlist = (
            recs.filter(sample_key < n_pilots)
            .select("product_id", lit(1).alias("is_listed"))
            .distinct()
        )
        holdout = recs.filter((sample_key >= n_pilots) & (col("slot") <= n))
        recall = (
            holdout.join(shortlist, "product_id", "left")
            .agg(avg(coalesce("is_listed", lit(0))))
            .first()[0]
        )
        if n_pilots >= n_users or (recall or 0) >= min_recall:
            return model.products.join(shortlist, "product_id", "left_semi")
        n_pilots *= 4


def recommend_from_shortlist(
    model: FactorModel, shortlist: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Recommend each user's top ``n`` unpurchased products from the shortlist.

    Falls back to the full catalogue for users with fewer than ``n`` results.
    """
    users = model.users.select("user_id", "features")
    recs = materialize(with_top_products(users, shortlist, n, history))
    is_complete = size("picks") == n
    fallback_users = recs.filter(~is_complete).select("user_id")
    if fallback_users.isEmpty():
        return explode_recommendations(recs)
    fallback_recs = with_top_products(
        users.join(fallback_users, "user_id", "left_semi"), model.products, n, history
    )
    return explode_recommendations(recs.filter(is_complete).unionByName(fallback_recs))
