"""Recommendation quality metrics: average precision of ranked lists and error of predicted scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from shelfrank.functions.aggregates import stable_mean, sum_or_zero
from shelfrank.functions.products import family_prefix
from shelfrank.functions.vectors import clip
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.strategies import explode_slots
from shelfrank.settings import LIST_LENGTH

# A user's actual products are joined to their lists in chunks of at most this size.
MAX_ACTUALS_PER_ARRAY = 4096


def with_average_precision(
    lists: DataFrame,
    actual: DataFrame,
    k: int = LIST_LENGTH,
    many_per_user: bool = False,
) -> DataFrame:
    """Replace each list's ``products`` with ``n_actual``, ``n_hits`` and ``ap``, its average precision at ``k``.

    The first occurrence of each actual product in the top ``k`` slots adds (cumulative hits / slot). Nulls and
    duplicates count as misses but keep their slot. The sum is divided by min(k, n_actual); AP is 0 if that is 0.

    Args:
        lists: ``user_id``, ``products`` and any other columns that, together with the user, identify a list.
        actual: Distinct ground-truth (user_id, product_id) pairs.
        k: The rank cutoff, at least 1.
        many_per_user: Set if one user may own a large share of the lists, to spread that user's rows across tasks.
    """
    hits = find_hits(lists, actual, k, many_per_user)
    return hits.withColumns(
        {"n_hits": size("hit_slots"), "ap": _average_precision(lit(k))}
    ).drop("hit_slots")


def find_hits(
    lists: DataFrame, actual: DataFrame, k: int, many_per_user: bool = False
) -> DataFrame:
    """Replace ``products`` with ``n_actual`` and the sorted ``hit_slots``; see :func:`with_average_precision`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    key_cols = [name for name in lists.columns if name != "products"]
    match_fn = _match_slots if many_per_user else _match_lists
    matched = match_fn(lists.withColumn("products", F.slice("products", 1, k)), actual)
    return matched.groupBy(*key_cols, "n_actual").agg(
        sort_array(collect_set("hit_slot")).alias("hit_slots")
    )


def _match_lists(shown: DataFrame, actual: DataFrame) -> DataFrame:
    """Add ``n_actual`` and explode each list by ``hit_slot`` using one join on the user. Misses are not exploded."""
    user_window = Window.partitionBy("user_id")
    chunk_id = ceil(
        row_number().over(user_window.orderBy("product_id")) / MAX_ACTUALS_PER_ARRAY
    )
    numbered = actual.withColumns(
        {"part": chunk_id, "n_actual": count("*").over(user_window)}
    )
    chunks = numbered.groupBy("user_id", "n_actual", "part").agg(
        collect_list("product_id").alias("_bought")
    )
    matched = shown.join(chunks.drop("part"), "user_id", "left").fillna(0, ["n_actual"])
    hit_slots = transform(
        array_intersect("_bought", "products"),
        lambda hit: array_position("products", hit),
    )
    return matched.withColumn("hit_slot", explode_outer(hit_slots))


def _match_slots(shown: DataFrame, actual: DataFrame) -> DataFrame:
    """Like :func:`_match_lists`, but join per slot so a list's cost is independent of its user's purchase count."""
    actual_counts = actual.groupBy("user_id").agg(count("*").alias("n_actual"))
    lists = skew_aware_join(shown, actual_counts, "user_id", "left").fillna(
        0, ["n_actual"]
    )
    # Duplicate products map to the slot of their first occurrence.
    slots = explode_slots(lists, lists.columns).withColumn(
        "slot", array_position("products", col("product_id"))
    )
    matched = skew_aware_join(
        slots.drop("products"),
        actual.withColumn("is_hit", lit(True)),
        ["user_id", "product_id"],
        "left",
    )
    return matched.withColumn("hit_slot", when(col("is_hit"), col("slot")))


def compute_metrics_at_k(
    hits: DataFrame, by: str, k_values: Sequence[int]
) -> DataFrame:
    """Aggregate :func:`find_hits` output per ``by`` and ``k``: list and hit counts, mean precision and recall, MAP."""
    k, n_hits = col("k"), size("hit_slots")
    hits_at_k = hits.withColumn("k", explode(lit(list(k_values))))
    hits_at_k = hits_at_k.withColumn(
        "hit_slots", F.filter("hit_slots", lambda slot: slot <= k)
    )
    metrics = {
        "precision_at_k": n_hits / k,
        "recall_at_k": coalesce(try_divide(n_hits, "n_actual"), lit(0.0)),
        "map_at_k": _average_precision(k),
    }
    totals = count("*").alias("n_users"), sum_or_zero(n_hits).alias("n_hits")
    return (
        hits_at_k.withColumns(metrics)
        .groupBy(by, "k")
        .agg(*totals, *(stable_mean(name).alias(name) for name in metrics))
    )


def _average_precision(k: Column) -> Column:
    precisions = transform("hit_slots", lambda slot, hit_idx: (hit_idx + 1) / slot)
    precision_sum = aggregate(
        precisions, lit(0.0), lambda acc, precision: acc + precision
    )
    return coalesce(try_divide(precision_sum, least("n_actual", k)), lit(0.0))


def precision_summary() -> list[Column]:
    """Return aggregates for :func:`with_average_precision` output: n_users, n_hits and cohort_map (mean AP)."""
    return [
        count("*").alias("n_users"),
        sum_or_zero("n_hits").alias("n_hits"),
        stable_mean("ap").alias("cohort_map"),
    ]


def compute_prediction_error(
    predictions: DataFrame, count_col: str = "n_purchases"
) -> DataFrame:
    """Return one row (n_pairs, n_dropped, rmse, rmse_per_row) for purchased pairs, dropping null ``prediction`` values.

    A purchased pair's label is 1, and its prediction is clipped to [0, 1]. ``rmse`` weights a pair purchased n times
    by n squared, as a many-to-many join of its purchases and predictions would; ``rmse_per_row`` weights it by n.
    """
    is_scored = col("prediction").isNotNull()
    n = when(is_scored, col(count_col).cast("double"))

    def weighted_rmse(weight: Column) -> Column:
        return sqrt(F.sum(weight * (1 - clip("prediction")) ** 2) / F.sum(weight))

    return predictions.agg(
        count_if(is_scored).alias("n_pairs"),
        count_if(~is_scored).alias("n_dropped"),
        weighted_rmse(n * n).alias("rmse"),
        weighted_rmse(n).alias("rmse_per_row"),
    )


def compute_list_diversity(lists: DataFrame, by: str) -> DataFrame:
    """Compute per ``by``: user, empty slot and product counts, the top product's reach, and mean families per list."""
    n_families = size(
        array_distinct(
            transform(array_compact("products"), lambda product: family_prefix(product))
        )
    )
    slots = explode_slots(
        lists.withColumn("n_families", n_families), [by, "n_families"]
    )
    # Count list-level metrics on the first slot only, so the lists are scanned just once.
    is_first = col("slot") == 1
    by_product = slots.groupBy(by, "product_id").agg(
        count("*").alias("n_slots"),
        count_if(is_first).alias("n_lists"),
        F.sum(when(is_first, col("n_families"))).alias("n_families"),
    )
    is_filled = col("product_id").isNotNull()
    return by_product.groupBy(by).agg(
        F.sum("n_lists").alias("n_users"),
        sum_or_zero(when(~is_filled, col("n_slots"))).alias("n_empty_slots"),
        count("product_id").alias("n_products"),
        F.max(when(is_filled, col("n_slots")).otherwise(0)).alias("top_product_users"),
        (F.sum("n_families") / F.sum("n_lists")).alias("mean_families"),
    )
