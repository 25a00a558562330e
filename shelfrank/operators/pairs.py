"""User-product pair summary, materialized in one scan of the log to derive pools, activity, histories and ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, least, lit, sequence, when

from shelfrank.scratch import materialize

# Counts are exploded into ratings in chunks of this size, to keep array sizes bounded.
RATINGS_PER_ARRAY = 4096


def summarise_pairs(
    purchases: DataFrame, counts: Sequence[Column], is_history: Column
) -> DataFrame:
    """Aggregate purchases per pair and history timestamp, and materialize (user_id, product_id, epoch_s, counts...).

    Args:
        counts: Aliased, additive aggregate expressions.
        is_history: Whether a purchase is part of the user's history. A pair's others share one row with null epoch_s.
    """
    history_time = when(is_history, col("epoch_s")).alias("epoch_s")
    return materialize(
        purchases.groupBy("user_id", "product_id", history_time).agg(*counts)
    )


def get_purchase_history(pairs: DataFrame) -> DataFrame:
    """Return the purchase history rows, unique by user, product and timestamp."""
    return pairs.filter(isnotnull("epoch_s"))


def explode_purchases(pairs: DataFrame, count_col: str) -> DataFrame:
    """Explode the history into one (user_id, product_id) row per purchase counted in ``count_col``."""
    remaining = explode(sequence(count_col, lit(1), lit(-RATINGS_PER_ARRAY)))
    position_in_chunk = explode(
        sequence(lit(1), least("remaining", lit(RATINGS_PER_ARRAY)))
    )
    exploded = (
        get_purchase_history(pairs)
        .withColumn("remaining", remaining)
        .withColumn("number", position_in_chunk)
    )
    return exploded.select("user_id", "product_id")
