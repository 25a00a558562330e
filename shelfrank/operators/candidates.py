"""Filter and deduplicate candidate lists from upstream systems for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.preparation import get_distinct_purchase_pairs
from shelfrank.operators.ranking import top_k


def select_first_unseen(
    candidate_lists: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Select the first ``k`` distinct products not in the user's history from each (list_id, user_id, products) list.

    Returns (list_id, slot, product_id, list_position). Candidates are anti-joined on (user_id, product_id), which
    avoids duplicating a long history for each of a user's lists.
    """
    candidates = candidate_lists.select(
        "list_id", "user_id", posexplode("products").alias("index", "product_id")
    )
    candidates = candidates.filter(col("product_id").isNotNull())
    unseen = skew_aware_join(
        candidates,
        get_distinct_purchase_pairs(history),
        ["user_id", "product_id"],
        "left_anti",
    )
    deduplicated = unseen.groupBy("list_id", "product_id").agg(
        (F.min("index") + 1).alias("list_position")
    )
    top_candidates = top_k(deduplicated, k, ["list_position"], "slot", per=["list_id"])
    return top_candidates.select("list_id", "slot", "product_id", "list_position")
