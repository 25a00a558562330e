"""Validation and response building for single-user recommendation requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    when,
)

from shelfrank.functions.arrays import coalesce_to_empty_array
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.strategies import explode_slots
from shelfrank.settings import BASELINE, BY_SEGMENT, HYBRID

OK = "ok"
NO_USER = "no_user"
UNKNOWN_STRATEGY = "unknown_strategy"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming requests and add a ``status``. Accepted ones default to the hybrid strategy."""
    strategy = col("strategy")
    is_valid_strategy = strategy.isNull() | strategy.isin(BASELINE, BY_SEGMENT)
    status = (
        when(col("user_id").isNull(), NO_USER)
        .when(is_valid_strategy, OK)
        .otherwise(UNKNOWN_STRATEGY)
    )
    validated = requests.dropDuplicates(["request_id"]).withColumn("status", status)
    return validated.withColumn(
        "strategy", coalesce(strategy, when(col("status") == OK, HYBRID))
    )


def filter_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(col("status") == OK)


def filter_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, as submitted, with the rejection reason in ``status``."""
    return validated.filter(col("status") != OK)


def build_response_slots(validated: DataFrame, lists: DataFrame) -> DataFrame:
    """Build five rows per accepted request from (user_id, strategy, products) lists; rejected requests get slot 0."""
    columns = ["request_id", "user_id", "status"]
    accepted = explode_slots(
        skew_aware_join(
            filter_accepted_requests(validated), lists, ["user_id", "strategy"]
        ),
        columns,
    )
    rejected = filter_rejected_requests(validated).select(
        *columns, lit(0).alias("slot")
    )
    responses = accepted.unionByName(rejected, allowMissingColumns=True)
    return responses.select("request_id", "slot", "user_id", "status", "product_id")


def join_stored_lists(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``products`` from (user_id, strategy, products) lists. Unknown users fall back to the null-user list."""
    defaults = lists.filter(col("user_id").isNull()).select(
        "strategy", col("products").alias("default_products")
    )
    with_user_lists = skew_aware_join(requests, lists, ["user_id", "strategy"], "left")
    # Safe to broadcast: there is only one default list per strategy.
    with_defaults = with_user_lists.join(broadcast(defaults), "strategy")
    return with_defaults.withColumn(
        "products", coalesce("products", "default_products")
    ).drop("default_products")


def first_reports(feed: DataFrame) -> DataFrame:
    """Return the earliest ``sent_at`` for each (user_id, product_id) pair in the purchase feed."""
    return feed.groupBy("user_id", "product_id").agg(F.min("sent_at").alias("sent_at"))


def exclude_reported_products(responses: DataFrame, reports: DataFrame) -> DataFrame:
    """Remove nulls and purchases reported by request time (see :func:`first_reports`) from each ``products`` list."""
    slots = explode_slots(responses, ["request_id", "requested_at", "user_id"])
    stale = skew_aware_join(slots, reports, ["user_id", "product_id"]).filter(
        col("sent_at") <= col("requested_at")
    )
    stale_lists = stale.groupBy("request_id").agg(
        collect_list("product_id").alias("stale")
    )
    joined = responses.join(stale_lists, "request_id", "left")
    return joined.withColumn(
        "products",
        array_except(array_compact("products"), coalesce_to_empty_array("stale")),
    ).drop("stale")
