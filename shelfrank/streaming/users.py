"""Active user tracking over the streaming purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_list, get, lit, sort_array

from shelfrank.functions.times import utc_time
from shelfrank.operators.activity import (
    in_active_period,
    get_latest_purchases,
    get_latest_time,
    purchase_sort_key,
)
from shelfrank.settings import ACTIVE_MIN_PURCHASES
from shelfrank.sources.inputs import drop_incomplete_rows, stream_input
from shelfrank.sources.tables import MergeSpec, Workspace
from shelfrank.streaming.runner import Pace, run_stream

LATEST_PURCHASES_SCHEMA = (
    "user_id bigint, latest array<struct<epoch_s: bigint, product_id: string>>"
)
MERGE_LATEST_PURCHASES_EXPR = f"slice(sort_array(array_distinct(flatten(collect_list(latest))), false), 1, {ACTIVE_MIN_PURCHASES})"


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each user's three latest distinct purchases and return the resulting activity status.

    Activity depends only on those three, which can be computed by merging each micro-batch's latest three. The table
    is therefore the only state, and each batch is pre-aggregated before grouping to avoid skew from heavy buyers.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.table(
        "latest_purchases",
        merge=MergeSpec(["user_id"], {"latest": MERGE_LATEST_PURCHASES_EXPR}),
    )

    def upsert_latest_purchases(batch_df: DataFrame, batch_id: int) -> None:
        purchases_by_user = get_latest_purchases(
            batch_df, ACTIVE_MIN_PURCHASES
        ).groupBy("user_id")
        latest_purchases = sort_array(collect_list(purchase_sort_key()), asc=False)
        table.append(
            purchases_by_user.agg(latest_purchases.alias("latest")), f"batch-{batch_id}"
        )

    purchases_df = drop_incomplete_rows(
        stream_input(spark, data_dir, "purchases", pace.files_per_batch)
    )
    run_stream(
        purchases_df.writeStream.foreachBatch(upsert_latest_purchases),
        workspace,
        "latest_purchases",
        pace,
    )

    users_df = table.read(if_absent=LATEST_PURCHASES_SCHEMA).select(
        "user_id",
        get("latest.epoch_s", 0).alias("last_s"),
        get("latest.epoch_s", ACTIVE_MIN_PURCHASES - 1).alias("third_s"),
    )
    is_active = coalesce(
        in_active_period(get_latest_time(users_df, "last_s"), "third_s"), lit(False)
    )
    timestamp_columns = [
        utc_time("last_s").alias("last_ts"),
        utc_time("third_s").alias("third_ts"),
    ]
    return users_df.select("user_id", *timestamp_columns, is_active.alias("is_active"))
