"""Streaming request serving from precomputed recommendation lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, when

from shelfrank.operators import requests
from shelfrank.operators.strategies import RecommendationListBuilder
from shelfrank.plans.preparation import open_log
from shelfrank.scratch import materialize
from shelfrank.settings import CLOSED_LOG, Rules
from shelfrank.sources.inputs import drop_incomplete_rows, read_input, stream_input
from shelfrank.sources.models import read_saved_model
from shelfrank.sources.tables import Workspace
from shelfrank.streaming.runner import Pace, for_each_batch, run_stream

SERVING_LISTS_TABLE = "serving_lists"
# Lists and reported purchases are hash-partitioned by user, so a batch reads only the requesting users' partitions.
NUM_USER_PARTITIONS = 64


def store_serving_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = Rules()
) -> DataFrame:
    """Store (user_id, strategy, products) for every user in the log, plus cold-start lists under a null ``user_id``.

    A running serving stream picks up the new lists in its next micro-batch.
    """
    builder = RecommendationListBuilder(open_log(spark, data_dir, rules))
    lists = builder.every_strategy(read_saved_model(spark, data_dir)).unionByName(
        builder.for_strangers()
    )
    return (
        Workspace(spark, output_dir)
        .table(SERVING_LISTS_TABLE, ["part"])
        .replace(_partition_by_user(lists))
        .drop("part")
    )


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = CLOSED_LOG,
    pace: Pace = Pace()
) -> DataFrame:
    """Serve each request once from the stored lists, excluding the user's purchases reported by request time.

    Rejected requests go to a separate table with the reason. The purchase feed is aggregated once, at stream startup.
    """
    workspace = Workspace(spark, output_dir)
    lists, responses_table, rejections_table = map(
        workspace.table, (SERVING_LISTS_TABLE, "streamed_answers", "streamed_refusals")
    )
    if not lists.exists():
        store_serving_lists(spark, data_dir, workspace.root, rules=rules)
    feed_df = drop_incomplete_rows(read_input(spark, data_dir, "purchase_feed"))
    reported_purchases_df = materialize(
        _partition_by_user(requests.first_reports(feed_df)), partition_by=["part"]
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        rejections_table.append(requests.filter_rejected_requests(batch_df), batch_id)
        responses_table.append(
            serve_request_batch(
                requests.filter_accepted_requests(batch_df),
                lists.read(),
                reported_purchases_df,
            ),
            batch_id,
        )

    validated_df = requests.validate_requests(
        stream_input(spark, data_dir, "rec_requests", pace.files_per_batch)
    )
    run_stream(
        for_each_batch(validated_df, process_batch), workspace, "streamed_answers", pace
    )
    return responses_table.read(
        if_absent="request_id bigint, user_id bigint, products array<string>"
    )


def serve_request_batch(
    accepted_df: DataFrame, lists: DataFrame, reported_purchases_df: DataFrame
) -> DataFrame:
    """Return (request_id, user_id, products), pruning lists and reported purchases to the requesting users' partitions."""
    partition_ids = [
        partition_id
        for (partition_id,) in accepted_df.select(_user_partition_expr())
        .distinct()
        .collect()
    ]
    partition_filter = col("part").isin(*partition_ids, NUM_USER_PARTITIONS)
    candidates_df = requests.join_stored_lists(
        accepted_df, lists.filter(partition_filter).drop("part")
    )
    responses_df = requests.exclude_reported_products(
        candidates_df, reported_purchases_df.filter(partition_filter).drop("part")
    )
    return responses_df.select("request_id", "user_id", "products")


def _user_partition_expr() -> Column:
    """Return the user's hash partition id. Cold-start lists (null ``user_id``) get an extra, dedicated partition."""
    return when(isnull("user_id"), NUM_USER_PARTITIONS).otherwise(
        pmod(F.hash("user_id"), lit(NUM_USER_PARTITIONS))
    )


def _partition_by_user(df: DataFrame) -> DataFrame:
    return df.withColumn("part", _user_partition_expr()).hint("rebalance", "part")
