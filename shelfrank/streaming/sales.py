"""Streaming sales aggregations over the purchase feed.

No watermark is set: redeliveries and late purchases can arrive at any time and must not be lost or double-counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    date_add,
    explode,
    floor,
    trunc,
)

from shelfrank.functions.times import DAY, HOUR, utc_date, utc_time
from shelfrank.operators.counts import count_by, roll_up
from shelfrank.operators.ranking import best_seller_order, top_k
from shelfrank.settings import Rules
from shelfrank.sources.inputs import deduplicate_feed, stream_input
from shelfrank.sources.tables import MergeSpec, Workspace
from shelfrank.streaming.runner import Pace, for_each_batch, run_stream

WINDOW_DAYS = 7


def stream_hourly_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain hourly counts of on-time and late purchases. A purchase is late if sent over a day after its event time."""
    workspace = Workspace(spark, output_dir)
    feed_df = deduplicate_feed(
        stream_input(spark, data_dir, "purchase_feed", pace.files_per_batch)
    )
    is_late = col("sent_at") > utc_time(col("epoch_s") + DAY)
    hour_start = utc_time(floor(col("epoch_s") / HOUR) * HOUR).alias("hour_start")
    counts_df = feed_df.groupBy(hour_start).agg(
        count_if(~is_late).alias("n_on_time"), count_if(is_late).alias("n_late")
    )

    table = workspace.table("hourly_purchases", merge=MergeSpec(["hour_start"]))
    run_stream(
        for_each_batch(counts_df, table.append), workspace, "hourly_purchases", pace
    )
    return table.read(if_absent=counts_df.schema.toDDL())


def stream_weekly_best_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = Rules(),
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain best-seller rankings over seven-day sliding windows ending at each midnight.

    The stream aggregates by product and day, which needs a seventh of the state of aggregating by window. Each
    micro-batch then re-ranks only the affected windows, reading only the week partitions they overlap.
    """
    workspace = Workspace(spark, output_dir)
    daily_sales_table = workspace.table(
        "daily_sales",
        partition_by=["week"],
        merge=MergeSpec(["week", "day", "product_id"]),
    )
    pools_table = workspace.table(
        "weekly_pools", merge=MergeSpec(["window_end", "pool_rank"])
    )
    week = trunc("day", "week")

    def update_rankings(updated_counts_df: DataFrame, batch_id: str) -> None:
        daily_sales_table.append(
            updated_counts_df.withColumn("week", week).hint("rebalance", "week"),
            batch_id,
        )
        # Both DataFrames hold only distinct dates, so they are small enough to broadcast at any sales volume.
        windows_df = updated_counts_df.select(
            _explode_window_days("day", 1).alias("window_end")
        ).distinct()
        days_df = windows_df.select(
            _explode_window_days("window_end", -WINDOW_DAYS).alias("day")
        ).distinct()
        weeks = [
            week_start for (week_start,) in days_df.select(week).distinct().collect()
        ]
        sales_df = (
            daily_sales_table.read()
            .filter(col("week").isin(weeks))
            .join(broadcast(days_df), "day", "left_semi")
        )
        sales_df = sales_df.withColumn("window_end", _explode_window_days("day", 1))
        totals_df = roll_up(
            sales_df.join(broadcast(windows_df), "window_end", "left_semi"),
            "window_end",
            "product_id",
        )
        ranked_df = top_k(
            totals_df,
            rules.pool_size,
            best_seller_order(),
            "pool_rank",
            per=["window_end"],
        )
        pools_table.append(
            ranked_df.select("window_end", "pool_rank", "product_id", "n_purchases"),
            batch_id,
        )

    feed_df = deduplicate_feed(
        stream_input(spark, data_dir, "purchase_feed", pace.files_per_batch)
    )
    counts_df = count_by(feed_df, utc_date().alias("day"), "product_id")
    run_stream(
        for_each_batch(counts_df, update_rankings), workspace, "weekly_pools", pace
    )
    return pools_table.read(
        if_absent="window_end date, pool_rank int, product_id string, n_purchases bigint"
    )


def _explode_window_days(day: str, offset: int) -> Column:
    """Explode each row into seven consecutive dates, starting ``offset`` days after ``day``."""
    return explode(array(*(date_add(day, offset + i) for i in range(WINDOW_DAYS))))
