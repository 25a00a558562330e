"""Incremental jobs that update stored tables from the at-least-once purchase feed.

Every job is idempotent: it can be interrupted at any point and rerun with the same ``output_dir``, even after the feed
has grown, without losing stored data or applying it twice.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfrank.functions.times import utc_time
from shelfrank.operators.activity import get_last_purchase_per_user
from shelfrank.operators.preparation import PreparedLog
from shelfrank.operators.strategies import (
    RecommendationListBuilder,
    diff_slots,
    explode_slots,
)
from shelfrank.scratch import materialize
from shelfrank.settings import CLOSED_LOG, Rules
from shelfrank.sources.inputs import (
    MERGED_LOG,
    PURCHASE_COLUMNS,
    deduplicate_feed,
    is_complete,
    read_input,
    read_purchases,
)
from shelfrank.sources.lines import filter_accepted, classify_outcome
from shelfrank.sources.tables import MergeSpec, Table, Workspace

MERGED_LOG_PARTITIONS = ["outcome", "sent_day"]
# Sum the counts and keep the latest purchase, so the result does not depend on batch order.
ACTIVITY_MERGE = MergeSpec(
    ["user_id"],
    {
        "n_purchases": "sum(n_purchases)",
        "last": "max(last)",
        "in_log": "any(in_log)",
        "in_feed": "any(in_feed)",
    },
)


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the log, merge the feed into it in daily batches by ``sent_day``, and return all stored purchases.

    ``output_dir`` can then be used as the ``data_dir`` of other jobs.
    """
    log_table = Workspace(spark, output_dir).table(MERGED_LOG, MERGED_LOG_PARTITIONS)
    if not log_table.exists():
        null_feed_columns = {
            "feed_id": lit(None).cast("bigint"),
            "sent_day": lit(None).cast("date"),
        }
        log_table.replace(
            _to_log_rows(read_purchases(spark, data_dir).withColumns(null_feed_columns))
        )
    pending = _filter_new_rows(read_input(spark, data_dir, "purchase_feed"), log_table)
    for day, batch in _iter_daily_batches(
        materialize(_with_sent_day(pending), partition_by=["sent_day"])
    ):
        merge_batch(log_table, day, batch)
    return filter_accepted(log_table.read()).drop("sent_day")


def merge_batch(log_table: Table, day: date, batch: DataFrame) -> None:
    """Append one day's new rows, deduplicated by ``feed_id``. Incomplete rows are quarantined in the same commit."""
    log_table.append(
        _filter_new_rows(
            _to_log_rows(_with_sent_day(batch)).dropDuplicates(["feed_id"]),
            log_table,
            day,
        )
    )


def upsert_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's purchase count and last purchase from the feed, without re-aggregating the log.

    New feed rows are first deduplicated and appended to a ledger table. Each day of each ledger commit is then upserted
    under its own batch ID, so replaying a batch is a no-op and late-arriving rows for an applied day still count.
    """
    workspace = Workspace(spark, output_dir)
    users = workspace.table("user_activity", merge=ACTIVITY_MERGE)
    if not users.exists():
        users.replace(
            _aggregate_user_activity(read_purchases(spark, data_dir), from_feed=False)
        )

    ledger = workspace.table("counted_feed", partition_by=["sent_day"])
    _upsert_last_entry(users, ledger)
    ledger.append(
        _with_sent_day(
            _filter_new_rows(
                deduplicate_feed(read_input(spark, data_dir, "purchase_feed")), ledger
            )
        )
    )
    _upsert_last_entry(users, ledger)

    change_type = (
        when(~col("in_log"), "inserted")
        .when(col("in_feed"), "updated")
        .otherwise("unchanged")
    )
    return users.read().select(
        "user_id",
        "n_purchases",
        utc_time("last.epoch_s").alias("last_ts"),
        col("last.product_id").alias("last_product_id"),
        change_type.alias("change"),
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = CLOSED_LOG,
) -> DataFrame:
    """Refresh the stored segment-based recommendation lists from the feed and return the changed slots.

    New purchases shift the trailing-year window, outlier threshold and pools, so any user's list may change and all
    are recomputed. Only changed slots are written, in a single commit; the old lists stay readable until then.
    """
    purchases = read_purchases(spark, data_dir)
    lists_table = Workspace(spark, output_dir).table(
        "current_lists", merge=MergeSpec(["user_id", "slot"])
    )
    if not lists_table.exists():
        lists_table.replace(
            explode_slots(
                RecommendationListBuilder(PreparedLog(purchases, rules)).by_segment()
            )
        )

    feed = materialize(
        deduplicate_feed(read_input(spark, data_dir, "purchase_feed")).select(
            *PURCHASE_COLUMNS
        )
    )
    updated_log = PreparedLog(purchases.unionByName(feed), replace(rules, as_of=None))
    changes = materialize(
        diff_slots(
            lists_table.read(), RecommendationListBuilder(updated_log).by_segment()
        )
    )
    lists_table.append(
        changes.select("user_id", "slot", col("new_product_id").alias("product_id"))
    )
    return changes


def _with_sent_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("sent_day", col("sent_at").cast("date"))


def _iter_daily_batches(feed: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(day, batch)`` in date order. Expects input partitioned by ``sent_day``, for partition pruning."""
    for (day,) in sorted(feed.select("sent_day").distinct().collect()):
        yield day, feed.filter(col("sent_day") == day)


def _filter_new_rows(df: DataFrame, table: Table, day: date | None = None) -> DataFrame:
    """Return the rows whose ``feed_id`` is not yet in the table. The initial load has no feed IDs and is not read.

    Duplicates keep their original send time, so passing ``day`` safely prunes the partitions of all other days.
    """
    appended = table.read_appended()
    if appended is None:
        return df
    if day:
        appended = appended.filter(col("sent_day") == day)
    return df.join(appended.select("feed_id"), "feed_id", "left_anti")


def _to_log_rows(purchases: DataFrame) -> DataFrame:
    outcome = classify_outcome(is_complete(PURCHASE_COLUMNS)).alias("outcome")
    return purchases.select(
        "feed_id", "sent_day", utc_time().alias("ts"), "user_id", "product_id", outcome
    )


def _aggregate_user_activity(purchases: DataFrame, from_feed: bool) -> DataFrame:
    return get_last_purchase_per_user(purchases).withColumns(
        {"in_log": lit(not from_feed), "in_feed": lit(from_feed)}
    )


def _upsert_last_entry(users: Table, ledger: Table) -> None:
    """Upsert the latest ledger commit in daily batches. Also called before appending, to resume an interrupted run."""
    for commit in ledger.commits()[-1:]:
        for day, batch in _iter_daily_batches(ledger.read_commits([commit.folder])):
            users.append(
                _aggregate_user_activity(batch, from_feed=True),
                batch=f"{day}-{commit.batch}",
            )
