"""Tests that jobs match a full recomputation regardless of how input arrives or where they are interrupted."""

from contextlib import suppress
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.plans import incremental
from shelfrank.plans.recommendation_sql import SEGMENT_LISTS
from shelfrank.sources import files
from shelfrank.sources.inputs import MERGED_LOG, read_input, read_purchases
from shelfrank.sources.lines import filter_accepted, filter_quarantined
from shelfrank.sources.tables import COMMIT_MARKER, Workspace
from shelfrank.streaming import log_files, sales, serving, users
from shelfrank.streaming.runner import Pace
from tests.helpers import (
    append_input_file,
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    write_inputs,
)
from tests.shops import make_edge_case_tables
from tests.sql_cases import SQL_BY_JOB

STREAMED_INPUT = {
    log_files.stream_log_files: "purchase_lines",
    sales.stream_hourly_purchases: "purchase_feed",
    sales.stream_weekly_best_sellers: "purchase_feed",
    users.stream_active_users: "purchases",
    serving.stream_answer_requests: "rec_requests",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def run_until_commit(commit_number, monkeypatch, run_job):
    """Run a job and crash it at the given commit, after the data files are written but before the commit marker."""
    original_write_text = files.write_text
    commit_counter = count(1)

    def crash_on_commit_marker(spark, path, text):
        if path.endswith(COMMIT_MARKER) and next(commit_counter) == commit_number:
            raise Stopped
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, suppress(Stopped, StreamingQueryException):
        patch.setattr(files, "write_text", crash_on_commit_marker)
        run_job()
        pytest.fail("the job finished before it could be stopped")


def make_partial_shop(input_dir, table_name):
    """Write the edge-case dataset with only a third of one table's rows.

    Return the dataset and the two remaining batches. Duplicates are spread across all three batches.
    """
    tables = make_edge_case_tables()
    rows = tables[table_name]
    return write_inputs(input_dir, **tables | {table_name: rows[0::3]}), [
        rows[1::3],
        rows[2::3],
    ]


@pytest.mark.parametrize("job", STREAMED_INPUT, ids=lambda job: job.__name__)
def test_stream_resumes_from_checkpoint_and_replays_batch_idempotently(
    spark, tmp_path, job
):
    shop, remaining_batches = make_partial_shop(tmp_path / "shop", STREAMED_INPUT[job])
    output_dir = tmp_path / "output"
    assert_matches_sql(job(spark, shop, output_dir), shop, SQL_BY_JOB[job])

    # Simulate a crash after the stream updated its tables but before it committed the checkpoint.
    for commit_file in output_dir.glob("progress/*/commits/*"):
        commit_file.unlink()
    for rows in remaining_batches:
        append_input_file(shop, STREAMED_INPUT[job], rows)
    assert_matches_sql(
        job(spark, shop, output_dir, pace=Pace(files_per_batch=1)),
        shop,
        SQL_BY_JOB[job],
    )
    assert len(list(output_dir.glob("progress/*/commits/[0-9]"))) == 3


def test_stream_recovers_from_crash_between_table_commits(
    spark, odd_shop, tmp_path, monkeypatch
):
    job = sales.stream_weekly_best_sellers
    run_until_commit(2, monkeypatch, lambda: job(spark, odd_shop, tmp_path))
    assert_matches_sql(job(spark, odd_shop, tmp_path), odd_shop, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job", [incremental.merge_feed_into_log, incremental.upsert_user_activity]
)
def test_feed_is_applied_exactly_once_despite_crash_and_late_data(
    spark, tmp_path, monkeypatch, job
):
    shop, remaining_batches = make_partial_shop(tmp_path / "shop", "purchase_feed")
    output_dir = tmp_path / "output"
    run_until_commit(4, monkeypatch, lambda: job(spark, shop, output_dir))
    for rows in remaining_batches:
        append_input_file(shop, "purchase_feed", rows)
    for _ in range(2):
        assert_matches_sql(job(spark, shop, output_dir), shop, SQL_BY_JOB[job])


def test_incomplete_records_are_quarantined_once(spark, odd_shop, tmp_path):
    for _ in range(2):
        incremental.merge_feed_into_log(spark, odd_shop, tmp_path)
    quarantined_df = filter_quarantined(
        Workspace(spark, tmp_path).table(MERGED_LOG).read()
    )
    assert collect_sorted_rows(quarantined_df.select("feed_id")) == fetch_sql_rows(
        odd_shop,
        """SELECT DISTINCT feed_id FROM purchase_feed
           WHERE epoch_s IS NULL OR user_id IS NULL OR product_id IS NULL ORDER BY 1""",
    )


def test_merge_handles_duplicate_and_out_of_order_batches(spark, odd_shop, tmp_path):
    incremental.merge_feed_into_log(
        spark,
        write_inputs(tmp_path, purchases=make_edge_case_tables()["purchases"]),
        tmp_path,
    )
    log = Workspace(spark, tmp_path).table(
        MERGED_LOG, incremental.MERGED_LOG_PARTITIONS
    )
    feed_df = read_input(spark, odd_shop, "purchase_feed")
    for batch_date in (date(2014, 6, day) for day in (28, 26, 28, 27, 26)):
        incremental.merge_batch(
            log, batch_date, feed_df.filter(feed_df.sent_at.cast("date") == batch_date)
        )
    assert_matches_sql(
        filter_accepted(log.read()).drop("sent_day"),
        odd_shop,
        SQL_BY_JOB[incremental.merge_feed_into_log],
    )


def test_merged_log_can_be_read_as_input(spark, odd_shop, tmp_path):
    incremental.merge_feed_into_log(spark, odd_shop, tmp_path)
    expected_sql = f"""SELECT epoch(ts)::BIGINT AS epoch_s, user_id, product_id
                   FROM ({SQL_BY_JOB[incremental.merge_feed_into_log]})"""
    assert_matches_sql(read_purchases(spark, str(tmp_path)), odd_shop, expected_sql)


def test_recommendation_refresh_is_atomic_and_idempotent(
    spark, odd_shop, tmp_path, monkeypatch
):
    def refresh():
        return incremental.refresh_recommendations(spark, odd_shop, tmp_path)

    def read_stored_recs():
        recs_df = Workspace(spark, tmp_path).table("current_lists").read()
        return {(row.user_id, row.slot): row.product_id for row in recs_df.collect()}

    old_recs = {
        (user_id, slot): product
        for user_id, slot, _, _, product in fetch_sql_rows(odd_shop, SEGMENT_LISTS)
    }
    run_until_commit(2, monkeypatch, refresh)
    assert read_stored_recs() == old_recs

    new_recs = old_recs | {
        (row.user_id, row.slot): row.new_product_id for row in refresh().collect()
    }
    assert read_stored_recs() == new_recs != old_recs
    assert refresh().count() == 0 and read_stored_recs() == new_recs
