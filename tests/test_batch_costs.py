"""Test that each batch reads only the partitions it needs. Other files are corrupted so that reading them fails."""

from datetime import date, datetime
from unittest.mock import Mock

from shelfrank.plans import incremental
from shelfrank.scratch import create_summary_df
from shelfrank.sources.inputs import MERGED_LOG, SCHEMAS
from shelfrank.sources.tables import Workspace
from shelfrank.streaming import sales, serving
from shelfrank.streaming.runner import Pace
from tests.helpers import append_input_file, at, collect_sorted_rows, write_inputs
from tests.shops import BOUNDARY_PURCHASES

SENT_AT = datetime(2014, 6, 26)


def corrupt_files(paths):
    assert [path.write_bytes(b"unreadable") for path in paths]


def test_serving_reads_only_requested_user_partitions_and_scans_feed_once(
    spark, tmp_path, monkeypatch
):
    feed = [(1, SENT_AT, at("2014-06-26"), 0, "p4")]
    input_dir = write_inputs(
        tmp_path / "shop", purchases=BOUNDARY_PURCHASES, purchase_feed=feed
    )
    output_dir = tmp_path / "out"
    for request in [
        (1, SENT_AT, 0, "baseline"),
        (2, SENT_AT, 0, "best"),
        (3, SENT_AT, None, None),
    ]:
        append_input_file(input_dir, "rec_requests", [request])
    serving.store_serving_lists(spark, input_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    partition_by_user = dict(
        workspace.table(serving.SERVING_LISTS_TABLE)
        .read()
        .select("user_id", "part")
        .collect()
    )
    other_partitions = set(partition_by_user.values()) - {
        partition_by_user[0],
        partition_by_user[None],
    }
    corrupt_files(
        path
        for part in other_partitions
        for path in output_dir.glob(f"serving_lists/*/part={part}/*.parquet")
    )

    monkeypatch.setattr(
        serving, "materialize", materialize_spy := Mock(wraps=serving.materialize)
    )
    monkeypatch.setattr(
        serving.requests,
        "first_reports",
        first_reports_spy := Mock(wraps=serving.requests.first_reports),
    )
    responses_df = serving.stream_answer_requests(
        spark, input_dir, output_dir, pace=Pace(files_per_batch=2)
    )
    assert collect_sorted_rows(responses_df) == [(1, 0, ["p5", "p6", "p7", "p8"])]
    assert (
        materialize_spy.call_count
        == first_reports_spy.call_count
        == 1
        < len(workspace.table("streamed_answers").commits())
    )
    rejected_df = (
        workspace.table("streamed_refusals").read().select("request_id", "status")
    )
    assert collect_sorted_rows(rejected_df) == [(2, "unknown_strategy"), (3, "no_user")]


def test_weekly_best_sellers_reads_only_week_partitions_near_batch(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "shop", purchase_feed=[(1, SENT_AT, at("2014-01-15"), 1, "old")]
    )
    sales.stream_weekly_best_sellers(spark, input_dir, tmp_path)
    corrupt_files(tmp_path.glob("daily_sales/*/week=*/*.parquet"))
    append_input_file(
        input_dir, "purchase_feed", [(2, SENT_AT, at("2014-06-25"), 1, "new")]
    )
    pools_df = sales.stream_weekly_best_sellers(spark, input_dir, tmp_path)
    assert collect_sorted_rows(pools_df.groupBy("product_id").count()) == [
        ("new", 7),
        ("old", 7),
    ]


def test_merge_batch_does_not_read_other_day_partitions(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "shop",
        purchases=BOUNDARY_PURCHASES,
        purchase_feed=[(1, SENT_AT, 5, 1, "a")],
    )
    incremental.merge_feed_into_log(spark, input_dir, tmp_path)
    corrupt_files(tmp_path.glob(f"{MERGED_LOG}/**/*.parquet"))
    log_table = Workspace(spark, tmp_path).table(
        MERGED_LOG, incremental.MERGED_LOG_PARTITIONS
    )
    batch_df = create_summary_df(
        spark, [(2, datetime(2014, 6, 27), 6, 1, "b")], SCHEMAS["purchase_feed"]
    )
    incremental.merge_batch(log_table, date(2014, 6, 27), batch_df)
    assert collect_sorted_rows(
        log_table.read().filter("sent_day = '2014-06-27'").select("feed_id")
    ) == [(2,)]
