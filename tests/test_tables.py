"""Tests for atomic table writes and text file ingestion and export."""

from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from shelfrank.operators.profiling import fingerprint
from shelfrank.plans import ingestion
from shelfrank.scratch import (
    LOCAL_SCRATCH_ENV_VAR,
    materialize,
    get_shared_scratch_dir,
    create_summary_df,
)
from shelfrank.sources import tables
from shelfrank.sources.inputs import INGESTED_LOG, read_purchases
from shelfrank.sources.lines import filter_quarantined
from shelfrank.sources.tables import MergeSpec, Workspace
from shelfrank.streaming.log_files import STREAMED_LOG_TABLE, stream_log_files
from tests.helpers import collect_sorted_rows
from tests.shops import EDGE_CASE_LOG_LINES, EDGE_CASE_RATING_LINES

VALID_EDGE_CASE_ROWS = [
    (0, 7, '"p'),
    (1, -2, "p"),
    (1, 2, "p"),
    (1, 2, "p"),
    (1, 2, "p "),
    (1, 2, "\u0085"),
    (9_999_999_999, 999_999_999_999_999_999, " "),
]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_summary_df(spark, rows, "key int, value string")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "an output folder")


def test_replace_preserves_earlier_snapshots(workspace, frame):
    table = workspace.table("t")
    snapshot_df = table.replace(frame((1, "a")))
    table.append(frame((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    table.replace(table.read().filter("key = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")] and collect_sorted_rows(
        snapshot_df
    ) == [(1, "a")]


def test_failed_write_is_not_visible_and_retry_is_idempotent(spark, workspace, frame):
    table = workspace.table("t")
    table.replace(frame((1, "a")))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(4).select(
                col("id").alias("key"), raise_error("lost").cast("string")
            ),
            "batch",
        )
    with pytest.raises(KeyboardInterrupt), table.commit(
        tables.DELTA, "batch", {}
    ) as commit_dir:
        frame((9, "written but never published")).write.parquet(commit_dir)
        raise KeyboardInterrupt
    assert collect_sorted_rows(table.read()) == [(1, "a")]

    for _ in range(2):
        table.append(frame((2, "b")), "batch")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_upserts_keep_latest_row_across_compaction(workspace, frame, monkeypatch):
    monkeypatch.setattr(tables, "DELTAS_BEFORE_COMPACTION", 2)
    table = workspace.table("t", merge=MergeSpec(["key"]))
    batches = [[(1, "z"), (2, "z")], [(1, "y")], [(2, None), (3, "x")], [(3, "w")]]
    for batch_id, rows in [*enumerate(batches), (0, batches[0])]:
        table.append(frame(*rows), f"batch-{batch_id}")
    assert collect_sorted_rows(workspace.table("t").read()) == [
        (1, "y"),
        (2, None),
        (3, "w"),
    ]
    assert [commit.kind for commit in table.commits()] == [
        "delta",
        "delta",
        "delta",
        "full",
        "delta",
    ]


def test_empty_and_missing_tables(workspace, frame):
    table = workspace.table("t", partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(if_absent="key int").count() == 0
    assert (
        table.replace(frame()).columns == ["key", "value"] and table.read().count() == 0
    )


def test_fingerprint_depends_on_content_but_not_row_order(frame):
    rows = [(1, "a"), (2, "b")]
    variants = [rows, rows + rows[:1] * 2, [(1, "b"), (2, "a")], []]
    assert len({fingerprint(frame(*variant)) for variant in variants}) == 4
    assert fingerprint(frame(*rows)) == fingerprint(frame(*rows[::-1]).repartition(3))


def test_materialize_writes_to_configured_checkpoint_dir(spark, frame):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(frame((1, "a"))).inputFiles()
    )


def test_scratch_dir_falls_back_to_warehouse_in_local_mode(monkeypatch):
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR, raising=False)
    spark_context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    get_shared_scratch_dir(
        SimpleNamespace(
            sparkContext=spark_context, conf={"spark.sql.warehouse.dir": "file:/tables"}
        )
    )
    spark_context.setCheckpointDir.assert_called_once_with("file:/tables/_scratch")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_ingestion_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "output")
    (input_dir / "june").mkdir(parents=True)
    (input_dir / "first.csv").write_bytes("\n".join(EDGE_CASE_LOG_LINES[:10]).encode())
    (input_dir / "june" / "second.csv").write_bytes(
        "\n".join([*EDGE_CASE_LOG_LINES[10:], ""]).encode()
    )
    for _ in range(2):
        purchases_df = ingestion.ingest_log_files(spark, str(input_dir), output_dir)

    assert collect_sorted_rows(purchases_df)[-1] == (
        datetime(2286, 11, 20, 17, 46, 39),
        999_999_999_999_999_999,
        " ",
    )
    assert (
        collect_sorted_rows(read_purchases(spark, output_dir)) == VALID_EDGE_CASE_ROWS
    )
    quarantined_df = filter_quarantined(
        Workspace(spark, output_dir).table(INGESTED_LOG).read()
    )
    assert sorted(row.line_text for row in quarantined_df.collect()) == sorted(
        EDGE_CASE_LOG_LINES[len(VALID_EDGE_CASE_ROWS) :]
    )
    assert collect_sorted_rows(quarantined_df.groupBy("verdict").count()) == [
        ("bad_time", 8),
        ("bad_user", 4),
        ("blank", 2),
        ("field_count", 3),
        ("no_product", 2),
    ]


def test_ingestion_appends_only_new_files_across_directories(spark, tmp_path):
    def write_and_ingest(dir_name, file_name, line):
        (tmp_path / dir_name).mkdir(exist_ok=True)
        (tmp_path / dir_name / file_name).write_text(line)
        purchases_df = ingestion.ingest_log_files(
            spark, str(tmp_path / dir_name), str(tmp_path / "output")
        )
        return sorted(row.product_id for row in purchases_df.collect())

    assert write_and_ingest("north", "log 1.csv", "1;1;a") == ["a"]
    assert write_and_ingest("south", "log 1.csv", "2;2;b") == ["a", "b"]
    assert write_and_ingest("north", "log 2.csv", "3;3;c") == ["a", "b", "c"]


@pytest.mark.parametrize("is_stream", [False, True], ids=["ratings", "streamed log"])
def test_malformed_lines_are_readable_from_quarantine(
    spark, odd_shop, tmp_path, is_stream
):
    if is_stream:
        stream_log_files(spark, odd_shop, tmp_path)
        stored_df, malformed_lines = (
            spark.read.parquet(f"{tmp_path}/{STREAMED_LOG_TABLE}"),
            EDGE_CASE_LOG_LINES[len(VALID_EDGE_CASE_ROWS) :] * 2,
        )
    else:
        ingestion.read_ratings_files(spark, odd_shop, tmp_path)
        stored_df, malformed_lines = (
            Workspace(spark, tmp_path).table("ratings").read(),
            EDGE_CASE_RATING_LINES[5:],
        )
    assert sorted(
        row.line_text for row in filter_quarantined(stored_df).collect()
    ) == sorted(malformed_lines)


def test_read_purchases_uses_text_log_when_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_purchases(spark, str(tmp_path))
    (tmp_path / "purchases.csv").write_bytes(
        "\n".join(EDGE_CASE_LOG_LINES[: len(VALID_EDGE_CASE_ROWS)]).encode()
    )
    assert (
        collect_sorted_rows(read_purchases(spark, str(tmp_path)))
        == VALID_EDGE_CASE_ROWS
    )


def test_malformed_line_in_text_log_fails_job(spark, tmp_path):
    # The second line is intentionally malformed.
    (tmp_path / "purchases.csv").write_text("1;2;p\n1;anon;p\n")
    with pytest.raises(
        PySparkException, match=r"unreadable line \(bad_user\): '1;anon;p'"
    ):
        read_purchases(spark, str(tmp_path)).count()


def test_ratings_export_writes_csv_and_is_reused_on_rerun(
    spark, boundary_shop, tmp_path
):
    for _ in range(2):
        ingestion.export_ratings_files(spark, boundary_shop, tmp_path)
    [export_dir] = tmp_path.glob("ratings_files/eval_out_1yr/commit=*")
    lines = [
        line
        for file in export_dir.glob("train/*.csv")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ["0,1,1", "0,2,1", "1,1,1", "1,1,1", "2,2,1", "4,7,1"]
