"""Streaming ingestion of purchase log lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.ingestion import validate_purchase_lines
from shelfrank.sources.inputs import stream_input
from shelfrank.sources.lines import filter_accepted
from shelfrank.sources.tables import Workspace
from shelfrank.streaming.runner import Pace, run_stream

STREAMED_LOG_TABLE = "streamed_purchases"


def stream_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Append valid lines to a typed table, quarantine invalid ones, and return all valid lines ingested so far.

    Both outputs are partitions of one file sink, whose metadata log guarantees exactly-once writes for each batch.
    """
    workspace = Workspace(spark, output_dir)
    validated_df = validate_purchase_lines(
        stream_input(spark, data_dir, "purchase_lines", pace.files_per_batch)
    )
    writer = (
        validated_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", workspace.path(STREAMED_LOG_TABLE))
    )
    run_stream(writer, workspace, STREAMED_LOG_TABLE, pace)
    ingested_df = spark.read.schema(validated_df.schema).parquet(
        workspace.path(STREAMED_LOG_TABLE)
    )
    return filter_accepted(ingested_df).select(
        "line_id", "file_name", "ts", "user_id", "product_id"
    )
