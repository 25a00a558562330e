"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.sources.tables import Workspace

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of new files per micro-batch; ``None`` means no limit.
        interval: Processing-time trigger interval for a long-running query, such as ``"1 minute"``. ``None`` processes
            all available data and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    writer: DataStreamWriter, workspace: Workspace, name: str, trigger_config: Pace
) -> None:
    """Run a streaming query until it terminates, resuming from the workspace's checkpoint for ``name``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(workspace.spark):
        query = (
            writer.option("checkpointLocation", workspace.path(f"progress/{name}"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``handler``, with a batch id that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Streaming state advances only if the batch is fully evaluated, so force it even if already committed.
            batch_df.count()
            handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store unless the session already configures a provider.

    Duplicates can arrive arbitrarily late, so deduplication state never expires and must be able to exceed memory.
    """
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
