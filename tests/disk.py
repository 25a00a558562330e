"""Measure shuffle size from the shuffle files written to Spark's local directories."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files created while ``action`` runs."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            try:
                sizes[path] = path.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
