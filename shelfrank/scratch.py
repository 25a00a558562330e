"""Helpers that store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import os
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LOCAL_SCRATCH_ENV_VAR = "SHELFRANK_LOCAL_SCRATCH"


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    If no checkpoint directory is configured, local mode falls back to the ``SHELFRANK_LOCAL_SCRATCH`` environment
    variable and then to the warehouse directory. Any other master raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    # MLlib uses the SparkContext checkpoint directory to truncate lineage in long training runs, so set that too.
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(
            configured_dir
            or os.environ.get(LOCAL_SCRATCH_ENV_VAR)
            or f"{warehouse_dir}/_scratch"
        )
    return f"{configured_dir or sc.getCheckpointDir()}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet, so it is computed once and its lineage is truncated.

    Unlike a cache or a checkpoint, Parquet also gives the optimizer accurate size statistics and allows column
    pruning in downstream steps.
    """
    return write_parquet(
        rows, new_scratch_path(rows.sparkSession, "scratch"), partition_by
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few pre-aggregated rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
