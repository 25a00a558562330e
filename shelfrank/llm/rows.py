"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.ranking import with_global_row_number
from shelfrank.scratch import materialize

PAYLOAD_COLUMN = "carried"


def pack_payload(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into one struct alongside ``working_cols`` to avoid column name collisions."""
    return df.select(
        struct("*").alias(PAYLOAD_COLUMN),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_payload(df: DataFrame, *output_cols: str) -> DataFrame:
    """Reverse :func:`pack_payload` and append ``output_cols``, replacing any input columns with the same names."""
    passthrough_cols = [
        name
        for name in df.schema[PAYLOAD_COLUMN].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(col(PAYLOAD_COLUMN).getField(name).alias(name) for name in passthrough_cols),
        *output_cols
    )


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to every row, including duplicates, and materialise the result so ids are stable across retries."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def with_group_row_index(
    df: DataFrame, group_col: str, order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each non-null group. Large groups are numbered in parallel, even with ties."""
    ranked = with_global_row_number(
        with_row_ids(df, "_row"), [group_col, *order_cols, "_row"], index_col
    )
    offsets = materialize(
        ranked.groupBy(group_col).agg(F.min(index_col).alias("_first"))
    )
    return (
        skew_aware_join(ranked, offsets, group_col)
        .withColumn(index_col, col(index_col) - col("_first"))
        .drop("_row", "_first")
    )
