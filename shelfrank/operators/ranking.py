"""Ranking and numbering rows without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from shelfrank.functions.arrays import typed_literal
from shelfrank.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, order: Order, rank_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, overall or ``per`` group, with their 1-based rank in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a group's task receives at most ``k``
    rows per partition, regardless of the group's size.
    """
    candidates = df if per else df.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number by ``order``, which must not have ties.

    Range partitions are numbered in parallel; only their row counts are collected, to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated id holds the partition ID in the upper 31 bits and the row index within it in the lower 33.
    sorted_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", 33).cast("int")
    row_idx = col("_id").bitwiseAND(2**33 - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        output_col,
        get(typed_literal(list(offsets), "array<bigint>"), partition_id) + row_idx,
    ).drop("_id")


def best_seller_order(key: str = "product_id") -> list[Column]:
    """Return the sort order for all best-seller lists: ``n_purchases`` descending, ties broken by ascending key."""
    return [desc("n_purchases"), asc(key)]
