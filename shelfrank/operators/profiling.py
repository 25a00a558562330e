"""Table profiling: column statistics, purchase time statistics and content fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.functions.times import utc_time


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact (column_name, n_rows, n_null, n_distinct) statistics for every column in a single scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            count_distinct(name).alias("n_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def describe_times(counts_per_second: DataFrame) -> DataFrame:
    """Aggregate (epoch_s, n_purchases) to one row: purchase and distinct time counts, and peak, first and last time."""
    peak = F.max(struct("n_purchases", (-col("epoch_s")).alias("earliness")))
    return counts_per_second.agg(
        sum_or_zero("n_purchases").alias("n_purchases"),
        count("*").alias("n_distinct"),
        utc_time(-peak["earliness"]).alias("top_ts"),
        peak["n_purchases"].alias("top_count"),
        utc_time(F.min("epoch_s")).alias("first_ts"),
        utc_time(F.max("epoch_s")).alias("last_ts"),
    )


def fingerprint(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order but sensitive to duplicate rows."""
    return df.agg(content_digest(df.columns)).first()[0]


def content_digest(columns: Sequence[str]) -> Column:
    """Build the aggregate expression used by :func:`fingerprint`."""
    row_hash = xxhash64(*columns)
    # Sum the hash in 21-bit chunks so that the totals fit in 64 bits even for trillions of rows.
    chunk_sums = [
        F.sum(shiftrightunsigned(row_hash, shift).bitwiseAND(2**21 - 1))
        for shift in (0, 21, 42)
    ]
    return concat_ws("-", count("*"), *chunk_sums)
