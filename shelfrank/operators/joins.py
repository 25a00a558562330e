"""Joins and unions for skewed data, where one user or product accounts for a large share of the rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.scratch import materialize
from shelfrank.settings import SEED

HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE = 0.01
# Any key beyond this limit accounts for under 0.5% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 200
# Number of most frequent keys whose dimension rows are broadcast regardless of the dimension's total size.
POPULAR_KEYS = 10_000
# Bloom filter sizing: keys per 64-bit word, and a word limit that keeps the filter small enough to broadcast.
KEYS_PER_WORD, MAX_FILTER_WORDS = 6, 2**20


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, which may be skewed on the join keys, to a ``dimension`` with one or a few rows per key.

    The strategy depends on the session's broadcast threshold. If the dimension fits, it is broadcast and the facts are
    not shuffled. If the fact keys fit, they prefilter the dimension before the shuffle. In a shuffle join, hot keys are
    salted across all partitions, and only their dimension rows are replicated.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot keys are identified from ``counts``, the join
    keys with their fact row ``count``, if provided; otherwise the facts are sampled, which costs an extra scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    # Use only the first key, deduplicated: size estimates ignore exploded arrays and compressed duplicates.
    dimension = prefilter(dimension, facts.select(keys[0]).distinct(), keys[0])
    hot_hashes = _collect_hot_key_hashes(
        _estimate_key_counts(facts, keys) if counts is None else counts, keys
    )
    if not hot_hashes:
        return facts.join(dimension, keys, how)

    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cast to the fact key types, since equal values only hash the same when their types match.
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    n_salts = when(key_hash.isin(hot_hashes), n_partitions).otherwise(1)
    # Salt by input partition ID: it spreads even identical rows and, unlike a random salt, is stable on task retry.
    salted = facts.withColumn("_salt", spark_partition_id() % n_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_cold_keys(
    facts: DataFrame, dimension: DataFrame, on: str, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Start a two-phase left join. Return all facts with only cold keys joined, and the hot keys' dimension rows.

    Facts with hot keys are not shuffled, and their dimension columns stay null until :func:`join_hot_keys` completes
    the join, which can be deferred until after a later shuffle. See :func:`skew_aware_join` for ``counts``.
    """
    counts = facts.groupBy(on).count() if counts is None else counts
    hot_keys = broadcast(
        materialize(counts.orderBy(desc("count"), on).limit(POPULAR_KEYS).select(on))
    )
    cold_joined = facts.join(hot_keys, on, "left_anti").join(dimension, on, "left")
    partially_joined = facts.join(hot_keys, on, "left_semi").unionByName(
        cold_joined, allowMissingColumns=True
    )
    return partially_joined, dimension.join(hot_keys, on, "left_semi")


def join_hot_keys(facts: DataFrame, hot_dimension: DataFrame, on: str) -> DataFrame:
    """Complete the join started by :func:`join_cold_keys`, broadcasting the hot keys' rows to avoid a shuffle."""
    aliases = {name: f"_popular_{name}" for name in hot_dimension.columns if name != on}
    joined = facts.join(
        broadcast(hot_dimension.withColumnsRenamed(aliases)), on, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which has one row per key, if the keys are small enough to broadcast.

    Otherwise ``df`` is returned unchanged, so use this only to avoid shuffling rows that a later join would drop.
    """
    keys = keys_df.select(on)
    return df.join(broadcast(keys), on, "left_semi") if fits_broadcast(keys) else df


def build_key_filter(keys_df: DataFrame, on: str) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`prefilter` that falls back to a Bloom filter if ``keys_df`` is too large to broadcast.

    The Bloom filter is bounded in size and has no false negatives. Its false positive rate is a few percent, and rises
    beyond roughly ten million keys.
    """
    keys = keys_df.select(on)
    if fits_broadcast(keys):
        return lambda df: prefilter(df, keys, on)
    n_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(col(on).try_cast(keys.schema[on].dataType))
    # The lowest 18 bits of the hash select three bits within a word; the remaining bits select the word.
    word_idx = shiftrightunsigned("_hash", 18) % n_words
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = (
        keys.withColumn("_hash", key_hash)
        .groupBy(word_idx.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    bloom = broadcast(materialize(bloom))
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return (
        lambda df: df.withColumn("_hash", key_hash)
        .join(bloom, might_contain, "left_semi")
        .drop("_hash")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _estimate_key_counts(facts: DataFrame, keys: list[str]) -> DataFrame:
    return (
        facts.sample(HOT_KEY_SAMPLE, SEED)
        .groupBy(*keys)
        .agg((count("*") / HOT_KEY_SAMPLE).alias("count"))
    )


def _collect_hot_key_hashes(counts: DataFrame, keys: list[str]) -> list[int]:
    """Collect the hashes of the most frequent keys. They only affect partitioning, never which rows match."""
    hot_keys = (
        counts.filter(col("count") >= HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in hot_keys.select(xxhash64(*keys)).collect()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as a leading column named ``label_col``."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
