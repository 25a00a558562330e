"""Mix sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame expressions.

Among all sampling rates that meet every source's token target, this finds the ones closest in relative entropy to
sampling each document once. The rates are ``min(max_copies, exp(tilt * size))``, where a source's ``tilt`` is the
Lagrange multiplier of its constraint in the convex dual. Long documents therefore deviate most from one copy, while
short ones are mostly unaffected.

Document text is never shuffled as long as the source table can be broadcast. That table stays distributed, so the
number of sources is unbounded, and each source's data is pre-aggregated before it is shuffled to one task.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    nullif,
    sequence,
    shiftright,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.functions.arrays import typed_literal
from shelfrank.llm.rows import pack_payload, unpack_payload, hash_uniform
from shelfrank.llm.texts import word_count
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.ranking import with_global_row_number
from shelfrank.scratch import materialize
from shelfrank.settings import SEED

BUDGET = 1.5
MAX_COPIES = 2
# Allowed relative error between a source's expected tokens and its target. Rounding to copies corrects the remainder.
TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 60
# Number of radix digits in a document's rounding priority, and bits per digit.
PRIORITY_DIGITS, DIGIT_BITS = 3, 10


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    sources = with_global_row_number(
        materialize(docs.select("source").distinct()),
        [asc_nulls_last("source")],
        "place",
    )
    weight = get(
        typed_literal(list(weight_cycle), "array<double>"),
        ((col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, its ``rate`` and integer ``copies``.

    A source's sampled tokens are within half a document, or at worst 0.1%, of its target. Results are deterministic.

    A null source is treated as a regular source. A document of size 0, such as a null or empty text, gets one copy.
    Rows with the same source, doc_id (including null) and size get the same number of copies, and count as one document
    in the bound above. Other columns pass through unless they share a name with an output column. Empty input returns
    an empty result.

    Args:
        docs: Rows with a ``doc_id`` and a ``source``.
        weights: (source, weight) rows. Duplicates are summed. A source without a positive weight has a target of 0.
        size: Token count per document. Defaults to the word count of ``text``.
        budget: Total token budget as a multiple of the sum of all sizes, allocated to sources by weight.
        max_copies: Maximum copies per document. A source's shortfall is redistributed among the other sources.
        seed: Random seed that determines which documents are rounded up.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    size = greatest(word_count() if size is None else size, lit(0)).cast("long")
    packed = pack_payload(docs, key=_source_key(), doc_id=col("doc_id"), size=size)
    packed = packed.withColumn(
        "draw", hash_uniform(lit(seed), col("doc_id"), col("size"))
    )
    doc_sizes = materialize(packed.select("key", "size", "draw"))
    histogram = materialize(
        doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
    )

    rate = _sampling_rate(max_copies)
    targets = _with_targets(
        _compute_source_totals(histogram, weights), budget, max_copies
    )
    sources = _with_cutoffs(
        doc_sizes, _with_tilts(histogram, targets, max_copies), rate
    )
    copies = floor(rate) + (
        (rate > floor(rate)) & (_pareto_priority(rate) < col("cutoff"))
    ).cast("int")
    mixed = skew_aware_join(packed, sources, "key").withColumns(
        {"rate": rate, "copies": copies.cast("int")}
    )
    return unpack_payload(mixed, "size", "source_size", "target", "rate", "copies")


def expand_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed.withColumn(
        "copy", explode(F.slice(sequence(lit(0), "copies"), 1, col("copies")))
    )


def _source_key() -> Column:
    """Return a null-safe join key for the source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(1.0)


def _stable_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of addition order and solver iterations are reproducible."""
    return sum_or_zero(value.cast("decimal(38, 12)")).cast("double")


def _compute_source_totals(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each source's weight, token total, and size statistics over its non-empty documents."""
    totals = histogram.groupBy("key").agg(
        F.sum("tokens").alias("source_size"),
        F.min(nullif("size", lit(0))).alias("min_size"),
        F.max(nullif("size", lit(0))).alias("max_size"),
        try_divide(
            _stable_sum(col("size") * col("tokens").cast("double")), F.sum("tokens")
        ).alias("usual_size"),
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return materialize(
        totals.join(source_weights, "key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until unsaturated sources absorb the remaining budget."""
    weight = col("weight")
    capacity = col("source_size") * max_copies
    tokens_per_weight = 0.0
    while True:
        is_saturated = weight * tokens_per_weight >= capacity
        remaining = budget * sum_or_zero("source_size") - sum_or_zero(
            when(is_saturated, capacity)
        )
        next_tokens_per_weight = sources.select(
            try_divide(remaining, _stable_sum(when(~is_saturated, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, capacity.cast("double"))
            )
        tokens_per_weight = next_tokens_per_weight


def _with_tilts(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve the dual for each source's ``tilt``, and add ``lacking``, the token shortfall if all rates round down.

    The dual's gradient is the expected token count minus the target. Its Hessian is diagonal because each document has
    one source. A single aggregation of the histogram computes both. The rate cap makes the gradient non-smooth, so a
    Newton step that leaves the bracketing interval falls back to the geometric mean of the bounds.
    """
    tilt = col("tilt")
    target = col("target")
    expected_tokens = col("taken")
    rate = _sampling_rate(max_copies)
    tokens = col("tokens")
    aggregations = [
        _stable_sum(tokens * rate).alias("taken"),
        _stable_sum(when(rate < max_copies, tokens * rate * col("size"))).alias(
            "hessian"
        ),
        greatest(target - F.sum(tokens * floor(rate)), lit(0.0)).alias("lacking"),
    ]
    is_converged = F.abs(expected_tokens - target) <= TOLERANCE * greatest(
        target, lit(1.0)
    )
    low = when(expected_tokens < target, tilt).otherwise(col("low"))
    high = when(expected_tokens > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(expected_tokens - target, col("hessian"))
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        signum(tilt) * sqrt(low * high)
    )
    state_updates = {
        "tilt": when(is_converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }

    state = _initialize_tilts(sources, max_copies)
    for _ in range(MAX_NEWTON_STEPS):
        aggregated = (
            skew_aware_join(histogram, state, "key")
            .groupBy(*state.columns)
            .agg(*aggregations)
        )
        updated = materialize(aggregated.withColumns(state_updates))
        if updated.filter(~is_converged).isEmpty():
            return updated.select("key", "source_size", "target", "tilt", "lacking")
        state = updated.select(*state.columns)
    raise ArithmeticError(f"the mix was not balanced after {MAX_NEWTON_STEPS} steps")


def _initialize_tilts(sources: DataFrame, max_copies: int) -> DataFrame:
    """Estimate ``tilt`` from the token-weighted mean document size, and bracket it using the min and max sizes."""
    target = col("target")
    source_size = col("source_size")
    log_rate = ln(try_divide(target, source_size))
    estimate, *endpoints = (
        log_rate / col(size_col) for size_col in ("usual_size", "min_size", "max_size")
    )
    tilt = (
        when(target >= source_size * max_copies, inf)
        .when(target == 0, -inf)
        .otherwise(estimate)
    )
    bounds = least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    return sources.select("key", "source_size", "target", tilt.alias("tilt"), *bounds)


def _pareto_priority(rate: Column) -> Column:
    """Return the integer Pareto sampling priority (Rosen, 1997). Lower values are rounded up first.

    A cutoff at the middle of the range would round each rate up with probability equal to its fractional part.
    """
    fraction = rate - floor(rate)
    draw = col("draw")
    down_weight = draw * (1 - fraction)
    up_weight = (1 - draw) * fraction
    return floor(
        down_weight
        / (down_weight + up_weight)
        * (2 ** (PRIORITY_DIGITS * DIGIT_BITS) - 1)
    )


def _with_cutoffs(doc_sizes: DataFrame, sources: DataFrame, rate: Column) -> DataFrame:
    """Add the priority ``cutoff`` such that rounding up the documents below it best matches the ``lacking`` tokens.

    Uses radix selection over per-digit sums, so a source's documents are never sorted or shuffled to one partition.
    """
    source_cols = ["key", "source_size", "target", "tilt"]
    gain = when(rate > floor(rate), col("size"))
    preceding_buckets = (
        Window.partitionBy("key")
        .orderBy("cutoff")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = sources.withColumn("cutoff", lit(0))
    for remaining_digits in reversed(range(PRIORITY_DIGITS)):
        prefix = shiftright(_pareto_priority(rate), remaining_digits * DIGIT_BITS)
        candidates = skew_aware_join(doc_sizes, state, "key").filter(
            shiftright(prefix, DIGIT_BITS) == col("cutoff")
        )
        buckets = candidates.groupBy(
            *source_cols, "lacking", prefix.alias("cutoff")
        ).agg(sum_or_zero(gain).alias("gain"))
        buckets = buckets.withColumn(
            "lacking",
            col("lacking") - zeroifnull(F.sum("gain").over(preceding_buckets)),
        )
        last_bucket = F.max(struct("cutoff", "lacking", "gain")).alias("last")
        state = materialize(
            buckets.filter("lacking >= 0")
            .groupBy(*source_cols)
            .agg(last_bucket)
            .select(*source_cols, "last.*")
        )
    return state.select(
        *source_cols,
        (col("cutoff") + (2 * col("lacking") > col("gain")).cast("int")).alias(
            "cutoff"
        ),
    )
