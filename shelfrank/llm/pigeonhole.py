"""Plan a Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into partitions, each with a threshold of at least -1, such that ``threshold + 1`` summed over all
partitions equals ``max_distance + 1``. Any two fingerprints within ``max_distance`` are then within the threshold in
at least one partition.

Every such plan finds all matching pairs, so the choice is purely cost-based. Correlated bits have poor selectivity, so
they are grouped together, and their partitions get low thresholds or are skipped entirely (threshold -1).
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import ceil, comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
# Values are counted exactly within chunks of this many bits. A partition's chunks are assumed to be independent.
COUNTED_BITS = 8
# Approximate cost of shuffling and sorting one probe, relative to verifying one candidate.
PROBE_COST = 200


class Partition(NamedTuple):
    """A set of bit positions and the maximum Hamming distance a candidate may have on them."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return _signed_mask(self.bits)

    @property
    def flips(self) -> list[int]:
        """The bitmasks for all ways to flip at most ``threshold`` of the partition's bits."""
        return [
            _signed_mask(flipped)
            for n in range(self.threshold + 1)
            for flipped in combinations(self.bits, n)
        ]


def choose_partitions(fingerprints: DataFrame, max_distance: int) -> list[Partition]:
    """Return the bit partitions with the lowest estimated cost for a table of distinct ``fingerprint`` values.

    The estimate uses fixed-size statistics computed over all fingerprints. Larger inputs get fewer, wider partitions,
    which need more probes but produce fewer candidates.
    """
    moments = _sum_over_batches(fingerprints, _bit_moments, (BITS + 1, BITS + 1))
    n_fingerprints = moments[-1, -1]
    correlation = _correlation(moments)
    # Fewer partitions would require thresholds above 2 and thousands of probes per fingerprint.
    layouts = [
        group_bits(correlation, n)
        for n in range(ceil((max_distance + 1) / 3), max_distance + 2)
    ]

    chunks = [
        chunk
        for layout in layouts
        for bits in layout
        for chunk in _split_bit_positions(bits)
    ]
    histograms = _sum_over_batches(
        fingerprints,
        lambda bits: _value_counts(bits, chunks),
        (len(chunks), 2**COUNTED_BITS),
    )
    distributions = dict(zip(chunks, map(_distance_distribution, histograms)))

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        probabilities = reduce(
            np.convolve, (distributions[chunk] for chunk in _split_bit_positions(bits))
        )
        return [
            _estimate_cost(len(bits), t, n_fingerprints * probabilities[: t + 1].sum())
            for t in range(max_distance + 1)
        ]

    allocations = (
        (*allocate_thresholds(list(map(estimate_costs, layout)), max_distance), layout)
        for layout in layouts
    )
    _, thresholds, layout = min(allocations)
    return list(map(Partition, layout, thresholds))


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[tuple[int, ...]]:
    """Greedily cluster correlated bits into groups of near-equal size.

    Each group starts from the most correlated unassigned pair and grows by adding the bit most correlated with it.
    """
    abs_correlation = np.abs(correlation)
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(len(abs_correlation)))
    groups = []
    for remaining_groups in range(n_partitions, 0, -1):
        size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, given ``costs[i][t]`` for partition ``i`` at threshold ``t``.

    Uses dynamic programming over the partitions. The state is how much of the ``max_distance + 1`` budget is allocated.
    """
    best = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_allocation = [0.0, *partition_costs]
        best = {
            allocated: min(
                (
                    cost + cost_by_allocation[allocated - prev_allocated],
                    (*thresholds, allocated - prev_allocated - 1),
                )
                for prev_allocated, (cost, thresholds) in best.items()
                if prev_allocated <= allocated
            )
            for allocated in range(max_distance + 2)
        }
    return best[max_distance + 1]


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _estimate_cost(n_bits: int, threshold: int, n_candidates: float) -> float:
    """Estimate the cost per fingerprint. Each is indexed once and probes its own bucket and half the neighbouring ones."""
    n_neighbours = sum(comb(n_bits, n) for n in range(1, threshold + 1))
    return PROBE_COST * (2 + n_neighbours / 2) + n_candidates


def _sum_over_batches(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``count_fn(bits)`` over all batches, where ``bits`` has one row of 64 bits per fingerprint."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            sums += count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "n": sums.flat[cells]})

    partial_counts = fingerprints.mapInArrow(count_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return sums


def _bit_moments(bits: np.ndarray) -> np.ndarray:
    """Count co-occurrences of set bits. An appended column of ones provides the per-bit counts and the row count."""
    augmented = np.column_stack([bits, np.ones(len(bits))])
    return (augmented.T @ augmented).astype(np.int64)


def _correlation(moments: np.ndarray) -> np.ndarray:
    probabilities = moments / max(moments[-1, -1], 1)
    covariance = probabilities[:-1, :-1] - np.outer(
        probabilities[-1, :-1], probabilities[-1, :-1]
    )
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Treat constant bits as perfectly correlated with each other, since they are equally redundant.
    is_constant = covariance.diagonal() == 0
    return np.divide(
        covariance,
        scale,
        out=np.outer(is_constant, is_constant).astype(float),
        where=scale > 0,
    )


def _split_bit_positions(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + COUNTED_BITS]
        for start in range(0, len(bits), COUNTED_BITS)
    ]


def _value_counts(bits: np.ndarray, chunks: Sequence[tuple[int, ...]]) -> np.ndarray:
    values_by_chunk = (np.packbits(bits[:, chunk], axis=1).ravel() for chunk in chunks)
    return np.array(
        [np.bincount(values, minlength=2**COUNTED_BITS) for values in values_by_chunk]
    )


def _distance_distribution(value_counts: np.ndarray) -> np.ndarray:
    """Return the fraction of value pairs at each Hamming distance."""
    values = np.arange(len(value_counts))
    probabilities = value_counts / max(value_counts.sum(), 1)
    return np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(),
        np.outer(probabilities, probabilities).ravel(),
    )


def _signed_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
