"""One shard of an impact-ordered index with score-at-a-time query processing (based on Anh and Moffat, 2006).

Each dimension is treated as a term, and a component quantised to a few levels is its *impact*. A *segment* is the
posting list for one (dimension, impact) pair. Segments are added to the row accumulators by descending absolute impact.

An accumulator's error is the inner product of the query with the row's residual (unread components plus quantisation
error), so it is bounded by the product of their norms. A query terminates early once these bounds rule out all but a
few rows from its top k. The remaining candidates are then rescored exactly.
"""

from collections.abc import Iterator
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np

IMPACT_LEVELS = 32
# Check bounds only at these levels: they cost as much as a few dimensions and are loose until large impacts are read.
EARLY_TERMINATION_LEVELS = (8, 5, 3, 2)
# A query terminates once at most RESCORED_PER_RESULT * k candidates remain.
RESCORED_PER_RESULT = 32
# Widen the bounds by this fraction of the maximum possible score to allow for floating-point error.
BOUND_MARGIN = 1e-6


class Shard(NamedTuple):
    """Integer vectors sorted by id, and their segments sorted by descending absolute impact.

    Segment ``i`` is ``postings[ends[i - 1] : ends[i]]``: the rows whose value in ``dimensions[i]`` is approximately
    ``impacts[i] * step``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    step: int
    dimensions: np.ndarray
    impacts: np.ndarray
    ends: np.ndarray
    postings: np.ndarray


class SearchResult(NamedTuple):
    """A query's top matches in a shard by descending score, and the number of postings read before termination."""

    query: int
    ids: np.ndarray
    scores: np.ndarray
    postings_read: int


def build_shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    """Index the rows of an integer matrix. Components that quantise to impact 0 get no posting."""
    id_order = np.argsort(ids, kind="stable")
    ids, vectors = ids[id_order], vectors[id_order]
    step = ceil(np.abs(vectors.astype(float)).max(initial=1) / IMPACT_LEVELS)
    levels = np.rint(vectors / step).astype(np.int64)
    rows, dimensions = np.nonzero(levels)
    impacts = levels[rows, dimensions]
    segment_keys = (
        (IMPACT_LEVELS - np.abs(impacts)) * vectors.shape[1] + dimensions
    ) * 2 + (impacts < 0)
    _, first_indices, sizes = np.unique(
        segment_keys, return_index=True, return_counts=True
    )
    postings = rows[np.argsort(segment_keys, kind="stable")]
    return Shard(
        ids,
        vectors,
        step,
        dimensions[first_indices],
        impacts[first_indices],
        np.cumsum(sizes),
        postings,
    )


def search_shard(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[SearchResult]:
    """Yield each query's top ``k`` rows by inner product, excluding its own id and breaking ties by ascending id."""
    query_norms = np.linalg.norm(queries, axis=1)
    row_norms = np.linalg.norm(shard.vectors, axis=1)
    if query_norms.max() * row_norms.max() >= 2.0**62:
        raise OverflowError("scores may not fit 64 bits; use a smaller scale")

    active_queries = np.arange(len(queries))
    weights = queries.T.astype(float, order="C")
    accumulators = np.where(shard.ids[:, None] == query_ids, -np.inf, 0.0)
    residuals = shard.vectors.astype(float)
    postings_read = 0
    for segments in _group_segments_by_stage(shard):
        for dimension, value, rows in segments:
            accumulators[rows] += value * weights[dimension]
            residuals[rows, dimension] -= value
            postings_read += len(rows)

        max_errors = np.outer(
            np.linalg.norm(residuals, axis=1) + BOUND_MARGIN * row_norms,
            query_norms[active_queries],
        )
        candidate_mask = _find_top_k_candidates(accumulators, max_errors, k)
        is_active = (candidate_mask.sum(axis=0) > RESCORED_PER_RESULT * k) & (
            postings_read < len(shard.postings)
        )
        for query, is_candidate in zip(
            active_queries[~is_active], candidate_mask.T[~is_active]
        ):
            scores = shard.vectors[is_candidate] @ queries[query]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            yield SearchResult(
                query,
                shard.ids[is_candidate][top_indices],
                scores[top_indices],
                postings_read,
            )
        if not is_active.any():
            return
        active_queries = active_queries[is_active]
        accumulators = accumulators.compress(is_active, axis=1)
        weights = weights.compress(is_active, axis=1)


def _group_segments_by_stage(shard: Shard) -> list[list[tuple[int, float, np.ndarray]]]:
    """Group (dimension, value, rows) segments into one or more stages, each followed by an early-termination check."""
    stages = np.digitize(np.abs(shard.impacts), EARLY_TERMINATION_LEVELS)
    segments = zip(
        shard.dimensions,
        shard.impacts * float(shard.step),
        np.split(shard.postings, shard.ends[:-1]),
    )
    by_stage = groupby(zip(stages, segments), key=lambda pair: pair[0])
    return [[segment for _, segment in group] for _, group in by_stage] or [[]]


def _find_top_k_candidates(
    accumulators: np.ndarray, max_errors: np.ndarray, k: int
) -> np.ndarray:
    """Return a per-query mask of the rows whose upper bound is at least the k-th highest lower bound."""
    kth = max(len(accumulators) - k, 0)
    kth_lower_bound = np.partition(accumulators - max_errors, kth, axis=0)[kth]
    return (accumulators + max_errors >= kth_lower_bound) & (accumulators > -np.inf)
