"""Aggregate co-purchase pools within an Arrow batch of users to avoid shuffling their candidates."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with the task closure, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of purchases per chunk. A user is never split across chunks.
PURCHASES_PER_CHUNK = 30_000


def select_top_candidates(
    baskets: pa.RecordBatch, popular: pa.Table, n: int
) -> Iterator[pa.RecordBatch]:
    """Return batches of (user_id, slot, product_id, score, because_of): each user's top ``n`` unpurchased candidates.

    ``baskets`` has columns (user_id, bought), where ``bought`` is a list of (because_of, pool) structs. Null pools are
    looked up in ``popular``, which has columns (because_of, pool).
    """
    chunk_ids = (
        np.cumsum(baskets["bought"].value_lengths().to_numpy()) // PURCHASES_PER_CHUNK
    )
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    return (
        _select_chunk_top_candidates(baskets.slice(start, size), popular, n)
        for start, size in zip(starts, sizes)
    )


def _select_chunk_top_candidates(
    baskets: pa.RecordBatch, popular: pa.Table, n: int
) -> pa.RecordBatch:
    buyer_idx, (bought_ids, inline_pools) = (
        _list_parent_indices(baskets["bought"]),
        baskets["bought"].flatten().flatten(),
    )
    encoded = bought_ids.dictionary_encode()
    product_idx = encoded.indices.to_numpy()
    inline_pools = inline_pools.take(np.unique(product_idx, return_index=True)[1])
    shared_pools = (
        popular["pool"]
        .take(pc.index_in(encoded.dictionary, popular["because_of"]))
        .combine_chunks()
    )
    field_pairs = zip(
        inline_pools.flatten().flatten(), shared_pools.flatten().flatten()
    )
    entry_ids, overlaps = (
        pa.concat_arrays([inline, shared.cast(inline.type)])
        for inline, shared in field_pairs
    )
    pool_idx = np.concatenate(
        [_list_parent_indices(inline_pools), _list_parent_indices(shared_pools)]
    )

    # Assign product codes in id order so that ties resolve to the lowest id.
    ids = pc.unique(pa.concat_arrays([encoded.dictionary, entry_ids])).sort()
    bought_codes, entry_codes = (
        pc.index_in(values, ids).to_numpy() for values in (bought_ids, entry_ids)
    )
    pool_sizes = np.bincount(pool_idx, minlength=len(inline_pools))
    sizes = pool_sizes[product_idx]
    ends = np.cumsum(pool_sizes)[product_idx]
    purchase_idx = np.repeat(np.arange(len(product_idx)), sizes)
    entry_idx = np.argsort(pool_idx, kind="stable")[
        np.arange(len(purchase_idx)) + (ends - np.cumsum(sizes))[purchase_idx]
    ]

    keys = buyer_idx[purchase_idx] * len(ids) + entry_codes[entry_idx]
    order = np.argsort(keys)
    keys = keys[order]
    overlap = overlaps.to_numpy()[entry_idx[order]]
    source_codes = bought_codes[purchase_idx[order]]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[starts]
    scores = np.add.reduceat(overlap, starts)
    top_source_codes = np.minimum.reduceat(
        source_codes - overlap * len(ids), starts
    ) % len(ids)

    user_idx, candidate_codes = np.divmod(keys, len(ids))
    unpurchased_idx = np.flatnonzero(
        ~np.isin(keys, buyer_idx * len(ids) + bought_codes, assume_unique=True)
    )
    ranked_idx = unpurchased_idx[
        np.lexsort((-scores[unpurchased_idx], user_idx[unpurchased_idx]))
    ]
    counts = np.bincount(user_idx[ranked_idx])
    slots = np.arange(1, len(ranked_idx) + 1) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    top_idx = ranked_idx[slots <= n]
    return pa.record_batch(
        {
            "user_id": baskets["user_id"].take(user_idx[top_idx]),
            "slot": slots[slots <= n].astype(np.int32),
            "product_id": ids.take(candidate_codes[top_idx]),
            "score": scores[top_idx],
            "because_of": ids.take(top_source_codes[top_idx]),
        }
    )


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
