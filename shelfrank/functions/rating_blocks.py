"""Per-task computations on one block of ratings during ALS training.

Each factor vector x solves (G + sum c y y' + reg n I) x = sum t y, as in :mod:`shelfrank.operators.least_squares`.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with the task closure, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of (user, product) pairs per solver batch.
PAIRS_PER_BATCH = 4096


def pack_ratings(user_ids: pa.Array, codes: np.ndarray, ratings: np.ndarray) -> tuple:
    """Pack ratings into :class:`RatingBlock` arrays, aggregated per pair and indexed by user and by product."""
    users = pc.unique(user_ids).sort()
    products, product_idx = np.unique(codes, return_inverse=True)
    stride = max(len(products), 1)
    keys = (
        pc.index_in(user_ids, users).to_numpy().astype(np.int64) * stride + product_idx
    )
    pair_keys, pair_idx = np.unique(keys, return_inverse=True)
    weights = np.column_stack(
        [
            np.bincount(pair_idx, term)
            for term in (abs(ratings), ratings.clip(0), ratings > 0)
        ]
    )
    user_idx, product_idx = np.divmod(pair_keys, stride)
    indexes = (
        np.bincount(user_idx),
        np.bincount(product_idx),
        product_idx,
        np.argsort(product_idx, kind="stable"),
    )
    return (
        users,
        products,
        weights.astype(np.float32),
        *(index.astype(np.int32) for index in indexes),
    )


class RatingBlock:
    """All ratings for a partition of users. The block also owns the products where ``code % n_blocks == block_id``.

    Blocks exchange two kinds of message. A *report* sends the owning block the sender's contributions to the normal
    equations of its products. The *reply* returns the updated vectors of those products. Both include the sender's
    partial Gram matrix.
    """

    def __init__(
        self,
        block_id: int,
        packed: tuple,
        n_blocks: int,
        rare: int,
        rank: int,
        alpha: float,
        reg: float,
    ):
        self.number = block_id
        self.n_blocks = n_blocks
        self.rank = rank
        self.alpha = alpha
        self.reg = reg
        (
            self.user_ids,
            self.codes,
            self.weights,
            self.per_user,
            self.per_product,
            self.product,
            self.by_product,
        ) = packed
        self.user = np.repeat(
            np.arange(len(self.per_user), dtype=np.int32), self.per_user
        )
        # For rare products owned by this block, recomputing the terms is cheaper than shuffling them.
        self.is_kept = (self.codes % n_blocks == block_id) & (self.per_product <= rare)
        self.triangle = np.triu_indices(rank)

    def seeded_users(self, seed: int) -> np.ndarray:
        """Initialize a random unit vector for each user."""
        rng = np.random.default_rng([seed % 2**64, self.number])
        vectors = rng.standard_normal((len(self.per_user), self.rank), dtype=np.float32)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            np.finfo(np.float32).tiny
        )

    def solve_users(
        self, replies: Mapping[int, tuple], user_idx: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Solve for the user vectors at ``user_idx`` (all by default), given the product vectors in ``replies``."""
        grams, codes, vectors = map(np.concatenate, zip(*replies.values()))
        order = np.argsort(codes)
        vectors = vectors[order[np.searchsorted(codes, self.codes, sorter=order)]]
        segments = _start_offsets(self.per_user)[user_idx], self.per_user[user_idx]
        return self._solve(
            self._square(grams.sum(axis=0)),
            vectors,
            self.product,
            self.weights,
            *segments,
        )

    def reports(self, user_vectors: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Yield a report per owning block. A product is sent as partial sums or buyer vectors, whichever is smaller.

        Buyer vectors are deduplicated within each report.
        """
        is_summed = ~self.is_kept & (2 * self.per_product > self.rank + 3)
        buyers = self.user[self.by_product]
        weights = self.weights.take(self.by_product, axis=0)
        sums = self._sums(
            user_vectors,
            buyers,
            weights,
            _start_offsets(self.per_product)[is_summed],
            self.per_product[is_summed],
        )
        raw_pairs = self.by_product[
            np.repeat(~self.is_kept & ~is_summed, self.per_product)
        ]
        gram = self._gram(user_vectors)
        summed_codes = self.codes[is_summed]
        codes = self.codes[self.product[raw_pairs]]
        summed_owners = summed_codes % self.n_blocks
        raw_owners = codes % self.n_blocks
        for owner in range(self.n_blocks):
            summed_mask = summed_owners == owner
            raw_mask = raw_owners == owner
            users, user_idx = np.unique(
                self.user[raw_pairs[raw_mask]], return_inverse=True
            )
            terms = (
                codes[raw_mask],
                self.weights[raw_pairs[raw_mask]],
                user_idx.astype(np.int32),
                user_vectors[users],
            )
            yield owner, (
                gram,
                summed_codes[summed_mask],
                sums[summed_mask].astype(user_vectors.dtype),
                *terms,
            )

    def kept_terms(self, replies: Mapping[int, tuple], seed: int) -> tuple:
        """Recompute the local terms omitted from reports, as (codes, weights, vector indices, user vectors).

        If there are no replies yet, the user vectors are initialized from ``seed``.
        """
        local_pairs = self.by_product[np.repeat(self.is_kept, self.per_product)]
        users, user_idx = np.unique(self.user[local_pairs], return_inverse=True)
        vectors = (
            self.solve_users(replies, users)
            if replies
            else self.seeded_users(seed)[users]
        )
        return (
            self.codes[self.product[local_pairs]],
            self.weights[local_pairs],
            user_idx,
            vectors,
        )

    def solve_products(
        self, reports: Mapping[int, tuple], local_terms: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve for all products owned by this block and return their sorted codes and vectors."""
        grams, summed_codes, partial_sums, *raw_terms = map(
            np.concatenate, zip(*reports.values())
        )
        raw_codes, weights, user_idx, user_vectors = map(
            np.concatenate, zip(raw_terms, local_terms)
        )
        n_terms, n_users = zip(
            *(
                (len(rows), len(factors))
                for *_, rows, factors in (*reports.values(), local_terms)
            )
        )
        user_idx = user_idx + np.repeat(_start_offsets(np.array(n_users)), n_terms)
        codes = np.union1d(summed_codes, raw_codes)
        order = np.argsort(raw_codes, kind="stable")
        lengths = np.bincount(np.searchsorted(codes, raw_codes), minlength=len(codes))
        gram = self._square(grams.sum(axis=0))
        terms = (user_vectors, user_idx[order], weights[order])
        starts = _start_offsets(lengths)

        has_sums = np.isin(codes, summed_codes)
        vectors = np.empty((len(codes), self.rank), user_vectors.dtype)
        vectors[~has_sums] = self._solve(
            gram, *terms, starts[~has_sums], lengths[~has_sums]
        )
        sums = self._sums(*terms, starts[has_sums], lengths[has_sums])
        np.add.at(
            sums,
            np.searchsorted(codes[has_sums], summed_codes),
            partial_sums.astype(np.float64),
        )
        counts, rhs, outer = np.split(sums, [1, self.rank + 1], axis=1)
        lhs = (
            gram
            + self._square(outer)
            + self.reg * counts.clip(1)[:, :, None] * np.eye(self.rank)
        )
        vectors[has_sums] = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
        return codes, vectors

    def replies(
        self,
        codes: np.ndarray,
        vectors: np.ndarray,
        requested: Mapping[int, np.ndarray],
    ) -> Iterator[tuple]:
        """Yield a reply per block with its requested product vectors. This block receives all the products it owns."""
        gram = self._gram(vectors)
        for block_id, block_codes in {**requested, self.number: codes}.items():
            yield block_id, (
                gram,
                block_codes,
                vectors[np.searchsorted(codes, block_codes)],
            )

    def _solve(self, gram, vectors, vector_idx, weights, starts, lengths) -> np.ndarray:
        """Solve the normal equations for each segment of ``vector_idx``, which indexes the rows of ``vectors``.

        In the eigenbasis of the Gram matrix, an id with m interactions needs only an m x m system (Woodbury identity).
        """
        eigenvalues, basis = np.linalg.eigh(gram)
        rotated = vectors @ basis
        solutions = np.empty((len(lengths), self.rank), vectors.dtype)
        for length, rows in _batch_by_length(lengths):
            pair_idx = starts[rows, None] + np.arange(length)
            y = rotated.take(vector_idx[pair_idx], axis=0)
            confidence, target, count = self._terms(weights.take(pair_idx, axis=0))
            diagonal = eigenvalues + self.reg * count.sum(axis=1, keepdims=True).clip(1)
            if length < self.rank:
                scaled = y / diagonal[:, None]
                lhs = confidence[:, :, None] * np.einsum(
                    "nik,njk->nij", scaled, y
                ) + np.eye(length)
                coeffs = (
                    target / lhs[:, 0]
                    if length == 1
                    else np.linalg.solve(lhs, target[:, :, None])[:, :, 0]
                )
                x = np.einsum("ni,nik->nk", coeffs, scaled)
            else:
                lhs = y.transpose(0, 2, 1) @ (y * confidence[:, :, None]) + diagonal[
                    :, None
                ] * np.eye(self.rank)
                x = np.linalg.solve(lhs, y.transpose(0, 2, 1) @ target[:, :, None])[
                    :, :, 0
                ]
            solutions[rows] = x @ basis.T
        return solutions

    def _sums(self, vectors, vector_idx, weights, starts, lengths) -> np.ndarray:
        """Compute n, sum t y, and the upper triangle of sum c y y' for each segment of ``vector_idx``."""
        sums = np.zeros((len(lengths), 1 + self.rank + len(self.triangle[0])))
        for row, start, end in zip(sums, starts.tolist(), (starts + lengths).tolist()):
            for batch_start in range(start, end, PAIRS_PER_BATCH):
                batch = slice(batch_start, min(batch_start + PAIRS_PER_BATCH, end))
                y = vectors.take(vector_idx[batch], axis=0).astype(
                    np.float64, copy=False
                )
                confidence, target, count = self._terms(weights[batch])
                row += np.concatenate(
                    [[count.sum()], target @ y, ((y.T * confidence) @ y)[self.triangle]]
                )
        return sums

    def _terms(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the confidence, target and number of positive ratings for each pair."""
        weights = weights.astype(np.float64)
        return (
            self.alpha * weights[..., 0],
            self.alpha * weights[..., 1] + weights[..., 2],
            weights[..., 2],
        )

    def _gram(self, vectors: np.ndarray) -> np.ndarray:
        gram = np.zeros((self.rank, self.rank))
        for start in range(0, len(vectors), PAIRS_PER_BATCH):
            batch = vectors[start : start + PAIRS_PER_BATCH].astype(np.float64)
            gram += batch.T @ batch
        return gram[self.triangle][None]

    def _square(self, triangles: np.ndarray) -> np.ndarray:
        matrices, (rows, columns) = (
            np.empty((*triangles.shape[:-1], self.rank, self.rank)),
            self.triangle,
        )
        matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
        return matrices


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _batch_by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group segments by length and yield (length, indices) batches of bounded size."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths)
    ends = np.cumsum(counts)
    for length in np.flatnonzero(counts):
        batch_size = max(PAIRS_PER_BATCH // length, 1)
        for start in range(ends[length] - counts[length], ends[length], batch_size):
            yield length, order[start : min(start + batch_size, ends[length])]
