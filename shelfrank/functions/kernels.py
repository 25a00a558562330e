"""Dense linear algebra on Arrow batches: top-N search and least squares, which have no fast Spark SQL expression."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with the task closure, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Products scored per search step: a fixed minimum or a multiple of the expected top-N size, whichever is larger.
PRODUCTS_PER_STEP, PRODUCTS_PER_PICK = 128, 8
# Relative tolerance on score bounds, so that floating-point error cannot prune a top-N product.
BOUND_MARGIN = 1e-9


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix."""
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class ProductBlock:
    """A bounded block of product vectors for exact maximum inner product search.

    Products are scanned in descending order of norm. A score cannot exceed the product of the two vectors' norms
    (Cauchy-Schwarz), so the search stops early for a user once no remaining product can enter their top N.
    """

    def __init__(self, products: pa.Table, expected_top_n: int = 1):
        # Sort by id so that breaking ties by index selects the lowest id.
        products = products.sort_by("product_id")
        self.ids = products["product_id"].combine_chunks()
        self.vectors = to_matrix(products["features"].combine_chunks())
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        by_norm_desc = np.argsort(-self.lengths, kind="stable")
        step_size = max(PRODUCTS_PER_STEP, PRODUCTS_PER_PICK * expected_top_n)
        starts = range(0, len(self.ids), step_size)
        self.steps = [
            np.sort(by_norm_desc[start : start + step_size]) for start in starts
        ]
        self.step_of = np.argsort(by_norm_desc) // step_size
        self.twins = [_find_duplicate_rows(self.vectors[step]) for step in self.steps]

    def best(self, features: pa.Array, excluded_ids: pa.Array, n: int) -> pa.Array:
        """Return up to ``n`` (product_id, score) structs per user by descending score, skipping ``excluded_ids``.

        Users with null features get an empty list.
        """
        has_features = features.is_valid()
        scores, indices = self._search(
            to_matrix(features.filter(has_features)),
            excluded_ids.filter(has_features),
            n,
        )
        is_valid = scores > -np.inf
        counts = np.zeros(len(features), dtype=np.int64)
        counts[has_features.to_numpy(zero_copy_only=False)] = is_valid.sum(axis=1)
        top_n = pa.StructArray.from_arrays(
            [self.ids.take(indices[is_valid]), scores[is_valid]],
            ["product_id", "score"],
        )
        return to_lists(top_n, counts)

    def _search(
        self, user_vectors: np.ndarray, excluded_ids: pa.Array, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = pc.index_in(excluded_ids.flatten(), value_set=self.ids)
        excl_products = matches.drop_null().to_numpy()
        excl_rows = (
            pc.list_parent_indices(excluded_ids).filter(matches.is_valid()).to_numpy()
        )

        user_norms = np.linalg.norm(user_vectors, axis=1)
        top_scores = np.full((len(user_vectors), n), -np.inf)
        top_indices = np.zeros((len(user_vectors), n), dtype=np.int64)
        rows = np.arange(len(user_vectors))
        for step_idx, (step, (duplicates, originals)) in enumerate(
            zip(self.steps, self.twins)
        ):
            upper_bounds = user_norms * self.lengths[step].max()
            thresholds = top_scores[:, -1] - upper_bounds * BOUND_MARGIN
            active = upper_bounds >= thresholds
            rows = rows[active[rows]]
            excl_products = excl_products[active[excl_rows]]
            excl_rows = excl_rows[active[excl_rows]]
            if not len(rows):
                break

            scores = user_vectors[rows] @ self.vectors[step].T
            # Matrix multiplication may sum identical columns in different orders, so copy scores to preserve ties.
            scores[:, duplicates] = scores[:, originals]
            in_step = self.step_of[excl_products] == step_idx
            scores[
                np.searchsorted(rows, excl_rows[in_step]),
                np.searchsorted(step, excl_products[in_step]),
            ] = -np.inf

            can_improve = scores.max(axis=1) >= thresholds[rows]
            update_rows = rows[can_improve]
            columns, is_finite = _top_n_indices(scores[can_improve], n)
            rescored = np.einsum(
                "uk,unk->un", user_vectors[update_rows], self.vectors[step[columns]]
            )
            merged_scores = np.hstack(
                [top_scores[update_rows], np.where(is_finite, rescored, -np.inf)]
            )
            merged_indices = np.hstack([top_indices[update_rows], step[columns]])
            top_order = np.lexsort((merged_indices, -merged_scores))[:, :n]
            top_scores[update_rows] = np.take_along_axis(
                merged_scores, top_order, axis=1
            )
            top_indices[update_rows] = np.take_along_axis(
                merged_indices, top_order, axis=1
            )
        return top_scores, top_indices


def _find_duplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate rows and of their first occurrences."""
    _, first_idx, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    originals = first_idx[inverse.ravel()]
    duplicates = np.flatnonzero(originals != np.arange(len(matrix)))
    return duplicates, originals[duplicates]


def _top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of each row's top ``n`` scores and a mask of the finite ones.

    Ties resolve to the lowest index. Overwrites the selected entries of ``scores`` with ``-inf``.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), n), dtype=np.int64)
    is_finite = np.empty((len(scores), n), dtype=bool)
    for i in range(n):
        columns[:, i] = scores.argmax(axis=1)
        is_finite[:, i] = scores[rows, columns[:, i]] > -np.inf
        scores[rows, columns[:, i]] = -np.inf
    return columns, is_finite


def build_normal_equations(interactions: pa.Array) -> pa.Array:
    """Build the flattened k x (k + 1) matrix [sum c y y' | sum t y] per list of (confidence, target, features)."""
    confidence, target, features = interactions.flatten().flatten()
    vectors = to_matrix(features)
    weighted = np.column_stack(
        [vectors * confidence.to_numpy()[:, None], target.to_numpy()]
    )
    lengths = interactions.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    rank = vectors.shape[1]
    sums = np.empty((len(lengths), rank, rank + 1))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        indices = starts[rows, None] + np.arange(length)
        sums[rows] = vectors[indices].transpose(0, 2, 1) @ weighted[indices]
    return to_lists(sums.ravel(), np.full(len(sums), rank * (rank + 1)))


def solve_equations(
    equations: pa.Array, penalty: pa.Array, gram: np.ndarray
) -> pa.Array:
    """Solve (gram + A + penalty I) x = b for each [A | b] from :func:`build_normal_equations`.

    Equations with a null penalty are returned unchanged.
    """
    rank, has_penalty = len(gram), penalty.is_valid()
    sums = to_matrix(equations.filter(has_penalty)).reshape(-1, rank, rank + 1)
    lhs = sums[:, :, :rank] + gram
    lhs[:, np.arange(rank), np.arange(rank)] += penalty.drop_null().to_numpy()[:, None]
    solutions = to_lists(
        np.linalg.solve(lhs, sums[:, :, rank:]).ravel(), np.full(len(sums), rank)
    )
    unsolved = equations.filter(penalty.is_null()).cast(solutions.type)
    input_order = pc.sort_indices(pc.sort_indices(penalty.is_null()))
    return pa.concat_arrays([solutions, unsolved]).take(input_order)
