"""Choose sequence packing patterns from a histogram of piece lengths (based on Krell et al., 2021).

The cost depends on the window size, not on the corpus size:

1. Round lengths up into classes, and enumerate all combinations of up to three classes that fill a window.
2. Use non-negative least squares to fit each combination's repeat count to the histogram.
3. Round the repeat counts and fill each combination with exact lengths while matching pieces remain.
4. Pack the residual pieces greedily, longest first.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import ceil, inf
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 256


class Pattern(NamedTuple):
    """A packing pattern for ``repeats`` sequences, where ``pieces`` maps each piece length to its count per sequence."""

    pieces: Mapping[int, int]
    repeats: int

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence, excluding padding."""
        return sum(length * n for length, n in self.pieces.items())


def choose_patterns(histogram: Mapping[int, int], window: int) -> list[Pattern]:
    """Return patterns that fit the window and exactly cover the histogram. Lengths must be between 1 and ``window``."""
    inventory = PieceInventory(histogram)
    return [*fitted_patterns(inventory, window), *greedy_patterns(inventory, window)]


class PieceInventory:
    """Per-length counts of the pieces not yet assigned to a pattern."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the longest available length up to ``max_length``, excluding ``reserved`` pieces, or 0 if there is none."""
        for i in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[self.lengths[i]] > reserved[self.lengths[i]]:
                return self.lengths[i]
        return 0

    def take(self, pieces: Counter, max_repeats: float = inf) -> Pattern:
        """Remove ``pieces`` as many times as possible, up to ``max_repeats``, and return the resulting pattern."""
        repeats = min(
            max_repeats, *(self.counts[length] // n for length, n in pieces.items())
        )
        for length, n in pieces.items():
            self.counts[length] -= n * repeats
            if not self.counts[length]:
                self.lengths.remove(length)
        return Pattern(pieces, repeats)


def fitted_patterns(inventory: PieceInventory, window: int) -> Iterator[Pattern]:
    """Yield the patterns from the least-squares fit, removing their pieces from the inventory."""
    class_width = ceil(window / LENGTH_CLASSES)
    capacity = window // class_width
    # Pieces in the largest class fill a window on their own, so they are excluded from the fit.
    demand = np.zeros(capacity)
    for length in inventory.lengths:
        if (length_class := ceil(length / class_width)) < capacity:
            demand[length_class] += inventory.counts[length]
    combinations = _find_exact_fit_combinations(
        np.flatnonzero(demand).tolist(), capacity
    )
    if not combinations:
        return

    packing_matrix = np.array(
        [np.bincount(classes, minlength=capacity) for classes in combinations]
    ).T
    # Weight residuals by token count, since short leftover pieces are easier to pack than long ones.
    weights = np.arange(capacity, dtype=float)
    repeats = np.rint(
        non_negative_least_squares(packing_matrix * weights[:, None], demand * weights)
    )
    for i in np.flatnonzero(repeats):
        remaining_repeats = int(repeats[i])
        while remaining_repeats and (
            pieces := _find_longest_per_class(inventory, combinations[i], class_width)
        ):
            pattern = inventory.take(pieces, remaining_repeats)
            remaining_repeats -= pattern.repeats
            yield pattern


def greedy_patterns(inventory: PieceInventory, window: int) -> Iterator[Pattern]:
    """Yield greedy longest-first patterns, each repeated as often as possible, until the inventory is empty."""
    while inventory.lengths:
        pieces, remaining_capacity = Counter(), window
        while length := inventory.longest(remaining_capacity, pieces):
            pieces[length] = min(inventory.counts[length], remaining_capacity // length)
            remaining_capacity -= length * pieces[length]
        yield inventory.take(pieces)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix x - target|``, using the Lawson-Hanson active-set method.

    The solution has at most one positive entry per matrix row, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * np.abs(target @ matrix).max()
    for _ in range(10 * len(target)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while (
            (unconstrained := _solve_least_squares(matrix[:, passive_set], target)) < 0
        ).any():
            # Step towards the unconstrained solution until an entry reaches zero, then drop it from the passive set.
            infeasible = np.flatnonzero(unconstrained < 0)
            current = solution[passive_set]
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, infeasible[step_sizes.argmin()])
        solution[passive_set] = unconstrained
    return solution


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = matrix.T @ matrix
    # The columns are linearly independent in exact arithmetic; a small ridge term prevents numerical singularity.
    return np.linalg.solve(gram + np.diag(1e-13 * gram.diagonal()), target @ matrix)


def _find_exact_fit_combinations(
    classes: Sequence[int], capacity: int
) -> list[tuple[int, ...]]:
    """Return all pairs and triples of length classes that sum to ``capacity``, each in descending order."""
    available_classes = set(classes)
    pairs = [
        (capacity - short, short) for short in classes if short <= capacity - short
    ]
    triples = [
        (capacity - middle - short, middle, short)
        for short in classes
        for middle in classes
        if short <= middle <= capacity - middle - short
    ]
    return [
        combination
        for combination in pairs + triples
        if combination[0] in available_classes
    ]


def _find_longest_per_class(
    inventory: PieceInventory, classes: Sequence[int], class_width: int
) -> Counter | None:
    """Return the longest available piece for each length class, or ``None`` if any class is exhausted."""
    pieces = Counter()
    for length_class in classes:
        length = inventory.longest(length_class * class_width, pieces)
        if ceil(length / class_width) != length_class:
            return None
        pieces[length] += 1
    return pieces
