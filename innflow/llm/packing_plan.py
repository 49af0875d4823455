"""Plan sequence packing using only the histogram of chunk lengths (Krell et al., 2021).

Runtime and plan size depend on the window size, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver rounds lengths up into at most this many buckets, which keeps large windows cheap.
MAX_SIZE_BUCKETS = 512


class PackingLayout(NamedTuple):
    """A layout shared by ``sequences`` sequences, given as ``(length, count)`` pairs of chunks."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * n for length, n in self.pieces)


class SlotRange(NamedTuple):
    """Placement of the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Chunks are assigned round-robin to ``sequences`` consecutive sequences. ``position`` is the
    first chunk's global token offset across all concatenated sequences.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    sequences: int


def enumerate_size_combinations(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of ``depth`` sizes that sum to ``total``; 0 means no chunk."""
    if depth == 1:
        yield (total,)
        return
    for size in range(min(total, max_size), math.ceil(total / depth) - 1, -1):
        yield from (
            (size, *rest)
            for rest in enumerate_size_combinations(total - size, depth - 1, size)
        )


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit a repeat count per combination to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. The matrix is never materialized, since each column
    has only a few non-zero entries, and the inverse Gram matrix of the active columns is updated
    incrementally. The solution uses at most one combination per size, so rounding error is small.
    """

    def predict_histogram(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        weights = np.repeat(repeats, combinations.shape[1])
        counts = np.bincount(combinations[indices].ravel(), weights, len(histogram))
        return np.concatenate([[0], counts[1:]])

    sizes_by_depth = np.ascontiguousarray(combinations.T)
    active, repeats, gram_inv = np.empty(0, int), np.empty(0), np.empty((0, 0))
    for _ in range(10 * len(histogram)):
        gains = (histogram - predict_histogram(active, repeats))[sizes_by_depth].sum(
            axis=0
        )
        best = gains.argmax()
        column = predict_histogram(np.array([best]), np.ones(1))
        gram_column = column[combinations[active]].sum(axis=1)
        update_vector = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ update_vector[:-1]
        if gains[best] <= 1e-7 * histogram.max() or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active, repeats = np.append(active, best), np.append(repeats, 0)
        while True:
            residual = histogram - predict_histogram(active, repeats)
            step = gram_inv @ residual[combinations[active]].sum(axis=1)
            step_limits = np.divide(
                repeats, -step, out=np.full(len(step), np.inf), where=step < 0
            )
            blocking_idx = step_limits.argmin()
            repeats = repeats + min(step_limits[blocking_idx], 1) * step
            if step_limits[blocking_idx] >= 1:
                break
            gram_inv -= np.outer(
                gram_inv[blocking_idx],
                gram_inv[blocking_idx] / gram_inv[blocking_idx, blocking_idx],
            )
            gram_inv = np.delete(np.delete(gram_inv, blocking_idx, 0), blocking_idx, 1)
            active, repeats = np.delete(active, blocking_idx), np.delete(
                repeats, blocking_idx
            )
    return np.bincount(active, repeats, len(combinations))


def _allocate_nnls_layouts(
    available: Counter[int], window: int, depth: int
) -> Iterator[PackingLayout]:
    """Yield layouts from the rounded NNLS solution, capped by and subtracted from ``available``."""
    bucket_width = math.ceil(window / MAX_SIZE_BUCKETS)
    num_buckets = window // bucket_width
    buckets = [
        range(size * bucket_width, (size - 1) * bucket_width, -1)
        for size in range(num_buckets + 1)
    ]
    histogram = np.array(
        [sum(available[length] for length in bucket) for bucket in buckets], float
    )
    combinations = np.array(
        list(enumerate_size_combinations(num_buckets, depth, num_buckets))
    )
    repeats = np.rint(solve_repeat_counts(combinations, histogram)).astype(np.int64)
    for index in np.flatnonzero(repeats):
        remaining = int(repeats[index])
        combination = np.trim_zeros(combinations[index])
        while remaining:
            chunks: Counter[int] = Counter()
            for size in combination:
                chunks.update(
                    [
                        length
                        for length in buckets[size]
                        if available[length] > chunks[length]
                    ][:1]
                )
            if chunks.total() < len(combination):
                break
            num_sequences = min(
                remaining, *(available[length] // n for length, n in chunks.items())
            )
            available.subtract(
                {length: n * num_sequences for length, n in chunks.items()}
            )
            remaining -= num_sequences
            yield PackingLayout(tuple(chunks.items()), num_sequences)


def _best_fit_decreasing(available: Counter[int], window: int) -> list[PackingLayout]:
    """Pack chunks using best-fit decreasing, batching identical placements into one step."""
    by_capacity = [(window, PackingLayout((), available.total()))]
    for length, remaining in sorted(available.items(), reverse=True):
        while remaining:
            capacity, layout = by_capacity.pop(bisect_left(by_capacity, (length,)))
            per_sequence = min(capacity // length, remaining)
            num_sequences = min(layout.sequences, remaining // per_sequence)
            remaining -= per_sequence * num_sequences
            extended_layout = PackingLayout(
                (*layout.pieces, (length, per_sequence)), num_sequences
            )
            insort(by_capacity, (capacity - per_sequence * length, extended_layout))
            if num_sequences < layout.sequences:
                insort(
                    by_capacity,
                    (
                        capacity,
                        PackingLayout(layout.pieces, layout.sequences - num_sequences),
                    ),
                )
    return [layout for _, layout in by_capacity if layout.pieces]


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int, min_fill: float
) -> list[SlotRange]:
    """Return slot ranges covering every chunk in the length histogram.

    NNLS selects combinations of up to ``depth`` chunks, and chunks left over after rounding are
    packed greedily. Greedy layouts filled below ``min_fill`` are discarded: their chunks are
    concatenated after all other sequences and may cross window boundaries.
    """
    available = Counter(histogram)
    layouts = (
        [PackingLayout(((window, 1),), available.pop(window))]
        if available[window]
        else []
    )
    layouts += _allocate_nnls_layouts(available, window, depth)
    leftovers: Counter[int] = Counter()
    for layout in _best_fit_decreasing(available, window):
        if layout.tokens >= min_fill * window:
            layouts.append(layout)
        else:
            for length, n in layout.pieces:
                leftovers[length] += n * layout.sequences

    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in [*layouts, PackingLayout(tuple(leftovers.items()), 1)]:
        position = sequence_id * window
        for length, n in layout.pieces:
            end_rank = next_rank[length] + n * layout.sequences
            slots.append(
                SlotRange(
                    length, next_rank[length], end_rank, position, layout.sequences
                )
            )
            next_rank[length] = end_rank
            position += n * length
        sequence_id += layout.sequences
    return slots
