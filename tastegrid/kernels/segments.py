"""Vectorised operations on arrays split into contiguous, variable-length segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tastegrid.functions.scores import RANK_RESOLUTION

_MAX_COST = np.iinfo(np.int64).max

# Up to this value of k, repeated argmin is faster than argpartition.
_SMALL_K_THRESHOLD = 12


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(lengths) - lengths


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    positions = np.repeat(starts - segment_starts(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def argsort_group_ids(group_ids: np.ndarray, count: int) -> np.ndarray:
    """Return a stable argsort of group ids below ``count``. Downcasting the keys lets NumPy use radix sort."""
    return np.argsort(group_ids.astype(np.min_scalar_type(count)), kind="stable")


def slice_by_weight(
    weights: np.ndarray, limit: float, max_length: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_length`` elements with a total weight of at most ``limit``.

    Every slice has at least one element, even if that element's weight exceeds ``limit``.
    """
    prefix_sums = np.cumulative_sum(weights, include_initial=True)
    start = 0
    while start < len(weights):
        max_stop = (
            np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right") - 1
        )
        stop = max(
            max_stop if max_length is None else min(max_stop, start + max_length),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def group_by_similar_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield indices of non-empty segments, bucketed by length so each group stacks with little padding."""
    non_empty = np.flatnonzero(lengths)
    bucket_ids = np.ceil(2 * np.log2(lengths[non_empty])).astype(np.int8)
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
        yield non_empty[bucket_ids == bucket_id]


def ranking_costs(similarity: np.ndarray, tie_break: np.ndarray) -> np.ndarray:
    """Build integer sort keys that order by descending rounded similarity (1 to -1), then by a 32-bit ``tie_break``."""
    costs = np.rint(similarity * -RANK_RESOLUTION).astype(np.int64)
    costs <<= 32
    costs += tie_break
    return costs


def top_k_per_segment(
    costs: np.ndarray, lengths: np.ndarray, limits: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select up to ``limits`` lowest costs from each segment.

    Returns the segments with at least one result, their result counts, and the selected indices into ``costs``,
    grouped by segment in ascending order of cost.
    """
    counts = np.minimum(limits, lengths)
    starts = segment_starts(lengths)
    padded = np.concatenate([costs, np.full(lengths.max(initial=0), _MAX_COST)])
    segments = [np.empty(0, dtype=np.intp)]
    positions = [np.empty(0, dtype=np.intp)]
    for group in group_by_similar_length(lengths * (counts > 0)):
        width = lengths[group].max()
        k = counts[group].max()
        cost_matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[
            starts[group]
        ]
        cost_matrix[np.arange(width) >= lengths[group, None]] = _MAX_COST
        order = _top_k_per_row(cost_matrix, k)
        segments.append(group)
        positions.append(
            (starts[group, None] + order)[np.arange(k) < counts[group, None]]
        )
    segments = np.concatenate(segments)
    return segments, counts[segments], np.concatenate(positions)


def _top_k_per_row(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` lowest costs, sorted by cost. May modify ``costs`` in place."""
    if costs.shape[1] <= 2 * k:
        return np.argsort(costs)[:, :k]
    if k > _SMALL_K_THRESHOLD:
        top_k = np.argpartition(costs, k)[:, :k]
        return np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(costs, top_k, 1)), 1
        )
    order = np.empty((k, len(costs)), dtype=np.intp)
    rows = np.arange(len(costs))
    for columns in order:
        costs[rows, np.argmin(costs, axis=1, out=columns)] = _MAX_COST
    return order.T
