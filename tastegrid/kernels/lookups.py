"""Rank each user's rated movies using one block of precomputed similarities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import flatten, numbers
from tastegrid.kernels.entries import build_neighbour_lists
from tastegrid.kernels.segments import (
    top_k_per_segment,
    expand_ranges,
    ranking_costs,
    segment_starts,
    slice_by_weight,
)

_DENSE_SLOTS = 1 << 20
_LOOKUPS_PER_STEP = 200_000


def closest_rated(requests: pa.Table, similarities: pa.Table, limit: int) -> pa.Table:
    """Return the ``limit`` most similar ``rated`` movies for each of a user's ``targets``, excluding the target itself.

    Cosine similarities are loaded into a dense matrix one batch of targets at a time. Missing pairs default to 0.
    """
    if not requests.num_rows:
        return pa.table({})
    (targets, n_targets), (rated, n_rated) = flatten(requests["targets"]), flatten(
        requests["rated"]
    )
    movie_ids, movie_idx = np.unique(
        numbers(rated.field("movie_id")), return_inverse=True
    )
    ratings = numbers(rated.field("rating"))
    starts = segment_starts(n_rated)
    user_ids = numbers(requests["user_id"])

    order = np.argsort(numbers(targets))
    targets = numbers(targets)[order]
    request_idx = np.repeat(np.arange(requests.num_rows), n_targets)[order]
    target_ids, target_idx = np.unique(targets, return_inverse=True)
    self_idx = _find_sorted_indices(movie_ids, target_ids)
    row, column = _find_sorted_indices(
        target_ids, similarities["movie_id"]
    ), _find_sorted_indices(movie_ids, similarities["other_movie_id"])
    matched = np.flatnonzero((row >= 0) & (column >= 0))
    matched = matched[np.argsort(row[matched], kind="stable")]
    row, column, similarity = (
        row[matched],
        column[matched],
        numbers(similarities["similarity"])[matched],
    )

    results = []
    n_rows = _DENSE_SLOTS // len(movie_ids) + 1
    for offset in range(0, len(target_ids), n_rows):
        cells, queries = (
            np.arange(*np.searchsorted(rows, [offset, offset + n_rows]))
            for rows in (row, target_idx)
        )
        dense = np.zeros((n_rows, len(movie_ids)))
        dense[row[cells] - offset, column[cells]] = similarity[cells]
        for batch in (
            queries[chunk]
            for chunk in slice_by_weight(
                n_rated[request_idx[queries]], _LOOKUPS_PER_STEP
            )
        ):
            counts = n_rated[request_idx[batch]]
            entry = expand_ranges(starts[request_idx[batch]], counts)
            not_self = movie_idx.take(entry) != np.repeat(
                self_idx[target_idx[batch]], counts
            )
            entry = entry.compress(not_self)
            counts = np.add.reduceat(not_self, segment_starts(counts), dtype=np.intp)
            other = movie_idx.take(entry)
            score = dense.take(
                np.repeat((target_idx[batch] - offset) * len(movie_ids), counts) + other
            )
            segments, sizes, top_k = top_k_per_segment(
                ranking_costs(score, other), counts, limit
            )
            neighbours = build_neighbour_lists(
                sizes,
                movie_ids[other[top_k]],
                score[top_k],
                value=ratings[entry[top_k]],
            )
            pairs = {
                "user_id": user_ids[request_idx[batch[segments]]],
                "movie_id": targets[batch[segments]],
            }
            results.append(pa.record_batch({**pairs, "lines": neighbours}))
    return pa.Table.from_batches(results)


def _find_sorted_indices(
    ids: np.ndarray, values: np.ndarray | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in the sorted ``ids``, or -1 if it is missing."""
    indices = np.searchsorted(ids[:-1], values := np.asarray(values))
    return np.where(ids.take(indices) == values, indices, -1)
