"""Merge seed matches into anchors and link anchors into collinear chains."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tastegrid.llm.kernels.hashes import changes, runs
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.spans import Spans


class Anchor(NamedTuple):
    """An exact match of ``length`` words, starting at word ``x`` of a document and word ``y`` of its source."""

    x: int
    y: int
    length: int


class PrefixMaxima:
    """A Fenwick tree for prefix maximum queries on ``(value, item)`` entries at ``size`` 1-based positions."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._nodes = [self.NOTHING] * (size + 1)

    def put(self, position: int, entry: tuple[float, int]) -> None:
        """Update the prefix maxima with ``entry`` at ``position``."""
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def best_up_to(self, position: int) -> tuple[float, int]:
        """Return the maximum entry at or before ``position``."""
        best = self.NOTHING
        while position:
            best = max(best, self._nodes[position])
            position -= position & -position
        return best


def chain_anchors(
    anchors: list[Anchor], gap_cost: float, max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition the anchors of two texts into collinear chains, highest score first, in O(n log n).

    A chain's score is its total anchor length minus ``gap_cost`` for each word skipped in either text. That
    cost separates into one term for each of the two anchors, so the best predecessor is a prefix maximum over
    source positions during a sweep of the document. Chains are split at gaps longer than ``max_gap``.
    """
    anchors = sorted(anchors)
    source_ends = sorted({y + length for _, y, length in anchors})
    pending = sorted(
        range(len(anchors)), key=lambda index: -anchors[index].x - anchors[index].length
    )
    tree = PrefixMaxima(len(source_ends))
    scores = []
    predecessors = []
    for x, y, length in anchors:
        while (previous := anchors[pending[-1]]).x + previous.length <= x:
            index = pending.pop()
            gap_offset = gap_cost * (previous.x + previous.y + 2 * previous.length)
            tree.put(
                bisect_right(source_ends, previous.y + previous.length),
                (scores[index] + gap_offset, index),
            )
        best, index = tree.best_up_to(bisect_right(source_ends, y))
        gain = best - gap_cost * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        reversed_chain = []
        while index not in visited:
            visited.add(index)
            x, y, length = anchors[index]
            if (
                reversed_chain
                and max(reversed_chain[-1].x - x, reversed_chain[-1].y - y) - length
                > max_gap
            ):
                yield reversed_chain[::-1]
                reversed_chain = []
            reversed_chain.append(anchors[index])
            index = predecessors[index]
        if reversed_chain:
            yield reversed_chain[::-1]


def merge_on_diagonals(matches: Records) -> Records:
    """Merge overlapping or adjacent matches (``doc_id``, ``source_id``, ``x``, ``y``, ``length``) on each diagonal.

    The result is ordered by document and source.
    """
    matches = matches[
        np.lexsort((matches.x - matches.y, matches.source_id, matches.doc_id))
    ]
    is_diagonal_start = changes(
        matches.doc_id, matches.source_id, matches.x - matches.y
    )
    spans = Spans(
        np.cumsum(is_diagonal_start) - 1, matches.x, matches.x + matches.length
    ).union()
    anchors = matches[is_diagonal_start][spans.rows]
    anchors.x, anchors.y, anchors.length = (
        spans.starts,
        spans.starts - anchors.x + anchors.y,
        spans.ends - spans.starts,
    )
    return anchors


def drop_redundant_anchors(anchors: Records, min_words: int) -> Records:
    """Drop anchors that are already covered by verbatim passages of at least ``min_words`` words.

    The smallest set of those passages that covers the same words is retained. Repetitive text matches at
    every offset, and would otherwise be reported once per offset.
    """
    starts = (np.cumsum(changes(anchors.doc_id)) << 32) + anchors.x
    ends = starts + anchors.length
    verbatim = np.flatnonzero(anchors.length >= min_words)
    verbatim = verbatim[np.lexsort((-ends[verbatim], starts[verbatim]))]
    verbatim = verbatim[changes(np.maximum.accumulate(ends[verbatim]))]
    furthest = (np.searchsorted(starts[verbatim], ends[verbatim], "right") - 1).tolist()
    min_cover, index = [], 0
    while index < len(verbatim):
        min_cover.append(verbatim[index])
        index = max(furthest[index], index + 1)

    covered = Spans(np.zeros_like(verbatim), starts[verbatim], ends[verbatim]).union()
    covered_starts, covered_ends = (
        (covered.rows << 32) + bound for bound in (covered.starts, covered.ends)
    )
    keep_mask = (
        ends
        > np.append(0, covered_ends)[np.searchsorted(covered_starts, starts, "right")]
    )
    keep_mask[min_cover] = True
    return anchors[keep_mask]


def iter_anchor_groups(
    anchors: Records, min_span: int, overlap: int
) -> Iterator[tuple[int, int, list[Anchor]]]:
    """Yield ``(doc_id, source_id, anchors)`` for each pair whose anchors span at least ``min_span`` words in both.

    Anchors are shortened by ``overlap``, since adjacent ones can both include the words around an insertion.
    """
    starts, counts = runs(anchors.doc_id, anchors.source_id)
    meets_min_span = np.ones(len(starts), dtype=bool)
    for positions in (anchors.x, anchors.y):
        meets_min_span &= (
            np.maximum.reduceat(positions + anchors.length, starts)
            - np.minimum.reduceat(positions, starts)
            >= min_span
        )
    rows = np.column_stack([anchors.x, anchors.y, anchors.length - overlap])
    for start, count in zip(
        starts[meets_min_span].tolist(), counts[meets_min_span].tolist()
    ):
        group = [Anchor(*row) for row in rows[start : start + count].tolist()]
        yield int(anchors.doc_id[start]), int(anchors.source_id[start]), group
