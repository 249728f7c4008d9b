"""Block-local steps of prefix doubling.

A block is a concatenation of distinct text segments. ``ranks`` lists the global ranks of its distinct
prefixes in ascending order, and ``slots`` maps each position to an index in that list, or to -1 once the
position is inactive. ``holders`` is the minimum document id for each segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastegrid.kernels.segments import expand_ranges
from tastegrid.llm.kernels.hashes import LANE_BYTES, lanes, runs
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.spans import Spans
from tastegrid.llm.kernels.texts import Texts, lengths_to_offsets

# Two slots and a position fit in one 64-bit sort key.
_BITS = 21
_MASK = (1 << _BITS) - 1
MAX_BLOCK_BYTES = 1 << _BITS

# Two big-endian ranks, so that bytewise sort order matches numeric order.
RANK_PAIR_DTYPE = "S16"


def initial_ranks(segments: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return ranks and slots for the first eight bytes of each suffix, using their integer value as the rank."""
    remaining = np.repeat(segments.offsets[1:], segments.lengths) - np.arange(
        len(segments.data)
    )
    active = np.flatnonzero(remaining >= LANE_BYTES)
    slots = np.full(len(segments.data), -1, dtype=np.int32)
    ranks, slots[active] = np.unique(
        lanes(segments.data, ">").astype(np.uint64)[active], return_inverse=True
    )
    return ranks, slots


def active_positions(block: Records, offset: int) -> np.ndarray:
    """Return the ranked positions that have another ranked position ``offset`` bytes later in the same segment."""
    is_ranked = block.slots >= 0
    is_active = np.zeros_like(is_ranked)
    is_active[:-offset] = is_ranked[:-offset] & is_ranked[offset:]
    is_active[(np.cumsum(block.lengths) - offset)[block.lengths >= offset]] = False
    return np.flatnonzero(is_active)


def rank_pairs(
    block: Records, first_slots: np.ndarray, second_slots: np.ndarray
) -> np.ndarray:
    """Look up the pairs of global ranks for two arrays of slots."""
    pairs = np.empty((len(first_slots), 2), dtype=">u8")
    pairs[:, 0], pairs[:, 1] = block.ranks[first_slots], block.ranks[second_slots]
    return pairs.view(RANK_PAIR_DTYPE).ravel()


@dataclass(frozen=True)
class SlotPairGroups:
    """A block's active ``positions`` sorted by slot pair; ``starts`` and ``counts`` delimit each pair's group."""

    positions: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray

    @classmethod
    def of(cls, block: Records, offset: int) -> SlotPairGroups:
        """Group active positions by their own slot and the slot ``offset`` bytes later."""
        active = active_positions(block, offset)
        slots = block.slots.astype(np.int64)
        keys = (slots[active] << _BITS | slots[active + offset]) << _BITS | active
        keys.sort()
        starts, counts = runs(keys >> _BITS)
        return cls(
            keys & _MASK,
            starts,
            counts,
            keys[starts] >> 2 * _BITS,
            keys[starts] >> _BITS & _MASK,
        )

    def holders(self, block: Records) -> np.ndarray:
        """Return the minimum document id for each position's segment."""
        return np.repeat(block.holders, block.lengths)[self.positions]

    def slots(self, size: int, is_ranked: np.ndarray) -> np.ndarray:
        """Return the block's slots for the next iteration, given a mask of the distinct pairs that were ranked."""
        slots = np.full(size, -1, dtype=np.int32)
        slots[self.positions] = np.repeat(
            np.where(is_ranked, np.cumsum(is_ranked, dtype=np.int32) - 1, -1),
            self.counts,
        )
        return slots


def sort_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge several blocks' sorted pairs. Return the sort order and the start and length of each run of equal pairs."""
    order = np.argsort(pairs, kind="stable")
    halves = pairs[order].view(np.uint64)
    return order, *runs(halves[::2], halves[1::2])


def covered_spans(
    block: Records, duplicate_positions: np.ndarray, window: int
) -> Spans:
    """Return the byte spans to remove from each occurrence of the block's segments, relative to the segment start.

    In a segment's earliest document these are the windows at ``duplicate_positions``; elsewhere, the whole segment.
    """
    offsets = lengths_to_offsets(block.lengths)
    duplicate_positions = np.sort(duplicate_positions)
    run_starts, counts = runs(duplicate_positions - np.arange(len(duplicate_positions)))
    segment_ids = np.searchsorted(offsets, duplicate_positions[run_starts], "right") - 1
    starts = duplicate_positions[run_starts] - offsets[segment_ids]
    spans = Spans(segment_ids, starts, starts + counts + window - 1).union()

    is_first = block.doc_id == block.holders[block.stretch]
    originals = np.flatnonzero(is_first)
    duplicates = np.flatnonzero(~is_first & (block.lengths[block.stretch] >= window))
    low, high = (
        np.searchsorted(spans.rows, block.stretch[originals], side)
        for side in ("left", "right")
    )
    span_indices = expand_ranges(low, high - low)
    partial_spans = Spans(
        np.repeat(originals, high - low),
        spans.starts[span_indices],
        spans.ends[span_indices],
    )
    return partial_spans.union(
        Spans(
            duplicates,
            np.zeros_like(duplicates),
            block.lengths[block.stretch[duplicates]],
        )
    )
