"""Vectorised alignment bounds based on the longest common subsequence (LCS).

An alignment's edit count is at least the length of its longer sequence minus the LCS length. Within a band of
diagonals, a row of the LCS table fits in one machine word, so the bound is much cheaper than a full alignment.
"""

from __future__ import annotations

import numpy as np

# The widest band whose diagonals fit into 64 bits.
MAX_BAND = 31

_STEPS_PER_BATCH = 16
_TOP_BIT = np.uint64(1 << 63)


def edit_slack_upper_bound(
    query: np.ndarray, target: np.ndarray, band: int, min_identity: float
) -> np.ndarray:
    """Return an upper bound on edit slack (allowed minus actual edits), indexed by ``query`` prefix length and row.

    The bound holds for alignments that start at the first words, end in a match and have at most ``band`` edits. It
    may be negative infinity where no such alignment exists, and the table is truncated once that applies to all rows.
    """
    n_rows, width = query.shape
    active_rows = np.arange(n_rows)
    lcs_offset = np.zeros(n_rows, dtype=np.int16)
    state = np.full(n_rows, ~np.uint64(0))
    slack_batches = [np.zeros((1, n_rows), dtype=np.float32)]
    for start in range(0, width, _STEPS_PER_BATCH):
        end = min(start + _STEPS_PER_BATCH, width)
        match_masks = _build_match_masks(
            _columns(query, active_rows, start, end),
            _columns(target, active_rows, start - band, end + band),
        )
        lcs_increments = np.empty_like(match_masks)
        step_offsets = np.empty(match_masks.shape, dtype=np.int16)
        for step, matches in enumerate(match_masks):
            # Bit-parallel LCS recurrence (Crochemore et al., 2001), in a window that slides along the band.
            state = (state + (state & matches)) | (state & ~matches)
            lcs_increments[step], step_offsets[step] = ~state, lcs_offset
            lcs_offset = lcs_offset + (lcs_increments[step] & 1).astype(np.int16)
            state = state >> 1 | _TOP_BIT

        prefix_lengths = np.arange(start + 1, end + 1, dtype=np.float32)[:, None]
        bounds = (
            _best_diagonal_score(lcs_increments, band, min_identity)
            + step_offsets
            - np.float32(min_identity) * prefix_lengths
        )
        slack_batches.append(np.full((end - start, n_rows), -np.inf, dtype=np.float32))
        slack_batches[-1][:, active_rows] = np.where(match_masks != 0, bounds, -np.inf)
        is_active = (
            end - step_offsets[-1] - np.bitwise_count(lcs_increments[-1]) <= band
        )
        active_rows = active_rows[is_active]
        state = state[is_active]
        lcs_offset = lcs_offset[is_active]
        if not len(active_rows):
            break
    return np.concatenate(slack_batches)


def _columns(words: np.ndarray, rows: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return a transposed slice of ``words``, zero-padded out of bounds. Truncating to 16 bits can only add matches."""
    in_bounds = words[rows, max(start, 0) : end]
    columns = np.zeros((end - start, len(rows)), dtype=np.uint16)
    columns[max(-start, 0) :][: in_bounds.shape[1]] = np.maximum(
        in_bounds.astype(np.uint16), in_bounds != 0
    ).T
    return columns


def _build_match_masks(query: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Build a bitmask per ``query`` word of the diagonals where it matches ``target``. Padding (0) never matches."""
    n_diagonals = len(target) - len(query) + 1
    mask_bytes = np.zeros((*query.shape, 8), dtype=np.uint8)
    for first in range(0, n_diagonals, 8):
        byte = np.zeros(query.shape, dtype=np.uint8)
        for diagonal in reversed(range(first, min(first + 8, n_diagonals))):
            byte += byte
            byte += (target[diagonal : diagonal + len(query)] == query).view(np.uint8)
        mask_bytes[..., first // 8] = byte
    return mask_bytes.view("<u8")[..., 0] * (query != 0)


def _best_diagonal_score(
    lcs_increments: np.ndarray, band: int, min_identity: float
) -> np.ndarray:
    """Return an upper bound on the in-band LCS length minus a ``min_identity`` penalty per extra target word.

    Diagonals are scored in groups of increasing size, using the last one's LCS length and the first one's penalty.
    """
    best_score, first, last = np.float32(0), 0, 0
    while first <= band:
        lcs_lengths = np.bitwise_count(
            lcs_increments & np.uint64((2 << band + last) - 1)
        )
        best_score = np.maximum(
            best_score, lcs_lengths - np.float32(min_identity * first)
        )
        first, last = last + 1, min(4 * last + 2, band)
    return best_score
