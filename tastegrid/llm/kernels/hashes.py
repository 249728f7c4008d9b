"""Vectorised 64-bit hashing and hash-based grouping."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LANE_BYTES = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lanes(padded: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy view of the uint64 starting at each byte offset, excluding the last seven offsets."""
    return np.ndarray(
        max(len(padded) - LANE_BYTES + 1, 0), f"{byte_order}u8", padded, strides=(1,)
    )


def hash_windows(
    hashes: np.ndarray, target_width: int, current_width: int = 1
) -> np.ndarray:
    """Hash each sliding window of ``target_width`` elements by combining hashes of ``current_width`` windows."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        combined = hashes[:-step] * _MIX_MULTIPLIER_1
        combined ^= combined >> 32
        combined += hashes[step:]
        combined *= _MIX_MULTIPLIER_2
        hashes = combined
        current_width = current_width + step
    return hashes


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map hashes uniformly to integers in ``[0, limit)`` using their upper 32 bits."""
    return (((hashes >> 32) * np.uint64(limit)) >> 32).view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of unsigned 32-bit keys; several times faster than ``argsort``."""
    packed = (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))
