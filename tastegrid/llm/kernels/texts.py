"""Contiguous byte storage and word tokenisation for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels.arrow import ArrowColumn, to_contiguous_array
from tastegrid.kernels.segments import expand_ranges, segment_starts
from tastegrid.llm.kernels.hashes import LANE_BYTES, lanes, mix64, hash_windows

# Limits on how much text a kernel processes at a time. An oversized text is processed on its own.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# An alphabet is a lookup table of the bytes that make up words. All bytes of non-ASCII characters are included.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_LANE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], dtype=np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive segments, from 0 to their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> Texts:
        """Build a batch from a string or binary column. Nulls become empty texts."""
        values = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
        if not len(values):
            return cls(b"", np.zeros(1, dtype=np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def excerpts(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract the given byte range from each text in ``rows``."""
        positions = expand_ranges(self.offsets[rows] + starts, ends - starts)
        return Texts(self.codes[positions].tobytes(), lengths_to_offsets(ends - starts))

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Split a text column into consecutive row slices of bounded size. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with A-Z lowercased. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    padded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alphabet: bytes) -> Words:
        """Tokenise each text into maximal runs of ``alphabet`` bytes."""
        in_word = np.frombuffer(texts.data.translate(alphabet), bool)
        continues_word = np.zeros(len(in_word) + 1, dtype=bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            texts.data.lower() + bytes(LANE_BYTES),
            starts,
            lengths,
            np.searchsorted(starts, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each word."""
        hashes = mix64(self._lanes_at(self.starts, self.lengths))
        long = np.flatnonzero(self.lengths > LANE_BYTES)
        tails, offsets, first_lanes = self._all_lanes(
            self.starts[long] + LANE_BYTES, self.lengths[long] - LANE_BYTES
        )
        hashes[long] += np.add.reduceat(
            mix64(mix64(tails) + offsets.view(np.uint64)), first_lanes
        )
        return mix64(hashes + self.lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` words. A shorter text is one window."""
        hashes, counts = self.hashes(), self.counts
        is_start = self.remaining() >= width
        window_hashes = np.zeros_like(hashes)
        window_hashes[: max(len(hashes) - width + 1, 0)] = hash_windows(hashes, width)
        for count in np.unique(counts[(counts > 0) & (counts < width)]):
            starts = self.offsets[:-1][counts == count]
            is_start[starts] = True
            window_hashes[starts] = hash_windows(
                hashes[(starts[:, None] + np.arange(count)).ravel()], count
            )[::count]
        return np.flatnonzero(is_start), window_hashes[is_start]

    def equal(
        self, indices: np.ndarray, other: Words, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each word at ``indices`` is byte-for-byte equal to the corresponding word of ``other``."""
        is_equal = self.lengths[indices] == other.lengths[other_indices]
        lengths = self.lengths[indices[is_equal]]
        self_lanes, _, first_lanes = self._all_lanes(
            self.starts[indices[is_equal]], lengths
        )
        other_lanes, _, _ = other._all_lanes(
            other.starts[other_indices[is_equal]], lengths
        )
        is_equal[is_equal] = np.logical_and.reduceat(
            self_lanes == other_lanes, first_lanes
        )
        return is_equal

    def _lanes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return lanes(self.padded)[starts] & _LANE_MASKS[np.minimum(lengths, LANE_BYTES)]

    def _all_lanes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split non-empty byte ranges into lanes.

        Return the lane values, each lane's byte offset within its range, and the index of each range's first lane.
        """
        counts = (lengths + LANE_BYTES - 1) // LANE_BYTES
        offsets = expand_ranges(np.zeros_like(counts), counts) * LANE_BYTES
        values = self._lanes_at(
            np.repeat(starts, counts) + offsets, np.repeat(lengths, counts) - offsets
        )
        return values, offsets, segment_starts(counts)
