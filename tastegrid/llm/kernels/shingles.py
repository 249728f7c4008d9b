"""SuperMinHash signatures and exact Jaccard similarity for sets of word shingles."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import ArrowColumn, flatten, numbers
from tastegrid.llm.kernels.hashes import (
    GOLDEN_RATIO_64,
    hash_to_range,
    changes,
    mix64,
    runs,
)
from tastegrid.llm.kernels.texts import NON_SPACE, Texts, Words, lengths_to_offsets

# A signature value packs an integer rank below 256 into its top byte and a random fraction into the remaining bits.
MAX_SIGNATURE = 255
_FRACTION_BITS = 56
_UNSET = np.iinfo(np.uint64).max

_ELEMENTS_PER_BATCH = 1 << 14
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingles of each text; set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> ShingleSets:
        """Build each text's shingle set. A text shorter than ``shingle_words`` yields one shingle of all its words."""
        words = Words.of(texts, NON_SPACE)
        window_starts, shingles = words.windows(shingle_words)
        offsets = np.searchsorted(window_starts, words.offsets)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = np.flatnonzero(
            changes(shingles, np.repeat(np.arange(len(texts)), np.diff(offsets)))
        )
        return cls(shingles[distinct], np.searchsorted(distinct, offsets))

    @classmethod
    def from_arrow(cls, column: ArrowColumn) -> ShingleSets:
        """Load sets from a column produced by :meth:`to_arrow`."""
        shingles, sizes = flatten(column)
        return cls(numbers(shingles).view(np.uint64), lengths_to_offsets(sizes))

    def to_arrow(self) -> pa.Array:
        """Convert the sets to an Arrow array of int64 lists."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.shingles.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the set index of each shingle."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> pa.Array:
        """Return a 128-bit content hash of each set for exact-duplicate detection."""
        bounds = pairwise(self.offsets.tolist())
        return pa.array(
            [
                hashlib.sha256(self.shingles[start:end]).digest()[:16]
                for start, end in bounds
            ],
            pa.binary(),
        )

    def signatures(self, length: int, seed: int) -> np.ndarray:
        """Compute the SuperMinHash signature of each set (Ertl, 2017).

        Each element permutes the signature slots with an incremental Fisher-Yates shuffle. Its candidate value for
        the ``rank``-th slot is ``rank`` plus a random fraction, so no element supplies many minima by chance, which
        lowers the variance. A set stops early once the next rank cannot lower any of its slots.
        """
        signatures = np.full((len(self.sizes), length), _UNSET)
        set_ids = self.owners()
        rng_states = mix64(self.shingles ^ np.uint64(seed))
        for start in range(0, len(set_ids), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            _update_signatures(
                signatures[set_ids[start] : set_ids[batch][-1] + 1],
                set_ids[batch] - set_ids[start],
                rng_states[batch],
            )
        return signatures

    def similar_pairs(
        self,
        left: np.ndarray,
        right: np.ndarray,
        group_ids: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (``left``, ``right``) set pairs from different groups with Jaccard similarity of at least ``threshold``."""
        order = np.argsort(self.shingles)
        sizes = self.sizes
        shingles, set_ids = self.shingles[order], self.owners()[order]
        # Prune shingles unique to one group, as they add no overlap, and sets with too few left to meet the threshold.
        while True:
            starts, counts = runs(shingles)
            min_group, max_group = (
                reducer.reduceat(group_ids[set_ids], starts)
                for reducer in (np.minimum, np.maximum)
            )
            keep_mask = np.repeat(min_group != max_group, counts)
            keep_mask &= meets_threshold(
                np.bincount(set_ids[keep_mask], minlength=len(sizes)), sizes, threshold
            )[set_ids]
            shingles, set_ids = shingles[keep_mask], set_ids[keep_mask]
            if 2 * len(set_ids) >= len(keep_mask):
                break
        left = left[np.isin(left, set_ids)]
        right = right[np.isin(right, set_ids)]
        columns = np.cumsum(changes(shingles)) - 1
        intersection_sizes = np.zeros((len(left), len(right)), dtype=np.int64)
        for start, count in zip(*runs(columns // _SHINGLES_PER_PRODUCT)):
            block_columns = columns[start : start + count] - columns[start]
            incidence = np.zeros((len(sizes), block_columns[-1] + 1), dtype=np.float32)
            incidence[set_ids[start : start + count], block_columns] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        is_similar = meets_threshold(
            intersection_sizes,
            sizes[left, None] + sizes[right] - intersection_sizes,
            threshold,
        )
        rows, columns = np.nonzero(
            is_similar & (group_ids[left, None] != group_ids[right])
        )
        return left[rows], right[columns]


def meets_threshold(count, total, threshold: Fraction):
    """Check ``count / total >= threshold`` using integer arithmetic. Accepts arrays or columns."""
    return count * threshold.denominator >= total * threshold.numerator


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted with the band index."""
    banded = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = mix64(keys ^ banded[:, :, row])
    return keys.view(np.int64)


def _update_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, rng_states: np.ndarray
) -> None:
    """Update signatures in place from a batch of set elements, each with its own RNG state."""
    length = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    permutations = np.tile(np.arange(length, dtype=np.uint8), len(set_ids))
    offsets = np.arange(len(set_ids)) * length
    for rank in range(length):
        draws = mix64(rng_states)
        swap_indices = offsets + rank + hash_to_range(draws, length - rank)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            flat_signatures,
            set_ids * length + slots,
            draws * GOLDEN_RATIO_64 >> 8 | np.uint64(rank << _FRACTION_BITS),
        )
        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        rng_states = rng_states[is_active] + GOLDEN_RATIO_64
        if not len(set_ids):
            return
