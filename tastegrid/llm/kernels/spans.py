"""Half-open byte or word ranges within a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import ArrowColumn, flatten, build_struct_lists, numbers
from tastegrid.llm.kernels.texts import Texts, Words, lengths_to_offsets

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_POSITION_BITS = 32
_MAX_CONTINUATION_BYTES = 3


@dataclass(frozen=True)
class Spans:
    """Span ``i`` covers ``[starts[i], ends[i])``, relative to the start of text ``rows[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> Spans:
        """Load spans from an Arrow column with one list per text. Null lists are treated as empty."""
        spans, counts = flatten(column)
        bounds = [
            numbers(spans.field(name)).astype(np.int64) for name in ("start", "end")
        ]
        return cls(np.repeat(np.arange(len(counts)), counts), *bounds)

    def union(self, *others: Spans) -> Spans:
        """Return the sorted union with ``others``, merging overlapping and adjacent spans."""
        span_sets = [self, *others]
        starts = np.sort(
            np.concatenate(
                [(spans.rows << _POSITION_BITS) + spans.starts for spans in span_sets]
            )
        )
        ends = np.sort(
            np.concatenate(
                [(spans.rows << _POSITION_BITS) + spans.ends for spans in span_sets]
            )
        )
        is_boundary = np.ones(len(starts) + 1, dtype=bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        rows, starts = np.divmod(starts[is_boundary[:-1]], 1 << _POSITION_BITS)
        return Spans(rows, starts, ends[is_boundary[1:]] - (rows << _POSITION_BITS))

    def covered(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.rows, self.ends - self.starts, n_texts).astype(np.int64)

    def in_bytes(self, texts: Texts, words: Words) -> Spans:
        """Convert non-empty word spans to byte spans, from the start of the first word to the end of the last."""
        first = words.offsets[self.rows] + self.starts
        last = words.offsets[self.rows] + self.ends - 1
        text_offsets = texts.offsets[self.rows]
        return Spans(
            self.rows,
            words.starts[first] - text_offsets,
            words.starts[last] + words.lengths[last] - text_offsets,
        )

    def whole_characters(self, texts: Texts) -> Spans:
        """Expand byte spans to UTF-8 character boundaries."""
        is_continuation = np.append(texts.codes & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        text_offsets = texts.offsets[self.rows]
        starts = self.starts
        ends = self.ends
        for _ in range(_MAX_CONTINUATION_BYTES):
            starts = starts - is_continuation[text_offsets + starts]
            ends = ends + is_continuation[text_offsets + ends]
        return Spans(self.rows, starts, ends).union()

    def cut_from(self, texts: Texts) -> Texts:
        """Return the texts with these byte spans removed. Spans must be sorted and non-overlapping."""
        boundaries = (
            np.column_stack([self.starts, self.ends]) + texts.offsets[self.rows, None]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(texts.data)),
        )
        return Texts(
            texts.codes[keep_mask].tobytes(),
            lengths_to_offsets(texts.lengths - self.covered(len(texts))),
        )

    def to_arrow(self, n_texts: int) -> pa.Array:
        """Convert to an Arrow array with one list per text. Spans must be sorted."""
        return build_struct_lists(
            np.bincount(self.rows, minlength=n_texts), start=self.starts, end=self.ends
        )
