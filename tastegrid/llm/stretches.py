"""Find the segments of a corpus that may contain a substring shared with another document.

Each byte window is represented by its anchor, a shorter substring selected from the window's content
alone, so a window whose anchor is unique to one document cannot occur in any other. Anchors are
mod-minimizers (Groot Koerkamp and Pibiri, 2024): the anchor's offset is that of the window's
lowest-hashing short marker (t-mer), modulo the number of possible anchor offsets. Adjacent windows
usually share an anchor, which makes this filter nine times cheaper than checking every byte position.
Hash collisions can cause false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tastegrid.kernels.arrow import flatten, build_struct_lists, numbers
from tastegrid.llm.columns import total_bytes
from tastegrid.llm.kernels.hashes import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    hash_to_range,
    changes,
    lanes,
    mix64,
    runs,
    sliding_extreme,
    stable_argsort,
)
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.spans import Spans
from tastegrid.llm.kernels.texts import Texts, iter_text_slices
from tastegrid.llm.parcels import RecordLayout, bucket_count, exchange
from tastegrid.session import Scratch

# A run of ``windows`` consecutive windows with the same anchor, beginning at byte ``start`` of a document.
_ANCHORS = RecordLayout(
    fingerprint=np.uint32,
    doc_id=np.int64,
    start=np.int32,
    windows=np.uint8,
    shared=bool,
)
_BOUNDS_SCHEMA = (
    "doc_id bigint, bounds array<struct<start: bigint, end: bigint, likeness: bigint>>"
)
_SEGMENTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, likeness bigint, bytes binary"
)

WINDOW_RANGE = range(16, 1001)

_MARKER_BYTES = 6
_ANCHORS_PER_MARKER = 4
_HASH_BATCH_SIZE = 1 << 15
_COMBINED_BYTES = 4 << 20

# An anchor that occurs more often than this in one batch slice is assumed to be shared.
_COMMON_THRESHOLD = 64

# Content-defined chunking: also split at about one in this many anchors, so copies get the same boundaries.
_ANCHORS_PER_SEGMENT = 32


def find_shared_segments(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Return segments of ``texts`` that cover every ``window``-byte substring found in multiple documents.

    Each row has the segment's ``bytes`` and its ``start`` offset in the text identified by ``doc_id`` and
    ``text_hash``. ``likeness`` is a MinHash of its anchors, so similar segments tend to have the same value.
    Segments are at most about 64 KB long.
    """
    n_offsets = (window - _MARKER_BYTES + 1) // _ANCHORS_PER_MARKER
    n_buckets = bucket_count(texts.sparkSession, total_bytes(texts) / n_offsets)

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(
                batch["text"], _COMBINED_BYTES, batch.num_rows
            ):
                anchors = _find_anchor_runs(
                    Texts.of(batch["text"][rows]),
                    numbers(batch["doc_id"][rows]),
                    window,
                    n_offsets,
                )
                yield from _ANCHORS.pack(
                    anchors, hash_to_range(_mark_locally_shared(anchors), n_buckets)
                ).to_batches()

    def filter_shared_anchors(packed: pa.Table) -> pa.Table:
        anchors = _ANCHORS.unpack(packed)
        order = stable_argsort(anchors.fingerprint)
        starts, counts = runs(anchors.fingerprint[order])
        is_shared = anchors.shared.copy()
        is_shared[
            order[np.repeat(_has_multiple_docs(anchors.doc_id[order], starts), counts)]
        ] = True
        return _ANCHORS.pack(
            anchors[is_shared],
            hash_to_range(mix64(anchors.doc_id[is_shared]), n_buckets),
        )

    texts = texts.where(octet_length("text") >= window)
    # Sort so that anchors are combined and partitioned deterministically across task retries.
    anchors = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        emit_anchors, _ANCHORS.schema
    )
    shared_anchors = exchange(
        anchors, n_buckets, filter_shared_anchors, _ANCHORS.schema
    )
    bounds = scratch.store(
        exchange(
            shared_anchors,
            n_buckets,
            lambda packed: _merge_window_runs(packed, window),
            _BOUNDS_SCHEMA,
        )
    )
    segments = scratch.store(
        texts.join(bounds, "doc_id").mapInArrow(_extract_segments, _SEGMENTS_SCHEMA)
    )
    scratch.release(bounds)
    return segments


def _find_anchor_runs(
    texts: Texts, doc_ids: np.ndarray, window: int, n_offsets: int
) -> Records:
    """Find runs of consecutive windows with the same anchor, which starts in each window's first ``n_offsets`` bytes."""
    markers_per_window = (window - _MARKER_BYTES + 1) // n_offsets * n_offsets
    anchor_bytes = window - n_offsets + 1
    lane_starts = [
        *range(0, anchor_bytes - LANE_BYTES, LANE_BYTES),
        anchor_bytes - LANE_BYTES,
    ]
    all_lanes = lanes(texts.data + bytes(LANE_BYTES))
    n_windows = len(texts.data) - window + 1
    positions = np.arange(_HASH_BATCH_SIZE + window, dtype=np.uint16)
    parts = []
    remainders = np.arange(markers_per_window, dtype=np.uint16) % n_offsets
    for chunk_start in range(0, n_windows, _HASH_BATCH_SIZE):
        count = min(_HASH_BATCH_SIZE, n_windows - chunk_start)
        chunk = all_lanes[chunk_start : chunk_start + count + window].copy()
        marker_hashes = (
            ((chunk << 8 * (LANE_BYTES - _MARKER_BYTES) >> 8) * GOLDEN_RATIO_64) >> 48
        ).astype(np.uint32)
        min_markers = sliding_extreme(
            np.minimum,
            marker_hashes << 16 | positions[: len(chunk)],
            markers_per_window,
        )[:count]
        anchors = positions[:count] + remainders.take(
            min_markers.astype(np.uint16) - positions[:count]
        )
        is_run_start = changes(anchors)
        first, last = np.searchsorted(texts.offsets, [chunk_start, chunk_start + count])
        is_run_start[texts.offsets[first:last] - chunk_start] = True
        starts = np.flatnonzero(is_run_start)
        anchors = anchors[starts].astype(np.intp)
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for lane_start in lane_starts:
            hashes = mix64(hashes ^ chunk[anchors + lane_start])
        parts.append(
            Records(
                hash=hashes,
                start=chunk_start + starts,
                windows=np.diff(starts, append=count),
            )
        )
    anchor_runs = Records.concatenate(parts)
    rows = np.searchsorted(texts.offsets, anchor_runs.start, "right") - 1
    anchor_runs.windows = np.minimum(
        anchor_runs.windows, texts.offsets[rows + 1] - window + 1 - anchor_runs.start
    )
    anchor_runs.doc_id, anchor_runs.start = (
        doc_ids[rows],
        anchor_runs.start - texts.offsets[rows],
    )
    anchor_runs.fingerprint = anchor_runs.hash.astype(np.uint32)
    return anchor_runs[anchor_runs.windows > 0]


def _mark_locally_shared(anchors: Records) -> np.ndarray:
    """Flag the anchors that are already ``shared`` within this slice and return a partition hash for each run.

    Only one run of a shared anchor is needed to match it against other slices. The rest are partitioned
    by ``doc_id`` to avoid skew from passages that occur in most documents.
    """
    order = stable_argsort(anchors.fingerprint)
    starts, counts = runs(anchors.hash[order])
    anchors.shared = np.empty(len(order), dtype=bool)
    anchors.shared[order] = np.repeat(
        _has_multiple_docs(anchors.doc_id[order], starts)
        | (counts > _COMMON_THRESHOLD),
        counts,
    )
    partition_by_doc = anchors.shared.copy()
    partition_by_doc[order[starts]] = False
    return np.where(partition_by_doc, mix64(anchors.doc_id), anchors.hash)


def _has_multiple_docs(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(doc_ids, starts)


def _merge_window_runs(packed: pa.Table, window: int) -> pa.Table:
    """Merge each document's adjacent window runs into segment bounds."""
    anchors = _ANCHORS.unpack(packed)
    anchors = anchors[np.lexsort((anchors.start, anchors.doc_id))]
    ends = anchors.start.astype(np.int64) + anchors.windows
    is_segment_start = changes(anchors.doc_id, anchors.start // _HASH_BATCH_SIZE)
    is_segment_start |= changes(anchors.fingerprint) & (
        anchors.fingerprint % _ANCHORS_PER_SEGMENT == 0
    )
    is_segment_start[1:] |= anchors.start[1:] > ends[:-1]
    segment_starts = np.flatnonzero(is_segment_start)
    doc_starts, counts = runs(anchors.doc_id[segment_starts])
    bounds = build_struct_lists(
        counts,
        start=anchors.start[segment_starts].astype(np.int64),
        end=np.maximum.reduceat(ends, segment_starts) + window - 1,
        likeness=np.minimum.reduceat(anchors.fingerprint, segment_starts).astype(
            np.int64
        ),
    )
    return pa.table(
        {"doc_id": anchors.doc_id[segment_starts[doc_starts]], "bounds": bounds}
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_text_slices(batch["text"])):
            texts = Texts.of(chunk["text"])
            bounds = Spans.of(chunk["bounds"])
            # Texts with the same id share their bounds, so clamp any that extend past a shorter text.
            lengths = texts.lengths[bounds.rows]
            starts = np.minimum(bounds.starts, lengths)
            ends = np.minimum(bounds.ends, lengths)
            segments = {
                "doc_id": chunk["doc_id"].take(bounds.rows),
                "text_hash": chunk["text_hash"].take(bounds.rows),
                "start": starts,
                "likeness": flatten(chunk["bounds"])[0].field("likeness"),
                "bytes": texts.excerpts(bounds.rows, starts, ends).to_arrow(),
            }
            yield pa.record_batch(segments)
