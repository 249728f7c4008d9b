"""Exact substring deduplication with a suffix array built by distributed prefix doubling.

Suffixes are initially ranked by their first eight bytes. Each iteration pairs a position's rank with the
rank at an increasing offset, range-partitions and sorts the pairs, and reranks them. This doubles the
sorted prefix length: 8, 16, 32, then 50 bytes. A suffix is pruned as soon as its prefix is unique to one
document. After the final sort, identical windows are adjacent, and all except those with the smallest
``doc_id`` are duplicates.

Only segments that may contain a duplicate are sorted (see :mod:`tastegrid.llm.stretches`). They are stored
in blocks, and each block emits each distinct pair once, so frequent passages cannot skew a range partition.

Edge cases: null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each
other. A row with a null ``doc_id`` has no place in the ordering, so it is unchanged and affects no other row.
Very long texts are searched in full, and empty input returns no rows. ``remove_duplicate_spans`` preserves
all other columns, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, length, struct

from tastegrid.kernels.arrow import numbers
from tastegrid.llm.columns import (
    join_decisions,
    remove_spans,
    select_hashed_texts,
    apply_text_kernel,
    text_key,
)
from tastegrid.llm.kernels import doubling
from tastegrid.llm.kernels.doubling import RANK_PAIR_DTYPE, SlotPairGroups
from tastegrid.llm.kernels.hashes import LANE_BYTES
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.spans import SPANS_TYPE, Spans
from tastegrid.llm.kernels.texts import Texts, iter_text_slices
from tastegrid.llm.parcels import RecordLayout, bucket_count, exchange
from tastegrid.llm.stretches import WINDOW_RANGE, find_shared_segments
from tastegrid.operators.joins import MAX_TASKS, repartition_by_block
from tastegrid.session import Scratch, materialize_as_table

MIN_BYTES = 50
BLOCK_BYTES = 1 << 20

_SEGMENT_FIELDS = {"slots": np.int32, "lengths": np.int64, "holders": np.int64}
_LOCATION_FIELDS = {
    "stretch": np.int32,
    "doc_id": np.int64,
    "text_hash": np.int64,
    "start": np.int64,
}
_BLOCK = RecordLayout(
    **_SEGMENT_FIELDS, **_LOCATION_FIELDS, ranks=np.uint64, sample=RANK_PAIR_DTYPE
)
_REQUEST_BLOCK = RecordLayout(**_SEGMENT_FIELDS, ranks=np.uint64)
_PENDING_BLOCK = RecordLayout(**_SEGMENT_FIELDS, **_LOCATION_FIELDS)

_PREFIXES = RecordLayout(pair=RANK_PAIR_DTYPE, shared=bool, compress=True)
_RANKS = RecordLayout(rank=np.int32)
_WINDOWS = RecordLayout(pair=RANK_PAIR_DTYPE, holder=np.int64, compress=True)
_DUPLICATE_FLAGS = RecordLayout(beaten=bool)

_BLOCK_SCHEMA = f"block bigint, {_BLOCK.fields}"
_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"

_SAMPLES_PER_RANGE = 64
_BLOCKS_PER_TASK = 4

# Rows are megabytes in size, so Parquet must check its buffer sizes after every row.
_BLOCK_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def mark_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Mark every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and
    the ``kept`` bytes. Matching uses the original input, and duplicates within a single document are retained.
    """

    def summarize_spans(texts: Texts, span_lists: pa.Array) -> dict:
        spans = Spans.of(span_lists).union()
        return {
            "n_bytes": texts.lengths,
            "n_removed": spans.covered(len(texts)),
            "spans": spans.to_arrow(len(texts)),
            "kept": spans.cut_from(texts).to_arrow(),
        }

    marked, spans_col = _with_spans(
        docs.select("doc_id", "text"), min_bytes, block_bytes
    )
    summary = apply_text_kernel(
        summarize_spans,
        f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary",
        "text",
        spans_col,
    )
    return marked.select("doc_id", summary.alias("found")).select("doc_id", "found.*")


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`mark_duplicate_spans` from each document, preserving all columns.

    Partially covered characters are removed entirely. Documents that lose all their text are dropped.
    """
    return remove_spans(*_with_spans(docs, min_bytes, block_bytes))


def doubling_offsets(min_bytes: int) -> list[int]:
    """Return each iteration's offset, capping the last so the final prefix length is exactly ``min_bytes``."""
    offsets, prefix_length = [], LANE_BYTES
    while prefix_length < min_bytes:
        offsets.append(min(prefix_length, min_bytes - prefix_length))
        prefix_length += offsets[-1]
    return offsets


def _with_spans(
    docs: DataFrame, min_bytes: int, block_bytes: int
) -> tuple[DataFrame, str]:
    if min_bytes not in WINDOW_RANGE or block_bytes > doubling.MAX_BLOCK_BYTES:
        raise ValueError(
            f"min_bytes must be in {WINDOW_RANGE} and block_bytes at most {doubling.MAX_BLOCK_BYTES}"
        )
    with Scratch() as scratch:
        spans = _find_duplicate_spans(
            select_hashed_texts(docs), min_bytes, block_bytes, scratch
        )
        by_text = spans.groupBy(array("doc_id", "text_hash").alias("key"))
        decisions = materialize_as_table(
            by_text.agg(collect_list(struct("start", "end")).alias("decision"))
        )
    return join_decisions(docs, text_key(), decisions)


def _find_duplicate_spans(
    texts: DataFrame, window: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    segments = find_shared_segments(texts, window, scratch)
    n_bytes = segments.agg(F.sum(length("bytes"))).first()[0] or 0
    n_tasks = min(
        bucket_count(texts.sparkSession, n_bytes, _BLOCKS_PER_TASK * block_bytes),
        MAX_TASKS,
    )
    offsets = doubling_offsets(window)
    stride = n_bytes // (n_tasks * _SAMPLES_PER_RANGE) + 1

    # Co-locate similar segments so identical pairs are combined per block. Adding doc_id splits hot keys.
    clustered = segments.repartitionByRange(
        n_tasks, "likeness", "doc_id"
    ).sortWithinPartitions("likeness", "doc_id")
    build_blocks = partial(
        _build_initial_blocks, block_bytes=block_bytes, offset=offsets[0], stride=stride
    )
    blocks = scratch.store(
        clustered.mapInArrow(build_blocks, _BLOCK_SCHEMA), **_BLOCK_TABLE_OPTIONS
    )
    scratch.release(segments)

    range_bounds = _sample_range_bounds(blocks, n_tasks)
    while len(offsets) > 1 and len(range_bounds):
        offset = offsets.pop(0)
        ranks = _exchange_sorted_pairs(
            blocks,
            range_bounds,
            partial(_build_prefix_pairs, offset=offset),
            _PREFIXES,
            _rank_range,
            _RANKS,
        )
        ranks = scratch.store(ranks, compression="zstd")
        rerank = partial(_rerank, offset=offset, next_offset=offsets[0], stride=stride)
        reranked = scratch.store(
            _apply_replies(blocks, ranks, n_tasks, rerank, _BLOCK_SCHEMA),
            **_BLOCK_TABLE_OPTIONS,
        )
        scratch.release(blocks, ranks)
        blocks = reranked
        range_bounds = _sample_range_bounds(reranked, n_tasks)

    duplicate_flags = _exchange_sorted_pairs(
        blocks,
        range_bounds,
        partial(_build_window_pairs, offset=offsets[0]),
        _WINDOWS,
        _flag_duplicate_windows,
        _DUPLICATE_FLAGS,
    )
    build_spans = partial(_block_spans, offset=offsets[0], window=window)
    return _apply_replies(
        blocks, scratch.store(duplicate_flags), n_tasks, build_spans, _SPANS_SCHEMA
    )


def _sample_range_bounds(blocks: DataFrame, n_ranges: int) -> np.ndarray:
    """Estimate balanced range bounds for the next sort from sampled pairs. The result is empty if no pairs remain."""
    sample = np.sort(
        np.frombuffer(
            b"".join(row.sample for row in blocks.select("sample").collect()),
            RANK_PAIR_DTYPE,
        )
    )
    return (
        np.unique(sample[np.arange(n_ranges) * len(sample) // n_ranges])
        if len(sample)
        else sample
    )


def _exchange_sorted_pairs(
    blocks: DataFrame,
    range_bounds: np.ndarray,
    build_requests: Callable[[Records], Records],
    request_layout: RecordLayout,
    build_replies: Callable[[Records], Records],
    reply_layout: RecordLayout,
) -> DataFrame:
    """Shuffle each block's sorted pairs to their range partitions and return the replies keyed by source block."""
    broadcast_bounds = blocks.sparkSession.sparkContext.broadcast(range_bounds)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            requests = build_requests(_REQUEST_BLOCK.from_row(row))
            sizes = np.diff(
                np.searchsorted(requests.pair, broadcast_bounds.value[1:]),
                prepend=0,
                append=len(requests.pair),
            )
            packed = request_layout.pack_sorted(requests, np.arange(len(sizes)), sizes)
            yield from packed.append_column(
                "block", pa.repeat(row["block"][0], packed.num_rows)
            ).to_batches()

    def handle_requests(packed: pa.Table) -> pa.Table:
        replies = build_replies(request_layout.unpack(packed))
        packed_replies = reply_layout.pack_sorted(
            replies, numbers(packed["block"]), numbers(packed["count"])
        )
        return packed_replies.append_column("range", packed["bucket"])

    requests_df = blocks.select("block", *_REQUEST_BLOCK.types).mapInArrow(
        emit_requests, f"{request_layout.schema}, block bigint"
    )
    return exchange(
        requests_df,
        max(len(range_bounds), 1),
        handle_requests,
        f"{reply_layout.schema}, range bigint",
    )


def _apply_replies(
    blocks: DataFrame,
    replies: DataFrame,
    n_tasks: int,
    apply: Callable[[int, Records, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``apply`` with each block and its replies, which are in the same order as the block's requests."""

    def process_cogroup(block: pa.Table, packed: pa.Table) -> pa.Table:
        return apply(
            block["block"][0].as_py(),
            _PENDING_BLOCK.from_row(block),
            packed.sort_by("range"),
        )

    grouped_blocks = repartition_by_block(
        blocks.select("block", *_PENDING_BLOCK.types), col("block"), n_tasks
    ).groupBy("task")
    return grouped_blocks.cogroup(
        repartition_by_block(replies, col("bucket"), n_tasks).groupBy("task")
    ).applyInArrow(process_cogroup, schema)


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, offset: int, stride: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["bytes"], block_bytes, batch.num_rows)
    )
    # Number the n-th blocks of all partitions consecutively, so partitioning by block number balances the tasks.
    for number, chunk in zip(count(TaskContext.get().partitionId(), MAX_TASKS), chunks):
        encoded = chunk["bytes"].dictionary_encode()
        distinct = Texts.of(encoded.dictionary)
        block = Records(stretch=numbers(encoded.indices), lengths=distinct.lengths)
        block.doc_id, block.text_hash, block.start = (
            numbers(chunk[name]) for name in ("doc_id", "text_hash", "start")
        )
        block.holders = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(block.holders, block.stretch, block.doc_id)
        block.ranks, block.slots = doubling.initial_ranks(distinct)
        yield from _block_to_row(number, block, offset, stride).to_batches()


def _block_to_row(number: int, block: Records, offset: int, stride: int) -> pa.Table:
    """Serialize a block to one row, including a sample of every ``stride``-th rank pair at ``offset``."""
    sampled = doubling.active_positions(block, offset)[::stride]
    block.sample = doubling.rank_pairs(
        block, block.slots[sampled], block.slots[sampled + offset]
    )
    return pa.table({"block": [number], **_BLOCK.to_row(block)})


def _build_prefix_pairs(block: Records, offset: int) -> Records:
    groups = SlotPairGroups.of(block, offset)
    doc_ids = groups.holders(block)
    is_shared = np.minimum.reduceat(doc_ids, groups.starts) != np.maximum.reduceat(
        doc_ids, groups.starts
    )
    return Records(
        pair=doubling.rank_pairs(block, groups.firsts, groups.seconds), shared=is_shared
    )


def _rank_range(prefixes: Records) -> Records:
    """Assign dense ranks to the pairs in one range partition. Pairs unique to one document get -1."""
    order, starts, counts = doubling.sort_pairs(prefixes.pair)
    is_shared = (counts > 1) | prefixes.shared[order[starts]]
    ranks = np.empty(len(order), dtype=np.int32)
    ranks[order] = np.repeat(np.where(is_shared, np.cumsum(is_shared) - 1, -1), counts)
    return Records(rank=ranks)


def _rerank(
    number: int,
    block: Records,
    replies: pa.Table,
    offset: int,
    next_offset: int,
    stride: int,
) -> pa.Table:
    ranks = _RANKS.unpack(replies).rank
    range_ids = np.repeat(numbers(replies["range"]), numbers(replies["count"]))
    block.slots = SlotPairGroups.of(block, offset).slots(len(block.slots), ranks >= 0)
    block.ranks = (range_ids << 32 | ranks)[ranks >= 0]
    return _block_to_row(number, block, next_offset, stride)


def _build_window_pairs(block: Records, offset: int) -> Records:
    groups = SlotPairGroups.of(block, offset)
    min_doc_ids = np.minimum.reduceat(groups.holders(block), groups.starts)
    return Records(
        pair=doubling.rank_pairs(block, groups.firsts, groups.seconds),
        holder=min_doc_ids,
    )


def _flag_duplicate_windows(windows: Records) -> Records:
    """Flag each block's windows that also occur in another block with a smaller minimum ``doc_id``."""
    order, starts, counts = doubling.sort_pairs(windows.pair)
    doc_ids = windows.holder[order]
    is_duplicate = np.empty(len(order), dtype=bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), counts
    )
    return Records(beaten=is_duplicate)


def _block_spans(
    _: int, block: Records, replies: pa.Table, offset: int, window: int
) -> pa.Table:
    groups = SlotPairGroups.of(block, offset)
    doc_ids = groups.holders(block)
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, groups.starts), groups.counts
    )
    is_duplicate |= np.repeat(_DUPLICATE_FLAGS.unpack(replies).beaten, groups.counts)
    spans = doubling.covered_spans(block, groups.positions[is_duplicate], window)
    segment_starts = block.start[spans.rows]
    key_columns = {
        "doc_id": block.doc_id[spans.rows],
        "text_hash": block.text_hash[spans.rows],
    }
    return pa.table(
        {
            **key_columns,
            "start": segment_starts + spans.starts,
            "end": segment_starts + spans.ends,
        }
    )
