"""Shuffle whole matrix blocks to their tiles.

With few blocks, any two share most of their columns, and a record per tile and column costs several times as much
as its entries. Entries are therefore shuffled as compressed *bundles*, and each tile selects the shared columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import to_contiguous_array, flatten, numbers
from tastegrid.kernels.segments import expand_ranges

BUNDLE_SCHEMA = "heavy boolean, block bigint, size bigint, bundle binary"

#: Approximate number of entries from a sliced side that a tile compares at a time.
SLICE_ENTRIES = 2_200_000

_BUNDLE_CHUNK_ROWS = 500_000
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SIDES = ("probes", "candidates")
_BLOCK_KEY_COLUMNS = (
    "probe_heavy",
    "probe_block",
    "candidate_heavy",
    "candidate_block",
)


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group entries into bundles by ``heavy`` and ``block``. Sorting by row helps repeated row fields compress."""
    for entries in _iter_chunks(batches):
        entries = entries.take(
            np.lexsort([numbers(entries[name]) for name in ("row", "block", "heavy")])
        )
        heavy = numbers(entries["heavy"])
        block = numbers(entries["block"])
        starts = np.flatnonzero(
            np.append(True, (heavy[1:] != heavy[:-1]) | (block[1:] != block[:-1]))
        )
        sizes, entries = np.diff(starts, append=len(block)), entries.drop_columns(
            ["heavy", "block"]
        )
        payloads = [
            _serialize_entries(entries.slice(start, size))
            for start, size in zip(starts, sizes)
        ]
        yield pa.record_batch(
            {
                "heavy": heavy[starts],
                "block": block[starts],
                "size": sizes,
                "bundle": payloads,
            }
        )


def iter_shared_columns(
    bundles: pa.Table, slice_entries: int = SLICE_ENTRIES, both_sides: bool = False
) -> Iterator[pa.Table]:
    """Yield a table per slice of a tile's probe rows, with one record per shared column holding both sides' entries.

    If ``both_sides`` is set, the candidate rows are sliced too.
    """
    is_probe = numbers(bundles["is_probe"])
    if is_probe.all() or not is_probe.any():
        return
    probes, candidates = (
        [bundles["bundle"][row] for row in np.flatnonzero(mask)]
        for mask in (is_probe, ~is_probe)
    )
    probe_slices = math.ceil(numbers(bundles["size"])[is_probe].sum() / slice_entries)
    candidate_slices = (
        math.ceil(numbers(bundles["size"])[~is_probe].sum() / slice_entries)
        if both_sides
        else 1
    )
    for i, j in product(range(probe_slices), range(candidate_slices)):
        if records := _join_on_column(
            _deserialize_slice(probes, i, probe_slices),
            _deserialize_slice(candidates, j, candidate_slices),
        ):
            block_keys = {
                name: pa.repeat(bundles[name][0], len(records["column"]))
                for name in _BLOCK_KEY_COLUMNS
            }
            # Arrow's pool would otherwise retain the deserialized blocks' memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            yield pa.table(
                {name: records.pop(name) for name in list(records)} | block_keys
            )


def iter_tile_slices(
    records: pa.Table, slice_entries: int = SLICE_ENTRIES
) -> Iterator[pa.Table]:
    """Slice both sides as :func:`iter_shared_columns` does, for a tile that already has per-column records."""
    batches = records.to_batches()
    slice_counts = [
        math.ceil(sum(len(batch[side].flatten()) for batch in batches) / slice_entries)
        for side in _SIDES
    ]
    for slice_ids in product(*map(range, slice_counts)):
        if selected := [
            filtered
            for batch in batches
            if len(filtered := _filter_to_slices(batch, slice_ids, slice_counts))
        ]:
            pa.default_memory_pool().release_unused()
            yield pa.Table.from_batches(selected.pop(0) for _ in range(len(selected)))


def _filter_to_slices(
    records: pa.RecordBatch, slice_ids: tuple[int, ...], slice_counts: list[int]
) -> pa.RecordBatch:
    """Filter each side to one slice of its rows, keeping the records that still have entries on both sides."""
    for side, slice_id, num_slices in zip(_SIDES, slice_ids, slice_counts):
        entries, sizes = flatten(records[side])
        in_slice = _assign_slice(numbers(entries.field("row")), num_slices) == slice_id
        input_offsets = np.cumulative_sum(sizes, include_initial=True)
        offsets = np.cumulative_sum(in_slice, dtype=np.int32, include_initial=True)[
            input_offsets
        ]
        lists = pa.ListArray.from_arrays(offsets, entries.filter(in_slice))
        records = records.set_column(
            records.schema.get_field_index(side), side, lists
        ).filter(np.diff(offsets) > 0)
    return records


def _join_on_column(probes: pa.Table, candidates: pa.Table) -> dict:
    """Return the shared columns with each side's entry lists, or an empty dict if no columns are shared."""
    sides = {"probes": probes, "candidates": candidates}
    orders = [np.argsort(numbers(entries["column"])) for entries in sides.values()]
    columns = [
        numbers(entries["column"])[order]
        for entries, order in zip(sides.values(), orders)
    ]
    distinct_ids = (np.append(ids[:1], ids[1:][ids[1:] != ids[:-1]]) for ids in columns)
    if not len(shared_ids := np.intersect1d(*distinct_ids, assume_unique=True)):
        return {}
    records = {"column": shared_ids}
    for (name, entries), order, ids in zip(sides.items(), orders, columns):
        starts = np.searchsorted(ids, shared_ids)
        sizes = np.searchsorted(ids, shared_ids, side="right") - starts
        indices, entries = order[expand_ranges(starts, sizes)], entries.drop_columns(
            "column"
        )
        fields = [to_contiguous_array(field.take(indices)) for field in entries.columns]
        offsets = np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)
        records[name] = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, entries.column_names)
        )
    return records


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, num_rows = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (num_rows := num_rows + len(batch)) >= _BUNDLE_CHUNK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _serialize_entries(entries: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, entries.schema, options=options) as stream:
        stream.write_table(entries)
    return sink.getvalue().to_pybytes()


def _deserialize_slice(
    bundles: list[pa.BinaryScalar], slice_id: int, num_slices: int
) -> pa.Table:
    """Deserialize the bundles, keeping the entries whose row hashes to ``slice_id`` out of ``num_slices``."""

    def read_bundle(payload: pa.BinaryScalar) -> pa.Table:
        entries = pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        if num_slices == 1:
            return entries
        return entries.filter(
            _assign_slice(numbers(entries["row"]), num_slices) == slice_id
        )

    return pa.concat_tables(map(read_bundle, bundles))


def _assign_slice(row_ids: np.ndarray, num_slices: int) -> np.ndarray:
    return (row_ids.astype(np.uint64) * _GOLDEN_RATIO_64 >> 32) % num_slices
