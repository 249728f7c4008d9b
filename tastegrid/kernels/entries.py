"""The probe and candidate sides of a tile, and helpers shared by all comparison kernels.

A tile has one record per column shared by a block of probe rows and a block of candidate rows, holding both
blocks' entries for that column. It is processed in batches of probe rows small enough to fit in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.scores import RANK_RESOLUTION
from tastegrid.kernels.arrow import ArrowColumn, flatten, build_struct_lists, numbers
from tastegrid.kernels.segments import argsort_group_ids, slice_by_weight

_MAX_MATCHES_PER_BATCH = 200_000
_SCRATCH_SLOTS = 1 << 24


def hub_field_name(hub_idx: int) -> str:
    """Return the name of the entry field that holds the row's value in the given hub column."""
    return f"hub_value_{hub_idx}"


class Entries:
    """One side of a tile. Rows are indexed in id order and columns in record order."""

    def __init__(self, entry_lists: ArrowColumn, hub_count: int = 0):
        self._fields, self.per_column = flatten(entry_lists)
        self.ids, self.first_entry, self.row = np.unique(
            self.field("row"), return_index=True, return_inverse=True
        )
        self.column = np.repeat(np.arange(len(self.per_column)), self.per_column)
        self.value = self.field("value")
        self.rated = ~np.isnan(self.value)
        self.weight = np.nan_to_num(self.value * self.field("scale"))
        hub_values = [
            self.row_field(hub_field_name(hub_idx)) for hub_idx in range(hub_count)
        ]
        self.hub_value = np.reshape(hub_values, (hub_count, len(self.ids)))
        self.rated_hub = ~np.isnan(self.hub_value)
        self.hub_weight = np.nan_to_num(self.hub_value * self.row_field("scale"))

    def field(self, name: str) -> np.ndarray:
        """Return a field's value for each entry, converting nulls to NaN."""
        return numbers(self._fields.field(name))

    def row_field(self, name: str, rows: slice = slice(None)) -> np.ndarray:
        """Return one value per row for a field that is constant across a row's entries."""
        return self.field(name)[self.first_entry[rows]]

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, or -1 if the id is not on this side."""
        return np.where(np.isin(ids, self.ids), np.searchsorted(self.ids, ids), -1)

    @cached_property
    def by_row(self) -> np.ndarray:
        """Entry indices sorted by row, then by column."""
        return argsort_group_ids(self.row, len(self.ids))

    def find(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return the entry index of each (row, column) pair, or -1 if there is no such entry."""
        keys, order = self._sorted_keys
        lookup_keys = column * len(self.ids) + row
        positions = np.searchsorted(keys[:-1], lookup_keys)
        return np.where(keys.take(positions) == lookup_keys, order.take(positions), -1)

    @cached_property
    def _sorted_keys(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.column * len(self.ids) + self.row
        order = np.argsort(keys)
        return keys[order], order


def sort_by_candidate_count(tile: pa.Table) -> pa.Table:
    """Sort a tile's records by ascending candidate count, breaking ties by column."""
    return tile.take(
        np.lexsort(
            (numbers(tile["column"]), numbers(pc.list_value_length(tile["candidates"])))
        )
    )


def is_off_diagonal(tile: pa.Table) -> bool:
    """Return whether the two sides come from different blocks. Disjoint slices of the same block do not count."""
    return (
        len(
            {
                (tile[f"{side}_heavy"][0], tile[f"{side}_block"][0])
                for side in ("probe", "candidate")
            }
        )
        > 1
    )


def allocate_scratch_slots(width: int) -> np.ndarray:
    """Allocate a scratch buffer with one slot per pair in a probe batch, given ``width`` candidate rows."""
    return np.empty(max(_SCRATCH_SLOTS, width), dtype=np.int32)


def iter_probe_batches(
    probes: Entries, match_counts: np.ndarray, max_rows: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of consecutive probe rows with a bounded total match count, along with their entry indices."""
    row_offsets = np.cumulative_sum(np.bincount(probes.row), include_initial=True)
    for rows in slice_by_weight(
        np.bincount(probes.row, match_counts), _MAX_MATCHES_PER_BATCH, max_rows
    ):
        yield rows, probes.by_row[row_offsets[rows.start] : row_offsets[rows.stop]]


def factorize_slots(
    slots: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of one occurrence per distinct slot, and each element's position among them.

    Scattering every index into its slot leaves one representative per slot, which assigns codes without sorting.
    """
    indices = np.arange(len(slots), dtype=np.int32)
    scratch[slots] = indices
    representative_idx = scratch.take(slots)
    unique_idx = np.flatnonzero(representative_idx == indices)
    codes = np.empty_like(slots)
    codes[unique_idx] = indices[: len(unique_idx)]
    return unique_idx, codes.take(representative_idx)


def build_neighbour_lists(
    lengths: np.ndarray, other: np.ndarray, score: np.ndarray, **details: np.ndarray
) -> pa.Array:
    """Build lists of neighbour structs that sort into rank order by their leading fields, ``cost`` and ``other``."""
    cost = np.rint(score * -RANK_RESOLUTION).astype(np.int64)
    return build_struct_lists(lengths, cost=cost, other=other, score=score, **details)
