"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def numbers(column: ArrowColumn) -> np.ndarray:
    """Convert a column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def flatten(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list column and each list's length. Null lists are treated as empty."""
    lists = to_contiguous_array(column)
    return lists.flatten(), numbers(lists.value_lengths().fill_null(0)).astype(np.int64)


def flatten_struct_lists(column: ArrowColumn) -> pa.Table:
    """Flatten a column of struct lists into a table."""
    return pa.Table.from_struct_array(flatten(column)[0])


def build_struct_lists(lengths: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Zip equal-length arrays into structs and split them into consecutive lists of the given ``lengths``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), structs
    )


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    values, lengths = flatten(column)
    return numbers(values).reshape(len(lengths), lengths.max(initial=0))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to lists of doubles."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value, which Spark can shuffle without per-element overhead."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(matrix).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(column: ArrowColumn, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` to a matrix. The column must not be empty."""
    rows = to_contiguous_array(column).cast(pa.binary())
    offsets = np.frombuffer(rows.buffers()[1], np.int32)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    return np.frombuffer(rows.buffers()[2][offsets[0] : offsets[-1]], dtype).reshape(
        len(rows), -1
    )


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer column ``key``, yielding each key value and its batches."""

    def split_on_key_change() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(numbers(batch[key]))) + 1),
                len(batch),
            ]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return groupby(split_on_key_change(), lambda chunk: chunk[key][0].as_py())


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return a column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
