"""Pack many small fixed-width records into a few Spark rows for shuffling.

A corpus produces a hash for every few bytes, and one Spark row per hash would cost several times the record size.
Instead, each task packs its records for a bucket into a single row (a *parcel*) with one binary value per field.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.kernels.arrow import ArrowColumn, numbers
from tastegrid.llm.kernels.hashes import runs, stable_argsort
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.texts import Texts, lengths_to_offsets
from tastegrid.operators.joins import repartition_by_block
from tastegrid.session import block_count, parallelism

# Number of records a task holds in memory at once.
RECORDS_PER_BUCKET = 1_000_000

_MIN_COMPRESSION_BYTES = 2048


class RecordLayout:
    """The field names and NumPy dtypes of a record type.

    With ``compress``, large parcels are entropy-coded, which Spark's own shuffle compression does not do.
    """

    def __init__(self, *, compress: bool = False, **types: type | str):
        self.types = {name: np.dtype(dtype) for name, dtype in types.items()}
        self._compress = compress
        self.fields = ", ".join(f"{name} binary" for name in types)
        self.schema = f"bucket bigint, count bigint, {self.fields}"

    def pack(self, records: Records, buckets: np.ndarray) -> pa.Table:
        """Pack records into one parcel per non-empty bucket, preserving their order within each bucket."""
        order = stable_argsort(buckets)
        starts, counts = runs(buckets[order])
        fields = {
            name: getattr(records, name).astype(dtype, copy=False)
            for name, dtype in self.types.items()
        }
        return self.pack_sorted(
            Records(**fields)[order], buckets[order[starts]], counts
        )

    def pack_sorted(
        self, records: Records, buckets: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack presorted records, assigning the next ``counts[i]`` to ``buckets[i]``. Empty buckets are skipped."""
        parcels = {
            "bucket": buckets[counts > 0].astype(np.int64),
            "count": counts[counts > 0],
        }
        for name, dtype in self.types.items():
            data = getattr(records, name).astype(dtype, copy=False).tobytes()
            parcels[name] = Texts(
                data, lengths_to_offsets(parcels["count"]) * dtype.itemsize
            ).to_arrow()
            if self._compress and len(data) > _MIN_COMPRESSION_BYTES * len(
                parcels[name]
            ):
                parcels[name] = _compress_if_smaller(parcels[name])
        return pa.table(parcels)

    def unpack(self, parcels: pa.Table) -> Records:
        """Unpack all parcels and concatenate their records in order."""
        counts = numbers(parcels["count"])
        fields = {
            name: _decompress_and_concat(parcels[name], counts * dtype.itemsize)
            for name, dtype in self.types.items()
        }
        return Records(
            **{
                name: np.frombuffer(data, self.types[name])
                for name, data in fields.items()
            }
        )

    def to_row(self, arrays: Records) -> dict[str, list[bytes]]:
        """Serialize arrays, which may differ in length, into the binary columns of a single row."""
        return {
            name: [getattr(arrays, name).astype(dtype).tobytes()]
            for name, dtype in self.types.items()
        }

    def from_row(self, row: pa.Table | pa.RecordBatch) -> Records:
        """Deserialize the arrays written by :meth:`to_row`."""
        return Records(
            **{
                name: np.frombuffer(row[name][0].as_py(), dtype)
                for name, dtype in self.types.items()
            }
        )


def bucket_count(
    spark: SparkSession, n_records: float, records_per_bucket: int = RECORDS_PER_BUCKET
) -> int:
    """Return the number of buckets needed to keep each one small and use all available cores."""
    return block_count(n_records, records_per_bucket, parallelism(spark))


def exchange(
    parcels: DataFrame,
    buckets: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle parcels by bucket and call ``reduce_fn`` once per bucket with all of its parcels."""
    by_bucket = repartition_by_block(parcels, col("bucket"), buckets).groupBy("task")
    return by_bucket.applyInArrow(lambda bucket: reduce_fn(bucket), schema)


def _compress_if_smaller(values: pa.Array) -> pa.Array:
    """Compress each value, keeping the original if compression does not reduce its size."""
    codec = pa.Codec("zstd", 1)
    return pa.array(
        [
            min(value, codec.compress(value, asbytes=True), key=len)
            for value in values.to_pylist()
        ]
    )


def _decompress_and_concat(values: ArrowColumn, sizes: np.ndarray) -> bytes:
    """Concatenate all values, decompressing any that are shorter than their uncompressed size in ``sizes``."""
    stored = Texts.of(values)
    if len(stored.data) == sizes.sum():
        return stored.data
    codec = pa.Codec("zstd")
    pairs = zip(values.to_pylist(), sizes.tolist())
    return b"".join(
        value if len(value) == size else codec.decompress(value, size)
        for value, size in pairs
    )
