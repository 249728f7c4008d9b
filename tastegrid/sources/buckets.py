"""Bucketed Parquet tables that Spark can join and aggregate without a shuffle."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod

# Spark's default maximum number of buckets per table.
MAX_BUCKETS = 100_000

# Candidate keys to try per bucket, enough that every bucket is almost certain to get one.
_TRIES_PER_BUCKET = 40


@dataclass(frozen=True)
class Buckets:
    """A bucketing scheme that assigns block IDs round-robin to ``count`` buckets.

    Spark assigns a row to a bucket by hashing its ``bucket`` column. Hashing block IDs directly would cause skew
    and leave a third of the buckets empty, so the column holds a key chosen to hash to the target bucket.
    """

    spark: SparkSession
    count: int

    @classmethod
    def for_blocks(cls, spark: SparkSession, num_blocks: int) -> Buckets:
        """Create a scheme with one bucket per block, capped at ``MAX_BUCKETS``."""
        return cls(spark, min(num_blocks, MAX_BUCKETS))

    def label(self, block_id: Column) -> Column:
        """Return the ``bucket`` column value for a block."""
        bucket_keys = from_json(lit(json.dumps(self._labels)), "array<bigint>")
        return bucket_keys[pmod(block_id, self.count).cast("int")]

    def holding(self, block_ids: Iterable[int]) -> Column:
        """Return a predicate that prunes a scan to the buckets containing the given blocks."""
        return col("bucket").isin(
            sorted({self._labels[block_id % self.count] for block_id in block_ids})
        )

    def deal(self, df: DataFrame, block_id: Column) -> DataFrame:
        """Add the ``bucket`` column and repartition ``df`` to match this bucketing scheme."""
        return df.withColumn("bucket", self.label(block_id)).repartition(
            self.count, "bucket"
        )

    def write(self, writer: DataFrameWriter, path: str) -> None:
        """Write rows bucketed by their ``bucket`` column.

        The table is external and is registered in the catalog only for the duration of the write.
        """
        self.write_all([writer], path)

    def write_all(self, writers: Iterable[DataFrameWriter], path: str) -> None:
        """Like :meth:`write`, but append the output of several writers to one table sequentially."""
        table_name = _table_name()
        try:
            for writer in writers:
                writer.bucketBy(self.count, "bucket").saveAsTable(
                    table_name, "parquet", "append", path=path
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def read(self, path: str, schema: str) -> DataFrame:
        """Read all files under ``path`` as a bucketed table, with one partition per bucket."""
        table_name = _table_name()
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY (bucket) INTO {self.count} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    @cached_property
    def _labels(self) -> list[int]:
        candidate_keys = self.spark.range(
            _TRIES_PER_BUCKET * self.count, numPartitions=1
        )
        key_by_bucket = dict(
            candidate_keys.groupBy(pmod(F.hash("id"), self.count)).min("id").collect()
        )
        return [key_by_bucket[bucket] for bucket in range(self.count)]


def _table_name() -> str:
    return f"spark_catalog.default.tastegrid_{uuid.uuid4().hex}"
