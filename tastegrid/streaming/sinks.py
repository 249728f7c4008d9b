"""Append, overwrite and upsert sinks. Each processes all available data and returns a scan of the target table.

After every batch, a single directory of plain Parquet files holds the full table. The sinks are idempotent:
when Spark retries an unfinished batch after a failure, the result is the same as processing it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.operators.joins import lookup_join
from tastegrid.session import intermediates, materialize
from tastegrid.sources.workspace import Workspace

TABLE = "table"


def append_rows(stream: DataFrame, workspace: Workspace) -> DataFrame:
    """Append every row of the stream to a Parquet directory."""
    output_path = (workspace.root / TABLE).path
    _run_available_now(
        stream.writeStream.format("parquet").option("path", output_path), workspace
    )
    return workspace.spark.read.schema(stream.schema).parquet(output_path)


def overwrite_with_aggregate(aggregate: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the table after each batch with the complete result of a low-cardinality streaming aggregate."""
    if workspace.current(TABLE) is None:
        workspace.store(TABLE, empty_like(aggregate))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        workspace.store(TABLE, batch_df)

    _run_available_now(
        aggregate.writeStream.outputMode("complete").foreachBatch(write_batch),
        workspace,
    )
    return workspace.load(TABLE)


def upsert_by_key(
    changes: DataFrame,
    workspace: Workspace,
    initial_df: DataFrame,
    key_cols: list[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert each batch into the table by key. ``initial_df`` is read only if the table does not exist yet.

    ``merge_fn`` receives the batch and the existing rows for its keys, and must be idempotent when a batch is
    retried. For a streaming aggregate, the batch holds the full state of each changed key. Unmatched rows are
    copied to the next table version, without a shuffle as long as the batch keys can be broadcast.
    """
    if workspace.current(TABLE) is None:
        workspace.store(TABLE, initial_df)

    @intermediates()
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # The union rebinds the batch to the caller's session; the stream's session disables adaptive query execution.
        batch_df = empty_like(changes).union(materialize(batch_df))
        target_df = workspace.load(TABLE)
        if row_count := batch_df.count():
            unmatched_df, matched_df = _split_by_keys(
                target_df, batch_df.select(*key_cols), row_count
            )
            merged_df = unmatched_df.unionByName(merge_fn(batch_df, matched_df)).select(
                *target_df.columns
            )
            workspace.store(TABLE, merged_df)

    _run_available_now(
        changes.writeStream.outputMode("update").foreachBatch(upsert_batch), workspace
    )
    return workspace.load(TABLE)


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def _split_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows against ``keys``, which has ``key_count`` rows.

    Spark filters null keys before a semi join but not an anti join. Filtering them for both lets them share a shuffle.
    """
    has_key = reduce(and_, map(isnotnull, keys.columns))
    keyed_df, keys = df.where(has_key), keys.where(has_key)
    unmatched_df, matched_df = (
        lookup_join(keyed_df, keys, keys.columns, how, key_count)
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df.unionByName(df.where(~has_key)), matched_df


def _run_available_now(writer: DataStreamWriter, workspace: Workspace) -> None:
    writer = writer.option("checkpointLocation", (workspace.root / "progress").path)
    writer.trigger(availableNow=True).start().awaitTermination()
