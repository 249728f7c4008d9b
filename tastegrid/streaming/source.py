"""File stream sources: read a landing directory in size-limited batches, or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.files import Location
from tastegrid.sources.tables import InputTable
from tastegrid.sources.workspace import Workspace

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 8 << 30


def read_landing_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a landing directory. Each batch reads up to ``batch_bytes``, but at least one file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay(
    table: InputTable,
    data_dir: str,
    workspace: Workspace,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of ``num_batches`` batches, or more if the batch size limit requires it.

    The table is read in place unless it has too few files. In that case it is rewritten once as smaller files
    in the workspace, so that a restarted job sees the same files.
    """
    spark = workspace.spark
    source_path = table.path(data_dir)
    df = table.read(spark, data_dir)

    def write_landing_files(target_path: str) -> None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(target_path)

    if workspace.current("landing") or len(df.inputFiles()) < num_batches:
        source_path = (
            workspace.current("landing")
            or workspace.commit("landing", write_landing_files)
        ).location.path
    batch_bytes = min(
        Location(spark, source_path).size() // num_batches + 1, MAX_BATCH_BYTES
    )
    return read_landing_stream(spark, source_path, table.schema, batch_bytes)
