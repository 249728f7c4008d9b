"""SparkSession setup and helpers for checkpointing, temporary storage and parallel execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    _SHUFFLE_CLEANUP_SETTING: "true",
    # Event IDs are never evicted from streaming state, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let iterative jobs reuse generated code across repeated stages instead of recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use JVM case mappings, because building the ICU tables takes seconds on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


class _StepContext:
    """Tracks the temporary ``folders`` of the current thread's step. They are omitted when pickled for a task."""

    def __init__(self) -> None:
        self.folders: ContextVar[list[TemporaryFolder]] = ContextVar("folders")

    def __reduce__(self) -> tuple:
        return type(self), ()


_step_context = _StepContext()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tastegrid").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If unset, fall back to an application-specific directory in the warehouse that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_warehouse_folder(spark))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def temporary_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a temporary directory under the shared directory.

    It is deleted when the enclosing :func:`intermediates` scope exits, or otherwise when the application ends.
    """
    shared_folder(spark)
    folder = TemporaryFolder(
        Location(spark, spark.sparkContext.getCheckpointDir()), prefix
    )
    _step_context.folders.get([]).append(folder)
    return folder


@contextmanager
def intermediates() -> Iterator[None]:
    """Delete temporary tables created in a ``with`` block or decorated function when it exits, even on failure.

    This includes tables created by its :func:`run_concurrently` steps. Any result used outside the scope
    must be stored or materialized first.
    """
    token = _step_context.folders.set(folders := [])
    try:
        yield
    finally:
        _step_context.folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def leaving_one_table(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Like :func:`intermediates`, but yield a function that writes a single result table that outlives the scope."""
    folder = temporary_folder(spark, "table")
    with intermediates():
        yield partial(_materialize_to_parquet, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: slower to write, but smaller and much faster to scan repeatedly.

    The table lives as long as its :func:`temporary_folder`. Use :class:`Scratch` if no result depends on it.
    """
    return Scratch().store(frame)


class Scratch:
    """Context manager for intermediate Parquet tables in the shared directory, which are deleted on exit."""

    def __init__(self) -> None:
        self._tables: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._tables)

    def store(self, frame: DataFrame, **options: str) -> DataFrame:
        """Write ``frame`` to a temporary table and return a DataFrame that reads it.

        Also enables shuffle file cleanup for the rest of the session, unless it is explicitly configured.
        """
        folder = temporary_folder(frame.sparkSession, "table")
        table = _materialize_to_parquet(folder, frame, **options)
        self._tables[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).remove()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def block_count(size: float, block_size: float, at_least: float = 1) -> int:
    """Return the number of blocks of ``block_size`` needed to hold ``size``, with a minimum of ``at_least``."""
    return max(math.ceil(size / block_size), math.ceil(at_least), 1)


def growing_block_ranges(
    num_blocks: int, widest: int | None = None, growth_factor: int = 4
) -> Iterator[range]:
    """Yield consecutive block ID ranges of increasing size, so that early results can prune work in later ranges."""
    start = 0
    while start < num_blocks:
        stop = min(
            max(start * growth_factor, 1), start + (widest or num_blocks), num_blocks
        )
        yield range(start, stop)
        start = stop


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Submit the Spark jobs of independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Make Spark delete shuffle files after each subsequent query, unless the setting is already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")


def _materialize_to_parquet(
    folder: TemporaryFolder, frame: DataFrame, **options: str
) -> DataFrame:
    spark = frame.sparkSession
    enable_shuffle_cleanup(spark)
    frame.write.options(**options).parquet(folder.path, mode="append")
    return spark.read.schema(frame.schema).parquet(folder.path)


def _create_warehouse_folder(spark: SparkSession) -> str:
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.qualified().startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return TemporaryFolder(warehouse, "tastegrid").path
