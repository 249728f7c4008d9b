"""Distributed directory traversal on the executors, including hidden files and directories."""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.operators.joins import MAX_TASKS, union_all
from tastegrid.session import block_count, materialize, parallelism
from tastegrid.sources.files import Location

#: Maximum number of files and directories a task visits before returning the rest for redistribution.
MAX_PATHS_PER_TASK = 1000

#: Callback that takes the file system, the root path and a file's relative path, and returns a row for the file.
FileInspector = Callable[[fs.FileSystem, str, str], dict]


def inspect_files(
    root: Location,
    suffix: str,
    inspector: FileInspector,
    schema: str,
    max_paths_per_task: int = MAX_PATHS_PER_TASK,
) -> DataFrame:
    """Recursively find non-empty files ending in ``suffix`` and return one row from ``inspector`` for each.

    A small tree needs only one task. Paths that a task discovers but does not visit are repartitioned across the
    cluster for the next pass, so the driver receives only the count of remaining paths.
    """
    uri = root.qualified()
    output_schema = StructType.fromDDL(f"unvisited string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def visit_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base), rows = resolve_task_filesystem(uri), []
        # Directory paths are either empty (the root) or end in a slash.
        pending = deque(
            path for batch in batches for path in batch["unvisited"].to_pylist()
        )
        for _ in range(max_paths_per_task):
            if not pending:
                break
            if (path := pending.popleft()).rpartition("/")[2]:
                rows.append(inspector(file_system, base, path))
                continue
            for child in file_system.get_file_info(fs.FileSelector(f"{base}/{path}")):
                if child.type == fs.FileType.Directory:
                    pending.append(f"{path}{child.base_name}/")
                elif child.size and child.base_name.endswith(suffix):
                    pending.append(path + child.base_name)
        yield pa.RecordBatch.from_pylist(
            [*rows, *({"unvisited": path} for path in pending)], arrow_schema
        )

    unvisited = root.spark.range(1, numPartitions=1).select(lit("").alias("unvisited"))
    pass_results = []
    while True:
        pass_results.append(
            materialize(unvisited.mapInArrow(visit_paths, output_schema))
        )
        unvisited = pass_results[-1].select("unvisited").dropna()
        if not (num_unvisited := unvisited.count()):
            return union_all(pass_results).where(isnull("unvisited")).drop("unvisited")
        num_tasks = block_count(
            num_unvisited,
            max_paths_per_task / 2,
            at_least=min(num_unvisited, parallelism(root.spark)),
        )
        unvisited = unvisited.repartition(min(num_tasks, MAX_TASKS), "unvisited")


def resolve_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path for use in a Python task."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


@contextmanager
def new_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``path`` on success, so task retries are safe."""
    temp_path = f"{dirname(path)}/_{uuid.uuid4()}"
    file_system.create_dir(dirname(path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
