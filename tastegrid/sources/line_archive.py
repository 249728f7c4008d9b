"""Restore a delivery from an archive table with one row per line of each file."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from tastegrid.sources.delivery import Delivery
from tastegrid.sources.files import Location
from tastegrid.sources.tree import new_file, resolve_task_filesystem
from tastegrid.sources.workspace import Workspace

VOLUME_LINES = 1_000_000

_EMPTY_NAME = "%00"

# Escaped names longer than this are split into nested directories, using a marker that escaping never produces.
_MAX_NAME = 200
_CONTINUATION_MARKER = "/+"


@dataclass(frozen=True)
class RestoredDelivery(Delivery):
    """A delivery stored under ``volume-<n>/<escaped path>`` that reports files by their original paths."""

    @staticmethod
    def reported_path(path: str) -> str:
        """Return the file's original path as recorded in the archive."""
        return unquote(
            re.sub(f"^[^/]*/|{_EMPTY_NAME}|{re.escape(_CONTINUATION_MARKER)}", "", path)
        )


def restore_delivery(
    lines: DataFrame, workspace: Workspace, volume_lines: int = VOLUME_LINES
) -> Delivery:
    """Write the archived files to the workspace from the executors.

    Files longer than ``volume_lines`` are split across volume directories so that no single task writes a
    huge file. Each part has the same relative path and starts with a copy of the header line.
    """
    lines_with_volume = lines.withColumn("volume", floor(col("line_no") / volume_lines))
    volumes = lines_with_volume.groupBy("file_path", "volume").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    headers = volumes.groupBy("file_path").agg(F.min("first").alias("header"))
    header_copies = (
        volumes.join(headers, "file_path")
        .where("first != header")
        .select("file_path", "header.*", "volume")
    )

    def write_volumes(output_dir: str) -> None:
        root = Location(workspace.spark, output_dir)
        root.make_folder()
        uri = root.qualified()
        parts = lines_with_volume.unionByName(header_copies).groupBy(
            "file_path", "volume"
        )
        parts.applyInArrow(lambda part: _write_part(uri, part), "lines bigint").count()

    return RestoredDelivery(
        workspace.spark, workspace.commit("delivery", write_volumes).location.path
    )


def _write_part(root: str, part: pa.Table) -> pa.Table:
    """Write one volume of one file."""
    (file_system, base), path = resolve_task_filesystem(root), "/".join(
        map(_escape, part["file_path"][0].as_py().split("/"))
    )
    with new_file(
        file_system, f"{base}/volume-{part['volume'][0].as_py()}/{path}"
    ) as stream:
        stream.write(
            "\n".join([*part.sort_by("line_no")["line_text"].to_pylist(), ""]).encode()
        )
    return pa.table({"lines": [part.num_rows]})


def _escape(name: str) -> str:
    """Escape a path segment so that it is portable, safe from path traversal and not treated as hidden."""
    escaped = quote(name, safe="") or _EMPTY_NAME
    escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped
    chunk_ends = range(len(escaped), 0, -_MAX_NAME)
    return _CONTINUATION_MARKER.join(
        escaped[max(end - _MAX_NAME, 0) : end] for end in reversed(chunk_ends)
    )
