"""The ``warc`` Spark data source.

    read_warc(spark, folder, where="record_type = 'response' AND target_uri LIKE 'https://%'")
    write_warc(records, folder)

The reader lists ``*.warc`` and ``*.warc.gz`` recursively, splits large compressed files and packs small ones
into shared partitions. Filters on header columns are pushed down: headers are parsed first, and the content
block is read and decompressed only if the record matches and the schema has ``payload`` or ``http_status``.
Options: ``partition_bytes``, ``section_bytes`` (target split size), and ``on_damage``, which is ``fail`` or
``stop`` (disable splitting and keep each file's records up to the point of corruption).

The writer accepts the columns of ``SCHEMA``; only ``record_type`` and ``record_id`` are required. A null
payload is treated as empty, and a ``revisit`` payload is hashed but not stored. Tasks write hidden staging
files that are renamed on job commit, so failed or retried tasks do not produce duplicate records.
Options: ``compression`` (``gzip`` or ``none``) and ``file_bytes``. Writes are append-only.

Paths are opened with PyArrow, which supports local, ``hdfs``, ``s3`` and ``gs`` storage.
"""

from __future__ import annotations

import io
import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from gzip import BadGzipFile
from http.client import responses
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.warc.records import (
    CorruptArchiveError,
    Record,
    encode_record,
    payload_digest,
    read_records,
    open_split,
    split_http,
)
from tastegrid.sources.files import Location

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{column} string" for column in HEADER_COLUMNS) + (
    ", content_length bigint, headers map<string, string>, file string, http_status int, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_DEFAULT_BYTES = 128 << 20
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2048

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: str | Column = "true",
    schema: str = SCHEMA,
    **options: str | int,
) -> DataFrame:
    """Read the records under ``path`` that match ``where``. ``schema`` may be any subset of ``SCHEMA``."""
    register(spark)
    reader = (
        spark.read.format("warc").schema(schema).options(push_filters="true", **options)
    )
    # Spark 4.1 caches pushed filters on the loaded source, so they leak into other queries that reuse it.
    # The always-true predicate is a pushdown barrier: it ensures that only ``where`` is pushed down.
    return (
        reader.load(Location(spark, path).qualified())
        .where(where)
        .where(spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, path: str, **options: str | int) -> None:
    """Append ``records`` to the directory ``path`` as new WARC files."""
    register(records.sparkSession)
    output_dir = Location(records.sparkSession, path).qualified()
    records.write.format("warc").options(**options).mode("append").save(output_dir)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session. Direct reads must set ``push_filters`` to enable pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the calling thread's active session, which is unset in new threads.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(datasource.DataSource):
    """Exposes WARC files as a table with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", _DEFAULT_BYTES))
        on_damage = self._choice("on_damage", "fail", "stop")
        push_filters = self._choice("push_filters", "false", "true") == "true"
        split_bytes = int(self.options.get("section_bytes", _DEFAULT_BYTES))
        arrow_schema = to_arrow_schema(schema)
        return WarcReader(
            self.options["path"],
            arrow_schema,
            partition_bytes,
            on_damage,
            push_filters,
            split_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never overwritten; use mode('append')")
        compress = self._choice("compression", "gzip", "none") == "gzip"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("file_bytes", _DEFAULT_BYTES)),
        )

    def _choice(self, option: str, *choices: str) -> str:
        if (choice := self.options.get(option, choices[0])) not in choices:
            raise ValueError(f"{option} must be one of {choices}, not {choice!r}")
        return choice


@dataclass(frozen=True)
class FileRange:
    """An input split: the byte range ``[low, high)`` of a file of ``size`` bytes."""

    path: str
    low: int
    high: int
    size: int


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Scans the WARC files under ``path``."""

    path: str
    schema: pa.Schema
    partition_bytes: int = _DEFAULT_BYTES
    on_damage: str = "fail"
    takes_filters: bool = True
    section_bytes: int = _DEFAULT_BYTES
    filters: list[datasource.Filter] = field(default_factory=list)

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down filters that depend only on headers, and return the rest for Spark to evaluate."""
        self.filters = [
            condition
            for condition in filters
            if self.takes_filters and _is_header_filter(condition)
        ]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> list[datasource.InputPartition]:
        """Pack file splits into partitions with a target size of ``partition_bytes``, largest file first."""
        files = sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        )
        groups = [[]]
        remaining_bytes = self.partition_bytes
        for split in chain.from_iterable(map(self._ranges, files)):
            if groups[-1] and split.high - split.low > remaining_bytes:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(split)
            remaining_bytes -= split.high - split.low
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in batches of bounded size."""
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _ranges(self, file: fs.FileInfo) -> list[FileRange]:
        """Compute splits. Uncompressed files are not splittable: records embedded in payloads look like real ones."""
        is_splittable = file.path.endswith(".gz") and self.on_damage == "fail"
        n_splits = max(round(file.size / self.section_bytes), 1) if is_splittable else 1
        boundaries = (file.size * i // n_splits for i in range(n_splits + 1))
        return [
            FileRange(file.path, start, end, file.size)
            for start, end in pairwise(boundaries)
        ]

    def _rows(self, split: FileRange) -> Iterator[dict]:
        needs_block = not {"payload", "http_status"}.isdisjoint(self.schema.names)
        with _open_storage(self.path)[0].open_input_file(split.path) as file:
            stream = io.BufferedReader(
                open_split(file, split.low, split.high, split.size), _BUFFER_BYTES
            )
            try:
                for record in read_records(stream):
                    row = _header_row(record, split.path)
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield row | _block_row(record) if needs_block else row
            except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
                if self.on_damage == "fail":
                    raise CorruptArchiveError(f"{split.path}: {error}") from error


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    """Commit message with the final names of a task's staged files."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes new WARC files to the directory ``path``."""

    def __init__(self, path: str, compress: bool, file_bytes: int):
        self.path = path
        self.compress = compress
        self.file_bytes = file_bytes
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Write one task's rows to staging files, rolling over once a file reaches ``file_bytes``."""
        filesystem, output_dir = _open_storage(self.path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4()}.warc{'.gz' * self.compress}")
            with filesystem.open_output_stream(
                f"{output_dir}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        """Rename the staged files of each task's committed attempt to their final names."""
        filesystem, output_dir = _open_storage(self.path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def _encode(self, row: dict) -> bytes:
        if not (row.get("record_type") and row.get("record_id")):
            raise ValueError("Every record needs a record_type and a record_id")
        payload = row.get("payload") or b""
        is_revisit = row["record_type"] == "revisit"
        row["date"] = row.get("date") or self.date
        row["payload_digest"] = row.get("payload_digest") or payload_digest(payload)
        block = b"" if is_revisit else payload
        if status := row.get("http_status"):
            http_header = f"HTTP/1.1 {status} {responses.get(status, '')}\r\nContent-Length: {len(payload)}\r\n\r\n"
            block = http_header.encode() + block
            row["content_type"] = _HTTP_RESPONSE
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers["WARC-Profile"] = _REVISIT_PROFILE if is_revisit else None
        reserved_headers = {
            "content-length",
            "warc-block-digest",
            *map(str.lower, headers),
        }
        headers |= {
            name: value
            for name, value in row.get("headers") or []
            if name.lower() not in reserved_headers
        }
        return encode_record(headers, block, self.compress)


def _open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and the path within it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), posixpath.abspath(re.sub(r"^file:/*", "/", path))
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path.rstrip("/")), safe="/:@")
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _open_storage(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    files = [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
    ]
    return [
        file
        for file in files
        if re.fullmatch(r"(/[^_./][^/]*)+\.warc(\.gz)?", file.path[len(root) :])
    ]


def _header_row(record: Record, path: str) -> dict:
    row = {
        column: record.headers.get(name.lower())
        for column, name in HEADER_COLUMNS.items()
    }
    return row | {
        "content_length": record.length,
        "headers": record.headers,
        "file": path,
    }


def _block_row(record: Record) -> dict:
    is_response = re.fullmatch(
        r"application/http(?!.*request).*",
        record.headers.get("content-type", "").lower(),
    )
    status, payload = (
        split_http(record.block()) if is_response else (None, record.block())
    )
    return {"http_status": status, "payload": payload}


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and condition.attribute in {
        (column,) for column in (*HEADER_COLUMNS, "content_length", "file")
    }


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, datasource.Not):
        return (
            None
            if (child_result := _evaluate_filter(condition.child, row)) is None
            else not child_result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )
