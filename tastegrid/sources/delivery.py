"""Discover, validate and read the CSV files in a delivered directory tree.

Files are read as lines and parsed with regular expressions in the JVM. This keeps large files splittable
and validates every record against RFC 4180, whereas a permissive CSV parser would guess at malformed quoting.
"""

from __future__ import annotations

import re
import shutil
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property, partial
from posixpath import basename

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from tastegrid.functions.text import (
    field_count,
    is_soundly_quoted,
    percent_decode,
    record_pattern,
    unquote,
)
from tastegrid.operators.joins import lookup_join
from tastegrid.operators.ordering import replicate_rows
from tastegrid.session import materialize_as_table, temporary_folder
from tastegrid.sources.files import Location
from tastegrid.sources.tree import (
    MAX_PATHS_PER_TASK,
    inspect_files,
    new_file,
    resolve_task_filesystem,
)

_ID_PATTERN = "[0-9]{1,18}"
_RATING_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"
_SCHEME_AND_HOST_PATTERN = "^[^/]*:(?://[^/]*)?"

# For join size estimates: a file's two paths take about as much space as this many numeric rows.
_ROWS_PER_PATH = 10

_FILES_SCHEMA = "location string, file_path string, kind string, header_ok boolean"

# Matches the file and directory names that Spark's file listing skips.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_/")


@dataclass(frozen=True)
class Field:
    """A CSV field's header name, output column, data type and optional validation pattern."""

    heading: str
    column: str
    data_type: str
    pattern: str | None = None


@dataclass(frozen=True)
class FileKind:
    """The declared schema for files whose file name contains ``name``."""

    name: str
    fields: tuple[Field, ...]

    @property
    def header(self) -> str:
        """The exact header line expected in files of this kind."""
        return ",".join(field.heading for field in self.fields)

    @property
    def pattern(self) -> str:
        """The regular expression that matches a valid record."""
        return record_pattern([field.pattern for field in self.fields])

    def columns(self, line: Column) -> list[Column]:
        """Parse a valid record into typed columns."""
        if all(field.pattern for field in self.fields):
            # Numeric values contain no commas or quotes, so a plain split is enough.
            tokens = split(replace(line, lit('"')), ",")
            raw_values = [get(tokens, index) for index in range(len(self.fields))]
        else:
            raw_values = [
                unquote(regexp_extract(line, self.pattern, index + 1))
                for index in range(len(self.fields))
            ]
        return [
            value.try_cast(field.data_type).alias(field.column)
            for value, field in zip(raw_values, self.fields)
        ]


RATINGS_FILES = FileKind(
    "ratings",
    (
        Field("userId", "user_id", "bigint", _ID_PATTERN),
        Field("movieId", "movie_id", "bigint", _ID_PATTERN),
        Field("rating", "rating", "double", _RATING_PATTERN),
        Field("timestamp", "rated_at", "bigint", _EPOCH_SECONDS_PATTERN),
    ),
)
MOVIES_FILES = FileKind(
    "movies",
    (
        Field("movieId", "movie_id", "bigint", _ID_PATTERN),
        Field("title", "title", "string"),
        Field("genres", "genres", "string"),
    ),
)

# In order of precedence, for file names that match both kinds.
FILE_KINDS = (RATINGS_FILES, MOVIES_FILES)
OTHER_KIND = "other"


@dataclass(frozen=True)
class ParsedRecords:
    """Parse results for one file kind: valid typed rows (``good``) and rejected rows with ``line_text`` (``bad``)."""

    good: DataFrame
    bad: DataFrame


@dataclass(frozen=True)
class Delivery:
    """A directory tree containing arbitrarily named CSV files at any depth.

    Executors traverse the tree, up to ``task_visits`` paths per task, and validate each header from its raw bytes,
    so the driver never opens an input file. Spark's reader skips names that start with ``_`` or ``.``, so the task
    that finds such a file copies it to the shared directory, regardless of size, to ensure that no file is missed.
    """

    spark: SparkSession
    root: str
    task_visits: int = MAX_PATHS_PER_TASK

    @cached_property
    def files(self) -> DataFrame:
        """One row per non-empty CSV file, with ``file_path``, ``kind``, ``header_ok`` and the ``location`` to read."""
        inspector = partial(
            _inspect_file,
            reported_path=self.reported_path,
            root=self._folders[0],
            copies=self._folders[1],
        )
        return inspect_files(
            Location(self.spark, self.root),
            ".csv",
            inspector,
            _FILES_SCHEMA,
            self.task_visits,
        )

    def records(self, kind: FileKind) -> ParsedRecords:
        """Parse all files of ``kind`` with a valid header in one scan. Raises ``FileNotFoundError`` if none exist."""
        files = self.files.where((col("kind") == kind.name) & col("header_ok"))
        if not (file_count := files.count()):
            raise FileNotFoundError(
                f"No {kind.name} file headed {kind.header!r} under {self.root}"
            )
        line, is_valid = col("line_text"), col("fits")
        lines = (
            self._lines(files, file_count, kind.name)
            .where(line != "")
            .withColumn("fits", line.rlike(kind.pattern))
        )
        record = when(is_valid, struct(*kind.columns(line)))
        invalid_record = when(~is_valid, struct("file", line))
        parsed = materialize_as_table(
            lines.select(
                "file_path", record.alias("record"), invalid_record.alias("fault")
            )
        )

        invalid_lines = parsed.where(isnotnull("fault")).select("file_path", "fault.*")
        header_counts = (
            invalid_lines.where(line == kind.header)
            .groupBy("file", "file_path", line)
            .count()
        )
        repeated_headers = replicate_rows(
            header_counts, col("count") - 1, "copy"
        ).select("file_path", line)
        return ParsedRecords(
            good=parsed.where(isnotnull("record")).select("file_path", "record.*"),
            bad=invalid_lines.where(line != kind.header)
            .select("file_path", line)
            .union(repeated_headers),
        )

    def report(self) -> DataFrame:
        """Return each CSV file's kind, column and record counts, and validation results, using a single scan."""
        line = col("line_text")
        line_checks = {
            "fields": when(is_soundly_quoted(line), field_count(line)),
            "fits": _check_by_file_kind(lambda kind: line.rlike(kind.pattern)),
        }
        # Pre-aggregate by field count and validity, because the expected field count depends on the header.
        line_stats = (
            self._lines(self.files, self.files.count())
            .withColumns(line_checks)
            .groupBy("file", "file_path", "kind", "header_ok", *line_checks)
            .agg(
                count_if(line != "").alias("lines"),
                F.min(struct("position", line)).alias("first"),
            )
            .withColumn("header", F.min("first").over(Window.partitionBy("file")))
        )
        header = col("header.line_text")
        header_ok = col("header_ok")
        column_count = regexp_count(header, lit(",")) + 1
        record_count = col("lines") - (
            (col("first") == col("header")) & (header != "")
        ).cast("long")
        well_formed = col("fields").eqNullSafe(column_count)
        file_stats = line_stats.groupBy("file_path", "kind").agg(
            F.max(column_count).alias("column_count"),
            F.sum(record_count).alias("record_count"),
            bool_and(header_ok).alias("header_ok"),
            F.sum(when(well_formed, 0).otherwise(record_count)).alias(
                "malformed_count"
            ),
            F.sum(
                when(well_formed & header_ok & ~col("fits"), record_count).otherwise(0)
            ).alias("mistyped_count"),
        )
        return file_stats.withColumn(
            "passed", expr("header_ok AND malformed_count = 0 AND mistyped_count = 0")
        )

    @staticmethod
    def reported_path(path: str) -> str:
        """Map a ``path`` relative to the root to the path shown in results."""
        return path

    @cached_property
    def _folders(self) -> tuple[str, str]:
        """The qualified paths of the root and of the staging directory for copied files."""
        return (
            Location(self.spark, self.root).qualified(),
            temporary_folder(self.spark, "delivery").qualified(),
        )

    def _lines(self, files: DataFrame, count: int, keyword: str = "") -> DataFrame:
        """Read the lines of ``files`` whose names contain ``keyword``, adding ``position`` and file metadata.

        ``count`` is the number of files, used to estimate the size of the lookup table.
        """
        escaped_dirs = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) for folder in self._folders
        ]
        read = partial(
            self.spark.read.load,
            escaped_dirs,
            recursiveFileLookup=True,
            pathGlobFilter=_csv_name_glob(keyword),
        )
        lines = read("text").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )
        # List one row per file to get its URI exactly as Spark encodes it.
        file_uris = read("binaryFile").select("_metadata.file_path").toDF("file")
        file_uris = file_uris.withColumn(
            "location",
            percent_decode(regexp_replace("file", _SCHEME_AND_HOST_PATTERN, "")),
        )
        metadata = files.withColumn(
            "location", regexp_replace("location", _SCHEME_AND_HOST_PATTERN, "")
        )
        file_uri = coalesce(
            "file", raise_error(concat(lit("Spark's reader does not see "), "location"))
        )
        metadata = (
            metadata.join(file_uris, "location", "left")
            .withColumn("file", file_uri)
            .drop("location")
        )
        return lookup_join(
            _with_position(lines),
            metadata,
            "file",
            "inner",
            at_most=count * _ROWS_PER_PATH,
        )


def _inspect_file(
    file_system: fs.FileSystem,
    base: str,
    path: str,
    reported_path: Callable[[str], str],
    root: str,
    copies: str,
) -> dict:
    display_path = reported_path(path)
    location = f"{root}/{path}"
    kind = next(
        (kind for kind in FILE_KINDS if kind.name in basename(display_path).lower()),
        None,
    )
    kind_name = kind.name if kind else OTHER_KIND
    with file_system.open_input_file(f"{base}/{path}") as source:
        header_ok = (
            not kind
            or source.read(len(kind.header) + 1).splitlines()[0] == kind.header.encode()
        )
        if (
            _HIDDEN_PATH_PATTERN.search(path)
            or kind
            and not fnmatchcase(basename(path), _csv_name_glob(kind_name))
        ):
            location = (
                f"{copies}/{kind_name}-{uuid.uuid5(uuid.NAMESPACE_URL, path)}.csv"
            )
            source.seek(0)
            with new_file(*resolve_task_filesystem(location)) as target:
                shutil.copyfileobj(source, target)
    return {
        "location": location,
        "file_path": display_path,
        "kind": kind_name,
        "header_ok": header_ok,
    }


def _csv_name_glob(keyword: str) -> str:
    """Build a glob for CSV file names that contain ``keyword``, matched case-insensitively."""
    return "*" + "".join(f"[{letter}{letter.upper()}]" for letter in keyword) + "*.csv"


def _with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that is lowest for the first line of each file, regardless of input splits."""
    position = when(col("split_start") == 0, monotonically_increasing_id()).otherwise(
        sys.maxsize
    )
    return lines.withColumn("position", position)


def _check_by_file_kind(check: Callable[[FileKind], Column]) -> Column:
    """Apply ``check`` using the schema for each row's ``kind``. Files with no declared schema always pass."""
    return coalesce(
        *[when(col("kind") == kind.name, check(kind)) for kind in FILE_KINDS], lit(True)
    )
