"""Versioned storage for job outputs.

Each table write goes to a new directory ``<root>/<name>/v000001``, ``v000002``, ... and is committed by
writing a manifest. The latest directory with a valid manifest is the current version, so reruns replace
a table atomically and partial writes are never read. Nothing is ever deleted: expiring old versions is
left to the storage system's retention policy.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.session import intermediates, run_concurrently, shared_folder
from tastegrid.sources.files import Location

MANIFEST = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{6}")

# RFC 4180 CSV with a header row, preserving whitespace, backslashes and line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}}


@dataclass(frozen=True)
class Version:
    """A committed version of an output. ``details`` holds the metadata recorded by the writer."""

    location: Location
    details: dict

    def read(self) -> DataFrame:
        """Read this version as a DataFrame. It must have been written as a table."""
        file_format = self.details["format"]
        reader = self.location.spark.read.schema(
            StructType.fromJson(self.details["schema"])
        )
        return reader.load(
            self.location.path, file_format, **_READ_OPTIONS.get(file_format, {})
        )


class Workspace:
    """A directory of named, versioned outputs."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open ``root``, defaulting to a new directory under the cluster's shared directory."""
        self.spark = spark
        self.root = Location(
            spark, root or f"{shared_folder(spark)}/tastegrid/{uuid.uuid4()}"
        )

    @classmethod
    def for_reruns(
        cls, spark: SparkSession, root: str | None, *job_key: str
    ) -> Workspace:
        """Open ``root``, defaulting to a directory that is stable for the same ``job_key`` within this application."""
        workspace_id = uuid.uuid5(
            uuid.NAMESPACE_URL,
            "/".join([spark.sparkContext.applicationId, *map(str, job_key)]),
        )
        return cls(spark, root or f"{shared_folder(spark)}/tastegrid/{workspace_id}")

    def __truediv__(self, name: str) -> Workspace:
        return Workspace(self.spark, (self.root / name).path)

    def current(self, name: str) -> Version | None:
        """Return the latest committed version of an output, or ``None`` if there is none."""
        for version_name in reversed(self._version_names(name)):
            version = _load_valid_version(self.root / name / version_name)
            if version:
                return version
        return None

    def require(self, name: str) -> Version:
        """Return the latest committed version of an output, or raise ``FileNotFoundError``."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(
                f"No complete output named {name!r} in {self.root.path}"
            )
        return version

    def load(self, name: str) -> DataFrame:
        """Read the current version of a stored table."""
        return self.require(name).read()

    def commit(
        self, name: str, write_fn: Callable[[str], object], **details
    ) -> Version:
        """Call ``write_fn`` with a new version directory, then write the manifest to make that version current."""
        latest_version = max(
            (int(version_name[1:]) for version_name in self._version_names(name)),
            default=0,
        )
        location = self.root / name / f"v{latest_version + 1:06d}"
        write_fn(location.path)
        (location / MANIFEST).write_text(
            json.dumps({"bytes": location.size(), "details": details})
        )
        return Version(location, details)

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet", **details
    ) -> DataFrame:
        """Write ``df`` as a new version of a table and return a DataFrame that reads it."""

        def write_table(path: str) -> None:
            df.write.save(path, file_format, **_WRITE_OPTIONS.get(file_format, {}))

        return self.commit(
            name,
            write_table,
            format=file_format,
            schema=df.schema.jsonValue(),
            **details,
        ).read()

    def store_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Store several tables concurrently."""
        writes = [
            partial(self.store, name, df, file_format) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def reuse_or_store(
        self, name: str, cache_key: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a table's current version if it matches ``cache_key``; otherwise build and store a new one.

        The cache key can be any string that changes whenever the table's inputs or settings change.
        """
        version = self.current(name)
        if version and version.details.get("recipe") == cache_key:
            return version.read()
        with intermediates():
            return self.store(name, build_fn(), recipe=cache_key)

    def _version_names(self, name: str) -> list[str]:
        return [
            child
            for child in (self.root / name).children()
            if _VERSION_NAME_PATTERN.fullmatch(child)
        ]


def _load_valid_version(location: Location) -> Version | None:
    """Load a version, or return ``None`` if its manifest is missing, corrupt or does not match the directory size."""
    if not (location / MANIFEST).exists():
        return None
    manifest_json = (location / MANIFEST).read_text()
    try:
        manifest = json.loads(manifest_json)
    except json.JSONDecodeError:
        return None
    if location.size() != manifest["bytes"] + len(manifest_json.encode()):
        return None
    return Version(location, manifest["details"])
