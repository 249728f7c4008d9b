"""Write web pages to WARC with payload deduplication, and read them back.

Edge cases: null ``html`` is written as an empty payload. A null ``url`` or ``page_id`` is omitted from the headers
and read back as null, and control characters in a URL are percent-encoded. Duplicate rows are written as separate
records. A page with a null id stores its payload only if no page with an id has the same one. Very long pages are
written in full, and an empty table is read back empty. Other columns are not archived, so their names cannot collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from tastegrid.llm.warc.source import read_warc, write_warc
from tastegrid.operators.joins import lookup_join
from tastegrid.session import Scratch, parallelism
from tastegrid.sources.files import Location

_PAGE_ID_HEADER = "Page-ID"
_HEADERS = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string"
_MAX_PARTITION_BYTES = 128 << 20


def write_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, **options: str
) -> None:
    """Append one WARC record per row of ``page_id``, ``url`` and ``html`` to the directory at ``path``.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the smallest id is
    written as a ``response`` and the rest as ``revisit`` records. Smaller payloads are always responses.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    with Scratch() as scratch:
        groups = pages.where(length("payload") >= min_revisit_bytes).groupBy("digest")
        groups = groups.agg(
            F.min("page_id").alias("first_id"), count("*").alias("count")
        )
        duplicates = scratch.store(groups.where(col("count") > 1).drop("count"))
        is_revisit = isnotnull("first_id") & ~col("first_id").eqNullSafe(col("page_id"))
        records = lookup_join(
            pages, duplicates, "digest", at_most=duplicates.count()
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
            col("url").alias("target_uri"),
            create_map(lit(_PAGE_ID_HEADER), col("page_id").cast("string")).alias(
                "headers"
            ),
            lit(200).alias("http_status"),
            "payload",
        )
        write_warc(records, path, **options)


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read one row per page: ``page_id``, ``url``, ``record_type``, ``payload_digest`` and the page it ``refers_to``.

    Each of ``payload_exprs`` is evaluated on the binary ``payload`` and added as a column; the default is ``html``.
    Revisits take these values from their response, so only the derived values are shuffled, not the payloads.
    """
    payload_exprs = payload_exprs or {"html": col("payload").cast("string")}
    partition_bytes = min(
        Location(spark, path).size() // (2 * parallelism(spark)) + 1,
        _MAX_PARTITION_BYTES,
    )

    def read_records(record_type: str, *extra_fields: str) -> DataFrame:
        schema = ", ".join([_HEADERS, "headers map<string, string>", *extra_fields])
        records = read_warc(
            spark,
            path,
            col("record_type") == record_type,
            schema,
            partition_bytes=partition_bytes,
        )
        page_columns = {
            "page_id": col("headers")[_PAGE_ID_HEADER.lower()].cast("long"),
            "url": col("target_uri"),
        }
        return records.withColumns(page_columns)

    metadata_columns = ["page_id", "url", "record_type", "payload_digest"]
    responses = read_records("response", "payload binary").withColumns(payload_exprs)
    response_lookup = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    ).dropDuplicates(["record_id"])
    revisits = lookup_join(
        read_records("revisit").select(
            *metadata_columns, col("refers_to").alias("record_id")
        ),
        response_lookup,
        "record_id",
    )
    responses = responses.select(
        *metadata_columns, lit(None).cast("long").alias("refers_to"), *payload_exprs
    )
    return responses.unionByName(revisits.drop("record_id"))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page id and payload digest, so a revisit can derive its response's id without a join."""
    name_hash = md5(concat_ws(":", F.hex("digest"), col(page_id_col).cast("string")))
    return regexp_replace(
        name_hash, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
