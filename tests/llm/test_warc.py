"""WARC archives round-trip exactly, third-party files are readable, and filtered-out payloads are never decoded."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource

from tastegrid.llm.jobs import archive_round_trip, read_table
from tastegrid.llm.warc.pages import read_pages, write_pages
from tastegrid.llm.warc.records import CorruptArchiveError, encode_record
from tastegrid.llm.warc.source import WarcReader, WarcWriter, read_warc

PAGES_SCHEMA = "page_id long, url string, html string"
SCAN_SCHEMA = pa.schema(
    {"target_uri": pa.string(), "http_status": pa.int32(), "payload": pa.binary()}
)

# Synthetic records, formatted as a third-party tool might write them.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.test/\r\nContent-Type: application/http;\r\n"
    b" msgtype=response\r\nContent-Length: 30\r\n\r\nHTTP/1.1 404 Not Found\r\n\r\ngone\r\n\r\n",
]


def scan(path, *filters, **options):
    reader = WarcReader(str(path), SCAN_SCHEMA, **options)
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_round_trip(spark, tmp_path, compression):
    html_with_warc = "é\r\n\r\n" + THIRD_PARTY_RECORDS[0].decode()
    rows = [
        (5, "http://a.test/5", html_with_warc),
        (2, None, html_with_warc),
        (2, None, html_with_warc),
        (None, "x", html_with_warc),
        (7, "", None),
    ]
    rows += [(8, "a\r\nWARC-Type: x", ""), (9, "http://a.test/9", "long " * 1_000_000)]
    pages = (
        spark.createDataFrame(rows, PAGES_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS digest")
        .coalesce(2)
    )
    write_pages(pages, str(tmp_path / "a b"), compression=compression, file_bytes="600")
    actual = read_pages(spark, str(tmp_path / "a b")).collect()
    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A"), html or "")
        for page_id, url, html in rows
    ]
    assert Counter((row.page_id, row.url, row.html) for row in actual) == Counter(
        expected
    )
    assert {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    } == {5: 2, None: 2, 8: 7}


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member each"],
)
def test_reads_third_party_files(tmp_path, content):
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    assert scan(tmp_path) == [(None, None, b"info"), ("http://a.test/", 404, b"gone")]
    not_equal_filter = datasource.Not(datasource.EqualTo(("target_uri",), "x"))
    assert scan(tmp_path, not_equal_filter) == [("http://a.test/", 404, b"gone")]


def test_filter_pushdown_skips_unneeded_payloads(spark, tmp_path):
    # The first record's checksum is deliberately corrupted, so fully decompressing it must fail.
    corrupt_record = encode_record(
        {"WARC-Type": "resource"}, bytes(100_000), compress=True
    )[:-8] + bytes(8)
    valid_record = encode_record(
        {"WARC-Type": "metadata", "WARC-Target-URI": "http://a.test/"},
        b"wanted",
        compress=True,
    )
    assert gzip.decompress(valid_record).endswith(b"wanted\r\n\r\n")
    (tmp_path / "crawl.warc.gz").write_bytes(corrupt_record + valid_record)
    with pytest.raises(CorruptArchiveError):
        scan(tmp_path)
    predicate = "record_type IN ('metadata', 'request') AND target_uri LIKE 'http://%' AND length(payload) > 0"
    assert [
        bytes(row.payload)
        for row in read_warc(spark, str(tmp_path), predicate).collect()
    ] == [b"wanted"]
    assert read_warc(spark, str(tmp_path), schema="record_type string").count() == 2


def test_scan_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    path = str(tmp_path)
    for records in (
        read_warc(spark, path, "content_length > 0"),
        spark.read.format("warc").load(path),
    ):
        responses = records.where("record_type = 'response'")
        assert [
            responses.count(),
            records.count(),
            records.union(responses).count(),
        ] == [1, 2, 3]


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_file(tmp_path, compress):
    record = encode_record({"WARC-Type": "resource"}, bytes(range(256)) * 9, compress)
    (tmp_path / "cut.warc").write_bytes(record + record[:-30])
    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        scan(tmp_path, datasource.IsNull(("record_type",)))
    assert len(scan(tmp_path, on_damage="stop")) == 1


def test_only_committed_writes_are_visible_and_files_are_packed_into_partitions(
    tmp_path,
):
    writer = WarcWriter(str(tmp_path), compress=False, file_bytes=1)
    batch = pa.RecordBatch.from_pylist(
        [{"record_type": "resource", "record_id": "a", "payload": bytes(1000)}] * 6
    )
    writer.write(iter([batch]))
    assert scan(tmp_path) == []
    writer.commit([writer.write(iter([batch]))])
    assert len(scan(tmp_path)) == 6
    assert [
        len(partition.value)
        for partition in WarcReader(str(tmp_path), SCAN_SCHEMA, 2500).partitions()
    ] == [2, 2, 2]


def make_crawl_with_nested_archives(compress):
    """Return a synthetic archive and its payloads, including compressed archives that deflate stores verbatim."""
    rng = random.Random(4)

    def build_archive(payloads):
        return b"".join(
            compress({"WARC-Type": "resource"}, payload) for payload in payloads
        )

    payloads = [rng.randbytes(rng.choice([0, 30, 4000])) for _ in range(150)]
    payloads[20], payloads[70], payloads[-1] = (
        build_archive(payloads[:9]),
        build_archive(payloads),
        build_archive(payloads[:30]),
    )
    return build_archive(payloads), payloads


COMPRESSIONS = {
    "sized members": lambda headers, block: encode_record(
        headers, block, compress=True
    ),
    "bare members": lambda headers, block: gzip.compress(
        encode_record(headers, block, compress=False)
    ),
    "stored members": lambda headers, block: gzip.compress(
        encode_record(headers, block, compress=False), 0
    ),
}


@pytest.mark.parametrize("section_bytes", [997, 30_000, 200_000])
@pytest.mark.parametrize("compression", COMPRESSIONS)
def test_file_splits_yield_each_record_exactly_once(
    tmp_path, compression, section_bytes
):
    content, payloads = make_crawl_with_nested_archives(COMPRESSIONS[compression])
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    assert [
        payload for *_, payload in scan(tmp_path, section_bytes=section_bytes)
    ] == payloads


def test_single_member_gzip_file_is_read_by_first_split(tmp_path):
    content, payloads = make_crawl_with_nested_archives(COMPRESSIONS["bare members"])
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(gzip.decompress(content)))
    assert [payload for *_, payload in scan(tmp_path, section_bytes=20_000)] == payloads


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_detects_corruption_when_file_is_split(tmp_path, share):
    content, _ = make_crawl_with_nested_archives(COMPRESSIONS["bare members"])
    # Corrupt the archive by removing a byte range.
    gap_offset = int(len(content) * share)
    (tmp_path / "crawl.warc.gz").write_bytes(
        content[:gap_offset] + content[gap_offset + 50 :]
    )
    with pytest.raises(CorruptArchiveError):
        scan(tmp_path, section_bytes=len(content) // 10)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    content, payloads = make_crawl_with_nested_archives(COMPRESSIONS["sized members"])
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    records = read_warc(
        spark, str(tmp_path), section_bytes=60_000, partition_bytes=60_000
    )
    actual = records.selectExpr("payload", "spark_partition_id() AS task").collect()
    assert [bytes(row.payload) for row in actual] == payloads
    assert max(Counter(row.task for row in actual).values()) < len(payloads) / 2


def test_empty_table(spark, tmp_path):
    write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_pages(spark, str(tmp_path / "none")).collect() == []


def test_job_on_sample_tables(spark, small_dir):
    payloads = {
        row.page_id: row.html.encode()
        for row in read_table(spark, small_dir, "pages").collect()
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert (
        sorted(map(tuple, archive_round_trip(spark, small_dir).collect())) == expected
    )


def test_archives_can_be_written_and_read_from_another_thread(spark, small_dir):
    with ThreadPoolExecutor(1) as pool:
        assert (
            pool.submit(lambda: archive_round_trip(spark, small_dir).count()).result()
            == 50
        )
