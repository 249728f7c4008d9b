"""Tests for ingesting delivered files and for the staged pipeline from those files to metrics."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark import TaskContext
from tastegrid.plans import ingestion, ingestion_sql
from tastegrid.sources.delivery import MOVIES_FILES, RATINGS_FILES, Delivery
from tastegrid.sources.files import Location
from tastegrid.sources.line_archive import restore_delivery
from tastegrid.sources.tables import CSV_LINES
from tastegrid.sources.tree import inspect_files
from tastegrid.sources.workspace import Workspace
from tests.checks import assert_same_rows, run_sql
from tests.tables import (
    MOVIES_HEADER,
    RATINGS_HEADER,
    to_archive_rows,
    make_malformed_files,
    write_tables,
)

VALID_FILES = {
    "a b/My+Ratings.csv": [RATINGS_HEADER, "1,2,3.5,4"],
    "movies.csv": [MOVIES_HEADER, "2,Title,Drama"],
}


def deliver(
    spark, folder: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> Delivery:
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(line_ending.join(lines).encode())
    return Delivery(spark, str(folder))


def test_reads_nested_files_with_crlf_line_endings(spark, tmp_path):
    records = deliver(spark, tmp_path / "in box", VALID_FILES, "\r\n").records(
        RATINGS_FILES
    )
    assert records.good.collect() == [("a b/My+Ratings.csv", 1, 2, 3.5, 4)]
    assert records.bad.isEmpty()


def test_hidden_and_special_character_paths_are_not_skipped(spark, tmp_path):
    paths = [
        "a/ratings.csv",
        "a/_ratings.csv",
        "_late/ratings.csv",
        ".x/.ratings.csv",
        "day=1/[1] {ratings}*%20.csv",
    ]
    paths += ["_day=2/ratings.csv", "up._COPYING_/ratings.csv"]
    delivery = deliver(
        spark, tmp_path, dict.fromkeys(paths, [RATINGS_HEADER, "1,2,3,4"])
    )
    assert sorted(
        row.file_path for row in delivery.records(RATINGS_FILES).good.collect()
    ) == sorted(paths)
    assert sorted(
        row.file_path for row in delivery.report().where("passed").collect()
    ) == sorted(paths)


def test_large_directory_tree_is_listed_in_parallel_on_executors(spark, tmp_path):
    paths = [
        f"{top}/{'deep/' * depth}{name}.csv"
        for top in "a_"
        for depth in range(3)
        for name in ("x", ".y")
    ]
    deliver(
        spark,
        tmp_path,
        {**dict.fromkeys([*paths, "notes.txt"], ["line"]), "empty.csv": []},
    )

    def get_task_info(_file_system, _base: str, path: str) -> dict:
        return {"path": path, "task": TaskContext.get().taskAttemptId()}

    files = inspect_files(
        Location(spark, tmp_path), ".csv", get_task_info, "path string, task bigint", 4
    ).collect()
    assert (
        sorted(file.path for file in files) == sorted(paths)
        and len({file.task for file in files}) > 2
    )


def test_header_validation_rejects_bom_and_accepts_long_file_name(spark, tmp_path):
    long_name = "評" * 80 + "ratings.csv"
    files = {
        long_name: [RATINGS_HEADER, "1,2,3,4"],
        "marked_ratings.csv": ["\ufeff" + RATINGS_HEADER, "5,6,3,4"],
    }
    data_dir = write_tables(tmp_path, csv_lines=to_archive_rows(files))
    assert ingestion.ingest_ratings_files(spark, data_dir).collect() == [
        (long_name, 1, 2, 3.0, 4)
    ]
    report = ingestion.validate_dataset(spark, data_dir).select(
        "file_path", "header_ok", "passed"
    )
    assert sorted(report.collect()) == [
        ("marked_ratings.csv", False, False),
        (long_name, True, True),
    ]


def test_file_with_multiple_input_splits_has_one_header(spark, tmp_path):
    lines = [RATINGS_HEADER if n % 3 == 0 else f"{n},1,1,1" for n in range(300)]
    delivery = deliver(
        spark, tmp_path, {"ratings.csv": lines, "headless_ratings.csv": lines[1:]}
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        records = delivery.records(RATINGS_FILES)
        assert (records.good.count(), records.bad.count()) == (200, 99)
        report = delivery.report().select(
            "file_path", "record_count", "header_ok", "mistyped_count"
        )
        assert sorted(report.collect()) == [
            ("headless_ratings.csv", 298, False, 0),
            ("ratings.csv", 299, True, 99),
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_restoring_long_files_in_chunks_preserves_results(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "a b"))
    delivery = restore_delivery(
        CSV_LINES.read(spark, awkward_dir), workspace, volume_lines=3
    )
    assert_same_rows(
        delivery.report(), run_sql(ingestion_sql.VALIDATE_DATASET, awkward_dir)
    )
    assert_same_rows(
        delivery.records(RATINGS_FILES).good,
        run_sql(ingestion_sql.INGEST_RATINGS_FILES, awkward_dir),
    )


def test_every_record_is_ingested_or_quarantined(spark, awkward_dir, tmp_path):
    valid_df = ingestion.ingest_ratings_files(spark, awkward_dir, str(tmp_path)).where(
        "file_path = 'a/ratings.csv'"
    )
    quarantined_df = (
        Workspace(spark, str(tmp_path))
        .load("quarantined_ratings")
        .where("file_path = 'a/ratings.csv'")
    )
    assert valid_df.count() == 2
    assert sorted(row.line_text for row in quarantined_df.collect()) == sorted(
        make_malformed_files()["a/ratings.csv"][4:]
    )


def test_missing_required_file_raises(spark, tmp_path, empty_dir):
    with pytest.raises(FileNotFoundError, match="No movies file"):
        deliver(spark, tmp_path, {"movies_ratings.csv": [MOVIES_HEADER]}).records(
            MOVIES_FILES
        )
    with pytest.raises(FileNotFoundError, match="No ratings file"):
        ingestion.ingest_ratings_files(spark, empty_dir)
