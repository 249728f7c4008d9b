"""Streaming jobs produce the same tables regardless of micro-batch boundaries or interruptions."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastegrid.operators.joins import BROADCAST_ROWS
from tastegrid.plans import streams, streams_sql
from tastegrid.sources.tables import CATALOG, RATING_FEED, RATINGS
from tastegrid.sources.workspace import Workspace
from tastegrid.streaming import jobs
from tastegrid.streaming.sinks import TABLE, _split_by_keys
from tastegrid.streaming.source import read_landing_stream
from tests.checks import assert_same_rows, physical_plan, run_sql
from tests.tables import write_tables

INCREMENTAL_PLANS = [
    name
    for name in vars(streams)
    if name.startswith("stream_") and name != "stream_ingest_feed"
]


@pytest.mark.parametrize("name", INCREMENTAL_PLANS)
def test_stream_recovers_from_failures_during_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_commit = Workspace.commit
    scenarios = ["start", "first batch", "during", "after"]

    def flaky_commit(workspace, output, write, **details):
        scenario = scenarios.pop(0) if scenarios and output == TABLE else None
        if scenario == "during":
            write((workspace.root / output / "v000003").path)
        elif scenario == "after":
            original_commit(workspace, output, write, **details)
        else:
            return original_commit(workspace, output, write, **details)
        raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(Workspace, "commit", flaky_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            getattr(streams, name)(spark, awkward_dir, str(tmp_path))
    actual = getattr(streams, name)(spark, awkward_dir, str(tmp_path))
    expected = run_sql(getattr(streams_sql, name.upper()), awkward_dir)
    assert_same_rows(actual, expected)
    assert_same_rows(pq.read_table(max(tmp_path.glob(f"*/{TABLE}/v*"))), expected)


def test_late_arriving_files_are_ingested_and_deduplicated(
    spark, awkward_dir, tmp_path
):
    events = pq.read_table(RATING_FEED.path(awkward_dir))
    landing_dir = tmp_path / "landing"
    workspace = Workspace(spark, str(tmp_path / "work"))
    catalog = CATALOG.read(spark, awkward_dir)
    landing_dir.mkdir()
    for batch_id, batch in enumerate([events[60:], events[:90]]):
        pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
        actual = jobs.ingest_events(
            read_landing_stream(spark, str(landing_dir), RATING_FEED.schema),
            catalog,
            workspace,
        )
        # Delete the checkpoint's commit marker so the batch is replayed, as it would be after an interruption.
        for commit_marker in (tmp_path / "work").glob(
            f"*/progress/commits/*{batch_id}*"
        ):
            commit_marker.unlink()
    assert_same_rows(actual, run_sql(streams_sql.STREAM_INGEST_FEED, awkward_dir))
    quarantined = pq.read_table(tmp_path / "work" / "quarantine" / TABLE)
    assert len(quarantined) == len(events["event_id"].unique()) - actual.count() > 0


def test_latest_version_directory_is_full_snapshot_after_each_run(
    spark, small_dir, tmp_path
):
    events = pq.read_table(RATING_FEED.path(small_dir))
    landing_dir = tmp_path / "landing"
    workspace = Workspace(spark, str(tmp_path / "work"))
    history = RATINGS.read(spark, small_dir)
    landing_dir.mkdir()
    reference_dir = write_tables(tmp_path / "so_far")
    shutil.copyfile(RATINGS.path(small_dir), RATINGS.path(reference_dir))
    for event_count in (3, len(events)):
        pq.write_table(events[:event_count], landing_dir / f"{event_count}.parquet")
        pq.write_table(events[:event_count], RATING_FEED.path(reference_dir))
        jobs.upsert_ratings(
            read_landing_stream(spark, str(landing_dir), RATING_FEED.schema),
            history,
            workspace,
        )
        latest_version_dir = max((tmp_path / "work" / TABLE).iterdir())
        assert_same_rows(
            pq.read_table(latest_version_dir),
            run_sql(streams_sql.STREAM_UPSERT_RATINGS, reference_dir),
        )


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    RATINGS.read(spark, awkward_dir).repartition(6).write.parquet(
        RATINGS.path(tmp_path)
    )
    shutil.copyfile(CATALOG.path(awkward_dir), CATALOG.path(tmp_path))
    actual = streams.stream_genre_month_counts(
        spark, str(tmp_path), str(tmp_path / "work")
    )
    assert_same_rows(
        actual, run_sql(streams_sql.STREAM_GENRE_MONTH_COUNTS, awkward_dir)
    )
    assert (
        not list(tmp_path.glob("work/*/landing"))
        and len(list(tmp_path.glob("work/*/progress/commits/[0-9]"))) >= 3
    )


def test_batch_too_large_to_broadcast_shuffles_table_once(spark):
    table = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "user_id bigint, value string"
    )
    keys = spark.createDataFrame([(2,), (2,), (None,)], "user_id bigint").hint("merge")
    unmatched, matched = _split_by_keys(table.hint("merge"), keys, BROADCAST_ROWS + 1)
    combined = unmatched.selectExpr("value", "'kept'").union(
        matched.selectExpr("value", "'stale'")
    )
    assert sorted(map(tuple, combined.collect())) == [
        ("a", "kept"),
        ("b", "stale"),
        ("c", "stale"),
        ("d", "kept"),
    ]
    assert physical_plan(combined).count("ReusedExchange") == 2
