"""A large stored cosine matrix needs little disk space beyond its own data files."""

from tastegrid.operators import cosine_table
from tastegrid.operators.cosine_table import CosineTable
from tastegrid.plans.inputs import train_cells
from tastegrid.plans.similarity_sql import MOVIE_SIMILARITY
from tastegrid.sources.buckets import Buckets
from tastegrid.sources.workspace import Workspace
from tests.checks import assert_same_rows, physical_plan, run_sql


def stored_cosines(spark, data_dir, workspace_dir) -> CosineTable:
    workspace = Workspace(spark, str(workspace_dir))
    return CosineTable.reuse_or_store(
        workspace, "cosines", "recipe", lambda: train_cells(spark, data_dir)
    )


def test_partitions_are_written_in_batches(spark, small_dir, tmp_path, monkeypatch):
    original_deal = Buckets.deal
    shuffled_row_counts = []
    monkeypatch.setattr(cosine_table, "_BATCH_BLOCKS", 1)
    monkeypatch.setattr(cosine_table, "_MAX_BATCHES", 2)
    monkeypatch.setattr(
        Buckets,
        "deal",
        lambda *args: shuffled_row_counts.append(args[1].count())
        or original_deal(*args),
    )
    cosines = stored_cosines(spark, small_dir, tmp_path)
    expected = run_sql(MOVIE_SIMILARITY, small_dir)
    assert_same_rows(cosines.rows().drop("shelf"), expected)
    assert (
        len(shuffled_row_counts) == min(cosines.shelves, 2)
        and sum(shuffled_row_counts) == expected.num_rows
    )
    assert not spark.catalog.listTables()


def test_stored_table_is_smaller_than_materialised_cosines(spark, medium_dir, tmp_path):
    cosines = stored_cosines(spark, medium_dir, tmp_path)
    workspace = Workspace(spark, str(tmp_path))
    workspace.store("plain", cosines.rows().drop("shelf"))
    assert cosines.location.size() < 0.6 * workspace.require("plain").location.size()


def test_partitions_with_materialised_cosines_remain_readable(spark, tmp_path):
    pair = spark.sql(
        "SELECT 1L AS movie_id, 2L AS other_movie_id, .5D AS similarity, 3L AS support"
    )
    metadata = {"schema": pair.schema.jsonValue(), "shelves": 1, "bands": 1}
    workspace = Workspace(spark, str(tmp_path))
    workspace.commit(
        "cosines",
        lambda path: pair.write.parquet(f"{path}/shelf=0"),
        format="parquet",
        **metadata,
    )
    assert_same_rows(CosineTable.load(workspace, "cosines").rows().drop("shelf"), pair)


def test_rating_history_lookups_scan_partitions_in_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    cells = train_cells(spark, small_dir)
    select_exprs = ("user_id", "movie_id", "inline(lines)")
    monkeypatch.setattr(cosine_table, "_MAX_BATCHES", 1)
    cosines = CosineTable.reuse_or_store(
        Workspace(spark, str(tmp_path)), "cosines", "", lambda: cells, block_rows=130
    )
    expected = cosines.closest_rated(cells, cells, 5).selectExpr(*select_exprs)
    monkeypatch.setattr(cosine_table, "_BATCH_BLOCKS", 1)
    monkeypatch.setattr(cosine_table, "_MAX_BATCHES", 2)
    actual = cosines.closest_rated(cells, cells, 5, piece_lookups=30_000)
    assert physical_plan(actual).count(
        "FileScan parquet"
    ) == 2 and "Exchange" not in physical_plan(actual)
    assert_same_rows(actual.selectExpr(*select_exprs), expected)
