"""Large stored tables are read without a shuffle, and intermediate tables are deleted when their job ends."""

from pathlib import Path

import pytest
from tastegrid.axes import MOVIES
from tastegrid.functions.measures import Cosine
from tastegrid.kernels import factors
from tastegrid.models.factorization import SVDPP
from tastegrid.operators.blocks import BlockPasses, UserBlocks
from tastegrid.operators.cosine_table import CosineTable
from tastegrid.operators.overlap import Overlap
from tastegrid.operators.split import TRAIN, filter_split
from tastegrid.plans.inputs import split_cells
from tastegrid.plans.similarity_sql import MOVIE_SIMILARITY
from tastegrid.session import intermediates, materialize_as_table, run_concurrently
from tastegrid.sources.files import Location
from tastegrid.sources.workspace import Workspace
from tests.checks import assert_same_rows, downstream_operators, run_sql

LINES = ("user_id", "movie_id", "inline(lines)")


@pytest.fixture(scope="module")
def cells(spark, small_dir):
    return split_cells(spark, small_dir)


@pytest.fixture(scope="module")
def cosines(spark, cells, tmp_path_factory):
    workspace = Workspace(
        spark, str(tmp_path_factory.mktemp("store") / "it's 100% odd")
    )
    return CosineTable.reuse_or_store(
        workspace, "cosines", "recipe", lambda: filter_split(cells, TRAIN)
    )


@pytest.fixture(scope="module")
def computed_lists(cells):
    neighbours = Overlap(filter_split(cells, TRAIN), MOVIES, Cosine()).lists_in_column(
        cells, 5, positive_only=False
    )
    return neighbours.selectExpr(*LINES).toArrow()


def test_stored_cosines_are_ranked_without_shuffle_or_join(
    cells, cosines, computed_lists
):
    neighbours = cosines.closest_rated(cells, filter_split(cells, TRAIN), 5)
    (operators,) = downstream_operators(neighbours, "Bucketed: true")
    assert "FlatMapCoGroupsInArrow" in operators
    assert not [
        operator
        for operator in operators
        if "Exchange" in operator or "Join" in operator
    ]
    assert_same_rows(neighbours.selectExpr(*LINES), computed_lists)


def test_multiple_bands_and_oversized_blocks_give_same_neighbours(
    spark, cells, computed_lists, tmp_path
):
    train = filter_split(cells, TRAIN)
    banded = CosineTable.reuse_or_store(
        Workspace(spark, str(tmp_path)), "cosines", "", lambda: train, block_rows=130
    )
    assert banded.bands > 1
    assert_same_rows(
        banded.closest_rated(cells, train, 5, piece_lookups=30_000).selectExpr(*LINES),
        computed_lists,
    )


def test_on_demand_table_is_materialized_on_first_use_and_reused(
    spark, cells, computed_lists, tmp_path
):
    train = filter_split(cells, TRAIN)
    workspace = Workspace(spark, str(tmp_path))
    lazy_table = CosineTable.on_demand(workspace, "cosines", "recipe", lambda: train)
    assert workspace.current("cosines") is None
    assert_same_rows(
        lazy_table.closest_rated(cells, train, 5).selectExpr(*LINES), computed_lists
    )
    reused = CosineTable.on_demand(
        workspace, "cosines", "recipe", lambda: pytest.fail("The cells were read again")
    )
    assert (
        reused.rows().count() == lazy_table.rows().count() > 0
        and len(list(tmp_path.glob("cosines/v*"))) == 1
    )


def test_single_movie_lookup_prunes_to_one_partition(spark, cosines, small_dir):
    expected = run_sql(MOVIE_SIMILARITY, small_dir).to_pandas()
    assert_same_rows(cosines.rows().drop("shelf"), expected)
    movie_id = int(expected.movie_id.min())
    df = cosines.rows_of(spark.createDataFrame([(movie_id,)], "movie_id bigint"))
    assert_same_rows(df, expected[expected.movie_id == movie_id])

    scan = (
        df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert "dynamicpruningexpression(shelf" in scan.partitionFilters().toString()
    assert scan.metrics().apply("numPartitions").value() == 1
    assert (
        len(list(Path(cosines.location.path).glob("shelf=*"))) > 1
        and not spark.catalog.listTables()
    )


@pytest.mark.parametrize("fits", [1, 6])
def test_only_messages_are_shuffled_after_packing(cells, fits):
    blocks = UserBlocks.pack(filter_split(cells, TRAIN), computations=fits)
    passes = BlockPasses(
        blocks, [SVDPP.as_fit(blocks.mean_rating)] * fits, factors.PRECISION
    )
    operator_chains = downstream_operators(
        passes.exchange(factors.improve, passes.exchange(factors.improve, None)),
        "Bucketed: true",
    )
    assert len(operator_chains) == 2
    assert not any(
        "Exchange" in chain[: chain.index("FlatMapGroupsInArrow")]
        for chain in operator_chains
    )


def test_intermediates_from_all_threads_are_deleted_on_failure(spark):
    def write_table() -> list[str]:
        return materialize_as_table(spark.range(3)).inputFiles()

    existing_files = write_table()
    with pytest.raises(InterruptedError), intermediates():
        scoped_files = sum(
            run_concurrently(spark, write_table, write_table), write_table()
        )
        assert all(Location(spark, file).exists() for file in scoped_files)
        raise InterruptedError
    assert {
        file for file in existing_files + scoped_files if Location(spark, file).exists()
    } == set(existing_files)
