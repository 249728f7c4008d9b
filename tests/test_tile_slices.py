"""A tile with few partial results to merge slices both of its blocks, limiting memory use to two slices."""

import pyarrow as pa
import pytest

from tastegrid.functions.measures import Cosine, MeanDifference
from tastegrid.kernels import bundles
from tastegrid.operators.overlap import Overlap, Tiling
from tests.checks import assert_same_rows
from tests.test_overlap import RATINGS, _build_overlap

ENTRIES = [
    {"row": row, "column": column} for row in range(40) for column in range(row % 5, 8)
]
BLOCKS = {
    "probe_heavy": False,
    "probe_block": 0,
    "candidate_heavy": False,
    "candidate_block": 1,
}


def _make_bundled_tile() -> pa.Table:
    entries = pa.RecordBatch.from_pylist(
        [{"heavy": False, "block": 0, **entry} for entry in ENTRIES]
    )
    (bundle,) = pa.Table.from_batches(bundles.bundle(iter([entries]))).to_pylist()
    return pa.Table.from_pylist(
        [{**bundle, **BLOCKS, "is_probe": is_probe} for is_probe in (True, False)]
    )


def _assert_small_and_complete(slices) -> None:
    actual = []
    for records in (tile_slice.to_pylist() for tile_slice in slices):
        assert all(
            sum(len(record[side]) for record in records) <= 80
            for side in ("probes", "candidates")
        )
        for record in records:
            actual += [
                (a["row"], b["row"], record["column"])
                for a in record["probes"]
                for b in record["candidates"]
            ]
    expected = [
        (a["row"], b["row"], a["column"])
        for a in ENTRIES
        for b in ENTRIES
        if a["column"] == b["column"]
    ]
    assert sorted(actual) == sorted(expected)


def _assert_same_pairs(spark, measure, min_score: float, whole_blocks: int) -> None:
    block_cells = sum(map(len, RATINGS.values())) // 2 + 1
    tiling = Tiling(
        block_cells,
        popular_cells=3,
        record_products=0,
        whole_blocks=whole_blocks,
        slice_cells=20,
    )
    actual, expected = (
        _build_overlap(spark, RATINGS, measure, config).pairs(True, min_score)
        for config in (tiling, Tiling())
    )
    assert_same_rows(actual, expected)


def test_bundled_tile_is_sliced_on_both_sides():
    _assert_small_and_complete(
        bundles.iter_shared_columns(_make_bundled_tile(), 50, both_sides=True)
    )


def test_slicing_bundles_preserves_pairs_above_min_score(spark):
    _assert_same_pairs(spark, Cosine(), 0.3, whole_blocks=1000)


def test_record_tile_is_sliced_on_both_sides():
    (records,) = bundles.iter_shared_columns(_make_bundled_tile())
    _assert_small_and_complete(
        bundles.iter_tile_slices(pa.Table.from_batches(records.to_batches(3)), 50)
    )


def test_slicing_records_preserves_deviations(spark):
    _assert_same_pairs(spark, MeanDifference(), -9, whole_blocks=0)


@pytest.mark.parametrize(
    "whole_blocks", [0, 1000], ids=["shared columns", "whole blocks"]
)
def test_neighbors_of_selected_users_are_merged_across_slices(
    spark, monkeypatch, whole_blocks
):
    selected_users = spark.range(0, 62, 2).toDF("user_id")
    block_cells = sum(map(len, RATINGS.values())) // 2 + 1
    expected = _build_overlap(spark, RATINGS, Cosine(), Tiling()).nearest(
        4, selected_users
    )
    original_in_tiles = Overlap._in_tiles
    both_sides_flags = []
    monkeypatch.setattr(
        Overlap,
        "_in_tiles",
        lambda *args: both_sides_flags.append(args[-1].both_sides)
        or original_in_tiles(*args),
    )
    tiling = Tiling(
        block_cells,
        popular_cells=3,
        record_products=0,
        whole_blocks=whole_blocks,
        slice_cells=20,
    )
    assert_same_rows(
        _build_overlap(spark, RATINGS, Cosine(), tiling).nearest(4, selected_users),
        expected,
    )
    assert both_sides_flags == [True, True]
