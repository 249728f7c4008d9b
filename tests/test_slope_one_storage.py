"""Slope One keeps intermediate tables and shuffle files on disk for only one step at a time."""

from tastegrid.axes import MOVIES
from tastegrid.functions.measures import MeanDifference
from tastegrid.operators import overlap
from tastegrid.operators.overlap import Overlap, Tiling
from tests.checks import assert_same_rows
from tests.test_blocks import dense_cells


def test_candidates_are_bundled_once_across_batches(spark, monkeypatch):
    cells = dense_cells(spark, users=20)
    original_bundles = overlap._bundles
    bundled_sides = []
    expected = Overlap(cells, MOVIES, MeanDifference()).totals_in_column(cells)
    monkeypatch.setattr(
        overlap,
        "_bundles",
        lambda *args: bundled_sides.append(args[1]) or original_bundles(*args),
    )
    tiling = Tiling(
        block_cells=100, batch_cells=100, record_products=0, whole_blocks=1000
    )
    assert_same_rows(
        Overlap(cells, MOVIES, MeanDifference(), tiling=tiling).totals_in_column(cells),
        expected,
    )
    assert bundled_sides == ["candidate", "probe", "probe"]
