"""Nearest-neighbour search for matrix entries indexes one slice of the candidates at a time."""

import pytest

from tastegrid.axes import USERS
from tastegrid.functions.measures import Cosine
from tastegrid.operators.overlap import Overlap, Tiling
from tests.checks import assert_same_rows
from tests.test_blocks import dense_cells


@pytest.mark.parametrize(
    "whole_blocks", [0, 1000], ids=["shared columns", "whole blocks"]
)
def test_entry_neighbours_are_merged_across_slices(spark, monkeypatch, whole_blocks):
    pairs = dense_cells(spark, users=30)
    original_in_tiles = Overlap._in_tiles
    both_sides_flags = []
    cells = pairs.where("pmod(hash(user_id, movie_id), 3) > 0")
    expected = Overlap(cells, USERS, Cosine()).nearest_in_column(pairs, 5, False)
    monkeypatch.setattr(
        Overlap,
        "_in_tiles",
        lambda *args: both_sides_flags.append(args[-1].both_sides)
        or original_in_tiles(*args),
    )
    tiling = Tiling(
        150,
        popular_cells=3,
        record_products=0,
        whole_blocks=whole_blocks,
        slice_cells=40,
    )
    assert_same_rows(
        Overlap(cells, USERS, Cosine(), tiling=tiling).nearest_in_column(
            pairs, 5, False
        ),
        expected,
    )
    assert both_sides_flags == [True, True]
