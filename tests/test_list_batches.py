"""Batches contain fewer rows when their entries produce long partial neighbour lists."""

import pytest

from tastegrid.axes import USERS
from tastegrid.functions.measures import ShrunkCorrelation
from tastegrid.operators.overlap import Overlap, Tiling
from tests.checks import assert_same_rows
from tests.test_blocks import dense_cells

TILING = Tiling(block_cells=100, record_products=0, batch_part_lines=1400)


@pytest.mark.parametrize(
    ("rating", "batches"), [("rating", 3), ("0D", 2)], ids=["full lists", "empty lists"]
)
def test_batch_count_adapts_to_tile_output_size(spark, monkeypatch, rating, batches):
    cells = dense_cells(spark, users=20).selectExpr(
        "user_id", "movie_id", f"{rating} AS rating"
    )
    measure = ShrunkCorrelation((80,))
    original_compare = Overlap._compare_tiles
    calls = []
    expected = Overlap(cells, USERS, measure).nearest_in_column(cells, 10, True)
    monkeypatch.setattr(
        Overlap,
        "_compare_tiles",
        lambda *args, **kwargs: calls.append(1) or original_compare(*args, **kwargs),
    )
    assert_same_rows(
        Overlap(cells, USERS, measure, tiling=TILING).nearest_in_column(
            cells, 10, True
        ),
        expected,
    )
    assert len(calls) == batches
