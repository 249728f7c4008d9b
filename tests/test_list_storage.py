"""Neighbour lists from a batched comparison are stored compressed."""

import pyarrow.parquet as pq

from tastegrid.axes import USERS
from tastegrid.functions.measures import Cosine
from tastegrid.operators.overlap import Overlap, Tiling
from tests.checks import assert_same_rows
from tests.test_blocks import dense_cells


def test_batched_neighbours_are_zstd_compressed_and_match_unbatched(spark):
    cells = dense_cells(spark, users=20)
    tiling = Tiling(block_cells=100, batch_cells=100, record_products=0)
    neighbours = Overlap(cells, USERS, Cosine(), tiling=tiling).nearest(
        5, include_self=True
    )
    footers = [
        pq.read_metadata(uri.removeprefix("file://")) for uri in neighbours.inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert_same_rows(
        neighbours, Overlap(cells, USERS, Cosine()).nearest(5, include_self=True)
    )
