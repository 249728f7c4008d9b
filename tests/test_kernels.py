"""Tests that compare the NumPy kernels with plain Python reference results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels.arrow import pack_rows, unpack_rows
from tastegrid.kernels.blocks import sum_and_reply
from tastegrid.kernels.segments import top_k_per_segment


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 20)), max_size=12),
    st.integers(0, 99),
)
def test_top_k_per_segment_selects_lowest_costs(segment_specs, seed):
    lengths, limits = np.array(segment_specs, dtype=np.int64).reshape(-1, 2).T
    costs = np.random.default_rng(seed).permutation(lengths.sum()) - 50
    segments, counts, positions = top_k_per_segment(costs, lengths, limits)
    actual = dict(zip(segments, np.split(costs[positions], np.cumsum(counts))))
    for segment, (segment_costs, limit) in enumerate(
        zip(np.split(costs, np.cumsum(lengths)), limits)
    ):
        assert list(actual.get(segment, [])) == sorted(segment_costs)[:limit]


def test_sum_and_reply_aggregates_across_batches_with_one_owner_per_id():
    def make_batch(ids: list[int], sender: int) -> pa.RecordBatch:
        vectors = pack_rows(np.full((len(ids), 2), float(sender)))
        return pa.record_batch(
            {"id": ids, "sender": [sender] * len(ids), "vector": vectors}
        )

    replies = pa.Table.from_batches(
        sum_and_reply(
            iter([make_batch([7, -1], 1), make_batch([7], 4), make_batch([3, 7], 2)]),
            float,
        )
    )
    rows = (
        replies.drop_columns("vector")
        .to_pandas()
        .assign(total=unpack_rows(replies["vector"], float)[:, 1])
    )
    assert sorted(zip(rows.id, rows.slot, rows.total)) == [
        (-1, 1, 1),
        (3, 2, 2),
        (7, 1, 7),
        (7, 2, 7),
        (7, 4, 7),
    ]
    assert rows.groupby("id").owner.sum().tolist() == [1, 1, 1]
