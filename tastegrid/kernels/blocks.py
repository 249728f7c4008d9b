"""Task-local blocks of user ratings, and the messages that blocks exchange."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import flatten, numbers, pack_rows, unpack_rows
from tastegrid.kernels.segments import (
    group_by_similar_length,
    segment_starts,
    slice_by_weight,
)

_MESSAGE_BATCH_ROWS = 10_000

# SplitMix64 constants: the increment and the (shift, multiplier) pairs.
_MIX_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class SparseSums:
    """Sparse-dense matrix product that sums ``weight * vectors[source]`` per ``target``."""

    def __init__(self, target: np.ndarray, source: np.ndarray, num_targets: int):
        self.targets = num_targets
        self.counts = np.bincount(target, minlength=num_targets)
        # Downcast the keys so that NumPy can use radix sort.
        target_order = np.argsort(
            target.astype(np.min_scalar_type(num_targets)), kind="stable"
        )
        starts = segment_starts(self.counts)

        #: Padded batches of targets with similar counts. Each holds the target, cell and source indices,
        #: and a mask that is false for padding.
        self.groups = []
        for rows in group_by_similar_length(self.counts):
            offsets = np.arange(self.counts[rows].max())
            valid_mask = offsets < self.counts[rows, None]
            cells = target_order[starts[rows, None] + offsets * valid_mask]
            self.groups.append((rows, cells, source[cells], valid_mask))

    def __call__(
        self, vectors: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        sums = np.zeros((self.targets, vectors.shape[1]), dtype=vectors.dtype)
        for rows, cells, sources, valid_mask in self.groups:
            weight = valid_mask if weights is None else weights[cells] * valid_mask
            sums[rows] = (weight.astype(vectors.dtype)[:, None, :] @ vectors[sources])[
                :, 0
            ]
        return sums


@dataclass(frozen=True)
class Block:
    """A block of ratings in which ``user`` and ``movie`` are indices into the sorted id arrays."""

    user_ids: np.ndarray
    #: Whether each user also has ratings in other blocks.
    user_is_split: np.ndarray
    movie_ids: np.ndarray
    user: np.ndarray
    movie: np.ndarray
    rating: np.ndarray
    fold: np.ndarray

    @classmethod
    def from_cells(cls, cells: pa.Table) -> Block:
        """Build a block from rating matrix cells. The result is independent of the input order."""
        cells = cells.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
        user_ids, first_idx, user = np.unique(
            numbers(cells["user_id"]), return_index=True, return_inverse=True
        )
        movie_ids, movie = np.unique(numbers(cells["movie_id"]), return_inverse=True)
        is_split, rating, fold = (
            numbers(cells[name]) for name in ("is_split", "rating", "fold")
        )
        return cls(
            user_ids,
            is_split[first_idx],
            movie_ids,
            user.astype(np.int32),
            movie.astype(np.int32),
            rating,
            fold,
        )

    def to_bytes(self) -> bytes:
        """Serialize the block to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> Block:
        """Deserialize a block written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(payload)))

    def where(self, mask: np.ndarray) -> Block:
        """Filter the ratings without reindexing users or movies."""
        return replace(
            self,
            **{
                name: getattr(self, name)[mask]
                for name in ("user", "movie", "rating", "fold")
            },
        )

    @cached_property
    def per_user(self) -> SparseSums:
        """The operator that sums movie vectors over each user's ratings."""
        return SparseSums(self.user, self.movie, len(self.user_ids))

    @cached_property
    def per_movie(self) -> SparseSums:
        """The operator that sums user vectors over each movie's ratings."""
        return SparseSums(self.movie, self.user, len(self.movie_ids))


@dataclass(frozen=True)
class BlockTotals:
    """The totals received by a block, aligned with its ids. A totals field is None if nothing was received.

    Every user and movie is *owned* by exactly one of the blocks that contain it.
    """

    movie_totals: np.ndarray | None
    owns_movie: np.ndarray
    split_user_totals: np.ndarray | None
    owns_user: np.ndarray


class BlockGroup:
    """Blocks processed sequentially by one task. The group receives each total once and pre-aggregates its messages."""

    def __init__(self, blocks: list[Block]):
        self._blocks = blocks
        self.movie_ids = np.unique(
            np.concatenate([block.movie_ids for block in blocks])
        )
        self.split_user_ids = np.unique(
            np.concatenate([block.user_ids[block.user_is_split] for block in blocks])
        )

    def deliver(
        self, replies: Iterable[pa.RecordBatch], dtype: type
    ) -> Iterator[tuple[Block, BlockTotals]]:
        """Yield each block with its totals from ``replies``. Blocks are copied so their caches are freed after use."""
        movies = _GroupTotals(self.movie_ids)
        users = _GroupTotals(self.split_user_ids)
        for batch in replies:
            is_user = numbers(batch["about_user"])
            movies.add(batch.filter(~is_user), dtype)
            users.add(batch.filter(is_user), dtype)
        for block in self._blocks:
            is_split = block.user_is_split
            owns_user = ~block.user_is_split
            user_totals, owns_user[is_split] = users.hand_out(block.user_ids[is_split])
            yield replace(block), BlockTotals(
                *movies.hand_out(block.movie_ids), user_totals, owns_user
            )

    def pool(
        self, messages: Iterable[pa.Table], dtype: type, by_user: bool
    ) -> Iterator[pa.Table]:
        """Sum the blocks' messages per movie, or per split user if ``by_user`` is set."""
        ids = self.split_user_ids if by_user else self.movie_ids
        sums = None
        for message in filter(len, messages):
            vectors = unpack_rows(message["vector"], dtype)
            if sums is None:
                sums = np.zeros((len(ids), vectors.shape[1]), dtype=dtype)
            sums[np.searchsorted(ids, numbers(message["id"]))] += vectors
        for start in range(0, len(ids), _MESSAGE_BATCH_ROWS):
            yield build_message(
                ids[start : start + _MESSAGE_BATCH_ROWS],
                sums[start : start + _MESSAGE_BATCH_ROWS].copy(),
            )


class _GroupTotals:
    """A block group's user or movie totals. Each id the group owns is assigned to the first block that requests it."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids
        self._totals = None
        self._unclaimed = np.zeros(len(ids), dtype=bool)

    def add(self, replies: pa.RecordBatch, dtype: type) -> None:
        if not replies.num_rows:
            return
        indices = np.searchsorted(self._ids, numbers(replies["id"]))
        vectors = unpack_rows(replies["vector"], dtype)
        if self._totals is None:
            self._totals = np.zeros((len(self._ids), vectors.shape[1]), dtype=dtype)
        self._totals[indices], self._unclaimed[indices] = vectors, numbers(
            replies["owner"]
        )

    def hand_out(self, ids: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
        indices = np.searchsorted(self._ids, ids)
        is_owner = self._unclaimed[indices]
        self._unclaimed[indices] = False
        return (
            None if self._totals is None or not len(ids) else self._totals[indices]
        ), is_owner


def build_message(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Build a message table with a block's partial vector for each id."""
    return pa.table({"id": ids, "vector": pack_rows(vectors)})


def add_up(messages: Iterator[pa.RecordBatch], dtype: type) -> Iterator[pa.RecordBatch]:
    """Incrementally sum the vectors per id and collect each id's ``senders`` in ascending order.

    Messages are buffered until they have as many rows as the running totals, to avoid copying the totals per batch.
    """
    ids = np.empty(0, dtype=np.int64)
    totals = []
    id_sender_pairs = []
    while pending := _take_batches(messages, len(ids)):
        batch = pa.Table.from_batches(pending)
        id_sender_pairs.append(
            np.stack([numbers(batch["id"]), numbers(batch["sender"])])
        )
        ids, target = np.unique(
            np.concatenate([ids, id_sender_pairs[-1][0]]), return_inverse=True
        )
        vectors = np.concatenate(
            [*totals, *[unpack_rows(part["vector"], dtype) for part in pending]],
            dtype=np.float64,
        )
        totals = [SparseSums(target, np.arange(len(target)), len(ids))(vectors)]

    entity_ids, sender = np.concatenate(id_sender_pairs, axis=1)
    counts = np.bincount(np.searchsorted(ids, entity_ids))
    sender = sender[np.lexsort((sender, entity_ids))]
    senders = pa.ListArray.from_arrays(
        np.cumulative_sum(counts, dtype=np.int32, include_initial=True), sender
    )
    for part in slice_by_weight(counts, _MESSAGE_BATCH_ROWS):
        vectors = pack_rows(totals[0][part].astype(dtype))
        yield pa.record_batch(
            {"id": ids[part], "vector": vectors, "senders": senders[part]}
        )


def sum_and_reply(
    messages: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    """Sum the vectors per id and emit the total to each sender, marking exactly one sender as the id's ``owner``."""
    for totals in add_up(messages, dtype):
        senders, counts = flatten(totals["senders"])
        target = np.repeat(np.arange(len(counts)), counts)
        replies = totals.select(["id", "vector"]).take(target)
        is_last = np.diff(target, append=len(counts)) > 0
        yield pa.record_batch(
            {
                "slot": senders,
                "id": replies["id"],
                "vector": replies["vector"],
                "owner": is_last,
            }
        )


def _take_batches(
    batches: Iterator[pa.RecordBatch], rows_needed: int
) -> list[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if (rows_needed := rows_needed - len(batch)) <= 0:
            break
    return buffered


def seeded_noise(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate deterministic unit-variance noise per id, so that all blocks initialise a movie identically."""
    counter = ids.astype(np.uint64)[:, None] * width + np.arange(width, dtype=np.uint64)
    state = counter * _MIX_INCREMENT + seed
    for shift, multiplier in _MIX_STEPS:
        state = (state ^ (state >> shift)) * multiplier
    return (state / 2.0**64 - 0.5) * np.sqrt(12)
