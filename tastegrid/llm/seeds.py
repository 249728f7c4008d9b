"""Map every seed in a corpus to its first occurrence, without skew from frequent seeds.

Seeds are combined map-side: within a slice of text, a seed's first occurrence is its leader and the rest are followers.
Only leaders are shuffled by seed, as (hash, id, position) records, to find the global first occurrence. Followers are
merged into runs and routed to their leader's document, where they inherit its source. Hash collisions may rarely match
unequal seeds, but equal seeds always resolve to the same occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.kernels.arrow import numbers
from tastegrid.kernels.segments import expand_ranges
from tastegrid.llm.kernels.chains import merge_on_diagonals
from tastegrid.llm.kernels.hashes import (
    hash_to_range,
    changes,
    mix64,
    hash_windows,
    runs,
    stable_argsort,
)
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.texts import NON_SPACE, Texts, Words, iter_text_slices
from tastegrid.llm.parcels import RecordLayout, exchange

# An anchor matches ``length`` words at position ``x`` of ``doc_id`` to those at position ``y`` of ``source_id``.
ANCHOR_COLUMNS = ("doc_id", "source_id", "x", "y", "length")
_ANCHORS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in ANCHOR_COLUMNS), "is_long boolean"]
)

# Exclusive upper bound on word positions. Also added to a position to flag a long seed during the shuffles.
MAX_POSITIONS = 1 << 31

_LEADER_LAYOUT = RecordLayout(seed=np.uint32, holder=np.int64, place=np.uint32)
_MATCHES = RecordLayout(
    doc_id=np.int64,
    source_id=np.int64,
    x=np.uint32,
    y=np.uint32,
    length=np.int32,
    follows=bool,
)
_COMBINED_BYTES = 2 << 20


def find_first_occurrences(
    texts: DataFrame, seed_words: int, long_seed_words: int, buckets: int
) -> DataFrame:
    """Return anchors mapping each n-gram of ``seed_words`` to its first occurrence, possibly in the same document.

    Repetitive text would map to the same few words over and over, so a seed that repeats within its text also
    starts a seed of ``long_seed_words``. The anchors of those seeds are flagged ``is_long``.
    """
    sizes = seed_words, long_seed_words
    # Sort so that a retried task chooses the same leaders as the failed attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "offset")
    packed = sorted_texts.mapInArrow(
        partial(_send, sizes=sizes, buckets=buckets),
        f"{_LEADER_LAYOUT.schema}, {_MATCHES.fields}",
    )
    matches = exchange(
        packed, buckets, partial(_match_leaders, buckets=buckets), _MATCHES.schema
    )
    return exchange(
        matches,
        buckets,
        partial(_propagate_leader_sources, sizes=sizes),
        _ANCHORS_SCHEMA,
    )


def _send(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, int], buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], _COMBINED_BYTES, len(batch))
    ):
        words = Words.of(Texts.of(chunk["text"]), NON_SPACE)
        hashes, rows, remaining, packed = (
            words.hashes(),
            words.rows(),
            words.remaining(),
            [],
        )
        starts = np.arange(len(rows))
        doc_ids = numbers(chunk["doc_id"])[rows]
        positions = starts + (numbers(chunk["offset"]) - words.offsets[:-1])[rows]
        for kind, size in enumerate(sizes):
            starts = starts[remaining[starts] >= size]
            seeds = mix64(hash_windows(hashes, size)[starts]) >> 1 << 1 | kind
            followers, leaders, previous = _find_repeated_seeds(seeds)
            seeds = np.delete(seeds, followers)
            leader_starts = np.delete(starts, followers)
            records = Records(
                seed=seeds,
                holder=doc_ids[leader_starts],
                place=positions[leader_starts] + kind * MAX_POSITIONS,
            )
            packed.append(_LEADER_LAYOUT.pack(records, hash_to_range(seeds, buckets)))

            repeats = starts[followers]
            sources = starts[leaders]
            previous = starts[previous]
            matches = Records(
                doc_id=doc_ids[repeats],
                source_id=doc_ids[sources],
                length=np.ones_like(repeats),
            )
            matches.x, matches.y = (
                positions[repeats] + kind * MAX_POSITIONS,
                positions[sources] + kind * MAX_POSITIONS,
            )
            packed.append(
                _route_to_leaders(merge_on_diagonals(matches), buckets, follows=True)
            )
            starts = np.unique(
                np.array([repeats, previous])[:, rows[repeats] == rows[previous]]
            )
        yield from pa.concat_tables(packed, promote_options="default").to_batches()


def _find_repeated_seeds(
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of repeated seeds, and of the first and the previous occurrence of each."""
    order = stable_argsort(seeds.astype(np.uint32))
    is_first = changes(seeds[order])
    repeats = np.flatnonzero(~is_first)
    return (
        order[repeats],
        order[np.flatnonzero(is_first)[repeats - np.arange(len(repeats)) - 1]],
        order[repeats - 1],
    )


def _route_to_leaders(matches: Records, buckets: int, follows: bool) -> pa.Table:
    """Pack matches into buckets keyed by their leader's document. Here ``length`` counts seeds, not words."""
    matches.follows = np.full(len(matches.x), follows)
    return _MATCHES.pack(
        matches,
        hash_to_range(mix64(matches.source_id if follows else matches.doc_id), buckets),
    )


def _match_leaders(parcels: pa.Table, buckets: int) -> pa.Table:
    """Match each leader to the earliest occurrence of its seed. Follower records pass through unchanged."""
    seeds = _LEADER_LAYOUT.unpack(parcels.filter(parcels["seed"].is_valid()))
    order = stable_argsort(seeds.seed)
    _, counts = runs(seeds.seed[order])
    seeds = seeds[order[np.repeat(counts > 1, counts)]]
    seeds = seeds[np.lexsort((seeds.place, seeds.holder))]
    repeat_indices, first_indices, _ = _find_repeated_seeds(seeds.seed)
    repeats, sources = (
        seeds[indices[np.argsort(repeat_indices)]]
        for indices in (repeat_indices, first_indices)
    )
    matches = Records(
        doc_id=repeats.holder,
        source_id=sources.holder,
        length=np.ones_like(repeat_indices),
    )
    matches.x, matches.y = repeats.place, sources.place
    packed = _route_to_leaders(matches, buckets, follows=False)
    return pa.concat_tables(
        [packed, parcels.filter(parcels["seed"].is_null()).select(packed.column_names)]
    )


def _propagate_leader_sources(parcels: pa.Table, sizes: tuple[int, int]) -> pa.Table:
    """Propagate each leader's source, if any, to its followers and merge all matches into anchors."""
    matches = Records(
        **{
            name: values.astype(np.int64)
            for name, values in vars(_MATCHES.unpack(parcels)).items()
        }
    )
    matches.leader = np.unique(
        np.where(matches.follows, matches.source_id, matches.doc_id),
        return_inverse=True,
    )[1]
    matches.leader = (matches.leader << 32) + np.where(
        matches.follows, matches.y, matches.x
    )
    offsets = expand_ranges(np.zeros_like(matches.length), matches.length)
    matches = matches[np.repeat(np.arange(len(matches.x)), matches.length)]
    matches.x, matches.y, matches.leader = (
        matches.x + offsets,
        matches.y + offsets,
        matches.leader + offsets,
    )

    order = np.argsort(2 * matches.leader + matches.follows)
    starts, counts = runs(matches.leader[order])
    source_indices = np.repeat(order[starts], counts)
    seeds = Records(
        doc_id=matches.doc_id[order],
        source_id=matches.source_id[source_indices],
        x=matches.x[order],
    )
    seeds.y, seeds.length = matches.y[source_indices], np.ones_like(source_indices)
    anchors = merge_on_diagonals(seeds)
    kinds, anchors.x = np.divmod(anchors.x, MAX_POSITIONS)
    anchors.y, anchors.length = (
        anchors.y % MAX_POSITIONS,
        anchors.length + np.take(sizes, kinds) - 1,
    )
    return pa.table({**vars(anchors), "is_long": kinds == 1})
