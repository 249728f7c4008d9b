"""Indexed search for the earliest source that shares a matching passage around a seed.

A *visit* is one occurrence of a cell (a group of seeds) in a document. It acts as a *query* for its ``probes`` and
as a candidate *source* for the seeds it ``holds``.

Each query selects its *filter terms*: the context words that occur in the fewest sources, and just enough of them
that any matching passage must contain several. An inverted index of the sources' words returns the candidates with
several filter terms at approximately the right positions. Only those with a long enough common subsequence are then
aligned, in batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tastegrid.kernels.segments import expand_ranges, slice_by_weight
from tastegrid.llm.kernels.alignment import allowed_edits
from tastegrid.llm.kernels.chains import Anchor
from tastegrid.llm.kernels.hashes import changes, runs, stable_argsort
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.subsequences import MAX_BAND, edit_slack_upper_bound

# Smaller hashes are reserved: 0 marks a position outside the text, and 1 is a wildcard that matches any source.
MIN_WORD_HASH = 2

# A bitmask of a cell's seeds fits in an int64.
SEEDS_PER_CELL = 62

# In a run of one repeated word, a seed represents up to this many subsequent seeds.
MAX_SLACK = 31

_SLOT_BITS = 22
_ROWS_PER_BATCH = 1000
_STEPS_PER_BATCH = 16
_HITS_PER_BATCH = 1 << 16
_INDEX_TERMS_PER_BATCH = 1 << 18
_WAVE_GROWTH = 8

# Pairs are hashed to this many counters. Collisions can only overestimate a pair's hit count.
_COUNTER_SLOTS = 4 * _HITS_PER_BATCH
_COUNTER_STRIDE = 40_503

# Costs are measured in alignments per source.
_LOW_COST_THRESHOLD = 0.002
_ENTRY_COST = 0.0005

# Approximate fraction of a term's index entries that pass the position filter.
_IN_PLACE = 0.07

_ROUNDING_TOLERANCE = 1e-3
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


class MatchBounds(NamedTuple):
    """Per visit, a mask of the ``words`` that can be part of a match, and the minimum missing words in any match."""

    words: np.ndarray
    shortfall: np.ndarray


@dataclass(frozen=True)
class ContextConstraints:
    """Constraints on the context of a seed in a passage that satisfies ``min_words`` and ``min_identity``.

    A passage begins and ends with a word that matches its source.
    """

    min_words: int
    min_identity: float

    @property
    def reach(self) -> int:
        """Maximum length of a passage that contains no shorter one: two runs of ``min_words`` - 1 and a gap."""
        return max(int(2 * (self.min_words - 1) / self.min_identity), self.min_words)

    @cached_property
    def seed_words(self) -> int:
        """Length of the longest exact match guaranteed in every passage: four for 50 words at an identity of 0.8."""
        return min(max(length // (edits + 1), 1) for length, edits in self._worst_cases)

    @property
    def width(self) -> int:
        """Number of words spanned by a cell's seeds and their context on both sides."""
        return 2 * self.reach + SEEDS_PER_CELL + MAX_SLACK + self.seed_words - 1

    @property
    def band(self) -> int:
        """Maximum distance that insertions can shift a word relative to the seed."""
        return allowed_edits(self.reach, self.min_identity)

    @property
    def border_depth(self) -> int:
        """Number of extra seeds to probe at a border, because a passage's edits can break the seeds next to it."""
        return min(
            allowed_edits(self.min_words, self.min_identity),
            self.min_words - self.seed_words,
        )

    @property
    def _worst_cases(self) -> list[tuple[int, int]]:
        return [
            (length, allowed_edits(length, self.min_identity))
            for length in range(self.min_words, self.reach + 1)
        ]

    def are_dense(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the shared seeds, given by ascending position, that are dense enough to form a passage."""
        size = self.seed_words
        loss_rate = self.seed_words * (1 - self.min_identity)
        min_seeds = min(
            length + 1 - size * (edits + 1) for length, edits in self._worst_cases
        )
        gaps = np.diff(positions, prepend=positions[:1])
        seeds = np.arange(len(positions))
        surplus = np.cumsum(
            np.where(
                gaps > self.reach, -len(positions) - size, 1 - (1 - loss_rate) * gaps
            )
        )
        last = (
            np.searchsorted(
                -_reverse_accumulate(np.maximum, surplus),
                size * loss_rate + 0.1 - surplus,
            )
            - 1
        )
        return (
            np.maximum.accumulate(np.where(last - seeds + 1 >= min_seeds, last, -1))
            >= seeds
        )

    def in_passages(
        self, visits: Records, in_text: np.ndarray, missing: np.ndarray, forgiven: int
    ) -> MatchBounds:
        """Find the words of each visit that can share a passage with one of its probes.

        Only ``missing`` words count as edits, and up to ``forgiven`` of them are ignored.
        """
        columns = np.arange(self.width)
        credit = np.float32(1 - self.min_identity) - missing
        first, last = _lowest_and_highest_bits(visits.probes)[..., None] + self.reach
        last += visits.slack[:, None]
        budget = np.cumsum(credit, axis=1)
        equal = in_text if forgiven else in_text & ~missing
        min_span = self.min_words - 1
        before = np.where(equal & (columns <= last), budget - credit, np.inf)[
            :, : self.width - min_span
        ]
        after = np.where(
            equal & (columns >= first + self.seed_words - 1), budget, -np.inf
        )[:, min_span:]
        after += forgiven + _ROUNDING_TOLERANCE
        margins = _reverse_accumulate(np.maximum, after) - before
        ends = after >= np.minimum.accumulate(before, axis=1)
        starts = (margins >= 0).argmax(axis=1)
        stops = (self.width - ends[:, ::-1].argmax(axis=1)) * ends.any(axis=1)
        shortfall = np.ceil(forgiven - margins.max(axis=1, initial=-self.width))
        return MatchBounds(
            (columns >= starts[:, None]) & (columns < stops[:, None]), shortfall
        )

    def in_sequels(
        self, visits: Records, in_text: np.ndarray, missing: np.ndarray, forgiven: int
    ) -> MatchBounds:
        """Like :meth:`in_passages`, for extensions past a border whose matches exceed their edits by a seed length.

        The shortest such extensions contain a seed, which is itself a probe.
        """

        def orient_outward(rows: np.ndarray) -> np.ndarray:
            return np.where(visits.border[:, None] < 0, rows[:, ::-1], rows)

        lengths = np.arange(self.width) - visits.border[:, None] % self.width + 1
        beyond = (lengths > 0) & orient_outward(in_text)
        score = lengths - 2 * np.cumsum(beyond & orient_outward(missing), axis=1)
        gap = np.where(
            beyond & (lengths >= self.seed_words + 2),
            (self.seed_words - score + 1) >> 1,
            self.width,
        )
        return MatchBounds(
            orient_outward(
                beyond & _reverse_accumulate(np.logical_or, gap <= forgiven)
            ),
            gap.min(axis=1),
        )

    def are_matches(
        self,
        query: np.ndarray,
        source: np.ndarray,
        cores: np.ndarray,
        covered: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair has a passage through its exact match of ``cores`` words.

        ``query`` and ``source`` hold the context words, ordered outward and indexed by side and pair. On a side
        with a ``covered`` length of 0 or more, the passage must also gain a seed length beyond that point.
        """
        matches = self.may_match(query, source, cores, covered)
        if len(rows := np.flatnonzero(matches)):
            matches[rows] = self.aligned_verdicts(
                query[:, rows], source[:, rows], cores[rows], covered[:, rows]
            )
        return matches

    def may_match(
        self,
        query: np.ndarray,
        source: np.ndarray,
        cores: np.ndarray,
        covered: np.ndarray,
    ) -> np.ndarray:
        """Prefilter pairs using cheap bounds on the edits of each side. There are no false negatives."""
        if self.band > MAX_BAND:
            return np.ones(len(cores), dtype=bool)
        rate = np.float32(1 - self.min_identity)
        sides = (side.reshape(-1, self.reach) for side in (query, source))
        budget = edit_slack_upper_bound(*sides, self.band, self.min_identity)
        lengths, (left, right) = np.arange(len(budget), dtype=np.int16)[
            :, None
        ], np.hsplit(budget, 2)
        right = np.vstack(
            [np.maximum.accumulate(right[::-1])[::-1], np.full_like(right[0], -np.inf)]
        )
        total = left + np.take_along_axis(
            right, (self.min_words - cores - lengths).clip(0, len(budget)), axis=0
        )

        score = (
            (2 * budget + (1 - 2 * rate) * lengths).max(axis=0).reshape(covered.shape)
        )
        query_prefix, source_prefix = (
            side[..., : max(covered.max(), 0)] for side in (query, source)
        )
        n_equal = np.logical_and.accumulate(
            (query_prefix == source_prefix) & (query_prefix != 0), axis=-1
        ).sum(axis=-1)
        can_extend = (covered < 0) | (
            score - np.minimum(n_equal, covered)
            > self.seed_words - 2 * _ROUNDING_TOLERANCE
        )
        return (
            total.max(axis=0) + rate * cores > -2 * _ROUNDING_TOLERANCE
        ) & can_extend.all(axis=0)

    def aligned_verdicts(
        self,
        query: np.ndarray,
        source: np.ndarray,
        cores: np.ndarray,
        covered: np.ndarray,
    ) -> np.ndarray:
        """Compute the same result as :meth:`are_matches` by aligning every pair."""
        rate = np.float32(1 - self.min_identity)
        lengths = np.arange(self.reach + 1, dtype=np.float32)
        edits = _min_edits(
            *(side.reshape(-1, self.reach) for side in (query, source)), self.band, rate
        )
        edits = edits.reshape(2, 2, len(cores), -1)
        left, right = np.moveaxis(rate * lengths - edits, 1, 0)
        min_lengths = (
            (self.min_words - cores[:, None] - lengths).clip(0).astype(np.intp)
        )
        budget = left + np.take_along_axis(
            _reverse_accumulate(np.maximum, right), min_lengths[None], axis=-1
        )
        score = lengths - 2 * edits[0]
        gains = score.max(axis=-1) - score.max(
            axis=-1, where=lengths <= covered[..., None], initial=-np.inf
        )
        return (budget.max(axis=(0, -1)) + rate * cores > -_ROUNDING_TOLERANCE) & (
            gains >= self.seed_words
        ).all(axis=0)


class CellSearch:
    """Source search over ``visits`` sorted by cell, document and position. Each visit's ``row`` indexes ``words``."""

    def __init__(self, around: ContextConstraints, visits: Records, words: np.ndarray):
        self._around = around
        self._visits = visits
        self._words = words
        self._pending = visits.probes.copy()
        self._earlier = np.repeat(*runs(visits.cell)), np.repeat(
            *runs(visits.cell, visits.doc_id)
        )
        self._needed = np.ones(len(visits.cell), dtype=np.int64)
        self._settled = [0] * len(visits.cell)
        starts, counts = runs(visits.cell)
        self._bands = around.band + np.repeat(
            np.maximum.reduceat(visits.slack, starts), counts
        )
        self._last_probe = np.repeat(
            np.maximum.reduceat(self._earlier[1] * (visits.probes != 0), starts), counts
        )

    def sources(
        self, is_query: np.ndarray, is_source: np.ndarray
    ) -> Iterator[tuple[int, int, Anchor, list[int]]]:
        """Yield the query visit, source visit, exact-match anchor and resolved probes of each match."""
        visits = self._visits
        sources = self._distinct(
            is_source & (np.arange(len(is_source)) < self._last_probe)
        )
        for query, source in self._candidates(
            np.flatnonzero(is_query & (visits.probes != 0)), sources
        ):
            counts = visits.slack[query] + visits.slack[source] + 1
            for batch in slice_by_weight(counts, _ROWS_PER_BATCH):
                rows = batch.start + np.flatnonzero(
                    self._pending[query[batch]] & visits.holds[source[batch]]
                )
                shifts = expand_ranges(-visits.slack[query[rows]], counts[rows])
                rows = np.repeat(rows, counts[rows])
                order = np.lexsort((abs(shifts), rows))
                for pair in (
                    self._matching(
                        query[rows[order]], source[rows[order]], shifts[order]
                    )
                    if len(rows)
                    else []
                ):
                    yield from self._settle(*pair)

    def _matching(
        self, query: np.ndarray, source: np.ndarray, shift: np.ndarray
    ) -> list[list[int]]:
        """Return the pairs with a passage through their shared seeds, with the source words moved back by ``shift``."""
        around, visits = self._around, self._visits
        first, last = (
            _lowest_and_highest_bits(visits.probes[query] & visits.holds[source])
            + around.reach
        )
        start = first + np.maximum(-shift, 0)
        end = (
            last
            + np.minimum(visits.slack[query], visits.slack[source] - shift)
            + around.seed_words
        )
        windows = np.lib.stride_tricks.sliding_window_view(self._words, around.reach, 1)
        border = visits.border[query]

        def context(rows: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
            return np.array(
                [
                    windows[rows, start + offset - around.reach][:, ::-1],
                    windows[rows, end + offset],
                ]
            )

        covered = np.where([border < 0, border > 0], [start + border, border - end], -1)
        mask = around.are_matches(
            context(visits.row[query], 0),
            context(visits.row[source], shift),
            end - start,
            covered,
        )
        return np.column_stack([query, source, shift])[mask].tolist()

    def _settle(
        self, query: int, source: int, shift: int
    ) -> Iterator[tuple[int, int, Anchor, list[int]]]:
        """Resolve a pair's probes and yield the match, unless they are already resolved or it is a hash collision."""
        visits = self._visits
        common = int(self._pending[query] & self._visits.holds[source])
        query_mask, source_mask = (
            common * ((2 << int(visits.slack[side])) - 1) for side in (query, source)
        )
        if not (
            shared := query_mask
            & source_mask << MAX_SLACK >> MAX_SLACK + shift
            & ~self._settled[query]
        ):
            return
        seeds = [
            self._around.reach + bit
            for bit in range(shared.bit_length())
            if shared >> bit & 1
        ]
        query_words, source_words = np.pad(
            self._words[visits.row[[query, source]]], ((0, 0), (0, MAX_SLACK + 1))
        )
        mismatches = np.append(
            -1,
            np.flatnonzero(
                (query_words != np.roll(source_words, -shift)) | (query_words == 0)
            ),
        )
        before, end = mismatches[np.searchsorted(mismatches, seeds[0]) - 1 :][
            :2
        ].tolist()
        if end - seeds[0] >= self._around.seed_words:
            self._settled[query] |= shared
            self._pending[query] ^= 0 if query_mask & ~self._settled[query] else common
            yield query, source, Anchor(
                before + 1, before + 1 + shift, end - before - 1
            ), seeds

    def _distinct(self, is_source: np.ndarray) -> np.ndarray:
        """Deduplicate sources with the same seeds and words, keeping the earliest."""
        visits, earliest = self._visits[is_source], {}
        keys = np.column_stack(
            [
                np.flatnonzero(is_source),
                visits.row,
                visits.cell,
                visits.holds,
                visits.low,
                visits.high,
            ]
        )
        for source, row, *key in keys.tolist():
            earliest.setdefault((*key, self._words[row].tobytes()), source)
        return np.fromiter(earliest.values(), np.intp)

    def _candidates(
        self, queries: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that share enough filter terms.

        Sources are searched in waves of increasing size, so a query that is resolved early skips most of them.
        """
        if not len(queries) or not len(sources):
            return
        stride = self._around.width + self._bands.max() + 1
        counts, earliest = (
            np.full(1 << _SLOT_BITS, value, dtype=np.int32)
            for value in (0, len(self._pending))
        )
        slots = [self._slots(batch) for batch in _split_into_batches(sources)]
        for batch, batch_slots in zip(_split_into_batches(sources), slots):
            np.add.at(counts, batch_slots.ravel(), np.int32(1))
            np.minimum.at(
                earliest,
                batch_slots.ravel(),
                batch.astype(np.int32).repeat(batch_slots.shape[1]),
            )
        terms = [
            self._clues(batch, counts, earliest)
            for batch in _split_into_batches(queries)
        ]
        is_filter_term = np.zeros(len(counts), dtype=bool)
        for batch in terms:
            is_filter_term[batch.slot] = True

        ranks = np.arange(len(sources)) - np.repeat(*runs(self._visits.cell[sources]))
        waves = (np.log1p(ranks) / math.log(_WAVE_GROWTH)).astype(np.int64)
        index = _build_inverted_index(sources, waves, slots, is_filter_term, stride)
        for chunk in slice_by_weight(
            np.array([len(batch.own) for batch in terms]), _INDEX_TERMS_PER_BATCH
        ):
            yield from self._follow(
                Records.concatenate(terms[chunk]), index, waves.max() + 1, stride
            )

    def _follow(
        self, terms: Records, index: Records, n_waves: int, stride: int
    ) -> Iterator[np.ndarray]:
        """Look up a batch of filter terms in the inverted ``index``, one wave at a time."""
        query, column, slot = (
            values.astype(np.int64) for values in (terms.own, terms.column, terms.slot)
        )
        terms, keys = (
            Records(own=query, column=column, place=slot * stride + column),
            index.key,
        )
        terms, index = terms[np.argsort(terms.place)], Records(
            theirs=index.theirs, column=index.column
        )
        for wave in range(n_waves):
            terms = terms[self._pending[terms.own] != 0]
            centres = (wave << _SLOT_BITS) * stride + terms.place
            bands = self._bands[terms.own]
            terms.first = np.searchsorted(keys, centres - bands)
            terms.hits = np.searchsorted(keys, centres + bands + 1) - terms.first
            if len(matched := np.flatnonzero(terms.hits)):
                yield from self._wave_pairs(
                    terms[matched[stable_argsort(terms.own[matched])]], index
                )

    def _wave_pairs(self, terms: Records, index: Records) -> Iterator[np.ndarray]:
        """Count hits in cache-sized batches, buffering the few resulting pairs so they can be aligned together."""
        bounds = np.append(runs(terms.own)[0], len(terms.own))
        buffer = np.empty((2, 0), dtype=np.int64)
        for batch in slice_by_weight(
            np.add.reduceat(terms.hits, bounds[:-1]), _HITS_PER_BATCH
        ):
            buffer = np.hstack(
                [
                    buffer,
                    self._with_enough(
                        terms[bounds[batch.start] : bounds[batch.stop]], index
                    ),
                ]
            )
            if buffer.shape[1] >= 4 * _ROWS_PER_BATCH:
                yield buffer
                buffer = buffer[:, :0]
        if buffer.size:
            yield buffer

    def _clues(
        self, queries: np.ndarray, counts: np.ndarray, earliest: np.ndarray
    ) -> Records:
        """Select filter terms that occur in earlier documents, given each slot's ``counts`` and ``earliest`` source.

        If a selection is expensive, other strategies are tried. If all are too expensive, fall back to using the
        cell itself as the only term.
        """
        slots = self._slots(queries)
        freqs = counts.take(slots) * (
            (earliest.take(slots) < self._earlier[1][queries, None]) & (slots != 0)
        )
        around = self._around
        selected = np.zeros(freqs.shape, dtype=bool)
        feasible = (
            self._exposure(
                around.in_passages, queries, freqs[:, :-1] == 0, forgiven=0
            ).shortfall
            <= 0
        )
        selected[:, -1], best_costs, n_sources = (
            feasible,
            feasible.astype(float),
            freqs[:, -1].clip(1),
        )
        strategies = [
            (
                around.in_sequels,
                min(3, around.seed_words),
                self._visits.border[queries] != 0,
            )
        ]
        for bounds_fn, min_terms, applies in strategies + [
            (around.in_passages, k, True) for k in (3, 6, 1)
        ]:
            rows = np.flatnonzero(
                applies
                & (best_costs > _LOW_COST_THRESHOLD)
                & (best_costs * n_sources > 2)
            )
            words, required = self._rarest(
                bounds_fn, queries[rows], freqs[rows, :-1], min_terms
            )
            cost = _estimate_cost(
                (freqs[rows, :-1] * words).sum(axis=1) / n_sources[rows], required
            )
            rows = rows[cheaper := cost < best_costs[rows]]
            selected[rows], best_costs[rows] = (
                np.pad(words[cheaper], ((0, 0), (0, 1))),
                cost[cheaper],
            )
            self._needed[queries[rows]] = required[cheaper]
        rows, columns = np.nonzero(selected & (freqs > 0))
        return Records(
            own=queries[rows].astype(np.int32),
            column=columns.astype(np.int32),
            slot=slots[rows, columns],
        )

    def _rarest(
        self, bounds_fn: Callable, queries: np.ndarray, freqs: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Select words, rarest first, until any match must contain at least ``k`` of them.

        Return the selection mask and the number of selected words that a match requires.
        """
        selected = freqs == 0
        rows = np.arange(len(queries))
        required = np.ones(len(queries), dtype=np.int64)
        while len(rows):
            eligible, shortfall = self._exposure(
                bounds_fn, queries[rows], selected[rows], k - 1
            )
            eligible, cost, required[rows] = (
                eligible & ~selected[rows],
                freqs[rows],
                shortfall if k > 1 else 1,
            )
            selected[rows] |= eligible & (
                cost
                <= 2 * np.where(eligible, cost, cost.max()).min(axis=1, keepdims=True)
            )
            rows = rows[eligible.any(axis=1)]
        return selected, required

    def _with_enough(
        self, terms: Records, index: Records
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the earlier sources that contain enough of its filter terms, earliest source first."""
        hits = self._promising_hits(terms, index)
        size = len(self._pending)
        slack = self._visits.slack
        in_range = self._are_in_place(hits) | (slack[hits.own] + slack[hits.theirs] > 0)
        pairs = (hits.theirs * size + hits.own)[in_range]
        stride = self._around.width + 1
        counts = []
        for columns in (hits.sought, hits.column):
            # A word repeated on one side counts only as often as it occurs on the other.
            keys = np.sort(pairs * stride + columns[in_range])
            distinct, count = np.unique(
                keys[changes(keys)] // stride, return_counts=True
            )
            counts.append(count)
        return np.divmod(
            distinct[np.minimum(*counts) >= self._needed[distinct % size]], size
        )[::-1]

    def _promising_hits(self, terms: Records, index: Records) -> Records:
        """Return the terms' hits on earlier sources, pruning most pairs that have fewer hits than required."""
        rows = expand_ranges(terms.first, terms.hits)
        query = np.repeat(terms.own, terms.hits)
        buckets = (
            index.theirs.take(rows) + query * _COUNTER_STRIDE
        ) & _COUNTER_SLOTS - 1
        passing = np.flatnonzero(
            np.bincount(buckets).take(buckets)
            >= np.repeat(self._needed[terms.own], terms.hits)
        )
        hits = index[rows[passing]]
        hits.theirs = hits.theirs.astype(np.int64)
        hits.own, hits.sought = (
            query[passing],
            np.repeat(terms.column, terms.hits)[passing],
        )
        first, stop = (bound[hits.own] for bound in self._earlier)
        return hits[np.flatnonzero((first <= hits.theirs) & (hits.theirs < stop))]

    def _are_in_place(self, hits: Records) -> np.ndarray:
        """Return a mask of the hits that pass the position filter.

        Near the shared run only small shifts count, because a larger one costs more edits than it gains in matches.
        """
        low = np.maximum(self._visits.low[hits.own], self._visits.low[hits.theirs])
        high = np.minimum(self._visits.high[hits.own], self._visits.high[hits.theirs])
        distance = np.maximum(low - hits.sought, hits.sought + 1 - high).clip(0)
        return (
            abs(hits.column - hits.sought) * self._around.min_identity
            <= distance + _ROUNDING_TOLERANCE
        )

    def _exposure(
        self,
        bounds_fn: Callable,
        queries: np.ndarray,
        missing: np.ndarray,
        forgiven: int,
    ) -> MatchBounds:
        return bounds_fn(
            self._visits[queries],
            self._words[self._visits.row[queries]] != 0,
            missing,
            forgiven,
        )

    def _slots(self, indices: np.ndarray) -> np.ndarray:
        """Hash each word of the given visits with its cell (0 outside the text), and append a slot for the cell."""
        words = np.pad(
            self._words[self._visits.row[indices]],
            ((0, 0), (0, 1)),
            constant_values=MIN_WORD_HASH - 1,
        )
        hashes = (
            words ^ self._visits.cell[indices, None].astype(np.uint32)
        ) * _GOLDEN_RATIO_32
        return np.maximum(hashes >> 32 - _SLOT_BITS, 1) * (words != 0)


def _build_inverted_index(
    sources: np.ndarray,
    waves: np.ndarray,
    slots: list[np.ndarray],
    is_filter_term: np.ndarray,
    stride: int,
) -> Records:
    """Index the filter terms in the sources, batch by batch, sorted by a ``key`` of wave, slot and column."""

    def pack_keys(source_indices: np.ndarray, batch_slots: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(is_filter_term[batch_slots])
        keys = (
            (waves[source_indices[rows]] << _SLOT_BITS) + batch_slots[rows, columns]
        ) * stride + columns
        return keys * len(sources) + source_indices[rows]

    keys = np.concatenate(
        list(map(pack_keys, _split_into_batches(np.arange(len(sources))), slots))
    )
    keys.sort()
    index = Records(
        key=keys,
        theirs=np.empty(len(keys), np.int32),
        column=np.empty(len(keys), np.int32),
    )
    for batch in (
        index[i : i + _INDEX_TERMS_PER_BATCH]
        for i in range(0, len(keys), _INDEX_TERMS_PER_BATCH)
    ):
        batch.key[:], rows = np.divmod(batch.key, len(sources))
        batch.theirs[:], batch.column[:] = sources[rows], batch.key % stride
    return index


def _estimate_cost(entries: np.ndarray, required: np.ndarray) -> np.ndarray:
    """Estimate the cost per source: scanning its ``entries``, plus a Poisson tail probability of ``required`` hits."""
    ratio = np.minimum(entries * _IN_PLACE / required, 1)
    probability = (ratio * np.exp(1 - ratio)) ** required / np.sqrt(
        np.pi * np.where(ratio < 1, required, 1)
    )
    return entries * _ENTRY_COST + probability


def _min_edits(
    query: np.ndarray, source: np.ndarray, band: int, rate: float
) -> np.ndarray:
    """Compute the banded edit distance, up to ``band``, for each row and prefix length of ``query``.

    Only alignments that end in a matching word count. Identity is relative to the longer side, so a second table
    subtracts ``rate`` for each extra word in ``source``.
    """
    dtype = np.min_scalar_type(query.shape[1] + 2 * band + 2).type
    diagonals = np.arange(-band, band + 1)[:, None]
    source = np.maximum(np.pad(source, ((0, 0), (band, band))), MIN_WORD_HASH - 1)
    edits = np.full((2, len(query), query.shape[1] + 1), np.inf, dtype=np.float32)
    active = np.arange(len(query))
    edits[..., 0], costs = 0, np.where(diagonals < 0, band + 1, diagonals).astype(
        dtype
    ).repeat(len(query), axis=1)
    for start in range(0, query.shape[1], _STEPS_PER_BATCH):
        words = np.ascontiguousarray(query[active, start : start + _STEPS_PER_BATCH].T)
        source_words = np.ascontiguousarray(
            source[active, start : start + _STEPS_PER_BATCH + 2 * band].T
        )
        end_costs = np.empty((len(words), *costs.shape), dtype=dtype)
        for position, word in enumerate(words):
            mismatches = (source_words[position : position + len(costs)] != word).view(
                np.uint8
            )
            np.maximum(costs, mismatches * dtype(band + 1), out=end_costs[position])
            deletion_costs = costs[1:] + 1
            costs = costs + mismatches
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for step in (1 << power for power in range(band.bit_length())):
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
        end_costs |= np.negative(end_costs > band, dtype=dtype)
        best = end_costs.min(axis=1)
        discounted = (end_costs - (rate * diagonals).astype(np.float32)).min(axis=1)
        edits[:, active, start + 1 : start + 1 + len(words)] = np.where(
            best.T > band, np.inf, [best.T, discounted.T]
        )
        is_active = costs.min(axis=0) <= band
        active = active[is_active]
        costs = costs.compress(is_active, axis=1)
        if not len(active):
            break
    return edits


def _lowest_and_highest_bits(masks: np.ndarray) -> np.ndarray:
    """Return the lowest and highest set bit of each seed bitmask. The set bits must be contiguous."""
    lowest = np.bitwise_count((masks & -masks) - 1).astype(np.int64)
    return np.array([lowest, lowest + np.bitwise_count(masks) - 1])


def _reverse_accumulate(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    return ufunc.accumulate(values[..., ::-1], axis=-1)[..., ::-1]


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(values), _ROWS_PER_BATCH)
    ]
