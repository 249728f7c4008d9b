"""Exact top-k cosine similarity search in a tile, without enumerating every pair of rows in its popular columns.

Columns are sorted from the rarest to the most popular, and an entry's *suffix norm* (``tail``) is the L2 norm of
its row from that column on. Two rows whose first shared column is c have a cosine of at most the product of their
suffix norms at c. So a popular column's posting list is sorted by descending suffix norm, and a probe scans it only
while that product can reach its *cutoff* (``bar``), the last neighbour in its current top-k list. The more popular
a column, the later it comes in every row, the smaller the suffix norms, and the earlier the scan terminates.

Most rows are *short*: they have only a few popular entries. Two short rows either share one popular column, in
which case the largest weights rank highest, or at least two. So short rows are also indexed by each pair of their
popular columns, whose posting lists are much shorter, and match on a single column only through its largest weights.

Rare columns are scanned in full, which gives each pair matched there a partial score. A small bit signature per
row bounds the contribution of the popular columns, which is computed only if the pair can still reach the cutoff.
A search for all pairs above a similarity threshold works the same way, with one fixed cutoff for all rows.
Results are exact: a pruned row could not have been in the output, not even on a tie.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.functions.scores import RANK_RESOLUTION
from tastegrid.kernels.arrow import numbers
from tastegrid.kernels.entries import (
    Entries,
    sort_by_candidate_count,
    is_off_diagonal,
    factorize_slots,
    build_neighbour_lists,
    iter_probe_batches,
    allocate_scratch_slots,
)
from tastegrid.kernels.segments import (
    top_k_per_segment,
    expand_ranges,
    argsort_group_ids,
    ranking_costs,
    segment_starts,
    slice_by_weight,
)

#: Sentinel ranking cost that any neighbour beats. Used as the cutoff of a top-k list that is not full yet.
NO_CUTOFF = 1 << 30

_SHORT_ENTRIES = 8
_SIGNATURE_WORDS = 4
_ENTRIES_PER_STEP = 200_000

# Fixed-point units: squares are summed as multiples of the first, and bounds are rounded up to multiples of the second.
_SQUARE_UNIT = 2.0**-62
_REACH_UNIT = 2.0**-46

# Posting lists per column: long rows by suffix norm, short rows by suffix norm, short rows by weight, all rows by id.
# These are followed by one list of short rows for each second column of a column pair.
_LONG, _SHORT, _ALONE, _BY_ID, _WITH_SECOND = range(5)


class PostingEntries(NamedTuple):
    """Popular entries assigned to posting lists. Rows matched in a list score at most the product of their ``reach``.

    The bound holds for the list of their first shared columns. They may share more from the ``onward`` entry on.
    """

    entry: np.ndarray
    posting_list: np.ndarray
    reach: np.ndarray
    onward: np.ndarray


class PopularEntries:
    """The popular-column entries of one side of a tile, sorted by row and then rarest column first.

    Columns are mapped round-robin to the bits of a ``signature``. If two rows share n bits, those columns contribute
    at most the product of each row's maximum norm over any n bits.
    """

    def __init__(self, side: Entries, first_popular: int):
        n_rows = len(side.ids)
        n_columns = len(side.per_column) - first_popular
        self.entry = side.by_row[side.column[side.by_row] >= first_popular]
        self.row, self.weight = side.row[self.entry], side.weight[self.entry]
        self.column = side.column[self.entry] - first_popular
        self.count = np.bincount(self.row, minlength=n_rows)
        self._lists_per_column = _WITH_SECOND + n_columns
        self.start = segment_starts(self.count)

        prefix_sums = _fixed_point_prefix_sums(self.weight**2)
        self.tail = np.sqrt(
            (prefix_sums[(self.start + self.count)[self.row]] - prefix_sums[:-1])
            * _SQUARE_UNIT
        )

        n_words = min(n_columns // 64 + 1, _SIGNATURE_WORDS)
        bit_row_keys, inverse = np.unique(
            self.column % (64 * n_words) * n_rows + self.row, return_inverse=True
        )
        (bit, row), squared_norms = np.divmod(bit_row_keys, n_rows), np.bincount(
            inverse, self.weight**2
        )
        self.signature = np.zeros((n_words, n_rows), dtype=np.uint64)
        np.bitwise_or.at(
            self.signature,
            (bit // 64, row),
            (squared_norms > 0) << (bit % 64).astype(np.uint64),
        )

        order = np.lexsort((-squared_norms, row))
        self._first_bit = segment_starts(np.bincount(row, minlength=n_rows))
        prefix_sums = _fixed_point_prefix_sums(squared_norms[order])
        self._longest = np.append(
            0,
            np.sqrt(
                (prefix_sums[1:] - prefix_sums[self._first_bit[row[order]]])
                * _SQUARE_UNIT
            ),
        )

    def longest_within(self, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return each row's maximum norm over the given number of signature bits, which must be at least one."""
        return self._longest.take(self._first_bit.take(rows) + bits)

    def postings(self, id_columns: np.ndarray) -> PostingEntries:
        """Assign the entries to posting lists. Only the ``id_columns`` get a list sorted by id."""
        is_short = self.count[self.row] <= _SHORT_ENTRIES
        short, long, by_id = map(
            np.flatnonzero, (is_short, ~is_short, np.isin(self.column, id_columns))
        )
        return self._routes(short, in_long=long, in_short=short, by_id=by_id)

    def readings(self, entries: np.ndarray) -> PostingEntries:
        """Return the lists to scan for ``entries``. A zero-weight entry scores 0 with rows that share nothing else."""
        is_short = self.count[self.row[entries]] <= _SHORT_ENTRIES
        zero_weight = entries[self.weight[entries] == 0]
        scans = self._routes(
            entries[is_short],
            in_long=entries,
            in_short=entries[~is_short],
            by_id=zero_weight,
        )
        is_needed = (scans.reach > 0) | (
            scans.posting_list % self._lists_per_column == _BY_ID
        )
        return PostingEntries(*[field[is_needed] for field in scans])

    def _routes(
        self,
        short: np.ndarray,
        in_long: np.ndarray,
        in_short: np.ndarray,
        by_id: np.ndarray,
    ) -> PostingEntries:
        n_following = (
            (self.start[self.row[short]] + self.count[self.row[short]]) - short - 1
        )
        first = np.repeat(short, n_following)
        second = expand_ranges(short + 1, n_following)
        list_specs = [
            (in_long, _LONG, self.tail[in_long], in_long),
            (in_short, _SHORT, self.tail[in_short], in_short),
            (short, _ALONE, np.abs(self.weight[short]), -1),
            (by_id, _BY_ID, 0.0, -1),
            (
                first,
                _WITH_SECOND + self.column[second],
                np.hypot(self.weight[first], self.tail[second]),
                second,
            ),
        ]
        entry, kind, bound, suffix_start = map(
            np.concatenate, zip(*[np.broadcast_arrays(*spec) for spec in list_specs])
        )
        bound = (np.rint(bound / _REACH_UNIT) + (bound > 0)) * _REACH_UNIT
        return PostingEntries(
            entry,
            self.column[entry] * self._lists_per_column + kind,
            bound,
            suffix_start,
        )


class Postings:
    """Inverted index of candidates, with each posting list sorted by descending norm bound and then by id."""

    def __init__(self, entries: PostingEntries, rows: np.ndarray):
        self._lowered, bound_rank = np.unique(-entries.reach, return_inverse=True)
        keys = entries.posting_list * len(self._lowered) + bound_rank
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self.row = rows[entries.entry[order]]
        self._ties = (np.cumsum(np.diff(self._keys, prepend=-1) > 0) << 32) + self.row

    def start(self, scans: PostingEntries) -> np.ndarray:
        """Return the start offset of each scan."""
        return np.searchsorted(self._keys, scans.posting_list * len(self._lowered))

    def stop(
        self, posting_list: np.ndarray, bound: np.ndarray, bar: np.ndarray
    ) -> np.ndarray:
        """Return the end offset of each scan, from which no candidate can beat the cutoff ``bar``."""
        min_bound = np.divide(
            _min_score_for_cutoff(bar),
            bound,
            out=np.where(_min_score_for_cutoff(bar) > 0, 1.0, 0.0),
            where=bound > 0,
        )
        bound_ranks = np.searchsorted(self._lowered, -min_bound, side="right")
        stop = np.searchsorted(
            self._keys, posting_list * len(self._lowered) + bound_ranks
        )
        # If the last candidates in range can only tie with the cutoff, those with higher ids lose the tie-break.
        best_cost = ranking_costs(
            bound * -self._lowered[self._keys[stop - 1] % len(self._lowered)], 0
        )
        tie_stop = np.searchsorted(
            self._ties, (self._ties[stop - 1] >> 32 << 32) + (bar & 0xFFFFFFFF)
        )
        return np.where(best_cost >> 32 == bar >> 32, np.minimum(tie_stop, stop), stop)


class Tile:
    """A tile's probes and candidates. Columns with at least ``popular_cells`` candidates count as popular."""

    def __init__(self, table: pa.Table, popular_cells: int, effort: Counter):
        table = sort_by_candidate_count(table)
        self.column_ids = numbers(table["column"])
        self.effort = effort
        self.probes = Entries(table["probes"])
        self.candidates = Entries(table["candidates"])
        self.itself = self.candidates.rows_of(self.probes.ids)
        self.is_off_diagonal, sizes = is_off_diagonal(table), self.candidates.per_column
        self.first_popular = np.searchsorted(sizes, popular_cells)
        self.n_popular = len(sizes) - self.first_popular
        self.own, self.theirs = (
            PopularEntries(side, self.first_popular)
            for side in (self.probes, self.candidates)
        )
        self.postings = Postings(
            self.theirs.postings(self.own.column[self.own.weight == 0]), self.theirs.row
        )

        self.match_start = segment_starts(sizes)[self.probes.column]
        self.match_count = np.where(sizes < popular_cells, sizes, 0)[self.probes.column]
        cutoff_rows = np.searchsorted(
            self.candidates.ids, self.probes.field("bar_other")
        )
        self.earlier_bar = (self.probes.field("bar_cost") << 32) + cutoff_rows
        self.scratch = allocate_scratch_slots(len(self.candidates.ids))
        self.has_met = np.zeros(len(self.scratch), dtype=bool)
        self._load = np.minimum(sizes, popular_cells)[self.probes.column]

    def runs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Iterate over batches of probe rows and their entries."""
        return iter_probe_batches(
            self.probes,
            self._load,
            len(self.scratch) // max(len(self.candidates.ids), self.n_popular),
        )


class TopKLists:
    """Running top-k neighbour lists, each with a cutoff ``bar`` that a new neighbour's ranking cost must be below."""

    def __init__(self, depth: np.ndarray, bar: np.ndarray):
        self.depth, self.bar = depth, bar
        self._lines = [
            np.empty(0, dtype) for dtype in (np.intp, np.int64, float, float)
        ]
        self._offers = []

    def offer(
        self,
        list_id: np.ndarray,
        candidate: np.ndarray,
        score: np.ndarray,
        payload: np.ndarray,
    ) -> None:
        """Buffer the candidates that beat their list's cutoff. A row must not be offered to the same list twice."""
        cost = ranking_costs(score, candidate)
        if len(accepted := np.flatnonzero(cost < self.bar.take(list_id))):
            self._offers.append(
                [field.take(accepted) for field in (list_id, cost, score, payload)]
            )

    def tighten(self) -> None:
        """Merge the buffered candidates, truncate each list to its top k, and tighten the cutoffs."""
        if not self._offers:
            return
        has_offers = np.zeros(len(self.bar), dtype=bool)
        for list_id, *_ in self._offers:
            has_offers[list_id] = True
        affected = has_offers.take(self._lines[0])
        self._offers.append([field.compress(affected) for field in self._lines])
        list_id, cost, *_ = merged = [
            np.concatenate(parts) for parts in zip(*self._offers)
        ]

        order = argsort_group_ids(list_id, len(self.bar))
        counts = np.bincount(list_id, minlength=len(self.bar))
        lists, lengths, top_k = top_k_per_segment(cost.take(order), counts, self.depth)
        top_k, is_full = order.take(top_k), lengths == self.depth[lists]
        self.bar[lists[is_full]] = cost[top_k[np.cumsum(lengths)[is_full] - 1]]
        self._lines = [
            np.append(old.compress(~affected), new.take(top_k))
            for old, new in zip(self._lines, merged)
        ]
        self._offers = []

    def final(self) -> tuple[np.ndarray, ...]:
        """Return the non-empty lists' ids and lengths, and each neighbour's row, score and payload, best first."""
        self.tighten()
        list_id, cost, score, payload = self._lines
        starts = np.flatnonzero(np.diff(list_id, prepend=-1))
        return (
            list_id[starts],
            np.diff(starts, append=len(list_id)),
            cost & 0xFFFFFFFF,
            score,
            payload,
        )


@dataclass(frozen=True)
class CandidatePairs:
    """A batch's (probe, candidate) row pairs, with their ``score`` and ``support`` over the columns added so far."""

    probe: np.ndarray
    other: np.ndarray
    score: np.ndarray
    support: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> CandidatePairs:
        return CandidatePairs(*[values[index] for values in vars(self).values()])


class Search(ABC):
    """Similarity search for one batch of probe rows. Subclasses define the top-k lists and eligible candidates."""

    def __init__(self, tile: Tile, rows: slice, entries: np.ndarray, lists: TopKLists):
        self.tile = tile
        self.rows = rows
        self.entries = entries
        self.lists = lists
        probes = tile.own
        self.popular = np.arange(
            probes.start[rows.start],
            probes.start[rows.start] + probes.count[rows].sum(),
        )
        self.popular_row = probes.row[self.popular] - rows.start
        self.readings = probes.readings(self.popular)
        self._position, self._unfinished = tile.postings.start(
            self.readings
        ), np.arange(len(self.readings.entry))
        self._weights = self.by_row_and_column(probes.weight[self.popular], 0.0)
        self._rated = self.by_row_and_column(
            tile.probes.rated[probes.entry[self.popular]], False
        )
        self._met = []

    def run(self) -> tuple[np.ndarray, ...]:
        """Seed the cutoffs from the posting list heads and the pairs with the highest bounds, then search the rest."""
        scoring_phases = self.settle(*self._meet_in_rare_columns())
        max_depth = min(int(self.lists.depth.max(initial=0)), _ENTRIES_PER_STEP)
        scan_rows = self.tile.own.row[self.readings.entry] - self.rows.start
        step_sizes = 2 * max_depth // np.bincount(scan_rows)[scan_rows] + 1
        self._read(step_sizes)
        next(scoring_phases)
        while len(self._unfinished):
            self._read(step_sizes := np.minimum(2 * step_sizes, _ENTRIES_PER_STEP))
        next(scoring_phases, None)
        self.tile.has_met[np.concatenate(self._met)] = False
        return self.lists.final()

    @abstractmethod
    def reading_bars(self, entry: np.ndarray, suffix_start: np.ndarray) -> np.ndarray:
        """Return, for each scan by the batch's popular entries, the loosest cutoff among the lists it can update."""

    @abstractmethod
    def settle(
        self, pairs: CandidatePairs, match_to_pair: np.ndarray, matched: np.ndarray
    ) -> Iterator[None]:
        """Score the rare-column pairs with the highest bounds, yield, then score all that can still qualify."""

    @abstractmethod
    def offer(
        self,
        pairs: CandidatePairs,
        pair: np.ndarray,
        entry: np.ndarray,
        cell: np.ndarray,
    ) -> None:
        """Collect fully scored pairs. Each popular candidate ``entry`` maps to a ``pair`` and a probe ``cell``."""

    def by_row_and_column(self, values: np.ndarray, default: object) -> np.ndarray:
        """Scatter values of the batch's popular entries into a flattened dense (row, popular column) matrix."""
        dense = np.full(
            (self.rows.stop - self.rows.start) * self.tile.n_popular, default
        )
        dense[
            self.popular_row * self.tile.n_popular + self.tile.own.column[self.popular]
        ] = values
        return dense

    def most_added(self, probe: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        """Return an upper bound on the popular columns' contribution to each pair's score."""
        probes = self.tile.own
        candidates = self.tile.theirs
        n_shared = np.zeros(len(probe), dtype=np.uint16)
        for probe_word, candidate_word in zip(
            probes.signature[:, self.rows], candidates.signature
        ):
            n_shared += np.bitwise_count(
                probe_word.take(probe) & candidate_word.take(candidate)
            )
        return (
            probes.longest_within(probe + self.rows.start, n_shared)
            * candidates.longest_within(candidate, n_shared)
            * (n_shared > 0)
        )

    def complete(self, pairs: CandidatePairs) -> np.ndarray:
        """Add the popular columns' contribution to the pairs, offer them to the lists and return their scores."""
        candidates = self.tile.theirs
        scores = [np.empty(0)]
        for chunk_slice in slice_by_weight(
            candidates.count.take(pairs.other), _ENTRIES_PER_STEP
        ):
            chunk = pairs[chunk_slice]
            counts, n_pairs = candidates.count.take(chunk.other), len(chunk.other)
            entry, pair = expand_ranges(
                candidates.start.take(chunk.other), counts
            ), np.repeat(np.arange(n_pairs), counts)
            cell = np.repeat(
                chunk.probe * self.tile.n_popular, counts
            ) + candidates.column.take(entry)
            shared = np.flatnonzero(self._rated.take(cell))
            products = self._weights.take(cell.take(shared)) * candidates.weight.take(
                entry.take(shared)
            )
            contribution, support = (
                np.bincount(pair.take(shared), terms, n_pairs)
                for terms in (products, None)
            )
            scores.append(np.minimum(chunk.score + contribution, 1.0))
            self.offer(
                CandidatePairs(
                    chunk.probe, chunk.other, scores[-1], chunk.support + support
                ),
                pair,
                entry,
                cell,
            )
            self.tile.effort.update(products=len(shared), pairs=n_pairs)
        return np.concatenate(scores)

    def _meet_in_rare_columns(self) -> tuple[CandidatePairs, np.ndarray, np.ndarray]:
        """Return the pairs sharing a rare column, plus each match's pair index and candidate entry, in entry order."""
        tile = self.tile
        probes = self.tile.probes
        counts = self.tile.match_count[self.entries]
        matched = expand_ranges(tile.match_start[self.entries], counts)
        probe = np.repeat(probes.row[self.entries] - self.rows.start, counts)
        candidate = tile.candidates.row.take(matched)
        first, match_to_pair = self._number(probe, candidate)
        products = np.repeat(
            probes.weight[self.entries], counts
        ) * tile.candidates.weight.take(matched)
        sums = (
            np.bincount(match_to_pair, terms, len(first)) for terms in (products, None)
        )
        tile.effort.update(visits=len(matched), products=len(matched))
        return (
            CandidatePairs(probe.take(first), candidate.take(first), *sums),
            match_to_pair,
            matched,
        )

    def _read(self, step_sizes: np.ndarray) -> None:
        """Advance each scan by up to ``step_sizes`` candidates, and mark exhausted scans as finished."""
        tile = self.tile
        probes = self.tile.own
        active = self._unfinished
        self.lists.tighten()
        entry, posting_list, bound, suffix_start = (
            field[active] for field in self.readings
        )
        cutoffs = self.reading_bars(
            entry - probes.start[self.rows.start],
            suffix_start - probes.start[self.rows.start],
        )
        remaining = (
            tile.postings.stop(posting_list, bound, cutoffs) - self._position[active]
        )
        counts = remaining.clip(
            0,
            np.minimum(
                step_sizes[active],
                _ENTRIES_PER_STEP // (np.count_nonzero(remaining > 0) + 1) + 1,
            ),
        )
        probe = np.repeat(probes.row[entry] - self.rows.start, counts)
        candidate = tile.postings.row.take(
            expand_ranges(self._position[active], counts)
        )
        self._position[active] += counts
        self._unfinished = active[remaining > counts]
        tile.effort.update(visits=len(candidate))

        viable = self.most_added(probe, candidate) >= np.repeat(
            _min_score_for_cutoff(cutoffs), counts
        )
        viable = np.flatnonzero(
            viable & ~tile.has_met.take(probe * len(tile.candidates.ids) + candidate)
        )
        new = viable.take(self._number(probe.take(viable), candidate.take(viable))[0])
        self.complete(
            CandidatePairs(
                probe.take(new),
                candidate.take(new),
                np.zeros(len(new)),
                np.zeros_like(new),
            )
        )

    def _number(
        self, probe: np.ndarray, candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = probe * len(self.tile.candidates.ids) + candidate
        first, pair_ids = factorize_slots(slots, self.tile.scratch)
        self._met.append(slots.take(first))
        self.tile.has_met[self._met[-1]] = True
        return first, pair_ids


class RowSearch(Search):
    """Top-k search with one list per probe row. All candidates with a positive score are eligible."""

    def __init__(
        self,
        tile: Tile,
        rows: slice,
        entries: np.ndarray,
        depth: np.ndarray,
        include_self: bool,
    ):
        super().__init__(
            tile,
            rows,
            entries,
            TopKLists(depth, tile.earlier_bar[tile.probes.first_entry[rows]]),
        )
        self._excluded = np.where(include_self, -1, tile.itself[rows])

    def reading_bars(self, entry: np.ndarray, suffix_start: np.ndarray) -> np.ndarray:
        return self.lists.bar[self.popular_row[entry]]

    def settle(
        self, pairs: CandidatePairs, match_to_pair: np.ndarray, matched: np.ndarray
    ) -> Iterator[None]:
        upper_bound = pairs.score + self.most_added(pairs.probe, pairs.other)
        upper_bound[pairs.other == self._excluded.take(pairs.probe)] = -np.inf
        batches = _iter_contender_batches(pairs.probe, upper_bound, self.lists)
        self.complete(pairs[next(batches)])
        yield
        self.complete(pairs[next(batches)])

    def offer(
        self,
        pairs: CandidatePairs,
        pair: np.ndarray,
        entry: np.ndarray,
        cell: np.ndarray,
    ) -> None:
        eligible = pairs[
            (pairs.score > 0) & (pairs.other != self._excluded.take(pairs.probe))
        ]
        self.lists.offer(
            eligible.probe, eligible.other, eligible.score, eligible.support
        )


class EntrySearch(Search):
    """Top-k search with one list per ``wanted`` entry. All other rows in its column are eligible, regardless of score.

    Such a row is matched in that column at the latest, so a list never requires scanning a more popular column.
    """

    def __init__(
        self,
        tile: Tile,
        rows: slice,
        entries: np.ndarray,
        wanted: np.ndarray,
        limit: int,
    ):
        cutoffs = np.where(wanted, tile.earlier_bar[entries], -NO_CUTOFF << 32)
        super().__init__(tile, rows, entries, TopKLists(wanted * limit, cutoffs))
        self._popular_lists = np.flatnonzero(
            tile.probes.column[entries] >= tile.first_popular
        )
        self._list_of_cell = self.by_row_and_column(
            np.where(wanted[self._popular_lists], self._popular_lists, -1), -1
        )

    def reading_bars(self, entry: np.ndarray, suffix_start: np.ndarray) -> np.ndarray:
        cutoffs, rank = np.unique(
            self.lists.bar[self._popular_lists], return_inverse=True
        )
        # Offset each row's ranks above the next row's, so that the reverse cumulative maximum resets for each row.
        row_offset = self.popular_row * -len(cutoffs)
        suffix_max = np.maximum.accumulate((rank + row_offset)[::-1])[::-1] - row_offset
        return cutoffs[
            np.maximum(
                rank[entry], suffix_max[suffix_start.clip(0)] * (suffix_start >= 0)
            )
        ]

    def settle(
        self, pairs: CandidatePairs, match_to_pair: np.ndarray, matched: np.ndarray
    ) -> Iterator[None]:
        upper_bound = pairs.score + self.most_added(pairs.probe, pairs.other)
        score = np.full(len(pairs.score), np.nan)
        upper_bound[pairs.other == self.tile.itself[self.rows].take(pairs.probe)] = (
            -np.inf
        )

        def ensure_scored(pair_ids: np.ndarray) -> None:
            unscored = pair_ids[np.isnan(score.take(pair_ids))]
            unscored = unscored.take(
                factorize_slots(unscored, np.empty(len(score), dtype=np.int32))[0]
            )
            score[unscored] = self.complete(pairs[unscored])

        def offer_matches(matches: np.ndarray) -> None:
            ensure_scored(pair_ids := match_to_pair.take(matches))
            values = self.tile.candidates.value.take(matched.take(matches))
            self.lists.offer(
                match_to_list.take(matches),
                pairs.other.take(pair_ids),
                score.take(pair_ids),
                values,
            )

        match_to_list = np.repeat(
            np.arange(len(self.entries)), self.tile.match_count[self.entries]
        )
        batches = _iter_contender_batches(
            match_to_list, upper_bound.take(match_to_pair), self.lists
        )
        offer_matches(next(batches))
        yield
        offer_matches(next(batches))
        min_scores = np.full(self.rows.stop - self.rows.start, np.inf)
        np.minimum.at(
            min_scores,
            self.popular_row,
            _min_score_for_cutoff(self.lists.bar[self._popular_lists]),
        )
        ensure_scored(np.flatnonzero(upper_bound >= min_scores.take(pairs.probe)))

    def offer(
        self,
        pairs: CandidatePairs,
        pair: np.ndarray,
        entry: np.ndarray,
        cell: np.ndarray,
    ) -> None:
        is_other = pairs.other != self.tile.itself[self.rows].take(pairs.probe)
        list_id = self._list_of_cell.take(cell)
        eligible = np.flatnonzero((list_id >= 0) & is_other.take(pair))
        pair = pair.take(eligible)
        entry = self.tile.theirs.entry.take(entry.take(eligible))
        values = self.tile.candidates.value.take(entry)
        self.lists.offer(
            list_id.take(eligible),
            pairs.other.take(pair),
            pairs.score.take(pair),
            values,
        )


class PairSearch(Search):
    """Threshold search that collects in ``found``, unranked, all pairs scoring at least a positive ``min_score``."""

    def __init__(self, tile: Tile, rows: slice, entries: np.ndarray, min_score: float):
        cutoffs = ranking_costs(
            np.full(rows.stop - rows.start, min(min_score, 1.0)),
            len(tile.candidates.ids),
        )
        super().__init__(
            tile,
            rows,
            entries,
            TopKLists(np.full(len(cutoffs), _ENTRIES_PER_STEP), cutoffs),
        )
        self._min_score, self.found = min_score, []

    def reading_bars(self, entry: np.ndarray, suffix_start: np.ndarray) -> np.ndarray:
        return self.lists.bar[self.popular_row[entry]]

    def settle(
        self, pairs: CandidatePairs, match_to_pair: np.ndarray, matched: np.ndarray
    ) -> Iterator[None]:
        self.complete(
            pairs[
                pairs.score + self.most_added(pairs.probe, pairs.other)
                >= _min_score_for_cutoff(self.lists.bar[0])
            ]
        )
        yield

    def offer(
        self,
        pairs: CandidatePairs,
        pair: np.ndarray,
        entry: np.ndarray,
        cell: np.ndarray,
    ) -> None:
        self.found.append(pairs[pairs.score >= self._min_score])


def list_pairs(
    tile: Tile, ascending: bool, min_score: float, one_triangle: bool
) -> Iterator[dict]:
    """Yield all pairs scoring at least a positive ``min_score``; with ``ascending``, only those where row < other.

    With ``one_triangle``, an off-diagonal tile also represents its transpose and emits pairs with the lower id first.
    """
    for rows, entries in tile.runs():
        search = PairSearch(tile, rows, entries, min_score)
        search.run()
        for pairs in search.found:
            row = tile.probes.ids[rows][pairs.probe]
            other = tile.candidates.ids[pairs.other]
            if one_triangle and tile.is_off_diagonal:
                row, other = np.minimum(row, other), np.maximum(row, other)
            mask = row < other if ascending else slice(None)
            support = pairs.support.astype(np.int64)
            yield {
                "row": row[mask],
                "other": other[mask],
                "support": support[mask],
                "score": pairs.score[mask],
            }


def list_nearest(tile: Tile, include_self: bool) -> Iterator[dict]:
    """Yield each probe row's top-k candidates among those with a positive score that beat its previous cutoff."""
    depth = tile.probes.row_field("depth")
    for rows, entries in tile.runs():
        indices, lengths, neighbours, score, support = RowSearch(
            tile, rows, entries, depth[rows], include_self
        ).run()
        lists = build_neighbour_lists(
            lengths,
            tile.candidates.ids[neighbours],
            score,
            support=support.astype(np.int64),
        )
        yield {
            "row": tile.probes.ids[rows][indices],
            "depth": depth[rows][indices],
            "lines": lists,
        }


def list_nearest_in_column(tile: Tile, limit: int) -> Iterator[dict]:
    """Yield, for each wanted entry, the top-k other rows with a value in its column that beat its previous cutoff."""
    probes = tile.probes
    wanted = tile.probes.field("wanted")
    for rows, entries in tile.runs():
        indices, lengths, neighbours, score, value = EntrySearch(
            tile, rows, entries, wanted[entries], limit
        ).run()
        indices = entries[indices]
        yield {
            "row": probes.ids[probes.row[indices]],
            "column": tile.column_ids[probes.column[indices]],
            "variant": np.zeros(len(indices), dtype=np.int32),
            "rated": probes.rated[indices],
            "lines": build_neighbour_lists(
                lengths, tile.candidates.ids[neighbours], score, value=value
            ),
        }


def _iter_contender_batches(
    list_id: np.ndarray, upper_bound: np.ndarray, lists: TopKLists
) -> Iterator[np.ndarray]:
    """Yield two batches of candidate indices: each list's top k by upper bound, then the rest that can still qualify.

    The candidates must be sorted by ``list_id``.
    """
    viable = np.flatnonzero(
        upper_bound >= _min_score_for_cutoff(lists.bar).take(list_id)
    )
    list_id = list_id.take(viable)
    upper_bound = upper_bound.take(viable)
    counts = np.diff(np.searchsorted(list_id, np.arange(len(lists.bar) + 1)))
    *_, top_k = top_k_per_segment(
        (upper_bound * -RANK_RESOLUTION).astype(np.int64), counts, lists.depth
    )
    yield viable.take(top_k)
    lists.tighten()
    upper_bound[top_k] = -np.inf
    yield viable.compress(upper_bound >= _min_score_for_cutoff(lists.bar).take(list_id))


def _fixed_point_prefix_sums(squares: np.ndarray) -> np.ndarray:
    """Return prefix sums from 0. They are unsigned and wrap on overflow, so differences stay exact at any length."""
    return np.cumulative_sum(
        np.ceil(squares / _SQUARE_UNIT).astype(np.uint64), include_initial=True
    )


def _min_score_for_cutoff(bar: np.ndarray) -> np.ndarray:
    """Return a value just below the lowest score that rounds to the cutoff's score."""
    return (-(bar >> 32) - 0.501) / RANK_RESOLUTION
