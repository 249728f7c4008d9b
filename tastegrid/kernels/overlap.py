"""Aggregate the shared entries of every pair of rows in a tile.

The cost is proportional to the number of entry pairs that share a column. If a measure requires two shared
entries, the less frequent column is enough to generate the pair (prefix filtering). With columns sorted by
frequency, each row's last entry is therefore *held back*: it generates no pairs and is only looked up for pairs
generated by other columns. A row with a single high-frequency column thus never joins on it, whichever it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tastegrid.functions.measures import Measure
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
)


class Tile:
    """The probe and candidate sides of a tile, indexed for pairwise comparison."""

    def __init__(
        self, table: pa.Table, measure: Measure, hubs: list[int], effort: Counter
    ):
        self.measure = measure
        self.hubs = hubs
        self.effort = effort
        self.holds_back = measure.min_support > 1
        # A fixed column order makes the sums deterministic; sorting by id also makes them symmetric.
        table = (
            sort_by_candidate_count(table)
            if self.holds_back
            else table.sort_by("column")
        )
        self.is_off_diagonal = is_off_diagonal(table)
        self.probes = probes = Entries(table["probes"], len(hubs))
        self.candidates = candidates = Entries(table["candidates"], len(hubs))
        self.itself = candidates.rows_of(probes.ids)

        # Per probe entry: its column and the range of matching candidate entries in the postings.
        self.wanted = probes.field("wanted")
        self.column = numbers(table["column"])[probes.column]
        self.on_hub = np.isin(self.column, hubs)
        self.match_start = segment_starts(candidates.per_column)[probes.column]
        self.match_count = candidates.per_column[probes.column]
        #: Unrated entries that skip the column scan because a lookup for each of their row's pairs is cheaper.
        self.looked_up = np.zeros_like(self.wanted)
        if self.holds_back:
            self._hold_back()

    @cached_property
    def depth(self) -> np.ndarray:
        """The neighbour list length for each probe row."""
        return self.probes.row_field("depth")

    @cached_property
    def norms(self) -> tuple[np.ndarray, np.ndarray]:
        """The norms of the probe rows and of the candidate rows."""
        return self.probes.row_field("norm"), self.candidates.row_field("norm")

    def runs(self) -> Iterator[ProbeBatch]:
        """Score all probe rows against the candidates, yielding one batch at a time."""
        scratch = allocate_scratch_slots(len(self.candidates.ids))
        for rows, entries in iter_probe_batches(
            self.probes, self.match_count, len(scratch) // len(self.candidates.ids)
        ):
            yield ProbeBatch(self, rows, entries, scratch)

    def _hold_back(self) -> None:
        probes, candidates = self.probes, self.candidates
        self.own_last, self.their_last = _find_last_rated_entries(
            probes
        ), _find_last_rated_entries(candidates)
        is_last = np.zeros(len(candidates.row), dtype=bool)
        is_last[self.their_last] = True
        self.postings = np.argsort(2 * candidates.column + is_last, kind="stable")

        prefix_counts = np.bincount(
            candidates.column[~is_last], minlength=len(candidates.per_column)
        )[probes.column]
        prefix_counts *= probes.rated & (
            np.arange(len(prefix_counts)) != self.own_last[probes.row]
        )
        self.looked_up = ~probes.rated & (
            self.match_count > np.bincount(probes.row, prefix_counts)[probes.row]
        )
        self.match_count = np.where(
            probes.rated | self.looked_up, prefix_counts, self.match_count
        )


class ProbeBatch:
    """Scores for a batch of consecutive probe rows against every candidate matched by one of their entries.

    A *match* is a probe entry and a candidate entry in the same column. ``probe``, ``other``,
    ``support`` and ``scores`` have one element per pair of rows, grouped by probe row.
    """

    def __init__(
        self, tile: Tile, rows: slice, entries: np.ndarray, scratch: np.ndarray
    ):
        self.tile = tile
        self.rows = rows
        self.entries = entries
        self.match_count = tile.match_count[entries]
        self.matched = expand_ranges(tile.match_start[entries], self.match_count)
        if tile.holds_back:
            self.matched = tile.postings.take(self.matched)
        self._number_pairs(scratch)
        self.held_back = (
            self._held_back_matches() if tile.holds_back else (self.other[:0],) * 3
        )
        self.support, *sums = self._add_up()
        self.scores = tile.measure.scores(self.support, sums)
        visits = len(self.matched)
        tile.effort.update(
            visits=visits,
            products=visits + len(self.held_back[0]),
            pairs=len(self.other),
        )

    def is_distinct(self) -> np.ndarray:
        """Return a mask that excludes self-pairs."""
        return self.other != self._per_pair(self.tile.itself)

    def best_pairs(
        self, score: np.ndarray, eligible: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the probe rows with ``eligible`` pairs, their neighbour list lengths, and their top-ranked pairs."""
        pairs = np.flatnonzero(eligible)
        costs = ranking_costs(score.take(pairs), self.other.take(pairs))
        rows, lengths, top_indices = top_k_per_segment(
            costs, self._count_per_row(pairs), depth
        )
        return rows + self.rows.start, lengths, pairs[top_indices]

    def contenders(self, eligible: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the ``eligible`` pairs whose candidate has a value in the column of a requested entry.

        Returns the pair count for each entry in the batch, then the pairs and candidate values grouped by entry.
        """
        tile = self.tile
        probes = self.tile.probes
        positions = np.arange(len(self.entries))
        is_requested = tile.wanted[self.entries]
        hits = np.flatnonzero(
            np.repeat(is_requested, self.match_count)
            & eligible.take(self.pair_of_match)
        )
        parts = [
            (
                np.repeat(positions, self.match_count).take(hits),
                self.pair_of_match.take(hits),
                self.matched.take(hits),
            )
        ]

        pair, probe_entry, other_entry = self.held_back
        mask = tile.wanted.take(probe_entry) & eligible.take(pair)
        sorter = np.argsort(self.entries)
        parts.append(
            (
                sorter.take(np.searchsorted(self.entries[sorter], probe_entry[mask])),
                pair[mask],
                other_entry[mask],
            )
        )

        lookups = positions[tile.looked_up[self.entries]]
        pairs = np.flatnonzero(eligible)
        counts = self._count_per_row(pairs)
        row = probes.row[self.entries[lookups]] - self.rows.start
        position = np.repeat(lookups, counts[row])
        pair = pairs[expand_ranges(segment_starts(counts)[row], counts[row])]
        other_entry = tile.candidates.find(
            self.other.take(pair), probes.column[self.entries].take(position)
        )
        parts.append(
            (
                position[other_entry >= 0],
                pair[other_entry >= 0],
                other_entry[other_entry >= 0],
            )
        )

        position, pair, other_entry = map(np.concatenate, zip(*parts))
        order = argsort_group_ids(position, len(positions))
        return (
            np.bincount(position, minlength=len(positions)),
            pair[order],
            tile.candidates.value.take(other_entry[order]),
        )

    def lines(
        self,
        lengths: np.ndarray,
        pairs: np.ndarray,
        score: np.ndarray,
        **extra_fields: np.ndarray,
    ) -> pa.Array:
        """Build ranked neighbour lists from ``pairs``."""
        return build_neighbour_lists(
            lengths,
            self.tile.candidates.ids[self.other[pairs]],
            score[pairs],
            **extra_fields,
        )

    def _number_pairs(self, scratch: np.ndarray) -> None:
        candidates = self.tile.candidates
        row = self.tile.probes.row[self.entries] - self.rows.start
        other = candidates.row.take(self.matched)
        slots = np.repeat(row * len(candidates.ids), self.match_count)
        slots += other
        first_match, self.pair_of_match = factorize_slots(slots, scratch)
        self.other = other.take(first_match)
        row_ends = np.cumsum(np.bincount(row, self.match_count)).astype(np.intp)
        self._pairs_per_row = np.diff(np.searchsorted(first_match, row_ends), prepend=0)
        self.probe = np.repeat(
            np.arange(self.rows.start, self.rows.stop), self._pairs_per_row
        )

    def _held_back_matches(self) -> tuple[np.ndarray, ...]:
        """Return the pairs that share a held-back column, with their probe and candidate entries in it.

        Only the less frequent of the two rows' last columns can be shared.
        """
        probes = self.tile.probes
        candidates = self.tile.candidates
        probe_entry = self._per_pair(self.tile.own_last)
        other_entry = self.tile.their_last.take(self.other)
        probe_column = probes.column.take(probe_entry)
        other_column = candidates.column.take(other_entry)
        probe_rarer = np.flatnonzero(probe_column < other_column)
        other_rarer = np.flatnonzero(probe_column > other_column)
        other_entry[probe_rarer] = candidates.find(
            self.other.take(probe_rarer), probe_column.take(probe_rarer)
        )
        probe_entry[other_rarer] = probes.find(
            self.probe.take(other_rarer), other_column.take(other_rarer)
        )
        pairs = np.flatnonzero(
            (probe_entry >= 0) & (other_entry >= 0) & probes.rated.take(probe_entry)
        )
        return pairs, probe_entry.take(pairs), other_entry.take(pairs)

    def _add_up(self) -> list[np.ndarray]:
        """Return each pair's support, followed by the measure's sums."""
        tile = self.tile
        probes = self.tile.probes
        candidates = self.tile.candidates
        # Unrated entries and hub entries only generate pairs; their terms go to an extra bin that is discarded.
        is_excluded = ~probes.rated[self.entries] | tile.on_hub[self.entries]
        pair_count = len(self.other)

        def sum_terms(
            bins: np.ndarray, probe_weight: np.ndarray, other_entry: np.ndarray
        ) -> list[np.ndarray]:
            terms = tile.measure.terms(
                probe_weight, candidates.weight.take(other_entry)
            )
            return [
                np.bincount(bins, term, pair_count)[:pair_count]
                for term in (None, *terms)
            ]

        bins = np.where(
            np.repeat(is_excluded, self.match_count), pair_count, self.pair_of_match
        )
        totals = sum_terms(
            bins, np.repeat(probes.weight[self.entries], self.match_count), self.matched
        )
        if tile.holds_back:
            pairs, probe_entry, other_entry = self.held_back
            totals = list(
                map(
                    np.add,
                    totals,
                    sum_terms(pairs, probes.weight.take(probe_entry), other_entry),
                )
            )
        for hub in range(len(tile.hubs)):
            both_rated = self._per_pair(probes.rated_hub[hub]) & candidates.rated_hub[
                hub
            ].take(self.other)
            other_weight = candidates.hub_weight[hub].take(self.other)
            terms = tile.measure.terms(
                self._per_pair(probes.hub_weight[hub]), other_weight
            )
            totals[0] += both_rated
            for total, term in zip(totals[1:], terms):
                total += term * both_rated
        return totals

    def _count_per_row(self, pairs: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(pairs, np.cumsum(self._pairs_per_row)), prepend=0
        )

    def _per_pair(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values[self.rows], self._pairs_per_row)


def _find_last_rated_entries(entries: Entries) -> np.ndarray:
    """Return each row's last rated entry in column order, or its first entry if none is rated."""
    last_entry = entries.first_entry.copy()
    np.maximum.at(last_entry, entries.row[entries.rated], np.flatnonzero(entries.rated))
    return last_entry


def list_pairs(
    run: ProbeBatch, ascending: bool, min_score: float, one_triangle: bool
) -> Iterator[dict]:
    """Yield the pairs that meet the support and score thresholds; with ``ascending``, only where ``row < other``.

    With ``one_triangle``, an off-diagonal tile also covers its transpose, so pairs are reordered lower id first.
    """
    tile, score = run.tile, run.scores[0]
    row, other = tile.probes.ids[run.probe], tile.candidates.ids[run.other]
    norms = (
        (tile.norms[0][run.probe], tile.norms[1][run.other])
        if tile.measure.with_norms
        else ()
    )
    if one_triangle and tile.is_off_diagonal:
        score = np.where(row < other, score, tile.measure.mirror_sign * score)
        norms = [
            np.where(row < other, norm, other_norm)
            for norm, other_norm in zip(norms, norms[::-1])
        ]
        row, other = np.minimum(row, other), np.maximum(row, other)
    mask = (
        (run.support >= tile.measure.min_support)
        & (score >= min_score)
        & (row < other if ascending else True)
    )
    pairs = {
        "row": row[mask],
        "other": other[mask],
        "support": run.support[mask],
        "score": score[mask],
    }
    yield pairs | {
        name: norm[mask] for name, norm in zip(("norm", "other_norm"), norms)
    }


def list_nearest(run: ProbeBatch, include_self: bool) -> Iterator[dict]:
    """Yield each probe row's nearest neighbours among the candidates with a positive score."""
    score = run.scores[0]
    eligible = (score > run.tile.measure.zero) & (include_self or run.is_distinct())
    rows, lengths, pairs = run.best_pairs(score, eligible, run.tile.depth[run.rows])
    neighbour_lists = run.lines(lengths, pairs, score, support=run.support[pairs])
    yield {
        "row": run.tile.probes.ids[rows],
        "depth": run.tile.depth[rows],
        "lines": neighbour_lists,
    }


def list_nearest_in_column(
    run: ProbeBatch, limit: int, min_score: float
) -> Iterator[dict]:
    """For each requested entry and score variant, yield the top-scoring other rows with a value in its column."""
    probes = run.tile.probes
    is_distinct = run.is_distinct()
    for variant, score in enumerate(run.scores):
        pairs_per_entry, pairs, values = run.contenders(
            is_distinct & (score > min_score)
        )
        costs = ranking_costs(score.take(pairs), run.other.take(pairs))
        positions, lengths, top_indices = top_k_per_segment(
            costs, pairs_per_entry, limit
        )
        entries = run.entries[positions]
        yield {
            "row": probes.ids[probes.row[entries]],
            "column": run.tile.column[entries],
            "variant": np.full(len(entries), variant, dtype=np.int32),
            "rated": probes.rated[entries],
            "lines": run.lines(
                lengths, pairs[top_indices], score, value=values[top_indices]
            ),
        }


def total_in_column(run: ProbeBatch) -> Iterator[dict]:
    """For each requested entry, sum the scores of the rows in its column that overlap with its own row.

    Hub entries receive only the correction that the other columns make to the hub-only mean differences.
    """
    probes = run.tile.probes
    candidates = run.tile.candidates
    starts = segment_starts(run.match_count)
    is_requested = run.tile.wanted[run.entries]
    entries = run.entries[is_requested]
    yield {
        "row": probes.ids[probes.row[entries]],
        "column": run.tile.column[entries],
        "score_sum": np.add.reduceat(run.scores[0].take(run.pair_of_match), starts)[
            is_requested
        ],
        "score_count": np.add.reduceat(
            (run.support > 0).take(run.pair_of_match), starts, dtype=np.int64
        )[is_requested],
    }
    if not run.tile.hubs:
        return
    hub_diffs = probes.hub_value[:, run.probe] - candidates.hub_value[:, run.other]
    hub_support = np.isfinite(hub_diffs).sum(axis=0)
    deltas = run.scores[0] - np.nansum(hub_diffs, axis=0) / np.maximum(
        hub_support, 1
    ), (run.support > 0) & (hub_support == 0)
    for hub, column in enumerate(run.tile.hubs):
        rows = np.flatnonzero(probes.row_field("hubs_wanted", run.rows) >> hub & 1)
        in_column = candidates.rated_hub[hub].take(run.other)
        total, count = (
            np.bincount(run.probe - run.rows.start, delta * in_column)[rows]
            for delta in deltas
        )
        ids = probes.ids[run.rows][rows]
        yield {
            "row": ids,
            "column": np.full_like(ids, column),
            "score_sum": total,
            "score_count": count.astype(int),
        }
