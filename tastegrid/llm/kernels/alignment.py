"""Word-level alignment around and between the anchors of a chain."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count, pairwise, product
from operator import ne
from typing import NamedTuple

import numpy as np

from tastegrid.llm.kernels.chains import Anchor


class Alignment(NamedTuple):
    """Words ``start`` to ``end`` of a document, aligned to a range of its source at a cost of ``edits``."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def longer(self) -> int:
        """The length of the longer side, in words."""
        return max(self.end - self.start, self.source_end - self.source_start)


class Extension(NamedTuple):
    """An alignment extension that adds ``words`` and ``source_words``, costs ``edits`` and ends on a match."""

    words: int
    source_words: int
    edits: int


def allowed_edits(n_words: float, min_identity: float) -> int:
    """Return the maximum number of edits allowed in a passage whose longer side has ``n_words`` words."""
    return math.floor(round(n_words * (1 - min_identity), 9))


def align(
    anchors: list[Anchor],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
    reach: int,
) -> Iterator[Alignment]:
    """Yield the passages along a chain that satisfy ``min_words`` and ``min_identity``.

    Gaps of any size are aligned exactly, and both ends are extended by up to ``reach`` words. Among the extensions
    that form a valid passage, the one maximizing matches minus edits is chosen. A chain with no valid passage is
    split at its highest-cost gap, so a poorly aligned segment cannot hide a good one.
    """
    gap_edits = [
        edit_distance(words[x + n : next_anchor.x], source[y + n : next_anchor.y])
        for (x, y, n), next_anchor in pairwise(anchors)
    ]

    def extend_alignment(core: Alignment) -> Iterator[Alignment]:
        texts = (words, core.start, core.end), (
            source,
            core.source_start,
            core.source_end,
        )
        before = [text[max(start - reach, 0) : start][::-1] for text, start, _ in texts]
        after = [text[end : end + reach] for text, _, end in texts]
        n_left = _common_prefix_length(*before)
        n_right = _common_prefix_length(*after)
        expanded = Alignment(
            *(
                bound
                for _, start, end in texts
                for bound in (start - n_left, end + n_right)
            ),
            core.edits,
        )
        # A core that is still too short may need gaps between its adjacent matches, so it cannot consume them greedily.
        if is_passage(expanded):
            core, before, after = (
                expanded,
                [side[n_left:] for side in before],
                [side[n_right:] for side in after],
            )
        max_lengths = _max_extension_lengths(
            core,
            [_count_missing_words(*sides) for sides in (before, after)],
            min_identity,
            is_passage(core),
        )
        edit_budget = (
            allowed_edits((core.longer + sum(max_lengths)) / min_identity, min_identity)
            - core.edits
        )
        sides = [
            (context[:length], source_context[: length + edit_budget])
            for (context, source_context), length in zip((before, after), max_lengths)
        ]
        candidates = (
            extensions(*side, edit_budget, only_gains=is_passage(core))
            for side in sides
        )
        words_needed = min_words - core.end + core.start
        words_per_edit = 1 / max(1 - min_identity, 0.5)
        for left, right in product(
            *(
                _prune_extensions(side, words_needed, words_per_edit)
                for side in candidates
            )
        ):
            doc_span = core.start - left.words, core.end + right.words
            source_span = (
                core.source_start - left.source_words,
                core.source_end + right.source_words,
            )
            yield Alignment(
                *doc_span, *source_span, left.edits + core.edits + right.edits
            )

    def is_passage(alignment: Alignment) -> bool:
        return (
            alignment.end - alignment.start >= min_words
            and alignment.edits <= allowed_edits(alignment.longer, min_identity)
        )

    pending = [(0, len(anchors) - 1)]
    while pending:
        first, last = pending.pop()
        (x, y, _), (last_x, last_y, length) = anchors[first], anchors[last]
        core = Alignment(
            x, last_x + length, y, last_y + length, sum(gap_edits[first:last])
        )
        passages = filter(is_passage, extend_alignment(core))
        if best := max(
            passages,
            key=lambda passage: (passage.longer - 2 * passage.edits, passage.longer),
            default=None,
        ):
            yield best
        elif first < last:
            worst_gap = max(range(first, last), key=gap_edits.__getitem__)
            pending += [(worst_gap + 1, last), (first, worst_gap)]


def edit_distance(
    left: Sequence[int], right: Sequence[int], limit: float = math.inf
) -> int:
    """Return the Levenshtein distance between two sequences, capped at ``limit`` + 1."""
    *_, (pos_deltas, neg_deltas) = _iter_distance_rows(
        left, _build_position_masks(right), len(right)
    )
    return min(len(left) + pos_deltas.bit_count() - neg_deltas.bit_count(), limit + 1)


def extensions(
    left: Sequence[int], right: Sequence[int], max_edits: int, only_gains: bool
) -> list[Extension]:
    """For each edit count, return the prefix alignments that extend furthest in either sequence.

    With ``only_gains``, alignments whose final segment has more edits than matches may be omitted.
    """
    position_masks = _build_position_masks(right)
    left = left[: _max_alignment_length(left, position_masks, max_edits, only_gains)]
    by_edits = defaultdict(list)
    min_score = 0 if only_gains else -2 * max_edits
    for length, (pos_deltas, neg_deltas) in enumerate(
        _iter_distance_rows(left, position_masks, len(right))
    ):
        # The furthest alignment can only end on the last word of a run of matches.
        next_matches = (
            position_masks.get(left[length], 0) >> 1 if length < len(left) else 0
        )
        end_mask = (
            position_masks.get(left[length - 1], 0) & ~next_matches if length else 0
        )
        end_mask = end_mask and end_mask & _band_mask(
            length, min(max_edits, length - min_score)
        )
        while end_mask:
            prefix_mask = end_mask ^ (end_mask - 1)
            end_mask = end_mask & (end_mask - 1)
            edits = (
                length
                + (pos_deltas & prefix_mask).bit_count()
                - (neg_deltas & prefix_mask).bit_count()
            )
            if (
                edits <= max_edits
                and max(length, source_length := prefix_mask.bit_length()) - 2 * edits
                >= min_score
            ):
                by_edits[edits].append(Extension(length, source_length, edits))
                min_score = (
                    max(min_score, min(length, source_length) - 2 * edits)
                    if only_gains
                    else min_score
                )
    furthest_in_source = (
        max(group, key=lambda extension: extension.source_words)
        for group in by_edits.values()
    )
    return sorted(
        {Extension(0, 0, 0), *map(max, by_edits.values()), *furthest_in_source}
    )


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(compress(count(), map(ne, left, right)), min(len(left), len(right)))


def _count_missing_words(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """For each prefix of ``left``, count the words missing from ``right``, respecting multiplicity."""
    remaining = Counter(right)
    is_missing = bytearray(len(left) + 1)
    for length, word in enumerate(left, 1):
        if n_remaining := remaining.get(word):
            remaining[word] = n_remaining - 1
        else:
            is_missing[length] = 1
    return np.cumsum(is_missing, dtype=np.int64)


def _max_extension_lengths(
    core: Alignment,
    missing_counts: list[np.ndarray],
    min_identity: float,
    only_gains: bool,
) -> list[int]:
    """Return the maximum extension length on each side of ``core``, counting every missing word as an edit."""
    margins = [
        (1 - min_identity) * np.arange(len(side)) - side for side in missing_counts
    ]
    core_margin = (1 - min_identity) * core.longer - core.edits + 1e-6
    lengths = []
    for side, margin, other_margin in zip(missing_counts, margins, margins[::-1]):
        is_eligible = 2 * side <= np.arange(len(side)) if only_gains else True
        lengths.append(
            int(
                np.flatnonzero(
                    is_eligible & (margin + other_margin.max() + core_margin >= 0)
                ).max(initial=0)
            )
        )
    return lengths


def _prune_extensions(
    candidates: list[Extension], words_needed: int, words_per_edit: float
) -> list[Extension]:
    """Drop extensions that add under ``words_per_edit`` words per extra edit and get no closer to ``words_needed``."""
    selected = []
    for words, source_words, edits in sorted(
        candidates, key=lambda extension: extension.edits
    ):
        alternatives = (
            extension
            for extension in reversed(selected)
            if extension.words >= min(words, words_needed)
        )
        if all(
            max(words - alt_words, source_words - alt_source_words)
            >= words_per_edit * (edits - alt_edits)
            for alt_words, alt_source_words, alt_edits in alternatives
        ):
            selected.append(Extension(words, source_words, edits))
    return selected


def _max_alignment_length(
    left: Sequence[int],
    position_masks: dict[int, int],
    max_edits: int,
    only_gains: bool,
) -> int:
    """Bound the number of words to align. A word missing from the other sequence is an edit in any alignment.

    Matches minus edits is at most the number of matching bigrams minus the number of edited bigrams.
    """
    max_length = 0
    n_missing = 0
    score_bound = 0
    expected_mask = 1
    for length, word in enumerate(left, 1):
        match_mask = position_masks.get(word, 0)
        n_missing = n_missing + (not match_mask)
        score_bound = (
            score_bound
            + bool(match_mask & expected_mask)
            - (not match_mask and not expected_mask)
        )
        if n_missing > max_edits:
            break
        max_length = (
            length
            if match_mask and (score_bound >= 0 or not only_gains)
            else max_length
        )
        expected_mask = match_mask << 1
    return max_length


def _build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _band_mask(length: int, width: int) -> int:
    return (1 << length + width) - (1 << max(length - 1 - width, 0))


def _iter_distance_rows(
    left: Sequence[int], position_masks: dict[int, int], width: int
) -> Iterator[tuple[int, int]]:
    """Yield edit distance matrix rows as bitmasks of +1 and -1 deltas, starting with the empty prefix of ``left``.

    This is the bit-parallel recurrence of Myers (1999).
    """
    full_mask = (1 << width) - 1
    pos_deltas, neg_deltas = full_mask, 0
    yield pos_deltas, neg_deltas
    for word in left:
        match_mask = position_masks.get(word, 0)
        zero_diagonal = (
            (((match_mask & pos_deltas) + pos_deltas) ^ pos_deltas)
            | match_mask
            | neg_deltas
        )
        pos_vertical = (neg_deltas | ~(zero_diagonal | pos_deltas)) << 1 | 1
        neg_vertical = (zero_diagonal & pos_deltas) << 1
        pos_deltas = (neg_vertical | ~(zero_diagonal | pos_vertical)) & full_mask
        neg_deltas = zero_diagonal & pos_vertical & full_mask
        yield pos_deltas, neg_deltas
