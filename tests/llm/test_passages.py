"""Tests that chaining and alignment detect verbatim and edited passages without matching unrelated text."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.jobs import read_table, repeated_passages
from tastegrid.llm.kernels.alignment import Alignment, align, edit_distance, extensions
from tastegrid.llm.kernels.chains import Anchor, chain_anchors
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.surroundings import (
    MIN_WORD_HASH,
    CellSearch,
    ContextConstraints,
)
from tastegrid.llm.passages import PassageSearch
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
    words,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        previous, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    previous[j] + (left_token != right_token),
                    previous[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_covered_words(target: list[str], source: list[str]) -> set[int]:
    """Return ``target`` positions in spans of 50+ words aligning to ``source`` at identity >= 0.8 with matching ends."""
    match_matrix = np.equal.outer(np.array(target), np.array(source))
    covered = set()
    for start, source_start in np.argwhere(match_matrix):
        lengths = np.arange(len(source) - source_start + 1)
        row = lengths
        for length, matches in enumerate(match_matrix[start:, source_start:], 1):
            diagonal = row[:-1] + ~matches
            row = np.append(length, np.minimum(diagonal, row[1:] + 1))
            row = np.minimum.accumulate(row - lengths) + lengths
            if (
                length >= 50
                and (matches & (5 * diagonal <= np.maximum(length, lengths[1:]))).any()
            ):
                covered.update(range(start, start + length))
    return covered


def covered_words(rows, doc_id: int) -> set[int]:
    return {
        pos for row in rows if row.doc_id == doc_id for pos in range(row.start, row.end)
    }


def assert_covers_verbatim_repeats(texts, rows, window):
    first_doc_ids = {}
    for doc_id, text in sorted(texts.items()):
        tokens = (text or "").encode().lower().split()
        covered = covered_words(rows, doc_id)
        for start in range(len(tokens) - window + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(tokens[start : start + window])), doc_id
                )
                < doc_id
            ):
                assert covered.issuperset(range(start, start + window)), (doc_id, start)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 12),
)
def test_edit_distance(left, right, limit):
    assert edit_distance(left, right, limit) == min(
        reference_edit_distance(left, right), limit + 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=10),
    st.lists(st.integers(0, 3), max_size=10),
    st.integers(0, 8),
)
def test_extensions_match_reference_edit_distance(left, right, max_edits):
    ends = [
        (i + 1, j + 1)
        for i, x in enumerate(left)
        for j, y in enumerate(right)
        if x == y
    ]
    expected = {
        (i, j, edits)
        for i, j in [(0, 0), *ends]
        if (edits := reference_edit_distance(left[:i], right[:j])) <= max_edits
    }
    actual = extensions(left, right, max_edits, only_gains=False)
    assert expected.issuperset(actual)
    assert all(
        any(ext.words >= n_words and ext.edits <= edits for ext in actual)
        for n_words, _, edits in expected
    )

    def get_best_gain(candidates):
        return max(
            (max(lengths) - 2 * edits, max(lengths)) for *lengths, edits in candidates
        )

    assert get_best_gain(
        extensions(left, right, max_edits, only_gains=True)
    ) == get_best_gain(expected)


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
def test_best_chain_matches_quadratic_recurrence(anchors):
    def gap_cost(before, after):
        gaps = after.x - before.x - before.length, after.y - before.y - before.length
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    scores = {}
    for anchor in sorted(anchors):
        scores[anchor] = anchor.length + max(
            [0, *(score - gap_cost(before, anchor) for before, score in scores.items())]
        )
    best, *others = chain_anchors(list(anchors), 0.25, max_gap=100)
    assert sum(anchor.length for anchor in best) - sum(
        map(gap_cost, best, best[1:])
    ) == max(scores.values())
    assert sorted(anchor for chain in (best, *others) for anchor in chain) == sorted(
        anchors
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    source = words(rng, 2000)
    boilerplate = random_text(rng, 60)
    fragmented = words(rng, 80)
    edited = source[300:500]
    for pos in range(190, 5, -14):
        edited[pos : pos + 1] = words(rng, pos % 3, "fr")

    def pad_text(*parts):
        return " ".join(
            [random_text(rng, 40, "de"), *parts, random_text(rng, 40, "de")]
        )

    return {
        1: " ".join(source),
        2: pad_text(*source[100:160]).upper(),
        3: pad_text(*edited),
        4: pad_text(*source[900:1000], random_text(rng, 70, "fr"), *source[600:700]),
        5: pad_text(*source[1200:1240]),
        6: random_text(rng, 200_000),
        7: None,
        8: "",
        9: "spam " * 400,
        10: "spam " * 900,
        **{
            20 + start: pad_text(*fragmented[start : start + 12])
            for start in range(0, 80, 4)
        },
        200: pad_text(*fragmented),
        201: pad_text(*fragmented),
        **{
            doc_id: pad_text(f"before{doc_id}", boilerplate, f"after{doc_id}")
            for doc_id in range(300, 400)
        },
    }


def test_finds_injected_passages_regardless_of_partitioning(spark, texts):
    docs_df = documents(spark, [*texts.items(), (None, texts[1]), (3, texts[3])])
    rows = sorted(PassageSearch().find(docs_df).collect())
    matches = [
        (row.doc_id, row.source_doc_id, row.start, row.source_start, row.source_end)
        for row in rows
    ]
    assert matches[:4] == [
        (2, 1, 40, 100, 160),
        (3, 1, 40, 300, 500),
        (4, 1, 40, 900, 1000),
        (4, 1, 210, 600, 700),
    ]
    expected_links = {
        (10, 9),
        (201, 200),
        *((doc_id, 300) for doc_id in range(301, 400)),
    }
    assert {match[:2] for match in matches[4:]} == expected_links
    assert_covers_verbatim_repeats(texts, rows, 50)
    assert sum(row.doc_id == 10 for row in rows) <= 900 / 50
    for row in rows[:4]:
        target, source = (
            texts[doc_id].lower().split() for doc_id in (row.doc_id, row.source_doc_id)
        )
        assert row.edits == reference_edit_distance(
            target[row.start : row.end], source[row.source_start : row.source_end]
        )
    assert sorted(PassageSearch().find(docs_df.repartition(7)).collect()) == rows


def test_finds_min_length_passages_when_their_phrases_occur_earlier(spark):
    rng = random.Random(11)
    passages = [words(rng, 50) for _ in range(30)]
    phrases = [
        " ".join(passage[start : start + 8])
        for passage in passages
        for start in range(0, 50, 3)
    ]
    padded = [
        " ".join([*words(rng, 9, lang), *passage, lang])
        for lang in ("de", "fr")
        for passage in passages
    ]
    rows = PassageSearch().find(documents(spark, phrases + padded)).collect()
    expected = [
        (source_id + 30, source_id, 9, 59)
        for source_id in range(len(phrases), len(phrases) + 30)
    ]
    assert (
        sorted((row.doc_id, row.source_doc_id, row.start, row.end) for row in rows)
        == expected
    )


@pytest.mark.parametrize("in_the_source", [False, True])
def test_finds_min_length_passages_when_all_but_one_word_occur_earlier(
    spark, in_the_source
):
    rng, texts = random.Random(13), []
    for _ in range(20):
        passage = words(rng, 50)
        fragments = [
            *passage[:-1],
            *words(rng, 120, "fr"),
            *passage[1:],
            *words(rng, 120, "fr"),
        ]
        first, second = (
            ([], fragments + passage) if in_the_source else (fragments, passage)
        )
        texts += map(
            " ".join,
            [first, second, [*words(rng, 9, "de"), *passage, *words(rng, 9, "de")]],
        )
    rows = PassageSearch().find(documents(spark, texts)).collect()
    expected = [
        (source_id + 1, source_id, 9, 59, 0) for source_id in range(1, len(texts), 3)
    ]
    assert (
        sorted(
            (row.doc_id, row.source_doc_id, row.start, row.end, row.edits)
            for row in rows
        )
        == expected
    )


def test_finds_all_verbatim_repeats_across_successive_edits(spark):
    rng = random.Random(14)
    versions = [words(rng, 130)]
    for _ in range(400):
        version = list(rng.choice(versions))
        version[rng.randrange(len(version))] = words(rng, 1, "fr")[0]
        versions.append(version)
    starts = [rng.randrange(80) for _ in versions]
    texts = {
        doc_id: " ".join(versions[doc_id][start : start + 51])
        for doc_id, start in enumerate(starts)
    }
    assert_covers_verbatim_repeats(
        texts, PassageSearch().find(documents(spark, list(texts.items()))).collect(), 50
    )


def test_extends_exact_match_through_surrounding_edits(spark):
    rng = random.Random(12)
    source = words(rng, 100)
    edit_positions = {*range(5, 41, 5), *range(60, 91, 5)}
    copy = [
        f"{word}x" if pos in edit_positions else word for pos, word in enumerate(source)
    ]
    (row,) = (
        PassageSearch()
        .find(documents(spark, [" ".join(source), " ".join(copy)]))
        .collect()
    )
    assert (row.start, row.end, row.edits) == (0, 100, 15)


def test_finds_edited_passages_when_all_seeds_occur_earlier(spark):
    rng = random.Random(15)
    passages = [words(rng, 60) for _ in range(10)]
    phrases = [
        " ".join(passage[start : start + 5])
        for passage in passages
        for start in range(56)
    ]
    copies = [
        [f"{word}x" if pos % 10 == 5 else word for pos, word in enumerate(passage)]
        for passage in passages
    ]
    docs_df = documents(spark, phrases + [" ".join(text) for text in passages + copies])
    expected = [
        (source_id + 10, source_id, 0, 60, 6)
        for source_id in range(len(phrases), len(phrases) + 10)
    ]
    for search in (PassageSearch(), PassageSearch(piece_seeds=2)):
        rows = search.find(docs_df).collect()
        assert (
            sorted(
                (row.doc_id, row.source_doc_id, row.start, row.end, row.edits)
                for row in rows
            )
            == expected
        )


def test_finds_passages_with_up_to_20_percent_of_words_edited(spark):
    rng, texts, expected = random.Random(16), [], {}
    cases = [
        (size, range(step - 2, size - 1, step))
        for size in (50, 60, 400)
        for step in (5, 6, 7)
    ] * 3
    cases += [
        (size, rng.sample(range(1, size - 1), size // 5))
        for size in (50, 60)
        for _ in range(60)
    ]
    for case_id, (size, edit_positions) in enumerate(cases):
        # Synthetic edits to the source: substitutions, deletions, or a random mix of both with insertions.
        copy = words(rng, size)
        source = list(copy)
        for pos in sorted(edit_positions, reverse=True):
            edit_options = [[f"{copy[pos]}x"], [], [copy[pos], "extra"]]
            source[pos : pos + 1] = [*edit_options[:2], rng.choice(edit_options)][
                (case_id + case_id // 9) % 3
            ]
        texts += [
            " ".join(source),
            " ".join([*words(rng, 9, "de"), *copy, *words(rng, 9, "de")]),
        ]
        expected[len(texts) - 1] = size
    rows = PassageSearch().find(documents(spark, texts)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in rows} == {
        (doc_id, doc_id - 1) for doc_id in expected
    }
    for row in rows:
        target, source = (
            texts[doc_id].split() for doc_id in (row.doc_id, row.source_doc_id)
        )
        assert row.end - row.start >= 50 and row.identity >= 0.8
        assert row.edits >= reference_edit_distance(
            target[row.start : row.end], source[row.source_start : row.source_end]
        )
    for doc_id, size in expected.items():
        covered = covered_words(rows, doc_id)
        assert covered <= set(range(9, 9 + size)) and len(covered) >= max(size - 10, 50)


def test_coverage_matches_brute_force_with_long_gaps_and_overlaps(spark):
    rng = random.Random(18)
    word_ids = itertools.count()
    cases = []

    def make_words(count: int) -> list[str]:
        return [f"w{next(word_ids)}" for _ in range(count)]

    def replace_words(text: list[str], positions) -> list[str]:
        return [
            make_words(1)[0] if pos in positions else word
            for pos, word in enumerate(text)
        ]

    # Synthetic copies: two halves around a replaced, deleted or inserted block, sometimes one word over the edit budget.
    for half, gap in [(49, 20), (49, 21), (45, 22), (45, 23), (49, 24), (130, 60)]:
        source = make_words(2 * half + gap)
        for middle in (
            make_words(gap),
            [],
            source[half : half + gap] + make_words(gap),
        ):
            cases.append([source, source[:half] + middle + source[half + gap :]])
    # A passage's first 40 words overlap the end of another, and the rest has no intact seed. Test both source orders.
    for step, order in itertools.product((1, -1), repeat=2):
        passage, prefix = make_words(61), make_words(30)
        copy = prefix + replace_words(passage, range(40, 61, 3))
        cases.append(
            [
                text[::step]
                for text in [*[prefix + passage[:40], passage][::order], copy]
            ]
        )
    # Halves that occur separately earlier; a long match that compensates for a long tail without seeds; random edits.
    source = make_words(119)
    long_text = make_words(500)
    cases.append(
        [source[:49], source[70:], source, replace_words(source, range(49, 70))]
    )
    cases.append([long_text, replace_words(long_text, range(200, 500, 4))])
    cases += [
        [text, replace_words(text, rng.sample(range(9, 61), 14))]
        for text in map(make_words, [70] * 6)
    ]

    texts, expected = [], []
    for case_id, case_texts in enumerate(cases):
        case_texts = [
            [f"{word}-{case_id}" for word in make_words(7) + text + make_words(7)]
            for text in case_texts
        ]
        for i, text in enumerate(case_texts):
            texts.append(" ".join(text))
            expected.append(
                set().union(
                    *[
                        reference_covered_words(text, earlier)
                        for earlier in case_texts[:i]
                    ]
                )
            )
    rows = PassageSearch().find(documents(spark, texts)).collect()
    assert [covered_words(rows, doc_id) for doc_id in range(len(texts))] == expected


def test_matches_repeated_word_runs_at_any_offset(spark):
    # Synthetic repetitive text. Each repeated word first occurs in a document that is too short to be a source.
    cases = [
        ("x " * 44 + "p q r s t end", "a " + "x " * 45 + "b c d e end f", range(1, 51)),
        (
            "x " * 48,
            "a " + "x " * 20 + "b " + "x " * 20 + "c " + "x " * 10 + "d",
            range(1, 53),
        ),
        ("top p q " + "x " * 90, "top a b " + "x " * 47 + "c", range(50)),
        ("x " * 90 + "p", "a b c " + "x " * 45 + "d e f", ()),
        ("p " + "x " * 39, "x " * 70, ()),
    ]
    texts, expected = [], []
    for case_id, (source, copy, covered) in enumerate(cases):
        texts += [
            " ".join(f"{word}{case_id}" for word in text.split())
            for text in ("x " * 4, source, copy)
        ]
        expected += [set(), set(), set(covered)]
    rows = PassageSearch().find(documents(spark, texts)).collect()
    assert [covered_words(rows, doc_id) for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize(
    ("line", "step", "share"), [(12, 4, 0.001), (20, 3, 0.02), (30, 2, 0.5)]
)
def test_prefilter_skips_most_alignments_for_documents_sharing_a_line(
    monkeypatch, line, step, share
):
    # Synthetic Zipf-distributed words around a shared line. The last text continues like text 7, with ten substitutions.
    around = ContextConstraints(50, 0.8)
    n_docs = 400
    aligned = []
    hashes = (
        np.exp(np.random.default_rng(19).uniform(0, 12, (n_docs, around.width))).astype(
            np.uint32
        )
        + MIN_WORD_HASH
    )
    low = around.reach
    high = around.reach + line
    seed_mask = 2 ** (line - 3) - 1
    hashes[:, low:high], hashes[-1, high : low + 50] = (
        hashes[0, low:high],
        hashes[7, high : low + 50],
    )
    hashes[-1, high : low + 50 : step] = 2**30
    shared_fields = dict(
        cell=1, low=low, high=high, holds=seed_mask, probes=seed_mask, border=0, slack=0
    )
    records = Records(
        **{name: np.full(n_docs, value) for name, value in shared_fields.items()}
    )
    records.doc_id = records.row = np.arange(n_docs)
    search = CellSearch(around, records, hashes)
    all_rows_mask = np.ones(n_docs, dtype=bool)
    original_matching = search._matching
    monkeypatch.setattr(
        search,
        "_matching",
        lambda targets, *args: aligned.extend(targets)
        or original_matching(targets, *args),
    )
    assert [match[:2] for match in search.sources(all_rows_mask, all_rows_mask)] == [
        (n_docs - 1, 7)
    ]
    assert len(aligned) < share * n_docs * (n_docs - 1) / 2


def test_peak_memory_is_bounded_when_many_documents_share_a_line():
    # Synthetic Zipf-distributed words around a shared line. The last text is a copy of text 7.
    around = ContextConstraints(50, 0.8)
    n_docs = 12_000
    hashes = (
        np.exp(np.random.default_rng(19).uniform(0, 12, (n_docs, around.width))).astype(
            np.uint32
        )
        + MIN_WORD_HASH
    )
    low, high = around.reach, around.reach + 12
    hashes[:, low:high] = hashes[0, low:high]
    hashes[-1] = hashes[7]
    shared_fields = dict(
        cell=1, low=low, high=high, holds=2**9 - 1, probes=2**9 - 1, border=0, slack=0
    )
    records = Records(
        **{name: np.full(n_docs, value) for name, value in shared_fields.items()}
    )
    records.doc_id = records.row = np.arange(n_docs)
    all_rows_mask = np.ones(n_docs, dtype=bool)
    tracemalloc.start()
    try:
        matches = sorted(
            pair[:2]
            for pair in CellSearch(around, records, hashes).sources(
                all_rows_mask, all_rows_mask
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == [(n_docs - 1, 7)]
    assert peak_bytes < 12 * hashes.nbytes


def make_edited_pairs(
    around: ContextConstraints, n_pairs: int, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Generate pairs for ``are_matches``. Each side is a copy with its own edit rate and may be truncated."""
    rng = np.random.default_rng(23)
    target, noise = rng.integers(
        MIN_WORD_HASH,
        MIN_WORD_HASH + vocab_size,
        (2, 2, n_pairs, around.reach),
        dtype=np.uint32,
    )
    edit_rates = rng.uniform(0, 1 - around.min_identity, (2, n_pairs, 1))
    replaced, skipped, repeated = rng.random((3, *target.shape)) < edit_rates
    positions = (np.cumsum(1 + skipped.astype(int) - repeated, axis=-1) - 1).clip(
        0, around.reach - 1
    )
    source = np.where(replaced, noise, np.take_along_axis(target, positions, axis=-1))
    in_bounds = np.arange(around.reach) < rng.integers(
        0, 2 * around.reach, (2, 2, n_pairs, 1)
    )
    core_lengths = rng.integers(around.seed_words, around.min_words, n_pairs)
    return (
        target * in_bounds[0],
        source * in_bounds[1],
        core_lengths,
        rng.integers(-30, 12, (2, n_pairs)).clip(-1),
    )


@pytest.mark.parametrize("vocabulary", [3, 2**31])
@pytest.mark.parametrize(
    "around",
    [
        ContextConstraints(50, 0.8),
        ContextConstraints(20, 0.55),
        ContextConstraints(12, 0.9),
    ],
    ids=str,
)
def test_subsequence_bound_has_no_false_negatives(around, vocabulary):
    pairs = make_edited_pairs(around, 3000, vocabulary)
    aligned = around.aligned_verdicts(*pairs)
    assert 0.1 < aligned.mean() < 0.99
    assert around.are_matches(*pairs).tolist() == aligned.tolist()


def test_subsequence_bound_rejects_nearly_all_pairs_that_share_only_a_line():
    around = ContextConstraints(50, 0.8)
    n_pairs = 2000
    ranks = np.exp(
        np.random.default_rng(29).uniform(0, 12, (2, 2, n_pairs, around.reach))
    )
    target, source = ranks.astype(np.uint32) + MIN_WORD_HASH
    assert (
        around.may_match(
            target, source, np.full(n_pairs, 30), np.full((2, n_pairs), -1)
        ).mean()
        < 0.01
    )


def test_aligns_short_repeated_word_run_with_gaps_to_reach_min_length():
    target = [7] * 50 + [8] * 10
    source = [7] * 45 + [9] * 10
    assert list(align([Anchor(0, 0, 4)], target, source, 50, 0.8, reach=120)) == [
        Alignment(0, 50, 0, 45, 5)
    ]


def test_removal_keeps_the_first_occurrence_and_other_columns(spark):
    passage = random_text(random.Random(10), 70, "de")
    texts = [passage, f"Start {passage} end", passage, None]
    deduped_df = PassageSearch().remove(with_clashing_columns(documents(spark, texts)))
    rows = sorted(deduped_df.collect())
    assert [(row.doc_id, row.text) for row in rows] == [
        (0, passage),
        (1, "Start  end"),
        (3, None),
    ]
    assert_clashing_columns_kept(deduped_df, rows)


def test_searches_all_texts_with_duplicate_doc_ids(spark):
    rng = random.Random(17)
    first, second = words(rng, 60), words(rng, 60)
    edited = " ".join(
        f"{word}x" if pos % 5 == 3 else word for pos, word in enumerate(second)
    )
    first, second = " ".join(first), " ".join(second)
    docs_df = documents(
        spark,
        [
            (1, first),
            (1, second),
            (2, f"One {first} end"),
            (2, f"And two {edited} end"),
            (2, "A"),
        ],
    )
    rows = sorted(
        (row.doc_id, row.text) for row in PassageSearch().remove(docs_df).collect()
    )
    assert rows == sorted(
        [(1, first), (1, second), (2, "One  end"), (2, "And two  end"), (2, "A")]
    )


def test_returns_no_rows_without_repeated_passages(spark):
    assert PassageSearch().find(documents(spark, [])).collect() == []
    assert PassageSearch().find(documents(spark, ["", "one", "one"])).collect() == []


def test_job_on_sample_tables(spark, medium_dir):
    rows = repeated_passages(spark, medium_dir).collect()
    assert all(
        row.source_doc_id < row.doc_id
        and row.end - row.start >= 50
        and row.identity >= 0.8
        for row in rows
    )
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert_covers_verbatim_repeats(texts, rows, 50)
