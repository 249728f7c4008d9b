"""Tests that suffix-array deduplication removes the same bytes as a brute-force sliding-window lookup."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tastegrid.llm.jobs import read_table, repeated_bytes
from tastegrid.llm.suffix_array import (
    doubling_offsets,
    mark_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    apply_random_edits,
    random_text,
    duplicate_byte_masks,
    with_clashing_columns,
)


def expected_rows(corpus, window=50):
    for (doc_id, text), mask in zip(corpus, duplicate_byte_masks(corpus, window)):
        kept_bytes = bytes(
            byte for byte, removed in zip((text or "").encode(), mask) if not removed
        )
        yield doc_id, len(mask), sum(mask), tuple(
            match.span() for match in re.finditer(b"\1+", mask)
        ), kept_bytes


def make_edge_case_corpus():
    rng = random.Random(5)
    base = random_text(rng, 300, "de")
    long_text = random_text(rng, 25_000)
    boilerplate = random_text(rng, 12)
    texts = [
        base,
        base,
        long_text,
        long_text[70_000:] + long_text[:1000],
        None,
        "",
        "short",
        "short",
        "\0" * 200,
        "\0" * 60 + "a",
    ]
    texts += [apply_random_edits(rng, base, n_edits) for n_edits in (1, 5, 30, 90)]
    texts += [
        f"<{long_text[start : start + size]}>"
        for start, size in ((10, 49), (200, 50), (400, 51))
    ]
    texts += [
        long_text[600:630],
        long_text[630:660],
        "ab" * 500,
        "b" + "ab" * 30,
        random_text(rng, 20, "fr") * 5,
    ]
    texts += [
        f"{random_text(rng, 5)} {boilerplate} {random_text(rng, 5)}" for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(30)]
    doc_ids = rng.sample(range(-(1 << 40), 1 << 40), len(texts))
    duplicate = random_text(rng, 40)
    return [
        *zip(doc_ids, texts),
        (None, base),
        (7, duplicate),
        (7, duplicate),
        (7, boilerplate + duplicate[:99]),
        (8, duplicate[30:]),
    ]


@pytest.mark.parametrize("window, block_bytes", [(50, 1 << 20), (50, 2000), (17, 5000)])
def test_spans_match_sliding_window_reference(spark, window, block_bytes):
    corpus = make_edge_case_corpus()
    rows = mark_duplicate_spans(documents(spark, corpus), window, block_bytes).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(expected_rows(corpus, window))


def test_offsets_double_up_to_exact_window_length():
    assert doubling_offsets(50) == [8, 16, 18]
    assert doubling_offsets(64) == [8, 16, 32]


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = random_text(random.Random(6), 20)
    texts = [f"one {shared}é", f"two\n{shared}è end", f"one {shared}é", None, ""]
    deduped_df = remove_duplicate_spans(with_clashing_columns(documents(spark, texts)))
    rows = sorted(deduped_df.collect())
    expected = [
        (0, texts[0], len(texts[0])),
        (1, "two\n end", 8),
        (3, None, None),
        (4, "", 0),
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in rows] == expected
    assert_clashing_columns_kept(deduped_df, rows)


def test_sorting_stops_when_no_candidate_suffixes_remain(spark):
    text = random_text(random.Random(7), 30)
    assert sorted(
        row.n_removed
        for row in mark_duplicate_spans(
            documents(spark, [text, "other"]), 100
        ).collect()
    ) == [0, 0]


def test_job_on_sample_tables(spark, medium_dir):
    corpus = sorted(
        map(
            tuple,
            read_table(spark, medium_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in expected_rows(corpus)
    ]
    assert sorted(map(tuple, repeated_bytes(spark, medium_dir).collect())) == expected


def test_job_on_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert repeated_bytes(spark, str(tmp_path)).collect() == []
