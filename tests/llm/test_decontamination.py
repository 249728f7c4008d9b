"""Tests for exact matching of benchmark windows, regardless of their position or benchmark sharding."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm.decontamination import WindowSet, decontaminate, mark_contamination
from tastegrid.llm.jobs import benchmark_contamination, read_table
from tastegrid.llm.kernels.texts import ALPHANUMERIC, Texts, Words
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    benchmark_hits,
    documents,
    random_text,
    with_clashing_columns,
)

RNG = random.Random(1)
LONG = random_text(RNG, 30)
OTHER = random_text(RNG, 12, "de")
BENCHMARK_ITEMS = [
    (2, LONG),
    (10, LONG),
    (3, "Über Größe 42"),
    (4, "?!"),
    (5, None),
    (None, OTHER),
    (3, "solitary"),
    (2, LONG),
]
TEXTS = [
    f"Before. {LONG.upper().replace(' ', ', ')}! After",
    " ".join(LONG.split()[:9]),
    " ".join(LONG.split()[9:]),
    "Über größe_42 but not über größe 42",
    f"{OTHER} solitary",
    None,
    "",
    "... ---",
    random_text(RNG, 200_000) + " " + LONG,
    "x" * 100_000,
    "solitary",
    "solitary",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_hits_match_reference_search(spark, benchmark, shard_bytes):
    rows = sorted(
        mark_contamination(
            documents(spark, TEXTS), benchmark, shard_bytes=shard_bytes
        ).collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == benchmark_hits(
        TEXTS, BENCHMARK_ITEMS
    )
    assert rows[0].item_ids == ["10", "2"]
    assert [tuple(span) for span in rows[0].word_spans] == [(1, 31)]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), dtype=np.uint64)
    )
    windows = WindowSet.of(
        pa.table({"item_id": ["a", "b"], "text": ["red apple", "green pear"]}), 10
    )
    texts = Texts.of(pa.array(["a red pear, a green pear", "red", "apple"]))
    spans, matches = windows.find(Words.of(texts, ALPHANUMERIC))
    assert (spans.rows.tolist(), spans.starts.tolist()) == ([0], [4])
    assert windows.items_of(spans.rows, matches, 3).to_pylist() == [["b"], [], []]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    texts = [
        (1, f"Start é {LONG} end"),
        (2, LONG),
        (None, "clean"),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    assert [row.text for row in decontaminate(docs, benchmark).collect()] == [
        "clean",
        None,
        "",
        "",
    ]
    cleaned_df = decontaminate(docs, benchmark, remove="spans")
    rows = cleaned_df.collect()
    expected = [("Start é  end", 12), ("clean", 5), (None, None), ("", 0), ("", 0)]
    assert [(row.text, row.n_chars) for row in rows] == expected
    assert_clashing_columns_kept(cleaned_df, rows)


def test_empty_tables(spark, benchmark):
    assert mark_contamination(documents(spark, []), benchmark).collect() == []
    row = mark_contamination(documents(spark, [LONG]), benchmark.limit(0)).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (30, 0, [])


def test_job_on_sample_tables(spark, medium_dir):
    docs, items = (
        sorted(read_table(spark, medium_dir, name).collect())
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc.doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc, (n_words, n_hit, ids) in zip(
            docs, benchmark_hits([doc.text for doc in docs], items)
        )
    ]
    assert (
        sorted(map(tuple, benchmark_contamination(spark, medium_dir).collect()))
        == expected
    )
    assert any(row[-1] for row in expected)
