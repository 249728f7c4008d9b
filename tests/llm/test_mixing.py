"""Tests that source targets follow the weights up to the cap and systematic sampling meets them within one document."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tastegrid.functions.hashing import unit_hash
from tastegrid.llm.jobs import read_table, source_mix
from tastegrid.llm.mixing import MixConfig
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    random_text,
    with_clashing_columns,
)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(0 <= row.copies <= 3 for row in source_rows)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    counts = {"A": 2, "a": 300, "b": 40, "é": 25, "😀": 60, None: 30}
    rows = [
        (source, random_text(rng, rng.randint(1, 80)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [("a", None), ("a", " \t\n"), ("blank", "")]
    rows = [
        (doc_id, text, None, source, None) for doc_id, (source, text) in enumerate(rows)
    ]
    edge_case_rows = [
        (None, "no id", None, "a", None),
        *[(9000, "twice", None, "b", None)] * 2,
    ]
    return spark.createDataFrame(rows + edge_case_rows, DOCUMENTS_SCHEMA).coalesce(3)


def test_mixed_corpus_matches_plan_regardless_of_partitioning(docs):
    plan = MixConfig((5, 2, 1)).plan(docs).collect()
    assert len(plan) == docs.count()
    assert_meets_targets(plan)
    assert {row.copies for row in plan if row.source == "A"} == {3}

    mixed_df = MixConfig((5, 2, 1)).apply(with_clashing_columns(docs.repartition(5)))
    rows = mixed_df.collect()
    expected = Counter(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )
    assert Counter((row.doc_id, row.copy_number) for row in rows) == expected
    assert_clashing_columns_kept(mixed_df, rows)


def test_named_weights_exclude_unlisted_sources(docs):
    plan = MixConfig({"a": 9, None: 1}, share=0.5).plan(docs).collect()
    total = sum(row.size for row in plan)
    targets = {row.source: row.target for row in plan if row.copies}
    assert targets == pytest.approx({"a": 0.45 * total, None: 0.05 * total})


def test_empty_table(spark):
    assert (
        MixConfig((1,)).apply(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


def test_job_on_sample_tables(spark, medium_dir):
    rows = (
        source_mix(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000
    assert all(
        row.size == len(row.text.encode().split())
        and row.taken == row.size * row.copies
        for row in rows
    )
    assert_meets_targets(rows)


def test_copy_counts_match_reference_systematic_sampling(spark, docs):
    config = MixConfig((5, 2, 1))
    long_rows = [(9001, "word " * 300_000, None, "b", None)]
    plan = config.plan(
        docs.where("doc_id < 9000").union(
            spark.createDataFrame(long_rows, DOCUMENTS_SCHEMA)
        )
    )
    hash_cols = {
        "ticket": unit_hash(config.seed, "doc_id"),
        "offset": unit_hash(config.seed, "source"),
    }
    rows = plan.withColumns(hash_cols).orderBy("size", "ticket").collect()
    running_totals = {}
    for row in rows:
        prev_total = running_totals.get(row.source, Fraction(row.offset))
        running_totals[row.source] = prev_total + Fraction(row.target) / max(
            row.source_size, 1
        )
        assert row.copies == (
            int(running_totals[row.source]) - int(prev_total) if row.size else 0
        )
    assert rows[-1].size == 300_000
