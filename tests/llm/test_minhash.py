"""Tests for MinHash signature properties and for near-duplicate grouping against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm.components import connected_components
from tastegrid.llm.jobs import near_duplicate_documents, read_table
from tastegrid.llm.kernels.shingles import ShingleSets
from tastegrid.llm.kernels.texts import Texts
from tastegrid.llm.minhash import NearDuplicates
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    components_of,
    documents,
    apply_random_edits,
    near_duplicate_components,
    random_text,
    shingle_set,
    with_clashing_columns,
)


def expected_rows(texts, shingle_size):
    components = near_duplicate_components(texts, shingle_size)
    return [
        (
            doc_id,
            len(shingle_set(texts[doc_id], shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def word_sets(*texts):
    return ShingleSets.of(Texts.of(pa.array(texts)), 1)


def test_early_stopping_does_not_change_signatures():
    tokens = [f"w{index}" for index in range(300)]
    assert (
        word_sets(" ".join(tokens)).signatures(64, 1)[0]
        == word_sets(*tokens).signatures(64, 1).min(axis=0)
    ).all()
    assert sorted(word_sets("one").signatures(64, 1)[0] >> 56) == list(range(64))


def test_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    shingle_sets = word_sets(
        *(
            " ".join(f"w{index}" for index in range(start, start + 30))
            for start in (0, 10)
        )
    )
    estimates = [
        np.mean(np.equal(*shingle_sets.signatures(128, seed))) for seed in range(300)
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.75 * 0.25 / 128


@pytest.mark.parametrize("size, piece_shingles", [(2, 8000), (5, 1 << 18)])
def test_groups_match_all_pairs_comparison(spark, size, piece_shingles):
    rng = random.Random(13)
    base = random_text(rng, 100)
    boilerplate = random_text(rng, 90)
    revisions = [random_text(rng, 150)]
    for _ in range(40):
        revisions.append(apply_random_edits(rng, revisions[-1], 3))
    texts = (
        [base] * 30
        + [apply_random_edits(rng, base, rng.randint(1, 8)) for _ in range(150)]
        + revisions
    )
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(8, 25))}" for _ in range(120)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "A\tb ",
        "a b a b a b a",
        "b a b a b a b",
    ]
    texts += [
        long_text := random_text(rng, 150_000),
        apply_random_edits(rng, long_text, 500),
    ]
    texts = dict(zip(rng.sample(range(-1000, 1 << 40), len(texts)), texts))
    grouped_df = NearDuplicates(size, piece_shingles=piece_shingles).group(
        documents(spark, list(texts.items()))
    )
    assert sorted(map(tuple, grouped_df.collect())) == expected_rows(texts, size)


def test_deduplicate_keeps_one_row_per_group(spark):
    rng = random.Random(14)
    text = random_text(rng, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(rng, text, 1)),
        (4, text),
        (None, text),
        (6, None),
        (7, None),
    ]
    deduplicated_df = NearDuplicates().deduplicate(
        with_clashing_columns(documents(spark, rows))
    )
    rows = deduplicated_df.collect()
    assert sorted((row.doc_id for row in rows), key=str) == [3, 6, 7, None]
    assert_clashing_columns_kept(deduplicated_df, rows)


def test_deduplicate_keeps_distinct_texts_with_same_id(spark):
    rng = random.Random(16)
    first, second, third = (random_text(rng, 200) for _ in range(3))
    distinct = [(1, first), (1, second), (2, third)]
    docs = documents(
        spark,
        [*distinct, (1, first), (2, apply_random_edits(rng, first, 1)), (3, second)],
    )
    assert sorted(
        (row.doc_id, row.text) for row in NearDuplicates().deduplicate(docs).collect()
    ) == sorted(distinct)


def test_connected_components_across_multiple_blocks(spark):
    rng = random.Random(15)
    edges = [(node, node + 1) for node in range(150)] + [
        (5000, node) for node in range(1000, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other_id long"), block_links=60
    )
    assert sorted(components_df.collect()) == sorted(
        components_of({node for edge in edges for node in edge}, edges).items()
    )


def test_job_on_sample_tables(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, near_duplicate_documents(spark, medium_dir).collect())
    ) == expected_rows(texts, 2)


def test_job_on_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert near_duplicate_documents(spark, str(tmp_path)).collect() == []
