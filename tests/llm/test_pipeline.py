"""Tests that each corpus pipeline stage correctly processes the previous stage's output."""

import random

import pytest

import corpus_pipeline
from tastegrid.llm.jobs import read_table
from tastegrid.sources.workspace import Workspace
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    benchmark_hits,
    documents,
    near_duplicate_components,
    duplicate_byte_masks,
    with_clashing_columns,
)


def test_each_stage_produces_expected_output_for_its_input(spark, medium_dir, tmp_path):
    mixed_rows = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    stage_dfs = [
        Workspace(spark, str(tmp_path)).load(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, medium_dir, "documents").dtypes
        for df in stage_dfs
    )
    filtered, deduped, trimmed, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = read_table(spark, medium_dir, "labels").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) >= 0.98 * len(
        labels
    )
    assert deduped == {
        doc_id: filtered[doc_id]
        for doc_id in near_duplicate_components(filtered, 5).values()
    }
    expected_trimmed = {
        doc_id: bytes(
            byte for byte, removed in zip(text.encode(), mask) if not removed
        ).decode(errors="ignore")
        for (doc_id, text), mask in zip(
            deduped.items(), duplicate_byte_masks(deduped.items())
        )
    }
    assert (
        trimmed
        == {doc_id: text for doc_id, text in expected_trimmed.items() if text}
        != deduped
    )
    hits = benchmark_hits(
        trimmed.values(), read_table(spark, medium_dir, "benchmark").collect()
    )
    assert decontaminated == {
        doc_id: text
        for (doc_id, text), (_, n_hit, _) in zip(trimmed.items(), hits)
        if not n_hit
    }
    assert len(decontaminated) < len(trimmed) and all(
        row.text == decontaminated[row.doc_id] for row in mixed_rows
    )
    total_words = sum(len(text.split()) for text in decontaminated.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        total_words, rel=0.05
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_nulls_duplicates_and_empty_input(
    spark, small_dir, tmp_path, is_empty
):
    sample_df = read_table(spark, small_dir, "documents").where("doc_id < 40")
    edge_cases_df = (
        documents(spark, [(None, "Thin the rest."), (900, None), (901, "")])
        .replace("web", None)
        .replace("en", None)
    )
    docs_df = with_clashing_columns(
        sample_df.union(sample_df).union(edge_cases_df)
    ).where(str(not is_empty))
    for name, stage in corpus_pipeline.STAGES:
        docs_df = Workspace(spark, str(tmp_path)).store(
            name, stage(spark, docs_df, small_dir)
        )
    rows = docs_df.collect()
    assert bool(rows) != is_empty
    assert len({(row.doc_id, row.copy_number) for row in rows}) == len(rows)
    assert_clashing_columns_kept(docs_df, rows)


def test_all_stages_process_long_text_without_truncation(spark, small_dir):
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    labels_df = read_table(spark, small_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    high_quality_rows = (
        read_table(spark, small_dir, "documents")
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    long_text = " ".join(
        random.Random(1).choices(
            [word for row in high_quality_rows for word in row.text.split()], k=150_000
        )
    )
    docs_df = documents(spark, [long_text, f"{long_text} {benchmark_text}"])
    results = {
        name: stage(spark, docs_df, small_dir).sort("doc_id").collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert {
        name: [len(row.text) for row in rows] for name, rows in results.items()
    } == {
        "quality_classifier": [
            len(long_text),
            len(long_text) + 1 + len(benchmark_text),
        ],
        "minhash_near_dedup": [len(long_text)],
        "suffix_array_dedup": [len(long_text), 1 + len(benchmark_text)],
        "benchmark_decontamination": [len(long_text)],
        "source_mixing": [len(long_text), len(long_text) + 1 + len(benchmark_text)],
    }
