"""Tests that the quality classifier matches a brute-force k-NN vote and is accurate on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm.jobs import fit_quality_model, quality_scores, read_table
from tastegrid.llm.kernels.terms import term_vectors
from tastegrid.llm.kernels.texts import Texts
from tastegrid.llm.quality import QualityClassifier, QualityModel, latent_vectors
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(rng):
    """Generate synthetic spam text."""
    return random_text(rng, 60).upper().replace(" ", "!!! ")


def test_held_out_accuracy_in_both_classes(spark, medium_dir):
    scored = (
        quality_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_batch_scores_match_per_document_knn_vote(spark, small_dir):
    model = fit_quality_model(spark, small_dir)
    rng = random.Random(2)
    texts = [
        random_text(rng, n_words) + " " + make_spam_text(rng)
        for n_words in range(1, 200, 10)
    ]
    for text, score in zip(texts, model.score_texts(Texts.of(pa.array(texts)))):
        cosines = (
            model.examples
            @ latent_vectors(
                term_vectors(Texts.of(pa.array([text]))), model.projection
            )[0]
        )
        nearest = np.argsort(-cosines)[: model.neighbours]
        weights = np.exp(model.sharpness * cosines[nearest])
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights), abs=1e-8
        )


def test_handles_edge_case_rows_and_respects_max_examples(spark):
    rng = random.Random(3)
    texts = [
        random_text(rng, 60) if doc_id % 2 else make_spam_text(rng)
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (0, 0),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    training_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    model = QualityClassifier(max_examples=50).fit(
        training_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert len(model.examples) == 50

    good_text = random_text(rng, 80)
    rows = [
        (1, good_text),
        (1, good_text),
        (2, make_spam_text(rng)),
        (None, random_text(rng, 200_000)),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    filtered_df = model.keep_good(
        with_clashing_columns(documents(spark, rows)), min_score=0.9
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]
    assert_clashing_columns_kept(filtered_df, filtered_df.take(1))
    assert (
        model.score_texts(Texts.of(pa.array([None, "", " \n"]))).tolist()
        == [model.blank_score] * 3
    )


def test_fit_merges_duplicate_examples_and_learns_blank_score(spark):
    texts = ["the same text"] * 4 + [None, "", " "]
    labels_df = spark.createDataFrame(
        list(enumerate([1, 1, 1, 0, 0, 0, 0])), LABELS_SCHEMA
    )
    model = QualityClassifier().fit(documents(spark, texts), labels_df)
    assert model.score_texts(Texts.of(pa.array(["the same text"]))).tolist() == [0.75]
    assert model.blank_score < 0.2


def test_empty_training_set_gives_neutral_scores(spark):
    model = QualityClassifier().fit(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row[0]
        for row in documents(spark, ["any text", None])
        .select(model.score(spark))
        .collect()
    ] == [0.5, 0.5]
    assert model.keep_good(documents(spark, [])).collect() == []


def test_vote_includes_examples_tied_with_kth_neighbour():
    texts = Texts.of(pa.array(["some words"]))
    projection = np.outer(term_vectors(texts)[0], [1.0, 0.0])
    examples = np.array([[1, 0], [0.8, 0.6], [0.8, -0.6], [0.6, 0.8]])
    labels = np.array([0.0, 1.0, 1.0, 1.0])
    model = QualityModel(
        projection, examples, labels, blank_score=0.5, neighbours=2, sharpness=0.0
    )
    assert model.score_texts(texts) == pytest.approx([2 / 3])
