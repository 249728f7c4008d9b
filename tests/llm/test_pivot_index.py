"""Tests that the pivot index finds the same near-duplicate pairs as brute force, with no false positives."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lpad

from tastegrid.llm.jobs import near_duplicate_embeddings
from tastegrid.llm.pivot_index import PivotIndex
from tastegrid.llm.vectors import filter_valid_vectors
from tests.llm.corpus import components_of

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(3)


def make_correlated_vectors(rng, count, mean_cosine):
    return make_vectors_at_cosine(
        rng,
        np.repeat(normalize_rows(np.ones((1, 64))), count, axis=0),
        math.sqrt(mean_cosine),
    )


@pytest.mark.parametrize(
    "index",
    [
        PivotIndex(piece_rows=60),
        PivotIndex(max_pivots=64, list_rows=4096),
        PivotIndex(piece_rows=200, exact=True),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, index):
    rng = np.random.default_rng(11)
    originals = normalize_rows(rng.standard_normal((200, 48)))
    cluster = make_vectors_at_cosine(rng, np.repeat(originals[:1], 250, axis=0), 0.993)
    near = make_vectors_at_cosine(rng, originals[1:60], 0.97)
    far = make_vectors_at_cosine(rng, originals[60:120], 0.9499)
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                cluster,
                cluster[:40],
                near,
                make_vectors_at_cosine(rng, near, 0.97),
                7 * far,
            ]
        )
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = components_of(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (row, adjacency[row].sum(), components[row], components[row] == row)
        for row in range(len(vectors))
    ]
    assert sorted(map(tuple, index.group(table(spark, vectors)).collect())) == expected


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(12)
    originals = normalize_rows(rng.standard_normal((3000, 64)))
    assert (
        0.98
        <= PivotIndex().recall(
            table(
                spark,
                np.vstack([originals, make_vectors_at_cosine(rng, originals, 0.9501)]),
            )
        )
        <= 1
    )


@pytest.mark.parametrize(("mean_cosine", "list_rows"), [(0.7, 1024), (0, 2), (0.7, 2)])
def test_recall_at_min_and_max_pivot_counts(
    spark, mean_cosine, list_rows, record_property
):
    rng = np.random.default_rng(13)
    originals = make_correlated_vectors(rng, 1640, mean_cosine)
    vectors_df = table(
        spark, np.vstack([originals, make_vectors_at_cosine(rng, originals, 0.9501)])
    )
    vectors_df = vectors_df.withColumn(
        "id", lpad(col("vec_id").cast("string"), 4, "0").cast("binary")
    )
    index, _, pivots_df = PivotIndex(list_rows=list_rows)._described(vectors_df)
    assert not index.exact and index._layout(3280)[0] == (
        256 if list_rows > 2 else 16_384
    )

    def count_shared(first, second, depth):
        return len(set(first[:depth]) & set(second[:depth]))

    pivots = [row.pivots for row in pivots_df.orderBy("id").collect()]
    pairs = zip(pivots, pivots[len(originals) :])
    recall = np.mean(
        [
            count_shared(*pair, index.posted) >= 2
            and count_shared(*pair, None) >= index.min_shared
            for pair in pairs
        ]
    )
    record_property("effort", (index.posted, recall))
    assert recall >= 0.98


def test_posting_lists_stay_balanced_for_correlated_vectors(spark):
    vectors_df = filter_valid_vectors(
        table(spark, make_correlated_vectors(np.random.default_rng(14), 8000, 0.7))
    )
    index, splits, pivots_df = PivotIndex()._described(vectors_df)
    sizes = (
        pivots_df.select(explode(index._lists_of(splits)))
        .groupBy("col")
        .count()
        .toPandas()["count"]
    )
    assert sizes.mean() <= index.list_rows and sizes.max() <= 3 * index.list_rows


def test_finds_all_links_in_single_dense_cluster(spark):
    results_df = PivotIndex().group(
        table(spark, make_correlated_vectors(np.random.default_rng(15), 300, 0.98))
    )
    assert {(row.n_links, row.component_id) for row in results_df.collect()} == {
        (299, 0)
    }


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *rows], SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS n_links")
    actual = sorted(
        map(tuple, PivotIndex().group(vectors_df).collect()),
        key=lambda row: (row[0] is None, row),
    )
    expected = [
        (20, 1, 20, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]
    assert actual == [(vec_id, 0, vec_id, True) for vec_id in range(12)] + expected


def test_empty_table(spark):
    assert PivotIndex().group(spark.createDataFrame([], SCHEMA)).collect() == []


def test_job_reports_every_vector(spark, small_dir):
    assert sorted(
        row.vec_id for row in near_duplicate_embeddings(spark, small_dir).collect()
    ) == list(range(500))


def test_job_links_injected_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(16)
    originals = normalize_rows(rng.standard_normal((100, 64)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(rng, originals[:20], 0.97),
            make_vectors_at_cosine(rng, originals[20:40], 0.94),
        ]
    )
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    components = [row - 100 if 100 <= row < 120 else row for row in range(140)]
    expected = [
        (row, int(component < 20), component, component == row)
        for row, component in enumerate(components)
    ]
    assert (
        sorted(map(tuple, near_duplicate_embeddings(spark, str(tmp_path)).collect()))
        == expected
    )
