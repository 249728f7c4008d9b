"""Tests that probing covers full Hamming balls and that search agrees with brute-force inner products."""

import numpy as np
import pytest

from tastegrid.llm.jobs import nearest_embeddings, read_table
from tastegrid.llm.kernels import hamming
from tastegrid.llm.neighbours import HashIndex, NeighbourSearch
from tastegrid.session import intermediates
from tastegrid.sources.workspace import Workspace
from tests.llm.corpus import with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def make_clustered_vectors(
    rng, count: int, dimension: int, n_clusters: int, noise: float
) -> np.ndarray:
    centres = rng.standard_normal((n_clusters, dimension))
    return centres[rng.integers(n_clusters, size=count)] + noise * rng.standard_normal(
        (count, dimension)
    )


def check_and_measure_recall(results, vectors: np.ndarray, limit: int = 20) -> float:
    """Validate the scores and ranks for each query (every 20th vector) and return recall at ``limit``."""
    results = results.toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert results.query_id.unique().tolist() == list(range(0, len(vectors), 20))
    for query_id, group in results.groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        np.testing.assert_allclose(group.score, scores[group.vec_id], rtol=1e-12)
        assert (
            group["rank"].tolist() == list(range(1, limit + 1))
            and group.score.is_monotonic_decreasing
        )
        hits += len(set(group.vec_id) & set(np.argsort(-scores)[:limit]))
    return hits / len(results)


def test_probing_yields_every_code_within_each_radius_once():
    rng = np.random.default_rng(0)
    codes = np.packbits(rng.random((3000, 128)) < rng.random((3000, 1)), axis=1).view(
        np.uint64
    )
    tables = hamming.SubstringTables(codes)
    for code in codes[:5]:
        true_distances = np.bitwise_count(codes ^ code).sum(axis=1)
        seen = []
        for radius, rows, distances in tables.probe(code):
            seen += rows.tolist()
            assert (distances == true_distances[rows]).all() and set(
                np.flatnonzero(true_distances <= radius)
            ) <= set(seen)
        assert sorted(seen) == list(range(len(codes)))


def test_learned_rotation_reduces_quantization_error():
    unit_vectors = hamming.normalize_rows(
        make_clustered_vectors(np.random.default_rng(1), 2000, 96, 20, 0.3)
    )
    initial, learned = (
        hamming.Coder.learn(unit_vectors, 64, steps, 10, 0.9, seed=1).rotation
        for steps in (0, 20)
    )
    np.testing.assert_allclose(learned.T @ learned, np.eye(64), atol=1e-12)
    assert (
        np.abs(unit_vectors @ learned).mean()
        > 1.2 * np.abs(unit_vectors @ initial).mean()
    )


def test_search_scores_few_candidates_on_clustered_vectors(monkeypatch):
    vectors = hamming.normalize_rows(
        make_clustered_vectors(np.random.default_rng(2), 20_000, 64, 400, 0.3)
    )
    scored_counts = []
    encoder = hamming.Coder.learn(vectors[:5000], 128, 20, 20, 0.9, seed=1)
    shard = hamming.Shard(vectors, encoder.encode(vectors), encoder)
    hits = 0
    monkeypatch.setattr(
        hamming,
        "inner_products",
        lambda rows, query: scored_counts.append(len(rows)) or rows @ query,
    )
    for query, code in zip(vectors[-100:], encoder.encode(vectors[-100:])):
        hits += len(
            set(shard.nearest(query, code, 20, -np.inf)[0])
            & set(np.argsort(-(vectors @ query))[:20])
        )
    assert hits >= 0.97 * 2000 and sum(scored_counts) < 0.01 * 100 * len(vectors)


def test_job_meets_recall_target_on_sample_embeddings(spark, medium_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, medium_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    results_df = nearest_embeddings(spark, medium_dir)
    assert results_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert check_and_measure_recall(results_df, vectors) >= 0.95


@pytest.mark.parametrize(("shared_direction", "spread"), [(0, 1), (2, 0)])
def test_multi_shard_recall_with_skewed_norms_or_shared_direction(
    spark, shared_direction, spread
):
    rng = np.random.default_rng(3)
    vectors = (
        make_clustered_vectors(rng, 2400, 24, 30, 1.0) + shared_direction
    ) * rng.lognormal(0, spread, (2400, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = NeighbourSearch(shard_values=24 * 800).index(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert len(index.longest) == 3
    assert index.recall(queries_df) == pytest.approx(
        recall := check_and_measure_recall(index.search(queries_df), vectors)
    )
    assert recall >= 0.95


def test_saved_index_loads_after_intermediates_are_released(spark, tmp_path):
    vectors = make_clustered_vectors(np.random.default_rng(4), 400, 16, 10, 0.5)
    workspace = Workspace(spark, str(tmp_path))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    with intermediates():
        (built := NeighbourSearch(neighbours=5).index(vectors_df)).save(workspace)
    loaded = HashIndex.load(workspace)
    assert (loaded.settings, loaded.longest, loaded.coder.margin) == (
        built.settings,
        built.longest,
        built.coder.margin,
    )
    np.testing.assert_array_equal(loaded.coder.rotation, built.coder.rotation)
    assert (
        check_and_measure_recall(
            loaded.search(vectors_df.where("vec_id % 20 = 0")), vectors, limit=5
        )
        >= 0.95
    )


def test_index_caps_duplicate_vectors_and_breaks_ties_by_smallest_id(spark):
    vectors_df = table(
        spark, [*[(vec_id, [1.0, 2.0]) for vec_id in range(3000)], (-1, [0.1, 0.1])]
    )
    index = NeighbourSearch(neighbours=3).index(vectors_df)
    neighbours = (
        index.search(vectors_df)
        .toPandas()
        .sort_values("rank")
        .groupby("query_id")
        .vec_id.agg(list)
    )
    assert index.rows.count() == 5
    assert neighbours.to_dict() == {
        query_id: [n for n in range(4) if n != query_id][:3]
        for query_id in range(-1, 3000)
    }


def test_small_index_returns_all_candidates_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [0.0, 1e200]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_clashing_columns(
        table(
            spark,
            [
                *valid_rows,
                (None, [1.0, 1.0]),
                *zip(range(20, 200, 20), invalid_vectors),
            ],
        )
    )
    results_df = (
        NeighbourSearch().index(vectors_df).search(vectors_df.where("vec_id % 20 = 0"))
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert nearest_embeddings(spark, str(tmp_path)).collect() == []
