"""Approximate jobs match the exact results within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tastegrid.axes import MOVIES
from tastegrid.operators.similarity import pairs_reaching_threshold
from tastegrid.plans import exploration
from tastegrid.plans.inputs_sql import CLEAN
from tests.checks import expected_cells, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def ratings(data_dir) -> pd.DataFrame:
    return run_sql(
        f"WITH {CLEAN} SELECT *, last_day(rated_on) AS month_end FROM clean", data_dir
    ).to_pandas()


def exact_cosines(cells: pd.DataFrame, row_key: str, column_key: str) -> pd.DataFrame:
    matrix = cells.pivot(index=row_key, columns=column_key, values="rating").fillna(0)
    normalised = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    return normalised @ normalised.T


def look_up(matrix: pd.DataFrame, rows, columns) -> np.ndarray:
    return matrix.to_numpy()[
        matrix.index.get_indexer(rows), matrix.columns.get_indexer(columns)
    ]


def test_density_curves(spark, data_dir, ratings):
    actual = exploration.density_curves(spark, data_dir).orderBy("point").toPandas()
    values_by_subject = {
        "ratings_per_user": ratings.groupby("user_id").size(),
        "user_mean": ratings.groupby("user_id").rating.mean(),
        "movie_mean": ratings.groupby("movie_id").rating.mean(),
    }
    for subject, values in values_by_subject.items():
        curve = actual[actual.subject == subject]
        bandwidth = values.std() * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        z = (x[:, None] - values.to_numpy()) / bandwidth
        pdf = np.exp(-(z**2) / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, x)
        np.testing.assert_allclose(curve.pdf, pdf, atol=1e-5 * pdf.max())
        np.testing.assert_allclose(
            curve.cdf,
            np.vectorize(math.erfc)(-z / math.sqrt(2)).mean(axis=1) / 2,
            atol=1e-5,
        )


def test_distinct_counts(spark, data_dir, ratings):
    actual = exploration.approx_distinct_counts(spark, data_dir).collect()
    assert {
        row.month_end: row.rating_count for row in actual
    } == ratings.month_end.value_counts().to_dict()
    for row in actual:
        monthly, cumulative = (
            ratings[ratings.month_end == row.month_end],
            ratings[ratings.month_end <= row.month_end],
        )
        exact = [
            df[key].nunique()
            for df in (monthly, cumulative)
            for key in ("user_id", "movie_id")
        ]
        assert [
            row.users,
            row.movies,
            row.users_to_date,
            row.movies_to_date,
        ] == pytest.approx(exact, 0.05, 3)


def test_activity_percentiles(spark, data_dir, ratings):
    actual = (
        exploration.approx_activity_quantiles(spark, data_dir)
        .orderBy("percent")
        .toPandas()
    )
    for axis in ("user", "movie"):
        counts = np.sort(ratings[f"{axis}_id"].value_counts())
        quantiles = actual[actual.axis == axis]
        target_ranks = len(counts) * np.arange(101) / 100
        tolerance = 0.001 * len(counts) + 1
        assert (
            quantiles.id_count == len(counts)
        ).all() and quantiles.rating_count.is_monotonic_increasing
        assert quantiles.rating_count.iloc[[0, -1]].tolist() == counts[[0, -1]].tolist()
        assert (
            np.searchsorted(counts, quantiles.rating_count, "left") + 1
            <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(counts, quantiles.rating_count, "right")
            >= target_ranks - tolerance
        ).all()


def test_frequent_values(spark, data_dir, ratings):
    actual = exploration.approx_frequent_values(spark, data_dir).toPandas()
    assert (actual.total_count == len(ratings)).all()
    for column in ("user_id", "movie_id", "rated_on"):
        counts = ratings[column].astype(str).value_counts()
        estimates = actual[actual.column_name == column]
        assert (
            dict(zip(estimates.value, estimates.estimated_count))
            == counts[counts > 0.002 * len(ratings)].to_dict()
        )


def assert_close_to_strong_pairs(actual: pd.DataFrame, cells: pd.DataFrame) -> None:
    cosines = exact_cosines(cells, "movie_id", "user_id")
    exact = look_up(cosines, actual.movie_id, actual.other_movie_id)
    assert (
        actual.movie_id < actual.other_movie_id
    ).all() and actual.similarity.between(0.15, 1).all()
    assert (exact >= 0.2).sum() == (np.triu(cosines, 1) >= 0.2).sum() > 0
    np.testing.assert_allclose(actual.similarity, exact)


def test_finds_pairs_above_similarity_threshold_for_popular_movies(spark):
    rng = np.random.default_rng(2)
    user, movie = np.nonzero(rng.random((30_000, 12)) < np.linspace(0.05, 0.8, 12))
    cells = pd.DataFrame(
        {
            "user_id": user,
            "movie_id": movie,
            "rating": rng.integers(1, 11, len(user)) / 2,
        }
    )
    assert_close_to_strong_pairs(
        pairs_reaching_threshold(spark.createDataFrame(cells), MOVIES, 0.15).toPandas(),
        cells,
    )


def neighbour_recall(actual: pd.DataFrame, data_dir: str) -> float:
    cosines = exact_cosines(
        expected_cells(data_dir).query("split == 'train'"), "user_id", "movie_id"
    )
    np.testing.assert_allclose(
        actual.similarity, look_up(cosines, actual.user_id, actual.other_user_id)
    )
    assert (actual.user_id != actual.other_user_id).all() and not actual.duplicated(
        ["user_id", "other_user_id"]
    ).any()
    top_cosines = -np.sort(-(cosines.to_numpy() - np.eye(len(cosines))).round(9))[
        :, :10
    ]
    assert len(actual) == (top_cosines > 0).sum()
    thresholds = pd.Series(
        np.where(top_cosines > 0, top_cosines, np.inf).min(axis=1), cosines.index
    )
    return (actual.similarity.round(9) >= actual.user_id.map(thresholds)).sum() / (
        top_cosines > 0
    ).sum()
