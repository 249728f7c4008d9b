"""Pruning keeps the cost of popular movies far below quadratic in their rater count without changing results."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.axes import USERS
from tastegrid.functions.measures import Cosine, ShrunkCorrelation
from tastegrid.kernels import overlap as all_pairs
from tastegrid.kernels import thresholds
from tastegrid.kernels.arrow import build_struct_lists
from tastegrid.operators.overlap import Overlap, Tiling
from tastegrid.session import materialize
from tests.checks import assert_same_rows

ROW_LIST_FIELDS = ["user_id", "other_user_id", "score", "rank"]
COLUMN_LIST_FIELDS = ["user_id", "movie_id", "other_user_id", "value", "score", "rank"]


def make_skewed_ratings(users: int, hot: int, per_user: int, rare: int) -> np.ndarray:
    """Build a skewed user-by-movie rating matrix with NaN for missing ratings.

    Each user rates up to ``per_user`` of the ``hot`` equally popular movies, and one rare movie on average.
    """
    rng = np.random.default_rng(hot)
    popular_mask = rng.random((users, hot)).argsort() < rng.integers(
        1, per_user + 1, (users, 1)
    )
    rated_mask = np.hstack([popular_mask, rng.random((users, rare)) < 1 / rare])
    return np.where(
        rated_mask, rng.choice(np.arange(1, 11) / 2, rated_mask.shape), np.nan
    )


def cosines(ratings: np.ndarray) -> np.ndarray:
    unit_vectors = np.nan_to_num(ratings) / np.sqrt(
        np.nansum(ratings**2, axis=1, keepdims=True)
    )
    return unit_vectors @ unit_vectors.T


def correlations(
    residuals: np.ndarray, shrinkage: float
) -> tuple[np.ndarray, np.ndarray]:
    rated_mask = np.isfinite(residuals).astype(float)
    values = np.nan_to_num(residuals)
    support = rated_mask @ rated_mask.T
    sum_squares = values**2 @ rated_mask.T
    norm_products = np.sqrt(sum_squares * sum_squares.T)
    dof = np.maximum(support - 1, 0)
    return (
        values
        @ values.T
        / np.where(norm_products, norm_products, np.inf)
        * dof
        / (dof + shrinkage),
        support,
    )


def best(scores: np.ndarray, eligible: np.ndarray, limit: int) -> list[tuple[int, int]]:
    candidates = np.flatnonzero(eligible)
    return list(
        enumerate(
            candidates[np.lexsort((candidates, -scores[candidates].round(9)))[:limit]],
            start=1,
        )
    )


def expected_row_lists(
    scores: np.ndarray, limit: int, threshold: float = 0.0
) -> pd.DataFrame:
    eligible = ~np.eye(len(scores), dtype=bool) & (scores > threshold)
    rows = [
        (u, v, scores[u, v], rank)
        for u in range(len(scores))
        for rank, v in best(scores[u], eligible[u], limit)
    ]
    return pd.DataFrame(rows, columns=ROW_LIST_FIELDS)


def expected_column_lists(
    scores, ratings, target_mask, limit: int, threshold: float = -np.inf
) -> pd.DataFrame:
    eligible = ~np.eye(len(scores), dtype=bool) & (scores > threshold)
    rater_mask = np.isfinite(ratings).T.copy()
    rows = [
        (user, movie, neighbor, ratings[neighbor, movie], scores[user, neighbor], rank)
        for user, movie in np.argwhere(target_mask)
        for rank, neighbor in best(
            scores[user], eligible[user] & rater_mask[movie], limit
        )
    ]
    return pd.DataFrame(rows, columns=COLUMN_LIST_FIELDS)


def matrix_to_cells(spark, ratings: np.ndarray, mask: np.ndarray | None = None):
    user_ids, movie_ids = np.nonzero(np.isfinite(ratings) if mask is None else mask)
    cells = pd.DataFrame(
        {
            "user_id": user_ids,
            "movie_id": movie_ids,
            "rating": ratings[user_ids, movie_ids],
        }
    )
    return materialize(spark.createDataFrame(cells).coalesce(2))


def make_target_mask(ratings: np.ndarray, hot: int) -> np.ndarray:
    probability = np.where(
        np.arange(ratings.shape[1]) < hot, 0.5 / hot, 0.5 / ratings.shape[1]
    )
    return np.isfinite(ratings) | (
        np.random.default_rng(0).random(ratings.shape) < probability
    )


def count_rater_pairs(ratings: np.ndarray) -> int:
    return (np.isfinite(ratings).sum(axis=0) ** 2).sum()


def make_tile(
    ratings: np.ndarray, target_mask: np.ndarray, depth: int, unit_length: bool
) -> pa.Table:
    scale = np.nansum(ratings**2, axis=1) ** (-0.5 * unit_length)
    columns = np.flatnonzero(np.isfinite(ratings).any(axis=0))

    def build_entries(mask: np.ndarray) -> pa.Array:
        col, row = np.nonzero(mask[:, columns].T)
        constants = {"depth": depth, "bar_cost": thresholds.NO_CUTOFF, "bar_other": 0}
        fields = {
            "value": ratings[row, columns[col]],
            "scale": scale[row],
            "wanted": target_mask[row, columns[col]],
        }
        fields |= {name: np.full(len(row), value) for name, value in constants.items()}
        return build_struct_lists(mask[:, columns].sum(axis=0), row=row, **fields)

    blocks = {
        f"{side}_{suffix}": 0 * columns
        for side in ("probe", "candidate")
        for suffix in ("heavy", "block")
    }
    sides = {
        "probes": build_entries(np.isfinite(ratings) | target_mask),
        "candidates": build_entries(np.isfinite(ratings)),
    }
    return pa.table({"column": columns, **sides, **blocks})


def assert_same_lists(batches, expected: pd.DataFrame) -> None:
    keys = ["row", "column"][: len(expected.columns) // 3]
    rows = [row for batch in batches for row in pa.record_batch(batch).to_pylist()]
    actual = [
        (*map(row.get, keys), entry["other"], rank)
        for row in rows
        for rank, entry in enumerate(row["lines"], 1)
    ]
    assert sorted(actual) == sorted(
        expected.filter(regex="_id|rank").itertuples(index=False, name=None)
    )


@st.composite
def small_matrices(draw, values: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Generate a rating matrix and a target mask.

    Using few distinct values makes ties common. Some matrices have more popular columns than a signature has bits.
    """
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    shape = draw(st.integers(1, 60)), draw(st.sampled_from([1, 3, 8, 300]))
    rated_mask = rng.random(shape) < rng.random(shape[1]) ** 2 * rng.random(
        (shape[0], 1)
    )
    rated_mask[np.arange(shape[0]), rng.integers(shape[1], size=shape[0])] = True
    return np.where(rated_mask, rng.choice(values, shape), np.nan), rng.random(
        shape
    ) < min(5 / shape[1], 0.7)


@given(
    small_matrices([1.0, 3.0, 3.0, 1e-7]),
    st.integers(1, 6),
    st.sampled_from([1, 4, 12, 1000]),
)
@settings(max_examples=150, deadline=None, database=None)
def test_tile_threshold_search_matches_brute_force(matrices, limit, popular_cells):
    (ratings, target_mask), scores = matrices, cosines(matrices[0])
    tile = thresholds.Tile(
        make_tile(ratings, target_mask, limit, unit_length=True),
        popular_cells,
        Counter(),
    )
    assert_same_lists(
        thresholds.list_nearest(tile, include_self=False),
        expected_row_lists(scores, limit),
    )
    assert_same_lists(
        thresholds.list_nearest_in_column(tile, limit),
        expected_column_lists(scores, ratings, target_mask, limit),
    )


@given(
    small_matrices([-1.3, 1.0, 3.0]),
    st.sampled_from([0.0123, 0.3719, 0.8123, 1.5]),
    st.sampled_from([1, 6, 1000]),
)
@settings(max_examples=100, deadline=None, database=None)
def test_tile_pair_search_matches_brute_force(matrices, min_score, popular_cells):
    ratings = matrices[0]
    scores = cosines(matrices[0])
    tile = thresholds.Tile(
        make_tile(ratings, np.zeros_like(matrices[1]), 0, unit_length=True),
        popular_cells,
        Counter(),
    )
    batches = thresholds.list_pairs(
        tile, ascending=False, min_score=min_score, one_triangle=False
    )
    actual = [
        [row, other]
        for batch in batches
        for row, other in zip(batch["row"], batch["other"])
    ]
    assert sorted(actual) == np.argwhere(scores >= min_score).tolist()


@pytest.mark.parametrize(
    "tiling",
    [
        Tiling(popular_cells=20),
        Tiling(block_cells=3000, heavy_row_cells=9, popular_cells=20),
    ],
)
def test_min_score_prunes_most_pairwise_products(spark, tiling):
    ratings = make_skewed_ratings(users=3000, hot=50, per_user=6, rare=1500)
    scores = cosines(ratings)
    support = correlations(ratings, 1)[1].astype(np.int64)
    user_ids, other_ids = indices = np.nonzero(np.triu(scores >= 0.8123, 1))
    expected = {
        "user_id": user_ids,
        "other_user_id": other_ids,
        "support": support[indices],
        "score": scores[indices],
    }
    overlap = Overlap(matrix_to_cells(spark, ratings), USERS, Cosine(), tiling=tiling)
    assert_same_rows(
        overlap.pairs(ascending=True, min_score=0.8123), pd.DataFrame(expected)
    )
    assert 0 < overlap.effort["products"] < count_rater_pairs(ratings) / 10


@given(small_matrices([-1.3, 0.7, 2.9]), st.sampled_from([1, 6]))
@settings(max_examples=50, deadline=None, database=None)
def test_negative_cosines_rank_below_pairs_without_overlap(matrices, popular_cells):
    tile = thresholds.Tile(
        make_tile(*matrices, 4, unit_length=True), popular_cells, Counter()
    )
    assert_same_lists(
        thresholds.list_nearest_in_column(tile, 4),
        expected_column_lists(cosines(matrices[0]), *matrices, 4),
    )


@given(small_matrices([-1.0, 0.0, 0.5, 2.0]), st.integers(1, 6))
@settings(max_examples=100, deadline=None, database=None)
def test_tile_prefix_filtering_matches_brute_force(matrices, limit):
    measure = ShrunkCorrelation((5,))
    scores = correlations(matrices[0], 5)[0]
    runs = list(
        all_pairs.Tile(
            make_tile(*matrices, limit, unit_length=False), measure, [], Counter()
        ).runs()
    )
    row_batches = [
        batch
        for run in runs
        for batch in all_pairs.list_nearest(run, include_self=False)
    ]
    column_batches = [
        batch
        for run in runs
        for batch in all_pairs.list_nearest_in_column(run, limit, measure.zero)
    ]
    assert_same_lists(row_batches, expected_row_lists(scores, limit, measure.zero))
    assert_same_lists(
        column_batches, expected_column_lists(scores, *matrices, limit, measure.zero)
    )


FIFTY_HOT_MOVIE_RATINGS = make_skewed_ratings(users=6000, hot=50, per_user=6, rare=600)
TILINGS = {
    "one_block": Tiling(popular_cells=100),
    "five_blocks": Tiling(block_cells=6000, popular_cells=20),
}


@pytest.mark.parametrize("tiling", TILINGS)
def test_nearest_users_with_fifty_equally_popular_movies(
    spark, tiling, record_property
):
    overlap = Overlap(
        matrix_to_cells(spark, FIFTY_HOT_MOVIE_RATINGS),
        USERS,
        Cosine(),
        tiling=TILINGS[tiling],
    )
    assert_same_rows(
        overlap.nearest(10).select(ROW_LIST_FIELDS),
        expected_row_lists(cosines(FIFTY_HOT_MOVIE_RATINGS), 10),
    )
    record_property(
        "effort", (overlap.effort, count_rater_pairs(FIFTY_HOT_MOVIE_RATINGS))
    )
    assert (
        0 < overlap.effort["products"] < count_rater_pairs(FIFTY_HOT_MOVIE_RATINGS) / 8
    )


@pytest.mark.parametrize("tiling", TILINGS)
def test_nearest_raters_with_fifty_equally_popular_movies(
    spark, tiling, record_property
):
    overlap = Overlap(
        matrix_to_cells(spark, FIFTY_HOT_MOVIE_RATINGS),
        USERS,
        Cosine(),
        tiling=TILINGS[tiling],
    )
    target_mask = make_target_mask(FIFTY_HOT_MOVIE_RATINGS, hot=50)
    expected = expected_column_lists(
        cosines(FIFTY_HOT_MOVIE_RATINGS), FIFTY_HOT_MOVIE_RATINGS, target_mask, 5
    )
    assert (expected.score == 0).any() and expected.duplicated(
        ["user_id", "movie_id", "score"]
    ).any()
    actual = overlap.nearest_in_column(
        matrix_to_cells(spark, FIFTY_HOT_MOVIE_RATINGS, target_mask),
        5,
        positive_only=False,
    )
    assert_same_rows(actual.select(COLUMN_LIST_FIELDS), expected)
    record_property(
        "effort", (overlap.effort, count_rater_pairs(FIFTY_HOT_MOVIE_RATINGS))
    )
    assert (
        0 < overlap.effort["products"] < count_rater_pairs(FIFTY_HOT_MOVIE_RATINGS) / 4
    )


def test_correlations_with_ten_hot_movies(spark, record_property):
    residuals = make_skewed_ratings(users=2000, hot=10, per_user=2, rare=200) - 3
    measure = ShrunkCorrelation((80,))
    (scores, support), overlap = correlations(residuals, 80), Overlap(
        matrix_to_cells(spark, residuals), USERS, measure
    )
    user_ids, other_ids = np.nonzero(support > 1)
    pairs = {
        "user_id": user_ids,
        "other_user_id": other_ids,
        "support": support[user_ids, other_ids],
        "score": scores[user_ids, other_ids],
    }
    assert_same_rows(overlap.pairs(), pd.DataFrame(pairs).astype({"support": int}))
    record_property(
        "effort", (overlap.effort, np.count_nonzero(support), len(user_ids))
    )
    assert len(user_ids) <= overlap.effort["pairs"] < np.count_nonzero(support) / 5

    target_mask = make_target_mask(residuals, hot=10)
    actual = overlap.nearest_in_column(
        matrix_to_cells(spark, residuals, target_mask), 40, positive_only=True
    )
    assert_same_rows(
        actual.select(COLUMN_LIST_FIELDS),
        expected_column_lists(scores, residuals, target_mask, 40, measure.zero),
    )


@pytest.mark.parametrize(
    "measure", [Cosine(), ShrunkCorrelation((80,))], ids=["cosine", "correlation"]
)
def test_search_cost_is_linear_for_single_rating_users(spark, measure):
    # Without pruning, ten movies with 20,000 raters each would need four billion products, all of them ties.
    cells = spark.range(200_000).selectExpr(
        "id AS user_id", "id % 10 AS movie_id", "(id % 7 + 1) / 2 AS rating"
    )
    overlap = Overlap(cells, USERS, measure)
    neighbors = (
        overlap.nearest(3, include_self=True)
        .select("other_user_id")
        .distinct()
        .collect()
    )
    assert sorted(row[0] for row in neighbors) == (
        list(range(30)) if measure == Cosine() else []
    )
    assert overlap.effort["visits"] <= 4 * 200_000
