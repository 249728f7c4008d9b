"""Tiled comparison matches a brute-force all-pairs comparison for every tiling configuration."""

import itertools
import math
import random

import pandas as pd
import pyarrow as pa
import pytest

from tastegrid.axes import USERS
from tastegrid.functions.measures import Cosine, MeanDifference, ShrunkCorrelation
from tastegrid.kernels import bundles
from tastegrid.operators.overlap import Overlap, Tiling
from tastegrid.session import materialize
from tests.checks import assert_same_rows, physical_plan
from tests.tables import CELL_SCHEMA

HUB_MOVIE_ID = 100
TILINGS = {
    "plain": Tiling(),
    "hub": Tiling(hub_cells=10, popular_cells=10),
    "blocks_and_three_hubs": Tiling(
        block_cells=90, hub_cells=10, hub_growth=1, max_hubs=3, record_products=0
    ),
    "heavy_rows": Tiling(
        70,
        heavy_row_cells=6,
        popular_cells=3,
        hub_cells=10,
        fan_out=2,
        record_products=0,
    ),
    "short_columns": Tiling(block_cells=4),
    "short_columns_and_three_hubs": Tiling(
        block_cells=4, hub_cells=10, hub_growth=1, max_hubs=3
    ),
}


def _make_ratings() -> dict[int, dict[int, float]]:
    """Generate skewed ratings keyed by user and movie.

    Most users rate the hub movie, and many rate only hub movies. A few users rate many movies,
    including two who have no movies in common.
    """
    rng = random.Random(3)
    rows = {}
    for user in range(-5, 55):
        size = rng.choice([0, 0, 1, 1, 2, 3, 9])
        rows[user] = {
            movie: rng.choice([1.0, 3.0, 4.5]) for movie in rng.sample(range(14), size)
        }
        if size == 0 or rng.random() < 0.8:
            rows[user][HUB_MOVIE_ID] = rng.choice([0.5, 3.0, 3.5, 5.0])
        rows[user] |= {
            movie: rng.choice([3.0, 5.0])
            for movie in (HUB_MOVIE_ID + 1, HUB_MOVIE_ID + 2)
            if rng.random() < 0.5
        }
    rows[60] = {movie: 2.0 for movie in range(7)}
    rows[61] = {movie: 4.0 for movie in range(7, 14)}
    return rows


RATINGS = _make_ratings()
RESIDUALS = {
    user: {movie: value - 3 for movie, value in row.items()}
    for user, row in RATINGS.items()
}
TARGETS = list(
    itertools.product([*RATINGS, 999], [HUB_MOVIE_ID, HUB_MOVIE_ID + 2, 0, 5, 13, 888])
)


def cosine(a: dict, b: dict) -> float:
    return (
        sum(a[key] * b[key] for key in a.keys() & b.keys())
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def correlation(a: dict, b: dict, shrinkage: float = 5) -> float:
    shared = a.keys() & b.keys()
    norm_product = math.sqrt(
        sum(a[key] ** 2 for key in shared) * sum(b[key] ** 2 for key in shared)
    )
    if len(shared) < 2 or norm_product == 0:
        return 0.0
    return (
        sum(a[key] * b[key] for key in shared)
        / norm_product
        * (len(shared) - 1)
        / (len(shared) - 1 + shrinkage)
    )


def support(a: dict, b: dict) -> int:
    return len(a.keys() & b.keys())


def rank_neighbours(
    rows: dict, user: int, candidates, score_fn, limit: int, positive_only: bool = True
) -> list[tuple]:
    scored = [(other, score_fn(rows[user], rows[other])) for other in candidates]
    scored = [
        (other, score)
        for other, score in scored
        if round(score, 9) > 0 or not positive_only
    ]
    top_k = sorted(scored, key=lambda pair: (-round(pair[1], 9), pair[0]))[:limit]
    return [(other, score, rank) for rank, (other, score) in enumerate(top_k, start=1)]


MEASURES = {
    "cosine": (RATINGS, Cosine(), cosine),
    "correlation": (RESIDUALS, ShrunkCorrelation((5,)), correlation),
}


def _build_overlap(spark, rows, measure, tiling) -> Overlap:
    cells = [
        (user, movie, value)
        for user, row in rows.items()
        for movie, value in row.items()
    ]
    return Overlap(
        materialize(spark.createDataFrame(cells, CELL_SCHEMA).coalesce(2)),
        USERS,
        measure,
        tiling=tiling,
    )


@pytest.fixture(
    scope="module", params=itertools.product(MEASURES, TILINGS), ids="-".join
)
def case(spark, request):
    rows, measure, score_fn = MEASURES[request.param[0]]
    return (
        _build_overlap(spark, rows, measure, TILINGS[request.param[1]]),
        rows,
        score_fn,
        measure,
    )


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame(pd.DataFrame(TARGETS, columns=["user_id", "movie_id"]))


def test_all_pairs(case):
    overlap, rows, score_fn, measure = case
    expected = [
        (a, b, support(rows[a], rows[b]), score_fn(rows[a], rows[b]))
        for a, b in itertools.product(rows, rows)
        if support(rows[a], rows[b]) >= measure.min_support
    ]
    assert_same_rows(
        overlap.pairs(),
        pd.DataFrame(
            expected, columns=["user_id", "other_user_id", "support", "score"]
        ),
    )


def test_nearest_neighbours(case):
    overlap, rows, score_fn, _ = case
    columns = ["user_id", "other_user_id", "score", "rank"]
    expected = [
        (user, *neighbour)
        for user in rows
        for neighbour in rank_neighbours(rows, user, rows, score_fn, 7)
    ]
    assert_same_rows(
        overlap.nearest(7, include_self=True).select(columns),
        pd.DataFrame(expected, columns=columns),
    )


def test_nearest_neighbours_with_probe_and_candidate_subsets(spark, case):
    overlap, rows, score_fn, _ = case
    limits = {user: 1 + user % 5 for user in list(rows)[::2]}
    candidates = set(list(rows)[5:])
    probes = spark.createDataFrame(
        [*limits.items(), (999, 2)], "user_id bigint, top_n int"
    )
    actual = overlap.nearest(
        4,
        probes,
        spark.createDataFrame([(user,) for user in candidates], "user_id bigint"),
    )
    columns = ["user_id", "other_user_id", "score", "rank"]
    expected = [
        (user, *neighbour)
        for user in limits
        for neighbour in rank_neighbours(
            rows, user, candidates - {user}, score_fn, min(limits[user], 4)
        )
    ]
    assert_same_rows(actual.select(columns), pd.DataFrame(expected, columns=columns))


def test_nearest_raters_per_target(case, targets):
    overlap, rows, score_fn, measure = case
    positive_only = measure.min_support > 1
    expected = []
    for user, movie in TARGETS:
        raters = [
            other
            for other in rows
            if movie in rows[other] and other != user and user in rows
        ]
        for other, score, rank in rank_neighbours(
            rows, user, raters, score_fn, 5, positive_only
        ):
            expected.append(
                (
                    user,
                    movie,
                    movie in rows[user],
                    other,
                    rows[other][movie],
                    score,
                    rank,
                )
            )
    columns = [
        "user_id",
        "movie_id",
        "rated",
        "other_user_id",
        "value",
        "score",
        "rank",
    ]
    actual = overlap.nearest_in_column(targets, 5, positive_only)
    assert_same_rows(actual.select(columns), pd.DataFrame(expected, columns=columns))


@pytest.mark.parametrize("tiling", TILINGS)
def test_score_totals_per_target(spark, targets, tiling):
    expected = []
    for user, movie in TARGETS:
        user_row = RATINGS.get(user, {})
        overlapping = [
            row for row in RATINGS.values() if movie in row and support(user_row, row)
        ]
        mean_diffs = [
            sum(user_row[key] - row[key] for key in user_row.keys() & row.keys())
            / support(user_row, row)
            for row in overlapping
        ]
        if mean_diffs:
            expected.append((user, movie, sum(mean_diffs), len(mean_diffs)))
    actual = (
        _build_overlap(spark, RATINGS, MeanDifference(), TILINGS[tiling])
        .totals_in_column(targets)
        .toPandas()
    )
    assert_same_rows(
        actual[actual.score_count > 0], pd.DataFrame(expected, columns=actual.columns)
    )
    assert len(actual) == len(RATINGS) * 5


def test_hub_weight_ties_after_rounding_are_broken_by_lowest_id(spark):
    rows = {
        user: {HUB_MOVIE_ID: 5.0, user + 1000: 1e-5 * (40 - user) / 40}
        for user in range(40)
    }
    actual = (
        _build_overlap(spark, rows, Cosine(), TILINGS["hub"])
        .nearest(3)
        .where("user_id = 20")
        .orderBy("rank")
    )
    assert [row.other_user_id for row in actual.collect()] == [0, 1, 2]


@pytest.mark.parametrize(
    "tiling", ["blocks_and_three_hubs", "heavy_rows", "short_columns"]
)
def test_triangular_tiling_returns_all_ascending_pairs_with_correct_sign(spark, tiling):
    overlap = _build_overlap(spark, RATINGS, MeanDifference(), TILINGS[tiling])
    assert_same_rows(
        overlap.pairs(ascending=True), overlap.pairs().where("user_id < other_user_id")
    )


@pytest.mark.parametrize(("column_cells", "is_tiled"), [(4, False), (100, True)])
def test_only_dense_columns_are_tiled(spark, capsys, column_cells, is_tiled):
    cells = spark.range(2000).selectExpr(
        "id AS user_id", f"id DIV {column_cells} AS movie_id", "3D AS rating"
    )
    Overlap(cells, USERS, Cosine(), tiling=Tiling(block_cells=100)).nearest(3).explain()
    plan = capsys.readouterr().out
    assert ("InArrow" in plan) == is_tiled
    assert ("WindowGroupLimit" in plan) != is_tiled


def test_candidate_pruning_with_three_hubs_preserves_nearest_neighbours(spark):
    rng = random.Random(5)
    rows = {
        user: {
            HUB_MOVIE_ID + offset: rng.choice([2.0, 4.0])
            for offset in range(3)
            if rng.random() < 0.7
        }
        for user in range(700)
    }
    rows = {
        user: row | {1000 + rng.randrange(300): rng.uniform(0.5, 5)}
        for user, row in rows.items()
    }
    overlap = _build_overlap(spark, rows, Cosine(), Tiling(hub_cells=100, hub_growth=1))
    assert (
        overlap._hub_leaders(overlap._rows, 3).select("row").distinct().count()
        <= 19 * 8
    )
    columns = ["user_id", "other_user_id", "score", "rank"]
    expected = [
        (user, *neighbour)
        for user in rows
        for neighbour in rank_neighbours(rows, user, rows.keys() - {user}, cosine, 3)
    ]
    assert_same_rows(
        overlap.nearest(3).select(columns), pd.DataFrame(expected, columns=columns)
    )


def test_hub_totals_avoid_pairwise_comparison(spark):
    # Two columns of 200,000 entries would require 80 billion pairwise products.
    num_users = 200_000
    cells = spark.range(num_users).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L, id)) AS movie_id"
    )
    cells = materialize(
        cells.selectExpr("*", "CAST(1 + user_id % 5 AS double) AS rating")
    )
    totals = (
        Overlap(cells, USERS, MeanDifference())
        .totals_in_column(cells)
        .where("movie_id < 0")
    )
    actual = (
        totals.selectExpr("user_id % 5", "round(score_sum)", "score_count")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (remainder, (remainder - 2.0) * num_users, num_users) for remainder in range(5)
    ]


def _two_batch_tiling(whole_blocks: int) -> Tiling:
    batch_size = sum(map(len, RATINGS.values())) // 2 + 1
    return Tiling(
        batch_size,
        heavy_row_cells=9,
        hub_cells=10,
        record_products=0,
        whole_blocks=whole_blocks,
        batch_cells=batch_size,
    )


@pytest.mark.parametrize(
    "whole_blocks", [0, 1000], ids=["shared columns", "whole blocks"]
)
def test_nearest_neighbours_are_merged_and_materialized_per_batch(spark, whole_blocks):
    actual = _build_overlap(
        spark, RATINGS, Cosine(), _two_batch_tiling(whole_blocks)
    ).nearest(7, include_self=True)
    columns = ["user_id", "other_user_id", "score", "rank"]
    expected = [
        (user, *neighbour)
        for user in RATINGS
        for neighbour in rank_neighbours(RATINGS, user, RATINGS, cosine, 7)
    ]
    assert "Exchange" not in physical_plan(actual)
    assert_same_rows(actual.select(columns), pd.DataFrame(expected, columns=columns))


def test_batched_totals_match_unbatched(spark, targets):
    unbatched, batched = (
        _build_overlap(spark, RATINGS, MeanDifference(), tiling).totals_in_column(
            targets
        )
        for tiling in (Tiling(), _two_batch_tiling(1000))
    )
    assert "Exchange" not in physical_plan(batched)
    assert_same_rows(batched, unbatched)


def test_bundled_tile_slices_keep_rows_intact_and_cover_all_shared_entries():
    cells = [(user, movie) for user, row in RATINGS.items() for movie in row]
    probes = cells[:150]
    candidates = [cell for cell in cells[100:] if cell[1] != 3]

    def bundle_entries(entries: list[tuple], is_probe: bool) -> pd.DataFrame:
        rows = pd.DataFrame(entries, columns=["row", "column"]).assign(
            heavy=False, block=0
        )
        packed = pa.Table.from_batches(
            bundles.bundle(iter([pa.record_batch(rows)]))
        ).to_pandas()
        tile_keys = {
            f"{side}_{suffix}": 0
            for side in ("probe", "candidate")
            for suffix in ("heavy", "block")
        }
        return packed.assign(is_probe=is_probe, **tile_keys)

    tile = pa.table(
        pd.concat([bundle_entries(probes, True), bundle_entries(candidates, False)])
    )
    slices = [
        tile_slice.to_pylist()
        for tile_slice in bundles.iter_shared_columns(tile, slice_entries=50)
    ]
    records = itertools.chain(*slices)
    pairs = [
        (a["row"], b["row"], record["column"])
        for record in records
        for a in record["probes"]
        for b in record["candidates"]
    ]
    assert sorted(pairs) == sorted(
        (a, b, col_a)
        for a, col_a in probes
        for b, col_b in candidates
        if col_a == col_b
    )
    row_ids = [
        {entry["row"] for record in tile_slice for entry in record["probes"]}
        for tile_slice in slices
    ]
    assert len(row_ids) == 3 and sum(map(len, row_ids)) == len(set().union(*row_ids))
