"""Tests for jobs that serve a trained model or a stored result."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from tastegrid.models.factorization import FactorModel
from tastegrid.plans import training
from tastegrid.plans.inputs_sql import HISTORY
from tastegrid.sources.workspace import Workspace
from tests.checks import rmse, run_sql


def table(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def test_new_user_fold_in_matches_ridge_solution(spark, small_dir, tmp_path):
    actual = (
        training.fold_in_new_users(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    movies = table("FROM model_movies", small_dir)
    existing_user_ids = table("FROM model_users", small_dir).user_id
    rated_movies = table(
        "SELECT DISTINCT user_id, movie_id FROM ratings", small_dir
    ).merge(movies)
    cells = table(f"WITH {HISTORY} FROM history", small_dir).merge(movies)
    cells = cells[~cells.user_id.isin(existing_user_ids)]
    assert sorted(actual.index) == sorted(set(cells.user_id))
    updated_model = FactorModel.load(Workspace(spark, str(tmp_path)))
    scored = updated_model.score(
        spark.createDataFrame(cells[["user_id", "movie_id", "rating"]])
    ).toPandas()
    for user_id, user_cells in cells.groupby("user_id"):
        implicit = np.stack(
            rated_movies[rated_movies.user_id == user_id].implicit_factors
        )
        design = np.insert(np.stack(user_cells.factors), 0, 1, axis=1)
        row = actual.loc[user_id]
        target = (
            user_cells.rating
            - 3.5
            - user_cells.bias
            - design[:, 1:] @ implicit.sum(axis=0) / np.sqrt(len(implicit))
        )
        solution = np.linalg.solve(
            design.T @ design + 0.02 * len(user_cells) * np.eye(11), design.T @ target
        )
        np.testing.assert_allclose([row.bias, *row.factors], solution, atol=1e-9)
        user_scores = scored[scored.user_id == user_id]
        expected = [
            len(user_cells),
            rmse(user_cells.rating, 3.5 + user_cells.bias),
            rmse(user_scores.rating, user_scores.score),
        ]
        assert [row.cell_count, row.rmse_before, row.rmse_after] == pytest.approx(
            expected
        )
    assert updated_model.users.count() == len(existing_user_ids) + len(actual)
