"""Tests for boosted trees, stacked ensembles and the leaderboard."""

import json

import numpy as np
import pandas as pd
import pytest
from tastegrid.plans import training
from tastegrid.plans.inputs import split_cells
from tests.checks import assert_same_rows, expected_cells, rmse


def assert_learned(predictions: pd.DataFrame, prediction_col: str) -> None:
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert rmse(train.rating, train[prediction_col]) <= 0.85 * train.rating.std(ddof=0)
    assert rmse(test.rating, test[prediction_col]) < rmse(
        test.rating, train.rating.mean()
    )


def test_boosted_trees_outperform_mean_baseline(spark, small_dir):
    actual = training.boosted_trees_predictions(spark, small_dir).toPandas()
    assert_same_rows(actual.drop(columns="prediction"), expected_cells(small_dir))
    assert_learned(actual, "prediction")


def test_out_of_fold_stack_rmse_is_comparable_to_svdpp(spark, medium_dir):
    actual = training.out_of_fold_stack(spark, medium_dir).toPandas()
    assert_same_rows(
        actual[["split", "user_id", "movie_id", "rating"]], expected_cells(medium_dir)
    )
    train_mean = actual[actual.split == "train"].rating.mean()
    for _, cells in actual.groupby("split"):
        stack_rmse = rmse(cells.rating, cells.prediction)
        svdpp_rmse = rmse(cells.rating, cells.svdpp)
        np.testing.assert_allclose(
            cells[["stack_rmse", "svdpp_rmse"]], [[stack_rmse, svdpp_rmse]] * len(cells)
        )
        assert (
            stack_rmse < rmse(cells.rating, train_mean)
            and stack_rmse <= 1.1 * svdpp_rmse
        )
