"""Tests for serving predictions from a saved stacked ensemble."""

import shutil

import numpy as np
import pandas as pd

from tastegrid.axes import USER_MOVIE_KEY
from tastegrid.plans import training
from tastegrid.plans.inputs import split_cells, train_cells
from tastegrid.plans.inputs_sql import EVENTS
from tests.checks import assert_same_rows, expected_cells, rmse, run_sql
from tests.tables import write_tables


def test_saved_stack_outperforms_mean_baseline_on_feed(spark, small_dir, tmp_path):
    predictions = training.serve_saved_stack(
        spark, small_dir, str(tmp_path / "work")
    ).toPandas()
    train = expected_cells(small_dir).query("split == 'train'")
    pairs = run_sql(
        "SELECT DISTINCT user_id, movie_id FROM rating_feed WHERE user_id + movie_id NOTNULL",
        small_dir,
    )
    expected = (
        pairs.to_pandas()
        .merge(train, how="left")
        .assign(in_train=lambda df: df.rating.notna())
    )
    assert_same_rows(
        predictions[[*USER_MOVIE_KEY, "in_train"]],
        expected[[*USER_MOVIE_KEY, "in_train"]],
    )
    assert predictions.notna().all(axis=None)
    events = (
        run_sql(f"WITH {EVENTS} FROM valid_events", small_dir)
        .to_pandas()
        .merge(predictions[~predictions.in_train])
    )
    for model in ("prediction", "biased_mf", "svdpp"):
        assert rmse(events.rating, events[model]) < rmse(
            events.rating, train.rating.mean()
        )

    shutil.copyfile(
        f"{small_dir}/rating_feed.parquet", tmp_path / "rating_feed.parquet"
    )
    assert_same_rows(
        training.serve_saved_stack(
            spark, str(tmp_path), str(tmp_path / "work"), train=False
        ),
        predictions,
    )


def test_empty_training_set_yields_no_predictions(spark, small_dir, tmp_path):
    shutil.copyfile(
        f"{small_dir}/rating_feed.parquet",
        f"{write_tables(tmp_path)}/rating_feed.parquet",
    )
    assert training.serve_saved_stack(spark, str(tmp_path)).collect() == []
