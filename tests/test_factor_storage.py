"""Fitting keeps disk usage low regardless of the number of iterations and hyperparameter settings."""

import re
from dataclasses import replace

from tastegrid.functions.hashing import assign_fold
from tastegrid.models import factorization
from tastegrid.models.factorization import (
    SVDPP,
    Factorization,
    FactorModel,
    held_out_errors,
)
from tastegrid.operators import blocks
from tests.checks import assert_same_rows, physical_plan
from tests.test_blocks import (
    dense_cells,
    new_checkpoint_prefixes,
    list_checkpoint_folders,
)


def test_checkpointing_every_iteration_gives_same_model_and_cleans_up(
    spark, monkeypatch
):
    cells = dense_cells(spark)
    estimator = replace(SVDPP, sweeps=3)
    expected = estimator.fit(cells)
    existing_folders = list_checkpoint_folders(spark)
    monkeypatch.setattr(blocks, "MESSAGE_BYTES", 1)
    model = estimator.fit(cells, block_cells=200)
    assert new_checkpoint_prefixes(spark, existing_folders) == ["table"]
    assert_same_rows(model.transform(cells), expected.transform(cells))


def test_grid_search_with_large_messages_runs_in_batches_with_same_errors(
    spark, monkeypatch
):
    cells = dense_cells(spark).withColumn("fold", assign_fold(2))
    fold_means = {0: 3.0, 1: 3.1}
    grid = [
        Factorization(rank, sweeps=2)
        for rank in range(1, spark.sparkContext.defaultParallelism // 2 + 2)
    ]
    expected = held_out_errors(cells, grid, fold_means)
    original_passes = factorization._passes
    batches = []
    monkeypatch.setattr(factorization, "MESSAGE_BYTES", 1)
    monkeypatch.setattr(
        factorization,
        "_passes",
        lambda packed, fits: batches.append(fits) or original_passes(packed, fits),
    )
    assert_same_rows(
        held_out_errors(cells, grid, fold_means, block_cells=1000), expected
    )
    assert len(batches) > 1


def test_taste_vectors_are_aggregated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(factorization, "_TASK_FACTORS", 40)
    users = spark.range(400).selectExpr(
        "id AS user_id", "0D AS bias", "array(1D) AS factors"
    )
    movies = spark.range(9).selectExpr(
        "id AS movie_id", "array(1D) AS factors", "array(2D) AS implicit_factors"
    )
    tastes = FactorModel.from_tables(users, movies, dense_cells(spark), 3.0).users
    assert (
        len(
            re.findall(
                r"hashpartitioning\(user_id[^)]*, 100\), REPARTITION_BY_NUM",
                physical_plan(tastes),
            )
        )
        == 2
    )
    assert [user.taste for user in tastes.collect()] == [[7.0]] * 400
