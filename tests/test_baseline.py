"""The bias baseline matches reference alternating sweeps regardless of how cells are partitioned into blocks."""

import pandas as pd
import pytest

from tastegrid.models.baseline import BiasBaseline
from tests.checks import assert_same_rows
from tests.tables import make_synthetic_cells
from tests.test_blocks import (
    dense_cells,
    new_checkpoint_prefixes,
    list_checkpoint_folders,
)


def reference_bias_sweeps(
    cells: pd.DataFrame, estimator: BiasBaseline
) -> dict[str, pd.DataFrame]:
    centred_ratings = cells.rating - cells.rating.mean()
    other_bias = 0.0
    biases_by_key = {}
    penalties = [
        ("movie_id", estimator.movie_regularisation),
        ("user_id", estimator.user_regularisation),
    ]
    for key, penalty in penalties * estimator.sweeps:
        groups = (centred_ratings - other_bias).groupby(cells[key])
        biases_by_key[key] = pd.DataFrame(
            {
                "cell_count": groups.size(),
                "bias": groups.sum() / (penalty + groups.size()),
            }
        )
        other_bias = cells[key].map(biases_by_key[key].bias)
    return {key: biases.reset_index() for key, biases in biases_by_key.items()}


@pytest.mark.parametrize(
    "block_cells", [150, 10_000], ids=["a split user", "whole users"]
)
def test_biases_match_reference_sweeps(spark, block_cells):
    cells = make_synthetic_cells(users=12, movies=400, density=1.0).drop(
        columns="held_out"
    )
    cells = cells[(cells.user_id == 0) | ((cells.user_id + cells.movie_id) % 5 == 0)]
    estimator = BiasBaseline(sweeps=2, movie_regularisation=3, user_regularisation=0)
    model = estimator.fit(spark.createDataFrame(cells), block_cells)
    expected = reference_bias_sweeps(cells, estimator)
    assert_same_rows(model.users, expected["user_id"])
    assert_same_rows(model.movies, expected["movie_id"])


@pytest.mark.parametrize("settings", [{"sweeps": 0}, {"user_regularisation": -1}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="at least one sweep"):
        BiasBaseline(**settings)


def test_grouped_blocks_match_reference_and_clean_up_intermediate_checkpoints(spark):
    cells = dense_cells(spark)
    estimator = BiasBaseline(sweeps=5)
    existing_folders = list_checkpoint_folders(spark)
    model = estimator.fit(cells, block_cells=200)
    expected = reference_bias_sweeps(cells.toPandas(), estimator)
    assert new_checkpoint_prefixes(spark, existing_folders) == ["table"]
    assert_same_rows(model.users, expected["user_id"])
    assert_same_rows(model.movies, expected["movie_id"])
