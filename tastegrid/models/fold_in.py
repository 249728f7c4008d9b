"""Fold new users into a fitted SVD++ model without retraining it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt

from tastegrid.kernels.arrow import from_matrix, numbers, to_matrix
from tastegrid.models.factorization import FactorModel
from tastegrid.operators.cleaning import filter_valid_ratings
from tastegrid.operators.joins import lookup_join
from tastegrid.operators.matrix import to_cells

_SCHEMA = (
    "user_id bigint, cell_count bigint, bias double, factors array<double>, taste array<double>, "
    "rmse_before double, rmse_after double"
)


def fold_in(model: FactorModel, ratings: DataFrame, penalty: float = 0.02) -> DataFrame:
    """Fit a ridge regression for each new user with at least one valid rating of a movie in the model.

    ``bias`` and ``factors`` minimise the squared error on the user's cells, with an L2 weight of ``penalty`` times
    the cell count. ``rmse_before`` is the error of the model's cold-start fallback. The normal equations are
    aggregated in Spark, so a user may have any number of ratings.
    """
    rank = model.settings.n_factors
    ratings = ratings.join(model.users.select("user_id"), "user_id", "left_anti")
    new_users = (
        ratings.select("user_id")
        .distinct()
        .withColumns({"bias": lit(0.0), "factors": lit([0.0] * rank)})
    )
    initial_model = FactorModel.from_tables(
        new_users, model.movies, ratings, model.global_mean
    )
    cells = lookup_join(
        initial_model.score(to_cells(filter_valid_ratings(ratings))),
        model.movies,
        "movie_id",
        "inner",
    )

    # The last term is the target y, so the pairwise products give the Gram matrix X'X as well as X'y and y'y.
    terms = [
        lit(1.0),
        *[col("factors")[index] for index in range(rank)],
        col("rating") - col("score"),
    ]
    user_stats = cells.groupBy("user_id").agg(
        count("*").alias("cell_count"),
        sqrt(avg((col("rating") - model.global_mean - col("bias")) ** 2)).alias(
            "rmse_before"
        ),
        array(
            *[
                F.sum(left * right)
                for left, right in combinations_with_replacement(terms, 2)
            ]
        ).alias("products"),
    )
    normal_equations = user_stats.join(
        initial_model.users.select("user_id", "taste"), "user_id"
    )
    return normal_equations.mapInArrow(
        partial(_solve_ridge, unknowns=rank + 1, penalty=penalty), _SCHEMA
    )


def _solve_ridge(
    batches: Iterator[pa.RecordBatch], unknowns: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    rows, columns = np.triu_indices(unknowns + 1)
    for batch in batches:
        counts = numbers(batch["cell_count"])
        products = np.empty((len(batch), unknowns + 1, unknowns + 1))
        products[:, rows, columns] = products[:, columns, rows] = to_matrix(
            batch["products"]
        )
        regularised_gram = products[:, :-1, :-1] + penalty * counts[
            :, None, None
        ] * np.eye(unknowns)
        solution = np.linalg.solve(regularised_gram, products[:, :-1, -1:])[..., 0]
        residual_weights = np.insert(solution, unknowns, -1, axis=1)
        squared_error = np.einsum(
            "ui,uij,uj->u", residual_weights, products, residual_weights
        )
        yield pa.record_batch(
            {
                "user_id": batch["user_id"],
                "cell_count": counts,
                "bias": solution[:, 0],
                "factors": from_matrix(solution[:, 1:]),
                "taste": from_matrix(solution[:, 1:] + to_matrix(batch["taste"])),
                "rmse_before": batch["rmse_before"],
                "rmse_after": np.sqrt(np.maximum(squared_error, 0) / counts),
            }
        )
