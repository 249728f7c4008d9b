"""Reference SQL for the output of the k-NN hyperparameter grid searches."""

from tastegrid.plans.inputs_sql import (
    FOLD,
    SPLIT_CELLS,
    baseline,
    clipped,
    neighbour_estimates,
)


def _fold_errors(axis: str, fold: int) -> str:
    errors_sql = " UNION ALL ".join(f"""
    SELECT {shrinkage} AS shrinkage, k, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
    FROM (
        SELECT k, rating - {clipped("estimate")} AS error
        FROM {neighbour_estimates("held_out", axis, shrinkage, (5, 20, 40, 80))})
    GROUP BY k""" for shrinkage in (60, 80, 140))
    return f"""(
    WITH held_out AS MATERIALIZED (FROM train WHERE {FOLD} = {fold}),
    fitted AS MATERIALIZED (FROM train WHERE {FOLD} <> {fold}), {baseline("fitted")} {errors_sql})"""


def _search(axis: str) -> str:
    return f"""WITH {SPLIT_CELLS}
SELECT shrinkage, k, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae,
    row_number() OVER (ORDER BY round(avg(rmse), 9), shrinkage, k) = 1 AS is_best
FROM ({" UNION ALL ".join(_fold_errors(axis, fold) for fold in range(3))}) GROUP BY shrinkage, k"""


TUNE_KNN_USER = _search("user")
TUNE_KNN_MOVIE = _search("movie")
