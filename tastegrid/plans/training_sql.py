"""Reference SQL for the output of the closed-form rating model jobs."""

from tastegrid.plans.inputs_sql import (
    FOLD,
    SPLIT_CELLS,
    baseline,
    clipped,
    neighbour_estimates,
    with_baseline,
)


def _knn_predictions(axis: str) -> str:
    return f"""WITH {SPLIT_CELLS}, {baseline("train")}
SELECT split, user_id, movie_id, rating, {clipped("estimate")} AS prediction, neighbour_count
FROM {neighbour_estimates("cells", axis)}"""


def _slope_one(pairs: str, cells: str) -> str:
    return f"""(
    WITH deviations AS (
        SELECT a.movie_id, b.movie_id AS other_id, avg(a.rating - b.rating) AS deviation
        FROM {cells} a JOIN {cells} b USING (user_id) GROUP BY ALL),
    leads AS (
        SELECT user_id, p.movie_id, avg(deviation) AS lead, count(*) AS used
        FROM (SELECT DISTINCT user_id, movie_id FROM {pairs}) p JOIN {cells} c USING (user_id)
        JOIN deviations d ON d.movie_id = p.movie_id AND other_id = c.movie_id GROUP BY ALL),
    estimates AS (
        SELECT p.*, coalesce(used, 0) AS movies_used,
            CASE WHEN user_mean IS NOT NULL AND movie_id IN (SELECT movie_id FROM {cells})
                 THEN user_mean + coalesce(lead, 0)
                 ELSE (SELECT avg(rating) FROM {cells}) END AS estimate
        FROM {pairs} p LEFT JOIN leads USING (user_id, movie_id)
        LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM {cells} GROUP BY ALL) USING (user_id))
    SELECT split, user_id, movie_id, rating, {clipped("estimate")} AS prediction, movies_used FROM estimates)"""


BIAS_BASELINE = f"""WITH {SPLIT_CELLS}, {baseline("train")}
SELECT 'user' AS axis, user_id AS id, cell_count, bias, (FROM mean) AS global_mean FROM user_biases
UNION ALL SELECT 'movie', movie_id, cell_count, bias, (FROM mean) FROM movie_biases"""

BASELINE_PREDICTIONS = f"""WITH {SPLIT_CELLS}, {baseline("train")}
SELECT *, sqrt(avg((rating - prediction) ** 2) OVER whole) AS split_rmse,
    100 * avg(abs(rating - prediction) / rating) OVER whole AS split_mape
FROM (SELECT split, user_id, movie_id, rating, {clipped("baseline")} AS prediction FROM {with_baseline("cells")})
WINDOW whole AS (PARTITION BY split)"""

KNN_USER_PREDICTIONS = _knn_predictions("user")
KNN_MOVIE_PREDICTIONS = _knn_predictions("movie")
SLOPE_ONE_PREDICTIONS = (
    f"WITH {SPLIT_CELLS} SELECT * FROM {_slope_one('cells', 'train')}"
)

SLOPE_ONE_DEVIATIONS = f"""WITH {SPLIT_CELLS}
SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS support, avg(a.rating - b.rating) AS deviation
FROM train a JOIN train b USING (user_id) WHERE a.movie_id < b.movie_id GROUP BY ALL"""

OUT_OF_FOLD_PREDICTIONS = f"""WITH {SPLIT_CELLS},
folded AS MATERIALIZED (SELECT *, CASE WHEN split = 'train' THEN {FOLD} END AS fold FROM cells)
""" + " UNION ALL ".join(
    f"""(
WITH held_out AS (FROM folded WHERE fold IS NOT DISTINCT FROM {fold}),
fitted AS MATERIALIZED (FROM folded WHERE split = 'train' AND fold IS DISTINCT FROM {fold}), {baseline("fitted")}
SELECT n.split, user_id, movie_id, fold, n.rating, {clipped("n.baseline")} AS baseline,
    {clipped("estimate")} AS knn_movie, prediction AS slope_one
FROM {neighbour_estimates("held_out", "movie")} n JOIN {_slope_one("held_out", "fitted")} USING (user_id, movie_id))"""
    for fold in (0, 1, 2, "NULL")
)
