"""Reference SQL queries for the feature jobs."""

from tastegrid.plans.inputs_sql import FEED_PAIRS, HISTORY, SAMPLE, SPLIT_CELLS, cosines


def _means_cte(pairs: str, cells: str) -> str:
    return f"""means AS (
    SELECT p.*, (SELECT round_even(avg(rating), 2) FROM {cells}) AS global_average, user_mean, movie_mean
    FROM {pairs} p
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM {cells} GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM {cells} GROUP BY ALL) USING (movie_id))"""


def _nearest_neighbours_ctes(cells: str, axis: str) -> str:
    return f"""{cosines(cells, axis)},
nearest_{axis}s AS (
    SELECT user_id, movie_id, list(rating ORDER BY place) AS {axis}_list
    FROM (
        SELECT p.user_id, p.movie_id, c.rating, row_number() OVER (
            PARTITION BY p.user_id, p.movie_id ORDER BY round(coalesce(similarity, 0), 9) DESC, c.{axis}_id) AS place
        FROM (SELECT DISTINCT user_id, movie_id FROM means WHERE user_mean + movie_mean IS NOT NULL) p
        JOIN {cells} c USING ({"movie_id" if axis == "user" else "user_id"})
        LEFT JOIN {axis}_cosines ON id = p.{axis}_id AND other_id = c.{axis}_id
        WHERE c.{axis}_id <> p.{axis}_id QUALIFY place <= 5)
    GROUP BY ALL)"""


def _padded_rating_columns(axis: str) -> str:
    prefix, mean_col = ("sur", "movie_mean") if axis == "user" else ("smr", "user_mean")
    fill_value = f"if(user_mean + movie_mean IS NULL, global_average, {mean_col})"
    return ", ".join(
        f"coalesce({axis}_list[{rank}], {fill_value}) AS {prefix}{rank}"
        for rank in range(1, 6)
    )


_AVERAGES = """global_average, coalesce(user_mean, global_average) AS user_average,
    coalesce(movie_mean, global_average) AS movie_average"""


def _regression_table(cells: str) -> str:
    return f"""known AS MATERIALIZED (FROM {cells} WHERE split = 'train'),
{_means_cte(cells, "known")}, {_nearest_neighbours_ctes("known", "user")}, {_nearest_neighbours_ctes("known", "movie")}
SELECT split, user_id, movie_id, {_AVERAGES}, {_padded_rating_columns("user")}, {_padded_rating_columns("movie")}, rating
FROM means LEFT JOIN nearest_users USING (user_id, movie_id) LEFT JOIN nearest_movies USING (user_id, movie_id)
WHERE global_average IS NOT NULL"""


def _feed_neighbours(axis: str) -> str:
    return f"""WITH {HISTORY}, {FEED_PAIRS}, {_means_cte("feed_pairs", "history")}, {_nearest_neighbours_ctes("history", axis)}
SELECT user_id, movie_id, {_padded_rating_columns(axis)}, CAST(coalesce(len({axis}_list), 0) AS INTEGER) AS neighbour_count
FROM means LEFT JOIN nearest_{axis}s USING (user_id, movie_id)"""


MEAN_FEATURES = f"""WITH {HISTORY}, {FEED_PAIRS}, {_means_cte("feed_pairs", "history")}
SELECT user_id, movie_id, {_AVERAGES}, user_mean IS NOT NULL AS user_known, movie_mean IS NOT NULL AS movie_known
FROM means"""

SIMILAR_USER_RATINGS = _feed_neighbours("user")
SIMILAR_MOVIE_RATINGS = _feed_neighbours("movie")
BUILD_REGRESSION_TABLES = f"WITH {SPLIT_CELLS}, {_regression_table('cells')}"
SAMPLED_REGRESSION_TABLES = f"WITH {SAMPLE}, {_regression_table('sampled')}"
