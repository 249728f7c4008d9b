"""Reference SQL for the output of the exact similarity jobs."""

from tastegrid.plans.inputs_sql import (
    EVENTS,
    HISTORY,
    SPLIT_CELLS,
    baseline,
    correlations,
    cosines,
)

_RANK = "CAST(row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, other_id) AS INTEGER) AS rank"

MOVIE_SIMILARITY = f"""WITH {SPLIT_CELLS}, {cosines("train", "movie")}
SELECT id AS movie_id, other_id AS other_movie_id, similarity, support FROM movie_cosines"""

MOVIE_NEIGHBOURS = f"""WITH {SPLIT_CELLS}, {cosines("train", "movie")}
SELECT id AS movie_id, {_RANK}, other_id AS other_movie_id, title, genres, similarity
FROM movie_cosines LEFT JOIN movies ON movies.movie_id = other_id WHERE id <> other_id QUALIFY rank <= 10"""

SIMILAR_USERS = f"""WITH {SPLIT_CELLS}, {cosines("train", "user")},
ranked AS (SELECT *, {_RANK} FROM user_cosines WHERE id <> other_id AND id IN (SELECT user_id FROM user_requests))
SELECT request_id, rank, user_id, other_id AS other_user_id, similarity
FROM user_requests JOIN ranked ON id = user_id WHERE rank <= coalesce(top_n, 10)"""

USER_NEIGHBOURS = f"""WITH {SPLIT_CELLS}, {cosines("train", "user")}
SELECT id AS user_id, {_RANK}, other_id AS other_user_id, similarity FROM user_cosines QUALIFY rank <= 100"""

PEARSON_MOVIE_SIMILARITY = f"""WITH {SPLIT_CELLS}, {baseline("train")}, {correlations("movie")}
SELECT id AS movie_id, other_id AS other_movie_id, support, similarity FROM correlations WHERE id < other_id"""

PEARSON_USER_NEIGHBOURS = f"""WITH {SPLIT_CELLS}, {baseline("train")}, {correlations("user")}
SELECT id AS user_id, {_RANK}, other_id AS other_user_id, support, similarity
FROM correlations WHERE round(similarity, 9) > 0 QUALIFY rank <= 40"""

REFRESH_MOVIE_SIMILARITY = f"""WITH {HISTORY}, {EVENTS},
refreshed AS (
    SELECT user_id, movie_id, sum(rating) AS rating
    FROM (FROM history UNION ALL SELECT user_id, movie_id, rating FROM valid_events) GROUP BY ALL),
{cosines("refreshed", "movie")},
earlier AS (
    SELECT a.movie_id AS id, b.movie_id AS other_id, count(*) AS old_support
    FROM history a JOIN history b USING (user_id) GROUP BY ALL)
SELECT id AS movie_id, other_id AS other_movie_id, similarity, support, coalesce(old_support, 0) AS old_support
FROM movie_cosines LEFT JOIN earlier USING (id, other_id) WHERE id < other_id"""
