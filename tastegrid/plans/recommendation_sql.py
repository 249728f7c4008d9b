"""Reference SQL for the output of the exact recommendation jobs, computed by scoring every candidate."""

from tastegrid.plans.inputs_sql import (
    SPLIT_CELLS,
    STORED_MODEL,
    baseline,
    clipped,
    neighbour_estimates,
)

_UNRATED = """unrated AS MATERIALIZED (
    SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM train)) AS movie_id
    FROM (SELECT user_id FROM user_requests INTERSECT SELECT user_id FROM train)
    EXCEPT SELECT user_id, movie_id FROM train)"""

STORED_MODEL_RANKING = f"""{STORED_MODEL},
candidates AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM model_movies SEMI JOIN movies USING (movie_id))) AS movie_id
    FROM model_users
    EXCEPT SELECT user_id, movie_id FROM ratings),
ranking AS MATERIALIZED (
    SELECT user_id, movie_id, 3.5 + u.bias + m.bias + list_dot_product(taste, factors) AS score,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank
    FROM candidates JOIN tastes u USING (user_id) JOIN model_movies m USING (movie_id))"""

TOP_N_PER_USER = """
SELECT model_name, user_id,
    CAST(row_number() OVER (PARTITION BY model_name, user_id ORDER BY max(estimate) DESC, movie_id) AS INTEGER) AS rank,
    movie_id, max(estimate) AS estimate
FROM prediction_log WHERE isfinite(estimate) GROUP BY model_name, user_id, movie_id QUALIFY rank <= 10"""

RECOMMEND_FROM_PREDICTIONS = """
WITH ranked AS (
    SELECT user_id, movie_id, max(estimate) AS predicted_rating,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY max(estimate) DESC, movie_id) AS INTEGER) AS rank
    FROM prediction_log WHERE model_name = 'model_c' AND isfinite(estimate) GROUP BY user_id, movie_id)
SELECT request_id, rank, user_id, movie_id, title, genres, predicted_rating
FROM user_requests JOIN ranked USING (user_id) JOIN movies USING (movie_id) WHERE rank <= coalesce(top_n, 10)"""

UNRATED_PAIRS = f"WITH {SPLIT_CELLS}, {_UNRATED} SELECT * FROM unrated"

RECOMMEND_FROM_SAVED_MODEL = f"""WITH {STORED_MODEL_RANKING}
SELECT user_id, rank, movie_id, title, genres, {clipped("score")} AS predicted_rating
FROM ranking JOIN movies USING (movie_id) WHERE rank <= 10"""

RECOMMEND_ON_REQUEST = f"""WITH {STORED_MODEL_RANKING}
SELECT request_id, rank, user_id, movie_id, title, genres, {clipped("score")} AS predicted_rating
FROM user_requests JOIN ranking USING (user_id) JOIN movies USING (movie_id) WHERE rank <= coalesce(top_n, 10)"""

RECOMMEND_FROM_BASELINE = f"""WITH {SPLIT_CELLS}, {baseline("train")},
candidates AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM movie_biases)) AS movie_id
    FROM (SELECT DISTINCT user_id FROM cells)
    EXCEPT SELECT user_id, movie_id FROM train),
ranked AS (
    SELECT user_id,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(m.bias, 9) DESC, movie_id) AS INTEGER) AS rank,
        movie_id, (FROM mean) + coalesce(u.bias, 0) + m.bias AS estimate
    FROM candidates JOIN movie_biases m USING (movie_id) LEFT JOIN user_biases u USING (user_id))
SELECT user_id, rank, movie_id, {clipped("estimate")} AS predicted_rating FROM ranked WHERE rank <= 10"""

RECOMMEND_FROM_KNN = f"""WITH {SPLIT_CELLS}, {baseline("train")}, {_UNRATED},
ranked AS (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(estimate, 9) DESC, movie_id) AS INTEGER) AS rank
    FROM {neighbour_estimates("unrated", "movie")} JOIN movies USING (movie_id))
SELECT request_id, rank, user_id, movie_id, title, {clipped("estimate")} AS predicted_rating
FROM user_requests JOIN ranked USING (user_id) WHERE rank <= coalesce(top_n, 10)"""
