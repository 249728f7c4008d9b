"""Reference SQL queries for the evaluation jobs."""

from tastegrid.plans.inputs_sql import (
    EVENTS,
    FEED_PAIRS,
    SPLIT_CELLS,
    baseline,
    clipped,
    stored_model_scores,
    with_baseline,
)
from tastegrid.plans.recommendation_sql import STORED_MODEL_RANKING

ERRORS = "sqrt(avg((rating - prediction) ** 2)) AS rmse, 100 * avg(abs(rating - prediction) / rating) AS mape"

SCORE_PAIRS = (
    f"WITH {FEED_PAIRS}, {stored_model_scores('feed_pairs')} SELECT * FROM scored"
)

EVALUATE_SAVED_MODEL = f"""WITH {EVENTS}, {stored_model_scores("valid_events")}
SELECT 'svdpp' AS model_type, count(*) AS event_count,
    count(*) FILTER (NOT (user_known AND movie_known)) AS cold_count, {ERRORS}
FROM scored HAVING count(*) > 0"""

ERROR_METRICS = """
SELECT model_name, split_name, count(error) AS scored_count, count(*) - count(error) AS skipped_count,
    count(error) FILTER (details.was_impossible) AS fallback_count,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae, 100 * avg(abs(error / nullif(rating, 0))) AS mape
FROM (
    SELECT *, CASE WHEN isfinite(rating) AND isfinite(estimate) THEN rating - estimate END AS error
    FROM prediction_log)
GROUP BY model_name, split_name"""

ATTACH_PREDICTIONS = """
SELECT *, CAST(list_count([model_a, model_b, model_c]) AS INTEGER) AS model_count
FROM (
    SELECT split_name, user_id, movie_id, max(rating) FILTER (isfinite(rating)) AS rating,
        max(estimate) FILTER (isfinite(estimate) AND model_name = 'model_a') AS model_a,
        max(estimate) FILTER (isfinite(estimate) AND model_name = 'model_b') AS model_b,
        max(estimate) FILTER (isfinite(estimate) AND model_name = 'model_c') AS model_c
    FROM prediction_log GROUP BY split_name, user_id, movie_id)"""

COLD_START_ERRORS = f"""WITH {SPLIT_CELLS}, {baseline("train")},
predicted AS (
    SELECT rating, {clipped("baseline")} AS prediction,
        user_id IN (SELECT user_id FROM train) AS user_known, movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM {with_baseline("cells")} WHERE split = 'test')
SELECT CASE WHEN user_known AND movie_known THEN 'warm' WHEN movie_known THEN 'cold_user'
            WHEN user_known THEN 'cold_movie' ELSE 'cold_both' END AS segment,
    count(*) AS cell_count, {ERRORS}
FROM predicted GROUP BY segment"""

RECOMMENDATION_HIT_RATE = f"""WITH {EVENTS}, {STORED_MODEL_RANKING},
targets AS MATERIALIZED (FROM ranking SEMI JOIN valid_events USING (user_id, movie_id)),
shown AS MATERIALIZED (FROM ranking SEMI JOIN targets USING (user_id) WHERE rank <= 10)
""" + " UNION ALL ".join(
    f"""
SELECT {cutoff} AS cutoff, count(DISTINCT user_id) AS user_count, count(*) AS target_count,
    count(*) FILTER (rank <= {cutoff}) AS hit_count,
    count(DISTINCT user_id) FILTER (rank <= {cutoff}) / nullif(user_count, 0) AS hit_rate,
    (SELECT count(DISTINCT movie_id) FROM shown WHERE rank <= {cutoff}) AS movies_shown
FROM targets""" for cutoff in range(1, 11)
)
