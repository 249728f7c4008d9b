"""Reference batch SQL for the final state of the streaming jobs' output tables."""

from tastegrid.plans.evaluation_sql import ERRORS
from tastegrid.plans.inputs_sql import CLEAN, EVENTS, GENRES, stored_model_scores
from tastegrid.plans.recommendation_sql import RECOMMEND_FROM_SAVED_MODEL

_ALL_RATINGS = f"""{CLEAN}, {EVENTS},
everything AS (
    SELECT user_id, movie_id, rating, rated_at, event_id FROM valid_events
    UNION ALL SELECT user_id, movie_id, rating, rated_at, NULL FROM clean)"""

STREAM_INGEST_FEED = f"""WITH {EVENTS}
SELECT event_id, user_id, movie_id, rating, rated_on, title, genres,
    epoch_us(received_at) > (CAST(rated_at AS HUGEINT) + 86400) * 1000000 AS is_late
FROM valid_events LEFT JOIN movies USING (movie_id)"""

STREAM_UPSERT_RATINGS = f"""WITH {_ALL_RATINGS}
SELECT *, CASE WHEN event_id IS NULL THEN 'kept'
               WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
               ELSE 'inserted' END AS status
FROM everything
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC NULLS LAST, rating DESC) = 1"""

STREAM_GENRE_MONTH_COUNTS = f"""WITH {CLEAN}, {GENRES}
SELECT last_day(rated_on) AS month_end, genre, count(*) AS rating_count, avg(rating) AS mean_rating
FROM clean JOIN movie_genres USING (movie_id) GROUP BY ALL"""

STREAM_RUNNING_MEANS = f"""WITH {_ALL_RATINGS}
SELECT axis, id, count(*) AS rating_count, count(event_id) AS feed_count, avg(rating) AS mean_rating
FROM (SELECT unnest(['user', 'movie']) AS axis, unnest([user_id, movie_id]) AS id, rating, event_id FROM everything)
GROUP BY axis, id"""

STREAM_MODEL_ERRORS = f"""WITH {EVENTS}, {stored_model_scores("valid_events")}
SELECT rated_on, count(*) AS event_count, {ERRORS} FROM scored GROUP BY rated_on"""

STREAM_TOP_N_PER_USER = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY estimate DESC, movie_id) AS INTEGER) AS rank,
    movie_id, estimate, model_name
FROM (
    FROM prediction_log WHERE isfinite(estimate)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY estimate DESC, model_name) = 1)
QUALIFY rank <= 10"""

STREAM_RECOMMENDATIONS = f"""WITH {EVENTS},
all_pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM valid_events),
first_lists AS (SELECT user_id, movie_id, rank AS starting_rank FROM ({RECOMMEND_FROM_SAVED_MODEL})),
last_lists AS (WITH ratings AS (FROM all_pairs) FROM ({RECOMMEND_FROM_SAVED_MODEL}))
SELECT * FROM last_lists LEFT JOIN first_lists USING (user_id, movie_id)"""
