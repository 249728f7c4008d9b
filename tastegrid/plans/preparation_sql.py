"""Reference SQL for the output of the data preparation jobs."""

from tastegrid.plans.inputs_sql import (
    RATED_ON,
    SAMPLE,
    SPLIT_CELLS,
    SPLIT_ROWS,
    cosines,
)

DENSE_MOVIE_IDS = """
SELECT movie_id AS source_movie_id, row_number() OVER (ORDER BY movies.movie_id) AS movie_id, title, genres
FROM movies"""

TRANSFORM_INTERACTIONS = f"""
WITH dated AS (
    SELECT user_id, movie_id AS source_movie_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating,
        {RATED_ON} AS rated_on
    FROM ratings)
SELECT row_number() OVER (ORDER BY rated_on NULLS LAST, user_id, source_movie_id, rating NULLS LAST) - 1 AS row_index,
    user_id, movie_id, source_movie_id, rating, rated_on, title, genres
FROM dated LEFT JOIN ({DENSE_MOVIE_IDS}) USING (source_movie_id)"""

RATING_CALENDAR = f"""
SELECT user_id, movie_id, rated_at, {RATED_ON} AS rated_on, dayname(rated_on) AS day_name,
    isodow(rated_on) >= 6 AS is_weekend, isodow(rated_on) = 7 AS is_sunday
FROM ratings"""

CHRONOLOGICAL_SPLIT = f"""WITH {SPLIT_ROWS}
SELECT row_index, split, user_id, movie_id, rating, rated_at, rated_on FROM split_rows"""

TRAINING_CATALOG = f"""WITH {SPLIT_ROWS}
SELECT title, movie_id, genres FROM split_rows JOIN movies USING (movie_id)
WHERE split = 'train' AND title IS NOT NULL QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_index) = 1"""

RATING_MATRIX = f"""WITH {SPLIT_ROWS}
SELECT split, user_id, movie_id, sum(rating) AS rating, count(*) AS row_count, avg(rating) AS mean_rating,
    first(rating ORDER BY rated_at DESC, rating DESC) AS latest_rating
FROM split_rows GROUP BY split, user_id, movie_id"""

MATRIX_SPARSITY = f"""WITH {SPLIT_CELLS}
SELECT split, max(user_id) + 1 AS matrix_rows, max(movie_id) + 1 AS matrix_columns, count(*) AS cell_count,
    100 * (1 - cell_count / nullif(CAST(matrix_rows AS DOUBLE) * matrix_columns, 0)) AS sparsity_percent
FROM cells GROUP BY split"""

MATRIX_MEANS = f"""WITH {SPLIT_CELLS}
SELECT axis, id, count(*) AS cell_count, avg(rating) AS mean_rating,
    (SELECT round_even(avg(rating), 2) FROM train) AS global_average
FROM (SELECT 'user' AS axis, user_id AS id, rating FROM train UNION ALL SELECT 'movie', movie_id, rating FROM train)
GROUP BY axis, id"""

SAMPLE_SUBMATRIX = f"WITH {SAMPLE} SELECT * FROM sampled"

RESUME_STOPPED_RUN = f"""WITH {SPLIT_CELLS}, {cosines("train", "movie")},
stored AS (
    SELECT split || '_rows' AS artifact, rating AS value FROM split_rows
    UNION ALL SELECT split || '_cells', rating FROM cells
    UNION ALL SELECT 'movie_similarity', similarity FROM movie_cosines)
SELECT artifact, count(value) AS row_count, coalesce(sum(value), 0) AS value_sum, reused
FROM (VALUES ('train_rows', true), ('test_rows', true), ('train_cells', true), ('test_cells', false),
    ('movie_similarity', false)) AS artifacts (artifact, reused)
LEFT JOIN stored USING (artifact) GROUP BY artifact, reused"""
