"""Reference SQL queries for the exploration jobs."""

from tastegrid.plans.inputs_sql import CLEAN, GENRES, RATED_ON, SPLIT_ROWS

INTERACTION_PROFILE = f"""
WITH totals AS (
    SELECT count(*) AS row_count,
        [count(user_id), count(movie_id), count(*) FILTER (NOT isnan(rating)), count({RATED_ON}), count(title),
            count(genres)] AS present
    FROM ratings LEFT JOIN movies USING (movie_id))
SELECT unnest(['user_id', 'movie_id', 'rating', 'rated_on', 'title', 'genres']) AS column_name,
    unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest(['bigint', 'bigint', 'double', 'date', 'string', 'string']) AS data_type,
    row_count, row_count - unnest(present) AS missing_count,
    CAST(6 * row_count - list_sum(present) AS BIGINT) AS total_missing
FROM totals"""

DUPLICATE_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS duplicate_keys
FROM {table}"""
    for table, key in (
        ("ratings", "user_id, movie_id"),
        ("rating_feed", "user_id, movie_id"),
        ("movies", "title"),
    )
)

SPLIT_OVERVIEW = " UNION ALL ".join(
    f"""(WITH {SPLIT_ROWS}
SELECT '{scope}' AS scope, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS movie_count, count(DISTINCT rated_on) AS date_count,
    count(DISTINCT title) AS title_count, min(rated_on) AS first_date, max(rated_on) AS last_date
FROM split_rows LEFT JOIN movies USING (movie_id) WHERE '{scope}' IN ('all', split))"""
    for scope in ("all", "train", "test")
)

FREQUENT_VALUES = f"WITH {CLEAN} " + " UNION ALL ".join(
    f"""(
SELECT '{column}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank,
    CAST({column} AS VARCHAR) AS value, count(*) AS rating_count
FROM clean LEFT JOIN movies USING (movie_id) WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY rank <= 5)"""
    for column in ("user_id", "movie_id", "rated_on", "title")
)

RATING_HISTOGRAM = f"""WITH {SPLIT_ROWS}
SELECT rating, count(*) AS rating_count, count(*) FILTER (split = 'train') AS train_count
FROM split_rows GROUP BY rating"""

GENRE_COUNTS = f"""WITH {CLEAN}, {GENRES}
SELECT genre, count(*) AS rating_count FROM clean JOIN movie_genres USING (movie_id) GROUP BY genre"""

SUMMARY_STATS = f"WITH {CLEAN} " + " UNION ALL ".join(
    f"""
SELECT '{subject}' AS subject, count(*) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
    quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM ({subquery})"""
    for subject, subquery in (
        ("rating", "SELECT rating AS v FROM clean"),
        (
            "ratings_per_user",
            "SELECT CAST(count(*) AS DOUBLE) AS v FROM clean GROUP BY user_id",
        ),
    )
)

MONTHLY_COUNTS = f"""WITH {CLEAN},
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(rated_on)), max(rated_on), INTERVAL 1 MONTH)))
        AS month_end
    FROM clean)
SELECT month_end, count(rated_on) AS rating_count
FROM months LEFT JOIN clean ON last_day(rated_on) = month_end GROUP BY month_end"""

COUNTS_BY_DAY = f"""WITH {CLEAN}
SELECT *, CAST(sum(rating_count) OVER (PARTITION BY is_weekend) AS BIGINT) AS group_count
FROM (
    SELECT dayname(rated_on) AS day_name, isodow(rated_on) >= 6 AS is_weekend, count(*) AS rating_count
    FROM clean GROUP BY ALL)"""

RATING_BOX_STATS = f"""WITH {CLEAN},
grouped AS (
    SELECT unnest([dayname(rated_on), if(isodow(rated_on) >= 6, 'weekend', 'weekday')]) AS day_group, rating
    FROM clean),
boxes AS (
    SELECT day_group, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
        quantile_cont(rating, 0.75) AS q75
    FROM grouped GROUP BY day_group),
fenced AS (
    SELECT *, rating BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM grouped JOIN boxes USING (day_group))
SELECT day_group, count(*) AS rating_count, q25, q50, q75, min(rating) FILTER (inside) AS low_whisker,
    max(rating) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY day_group, q25, q50, q75"""

USER_STATS = f"""WITH {CLEAN}
SELECT user_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM clean GROUP BY user_id"""

MOVIE_STATS = f"""WITH {CLEAN}
SELECT movie_id, title, count(*) AS rating_count, avg(rating) AS mean_rating
FROM clean LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""

MOST_RATED = f"""
SELECT axis, CAST(row_number() OVER (PARTITION BY axis ORDER BY rating_count DESC, id) AS INTEGER) AS rank,
    id, title, rating_count, mean_rating
FROM (
    SELECT 'movie' AS axis, movie_id AS id, title, rating_count, mean_rating FROM ({MOVIE_STATS})
    UNION ALL SELECT 'user', user_id, NULL, rating_count, mean_rating FROM ({USER_STATS}))
QUALIFY rank <= 15"""

POPULARITY_CURVE = f"""WITH {CLEAN}
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id) AS popularity_rank, movie_id, count(*) AS rating_count
FROM clean GROUP BY movie_id"""

ACTIVITY_QUANTILES = f"""WITH {CLEAN}
SELECT CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS "percent", unnest(found) AS ratings_per_user
FROM (
    SELECT quantile_cont(size, {[percent / 100 for percent in range(101)]}) AS found
    FROM (SELECT CAST(count(*) AS DOUBLE) AS size FROM clean GROUP BY user_id))"""

COLD_START_COVERAGE = f"WITH {SPLIT_ROWS} " + " UNION ALL ".join(f"""
SELECT '{axis}' AS axis, count(DISTINCT {axis}_id) AS total_count,
    count(DISTINCT {axis}_id) FILTER (split = 'train') AS train_count,
    total_count - train_count AS cold_count, 100 * cold_count / nullif(total_count, 0) AS cold_percent
FROM split_rows""" for axis in ("user", "movie"))

EXPLORATION_REPORT = f"""WITH {SPLIT_ROWS}, {GENRES},
scoped AS (SELECT 'all' AS scope, * FROM split_rows UNION ALL SELECT 'train', * FROM split_rows WHERE split = 'train'),
titled AS (FROM scoped LEFT JOIN movies USING (movie_id)),
with_genres AS (FROM scoped LEFT JOIN movie_genres USING (movie_id)),
per_day AS (SELECT scope, count(*) AS size FROM scoped GROUP BY scope, rated_on),
per_month AS (SELECT scope, count(*) AS size FROM scoped GROUP BY scope, last_day(rated_on)),
per_user AS (SELECT scope, count(*) AS size FROM scoped GROUP BY scope, user_id),
per_movie AS (SELECT scope, count(*) AS size FROM scoped GROUP BY scope, movie_id)
""" + "\nUNION ALL ".join(
    f"SELECT scope, '{metric}' AS metric, CAST({agg_expr} AS DOUBLE) AS value FROM {table} GROUP BY scope"
    for metric, agg_expr, table in (
        ("ratings", "count(*)", "scoped"),
        ("users", "count(DISTINCT user_id)", "scoped"),
        ("movies", "count(DISTINCT movie_id)", "scoped"),
        ("dates", "count(DISTINCT rated_on)", "scoped"),
        ("titles", "count(DISTINCT title)", "titled"),
        ("genres", "count(DISTINCT genre)", "with_genres"),
        ("mean_rating", "avg(rating)", "scoped"),
        ("median_rating", "median(rating)", "scoped"),
        ("busiest_day_ratings", "max(size)", "per_day"),
        ("busiest_month_ratings", "max(size)", "per_month"),
        ("mean_ratings_per_user", "avg(size)", "per_user"),
        ("median_ratings_per_user", "median(size)", "per_user"),
        ("max_ratings_per_user", "max(size)", "per_user"),
        ("max_ratings_per_movie", "max(size)", "per_movie"),
    )
)
