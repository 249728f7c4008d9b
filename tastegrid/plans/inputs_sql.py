"""Common table expressions (CTEs) shared by the SQL queries of several jobs."""

IS_VALID_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5"
RATED_ON = """CASE WHEN rated_at BETWEEN -62135596800 AND 253402300799
    THEN DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) END"""

CLEAN = (
    f"clean AS (SELECT *, {RATED_ON} AS rated_on FROM ratings WHERE {IS_VALID_RATING})"
)
EVENTS = f"valid_events AS (SELECT DISTINCT *, {RATED_ON} AS rated_on FROM rating_feed WHERE {IS_VALID_RATING})"
FEED_PAIRS = """feed_pairs AS (
    SELECT DISTINCT user_id, movie_id FROM rating_feed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""
HISTORY = f"{CLEAN}, history AS (SELECT user_id, movie_id, sum(rating) AS rating FROM clean GROUP BY ALL)"
GENRES = """movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""

SPLIT_ROWS = f"""{CLEAN},
numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY floor(rated_at / 86400), user_id, movie_id, rated_at, rating) - 1 AS row_index,
        count(*) OVER () AS total
    FROM clean),
split_rows AS MATERIALIZED (
    SELECT * EXCLUDE (total), CASE WHEN row_index < total * 4 // 5 THEN 'train' ELSE 'test' END AS split
    FROM numbered)"""

SPLIT_CELLS = f"""{SPLIT_ROWS},
cells AS MATERIALIZED (SELECT split, user_id, movie_id, sum(rating) AS rating FROM split_rows GROUP BY ALL),
train AS MATERIALIZED (SELECT user_id, movie_id, rating FROM cells WHERE split = 'train')"""

SAMPLE = f"""{SPLIT_CELLS},
drawn_users AS (
    SELECT * FROM (SELECT DISTINCT split, user_id FROM cells)
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY md5('15:' || user_id)) <= if(split = 'train', 5000, 2000)),
drawn_movies AS (
    SELECT * FROM (SELECT DISTINCT split, movie_id FROM cells)
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY md5('15:' || movie_id)) <= if(split = 'train', 1000, 200)),
sampled AS MATERIALIZED (
    SELECT cells.* FROM cells JOIN drawn_users USING (split, user_id) JOIN drawn_movies USING (split, movie_id))"""

FOLD = "CAST(CAST('0x' || md5('15:' || user_id || ':' || movie_id)[1:8] AS BIGINT) % 3 AS INTEGER)"

STORED_MODEL = """
implicit_sums AS (
    SELECT user_id, list(total ORDER BY position) AS addition
    FROM (
        SELECT user_id, position, sum(implicit_factors[position]) / sqrt(count(*)) AS total
        FROM (
            SELECT user_id, implicit_factors, generate_subscripts(implicit_factors, 1) AS position
            FROM (SELECT DISTINCT user_id, movie_id FROM ratings) JOIN model_movies USING (movie_id))
        GROUP BY ALL)
    GROUP BY ALL),
tastes AS MATERIALIZED (
    SELECT user_id, bias, [factors[i] + coalesce(addition[i], 0) FOR i IN generate_series(1, len(factors))] AS taste
    FROM model_users LEFT JOIN implicit_sums USING (user_id))"""


def clipped(expr: str) -> str:
    """Return SQL that clips ``expr`` to the prediction range, preserving nulls."""
    return f"CASE WHEN {expr} < 1 THEN 1.0 WHEN {expr} > 5 THEN 5.0 ELSE {expr} END"


def stored_model_scores(pairs: str) -> str:
    """Build the ``scored`` CTE, which adds the stored model's score and prediction to ``pairs``."""
    return f"""{STORED_MODEL},
scored AS (
    SELECT p.*,
        3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0) + coalesce(list_dot_product(u.taste, m.factors), 0) AS score,
        {clipped("score")} AS prediction, u.bias IS NOT NULL AS user_known, m.bias IS NOT NULL AS movie_known
    FROM {pairs} p LEFT JOIN tastes u USING (user_id) LEFT JOIN model_movies m USING (movie_id))"""


def cosines(cells: str, axis: str) -> str:
    """Build the ``<axis>_cosines`` CTE: cosine similarity of each ``id`` and ``other_id`` with overlapping ratings."""
    join_key = "movie_id" if axis == "user" else "user_id"
    return f"""{axis}_vectors AS (
    SELECT {axis}_id AS id, {join_key}, rating, sqrt(sum(rating * rating) OVER (PARTITION BY {axis}_id)) AS norm
    FROM {cells}),
{axis}_cosines AS (
    SELECT a.id, b.id AS other_id, sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS similarity,
        count(*) AS support
    FROM {axis}_vectors a JOIN {axis}_vectors b USING ({join_key}) GROUP BY a.id, b.id)"""


def baseline(cells: str) -> str:
    """Build the ``mean``, ``user_biases``, ``movie_biases`` and ``residuals`` CTEs using ten ALS iterations."""
    iteration_ctes = "".join(
        f"""
movies_{iteration} AS MATERIALIZED (
    SELECT movie_id, count(*) AS cell_count, sum(rating - (FROM mean) - bias) / (10 + count(*)) AS bias
    FROM {cells} JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS cell_count, sum(rating - (FROM mean) - bias) / (15 + count(*)) AS bias
    FROM {cells} JOIN movies_{iteration} USING (movie_id) GROUP BY user_id),"""
        for iteration in range(1, 11)
    )
    return f"""mean AS MATERIALIZED (SELECT avg(rating) FROM {cells}),
users_0 AS (SELECT DISTINCT user_id, CAST(0 AS DOUBLE) AS bias FROM {cells}),{iteration_ctes}
user_biases AS (FROM users_10),
movie_biases AS (FROM movies_10),
residuals AS MATERIALIZED (SELECT user_id, movie_id, rating - baseline AS residual FROM {with_baseline(cells)})"""


def with_baseline(pairs: str) -> str:
    """Build a subquery that adds the unclipped ``baseline`` to ``pairs``."""
    return f"""(
    SELECT p.*, (FROM mean) + coalesce(u.bias, 0) + coalesce(m.bias, 0) AS baseline
    FROM {pairs} p LEFT JOIN user_biases u USING (user_id) LEFT JOIN movie_biases m USING (movie_id))"""


def correlations(axis: str, shrinkage: int = 80) -> str:
    """Build the ``correlations`` CTE: shrunk correlation of ``residuals`` between distinct ids with support >= 2."""
    return f"""correlations AS (
    SELECT a.{axis}_id AS id, b.{axis}_id AS other_id, count(*) AS support,
        coalesce(sum(a.residual * b.residual) / nullif(sqrt(sum(a.residual ** 2) * sum(b.residual ** 2)), 0), 0)
            * (count(*) - 1) / (count(*) - 1 + {shrinkage}) AS similarity
    FROM residuals a JOIN residuals b USING ({"movie_id" if axis == "user" else "user_id"})
    WHERE a.{axis}_id <> b.{axis}_id GROUP BY 1, 2 HAVING count(*) >= 2)"""


def neighbour_estimates(
    pairs: str, axis: str, shrinkage: int = 80, k_values: tuple[int, ...] = (40,)
) -> str:
    """Build a subquery that adds ``k``, the unclipped k-NN ``estimate`` and ``neighbour_count`` to ``pairs``."""
    return f"""(
    WITH {correlations(axis, shrinkage)},
    edges AS (
        SELECT id, other_id, similarity FROM correlations WHERE round(similarity, 9) > 0
        UNION ALL SELECT DISTINCT {axis}_id, {axis}_id, 1.0 FROM residuals),
    ranked AS (
        SELECT p.user_id, p.movie_id, similarity, residual,
            row_number() OVER (PARTITION BY p.user_id, p.movie_id ORDER BY round(similarity, 9) DESC, other_id) AS place
        FROM (SELECT DISTINCT user_id, movie_id FROM {pairs}) p
        JOIN residuals r USING ({"movie_id" if axis == "user" else "user_id"})
        JOIN edges ON id = p.{axis}_id AND other_id = r.{axis}_id),
    corrections AS (
        SELECT user_id, movie_id, k, sum(similarity * residual) / sum(similarity) AS correction, count(*) AS used
        FROM (SELECT *, unnest({list(k_values)}) AS k FROM ranked) WHERE place <= k GROUP BY ALL)
    SELECT p.*, baseline + coalesce(correction, 0) AS estimate, CAST(coalesce(used, 0) AS INTEGER) AS neighbour_count
    FROM (SELECT *, unnest({list(k_values)}) AS k FROM {with_baseline(pairs)}) p
    LEFT JOIN corrections USING (user_id, movie_id, k))"""
