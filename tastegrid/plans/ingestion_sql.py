"""Reference SQL queries for the CSV ingestion and export jobs."""

_TEXT = '("(?:[^"]|"")*"|[^",]*)'
_ID = '([0-9]{1,18}|"[0-9]{1,18}")'
_RATING_RECORD = (
    f"{_ID},{_ID},"
    + r'([0-9]+(?:\.[0-9]+)?|"[0-9]+(?:\.[0-9]+)?"),([0-9]{1,10}|"[0-9]{1,10}")'
)
_MOVIE_RECORD = f"{_ID},{_TEXT},{_TEXT}"

_RECORDS = """
files AS (
    SELECT file_path, min(line_no) AS header_line, arg_min(line_text, line_no) AS header,
        CASE WHEN regexp_matches(lower(file_path), 'ratings[^/]*$') THEN 'ratings'
             WHEN regexp_matches(lower(file_path), 'movies[^/]*$') THEN 'movies' ELSE 'other' END AS kind
    FROM csv_lines WHERE file_path LIKE '%.csv' GROUP BY file_path),
checked AS (
    SELECT *, CASE kind WHEN 'ratings' THEN header = 'userId,movieId,rating,timestamp'
                        WHEN 'movies' THEN header = 'movieId,title,genres' ELSE true END AS header_ok
    FROM files),
records AS (
    SELECT checked.*, line_text FROM checked JOIN csv_lines USING (file_path)
    WHERE line_no > header_line AND line_text <> '')"""


def _movie_text(group_index: int) -> str:
    field = f"regexp_extract(line_text, '^{_MOVIE_RECORD}$', {group_index})"
    return f"""nullif(replace(regexp_replace({field}, '^"(.*)"$', '\\1', 's'), '""', '"'), '')"""


INGEST_RATINGS_FILES = f"""WITH {_RECORDS}
SELECT file_path, CAST(fields[1] AS BIGINT) AS user_id, CAST(fields[2] AS BIGINT) AS movie_id,
    CAST(fields[3] AS DOUBLE) AS rating, CAST(fields[4] AS BIGINT) AS rated_at
FROM (
    SELECT file_path, string_split(replace(line_text, '"', ''), ',') AS fields FROM records
    WHERE kind = 'ratings' AND header_ok AND regexp_full_match(line_text, '{_RATING_RECORD}'))"""

INGEST_MOVIES_FILES = f"""WITH {_RECORDS}
SELECT *, count(*) OVER (PARTITION BY movie_id) AS id_records
FROM (
    SELECT file_path, CAST(regexp_extract(line_text, '[0-9]+') AS BIGINT) AS movie_id,
        {_movie_text(2)} AS title, {_movie_text(3)} AS genres
    FROM records WHERE kind = 'movies' AND header_ok AND regexp_full_match(line_text, '{_MOVIE_RECORD}'))"""

VALIDATE_DATASET = f"""WITH {_RECORDS},
judged AS (
    SELECT file_path,
        NOT regexp_full_match(line_text, '{_TEXT}(,{_TEXT})*')
            OR len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ','))
                <> len(string_split(header, ',')) AS malformed,
        header_ok AND CASE kind WHEN 'ratings' THEN NOT regexp_full_match(line_text, '{_RATING_RECORD}')
                                WHEN 'movies' THEN NOT regexp_full_match(line_text, '{_MOVIE_RECORD}')
                                ELSE false END AS unfit
    FROM records)
SELECT file_path, kind, CAST(len(string_split(header, ',')) AS INTEGER) AS column_count,
    count(malformed) AS record_count, header_ok,
    count(*) FILTER (malformed) AS malformed_count, count(*) FILTER (unfit AND NOT malformed) AS mistyped_count,
    header_ok AND malformed_count = 0 AND mistyped_count = 0 AS passed
FROM checked LEFT JOIN judged USING (file_path) GROUP BY file_path, kind, header, header_ok"""

EXPORT_INTERACTIONS_CSV = """
SELECT user_id, movie_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating, rated_at,
    nullif(title, '') AS title, nullif(genres, '') AS genres
FROM ratings LEFT JOIN movies USING (movie_id)"""
