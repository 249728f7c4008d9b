"""Builders for test input tables. All titles, paths and ratings are synthetic."""

import datetime
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_VECTOR = pa.list_(pa.float64())
_RATING = {"user_id": _ID, "movie_id": _ID, "rating": _NUMBER, "rated_at": _ID}
SCHEMAS = {
    "ratings": _RATING,
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "csv_lines": {"file_path": _TEXT, "line_no": _ID, "line_text": _TEXT},
    "rating_feed": {"event_id": _ID, **_RATING, "received_at": pa.timestamp("us")},
    "title_searches": {"search_id": _ID, "search_text": _TEXT},
    "user_requests": {"request_id": _ID, "user_id": _ID, "top_n": pa.int32()},
    "prediction_log": {
        "user_id": _ID,
        "movie_id": _ID,
        "model_name": _TEXT,
        "split_name": _TEXT,
        "rating": _NUMBER,
        "estimate": _NUMBER,
        "details": pa.struct({"actual_k": pa.int32(), "was_impossible": pa.bool_()}),
    },
    "model_users": {"user_id": _ID, "bias": _NUMBER, "factors": _VECTOR},
    "model_movies": {
        "movie_id": _ID,
        "bias": _NUMBER,
        "factors": _VECTOR,
        "implicit_factors": _VECTOR,
    },
}

CELL_SCHEMA = "user_id bigint, movie_id bigint, rating double"
RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"
SECONDS_PER_DAY = 86_400

VALID_RATINGS = [step / 2 for step in range(1, 11)]
INVALID_RATINGS = [None, math.nan, math.inf, -1.0, 0.0, 5.5]
TITLES = [
    "Night Harbor (1994)",
    "Night Harbor (1994)",
    "night harbor (1994) ",
    "Harbor, The (2001)",
    'Say "When" (1988)',
    "Été perdu (2010)",
    "Back\\slash\\",
    "Two\nLines\r\nand a\rReturn",
    "  Padded  ",
    "灯台のある町 🎬",
    "Ｗide",
    "#1",
    "?!",
    "",
    None,
    "A Very " + "Long and " * 40 + "Winding Title",
]
GENRES = [
    "Drama",
    "Drama|Crime",
    "Drama|Drama",
    "drama| Crime|",
    "|",
    "",
    None,
    "(no genre given)",
]


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``rows`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Flatten files into ``(file_path, line_no, line_text)`` rows."""
    return [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_synthetic_cells(
    users: int = 300, movies: int = 120, density: float = 0.3
) -> pd.DataFrame:
    """Generate ratings from biases, three latent factors and noise, with about 20% marked ``held_out``."""
    rng = np.random.default_rng(15)
    interactions = rng.normal(0, 0.6, (users, 3)) @ rng.normal(0, 0.6, (3, movies))
    biases = rng.normal(0, 0.3, (users, 1)) + rng.normal(0, 0.3, movies)
    raw_ratings = 3.2 + biases + interactions + rng.normal(0, 0.2, interactions.shape)
    user, movie = np.nonzero(rng.random(raw_ratings.shape) < density)
    rating = np.clip(np.round(raw_ratings[user, movie] * 2) / 2, 0.5, 5)
    return pd.DataFrame(
        {
            "user_id": user,
            "movie_id": movie,
            "rating": rating,
            "held_out": rng.random(len(user)) < 0.2,
        }
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with huge and negative ids, near-epoch timestamps, hot keys, duplicates and missing data."""
    rng = random.Random(7)
    users = [-5, 0, 2**62, *range(2**40, 2**40 + 37)]
    movies = [-3, 0, 2**61, *range(2**33, 2**33 + 25)]

    def random_rating() -> float | None:
        return rng.choice(
            INVALID_RATINGS if rng.random() < 0.08 else [*VALID_RATINGS, 3.25]
        )

    def random_timestamp(first_day: int, last_day: int) -> int | None:
        return (
            None
            if rng.random() < 0.04
            else rng.randint(first_day, last_day) * SECONDS_PER_DAY
            + rng.choice([0, 7, SECONDS_PER_DAY - 1])
        )

    def random_vector() -> list[float]:
        return [round(rng.gauss(0, 0.3), 4) for _ in range(10)]

    pairs = [(rng.choice(users[:34]), rng.choice(movies[:24])) for _ in range(170)]
    pairs += [(user, movies[3]) for user in users[:36]] + [
        (users[2], movie) for movie in movies[:22]
    ]
    ratings = [(*pair, random_rating(), random_timestamp(-3, 9)) for pair in pairs]
    ratings += [
        (
            rng.choice(users),
            rng.choice(movies),
            random_rating(),
            random_timestamp(70, 72),
        )
        for _ in range(35)
    ]
    ratings += (
        rng.sample(ratings, 25) + [(users[5], movies[5], 1.0, 9 * SECONDS_PER_DAY)] * 30
    )

    feed = []
    for event_id in range(120):
        user, movie, _, rated_at = rng.choice(ratings)
        new_rating = (
            rng.choice([*users, 77, None]),
            rng.choice([*movies, 88, None]),
            random_rating(),
            random_timestamp(78, 80),
        )
        received_at = datetime.datetime(1970, 3, 22) + datetime.timedelta(
            microseconds=rng.choice([0, 1])
        )
        feed.append(
            (
                event_id,
                *(
                    (user, movie, random_rating(), rated_at)
                    if event_id % 4 == 0
                    else new_rating
                ),
                received_at,
            )
        )
    feed += rng.sample(feed, 20)

    estimates = [1.0, 2.5, 3.75, 5.0, 5.0, None, math.nan, -math.inf]
    details = [
        None,
        {"actual_k": None, "was_impossible": None},
        {"actual_k": 3, "was_impossible": True},
    ]
    models = ["model_a", "model_b", "model_c", "model_c", "Model_C"]
    splits = ["train", "test"]
    prediction_log = [
        (
            rng.choice(users[:5]),
            rng.choice(movies),
            rng.choice(models),
            rng.choice(splits),
            random_rating(),
        )
        + (rng.choice(estimates), rng.choice(details))
        for _ in range(400)
    ]

    shared_movie_params = (0.4, random_vector(), random_vector())
    top_n_values = [None, -1, 0, 1, 3, 10, 2**31 - 1]
    tables = {
        "ratings": ratings,
        "movies": [
            (movie, TITLES[n % len(TITLES)], GENRES[n % len(GENRES)])
            for n, movie in enumerate(movies[1:])
        ],
        "csv_lines": to_archive_rows(make_malformed_files()),
        "rating_feed": feed,
        "title_searches": list(
            enumerate(
                ["HARBOR", "harbor", "nihgt habror", "ete", "", " ", None, *TITLES[4:]]
            )
        ),
        "user_requests": [
            (n, rng.choice([*users[:9], *users[33:], 77, None]), top_n_values[n % 7])
            for n in range(40)
        ],
        "prediction_log": prediction_log + rng.sample(prediction_log, 30),
        "model_users": [
            (user, round(rng.gauss(0, 0.9), 4), random_vector())
            for user in [*users[2:], 99]
        ],
        "model_movies": [
            (movie, round(rng.gauss(0, 0.5), 4), random_vector(), random_vector())
            for movie in movies[:20]
        ]
        + [(movie, *shared_movie_params) for movie in movies[20:24]],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_malformed_files() -> dict[str, list[str]]:
    """Return a batch of CSV files with deliberately malformed records and file names."""
    malformed_ratings = ['1,2,"3,5",4', '1,2,"3.5,4', "1,2,3.,4", "1,2,NaN,4"]
    malformed_ratings += ["1,2,3", "1,2,3,4,", " 1,2,3,4", "1,2,3,４"]
    return {
        "a/ratings.csv": [
            RATINGS_HEADER,
            "1,2,3.5,4",
            "",
            '"1","2","9","4"',
            RATINGS_HEADER,
            *malformed_ratings,
        ],
        "a/b c+d%20/Movies_RATINGS [1].csv": [
            RATINGS_HEADER,
            f"{'9' * 18},007,0,{'9' * 10}",
            f"{'9' * 19},1,1,1",
        ],
        "_hidden/.ratings.csv": [RATINGS_HEADER, "5,6,1,8", "5,6,1,8"],
        "../x=1//été:ratings.csv": [RATINGS_HEADER, "7,6,1,8"],
        "a/ratings_late_header.csv": ["", RATINGS_HEADER, "1,2,3,4"],
        "a/ratings_wrong.csv": ["userId,movieId,rating", "1,2,3", "1,2,3,4"],
        "a/ratings_none.csv": [RATINGS_HEADER],
        "a/RATINGS.CSV": [RATINGS_HEADER, "1,2,3,4"],
        "a/ratings.csv.bak": [RATINGS_HEADER, "1,2,3,4"],
        "ratings/notes.csv": ['step,"a, b"', '1,"x, y"', "1,2,3", 'a"b,c,d'],
        "movies.csv": [
            MOVIES_HEADER,
            '1,"Harbor, The ""Old"" (2001)",Drama',
            '"2", Back\\slash ,""',
            '2,"\\",',
            '3,"""",🎬',
            '4,Say "When",Drama',
            '5,"Open,Drama',
            '6,"Closed"early,Drama',
            "x,Title,Drama",
            "7,One,Too,Many",
            '8,"' + 'long ""quoted"", ' * 3000 + '",Drama',
        ],
    }
