"""Tests against hand-computed results for fifteen synthetic ratings and a few edge cases."""

import datetime

import pytest
from pyspark.sql.functions import lit

from tastegrid.functions.dates import epoch_seconds
from tastegrid.operators.activity import with_calendar
from tastegrid.operators.matrix import to_cells
from tastegrid.plans import exploration, streams, training
from tastegrid.sources.tables import RATINGS
from tests.tables import SECONDS_PER_DAY, write_tables

SATURDAY = 1_578_096_000
TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 1.0),
    (3, 30, 4.5),
]
TRAIN += [
    (1, 30, 4.0),
    (4, 40, 0.5),
    (2, 20, 2.5),
    (5, 10, 3.0),
    (5, 40, 2.0),
    (3, 50, 3.5),
]
TEST = [(4, 10, 4.0), (6, 20, 3.0), (1, 60, 5.0)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    ratings = [
        (*row, SATURDAY + day * SECONDS_PER_DAY) for day, row in enumerate(TRAIN + TEST)
    ]
    return write_tables(tmp_path_factory.mktemp("hand_worked"), ratings=ratings)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (training.baseline_predictions, [3.024426, 2.731182, 3.087271]),
        (training.slope_one_predictions, [1.5, 35 / 12, 35 / 12]),
    ],
)
def test_predictions_on_test_split(spark, data_dir, job, expected):
    rows = job(spark, data_dir).where("split = 'test'").orderBy("movie_id").collect()
    assert [row.prediction for row in rows] == pytest.approx(expected, abs=1e-6)


def test_box_plot_stats_with_outlier(spark, tmp_path):
    ratings = [
        (1, movie, rating, SATURDAY)
        for movie, rating in enumerate([0.5, 3.0, 3.5, 4.0, 4.0, 5.0])
    ]
    actual = exploration.rating_box_stats(
        spark, write_tables(tmp_path, ratings=ratings)
    ).collect()
    assert sorted(actual) == [
        (group, 6, 3.125, 3.75, 4.0, 3.0, 5.0, 1) for group in ("Saturday", "weekend")
    ]


def test_upsert_tie_breaking(spark, tmp_path):
    ratings = [(1, 1, 2.0, 50), (1, 1, 4.0, 50), (1, 2, 5.0, 50)]
    events = [
        (7, 1, 1, 1.0, 49),
        (9, 1, 2, 1.5, 50),
        (8, 1, 2, 4.5, 50),
        (6, 1, 3, 3.0, 1),
    ]
    feed = [(*event, datetime.datetime(2024, 1, 1)) for event in events]
    actual = streams.stream_upsert_ratings(
        spark, write_tables(tmp_path, ratings=ratings, rating_feed=feed)
    ).collect()
    expected = [
        (1, 1, 4.0, 50, None, "kept"),
        (1, 2, 1.5, 50, 9, "updated"),
        (1, 3, 3.0, 1, 6, "inserted"),
    ]
    assert sorted(actual) == expected


def test_calendar_handles_midnight_and_out_of_range_timestamps(spark):
    times = spark.createDataFrame(
        [(SATURDAY - 1,), (SATURDAY,), (SATURDAY + SECONDS_PER_DAY,), (-1,), (2**62,)],
        "rated_at bigint",
    )
    days = (
        with_calendar(times, weekend=["Sunday"])
        .select("day_name", "is_weekend")
        .collect()
    )
    assert days == [
        ("Friday", False),
        ("Saturday", False),
        ("Sunday", True),
        ("Wednesday", False),
        (None, None),
    ]


def test_epoch_seconds_ignores_dst_gap_in_session_time_zone(spark):
    received_at = datetime.datetime(2024, 3, 10, 2, 30, 15, 250_000, datetime.UTC)
    actual = (
        spark.range(1)
        .select(epoch_seconds(lit("2024-03-10 02:30:15.25").cast("timestamp_ntz")))
        .first()[0]
    )
    assert actual == received_at.timestamp()


def test_deduplication_rules_for_repeated_ratings(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 5.0, 1), (1, 1, 1.0, 2), (1, 1, 3.0, 2)], RATINGS.schema
    )
    assert [
        to_cells(ratings, rule).first().rating for rule in ("sum", "mean", "latest")
    ] == [9, 3, 3]
    with pytest.raises(ValueError, match="median"):
        to_cells(ratings, "median")
