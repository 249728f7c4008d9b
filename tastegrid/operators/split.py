"""Train/test splits with exact sizes."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from tastegrid.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    SECONDS_PER_DAY,
    epoch_day,
    utc_date,
)
from tastegrid.functions.hashing import seeded_shuffle_key
from tastegrid.operators.cleaning import filter_valid_ratings
from tastegrid.operators.ordering import HEAP_ROWS, row_at, with_row_index
from tastegrid.session import materialize

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)
TRAIN_SHARE = 0.8

_ORDER_WITHIN_DAY = ("user_id", "movie_id", "rated_at", "rating")
_LONG = np.iinfo(np.int64)


def train_size(total: int, train_share: float = TRAIN_SHARE) -> int:
    """Return ``floor(train_share * total)`` without floating-point error."""
    if not 0 <= train_share < 1:
        raise ValueError(
            f"train_share must be at least 0 and below 1, not {train_share}"
        )
    return math.floor(Fraction(str(train_share)) * total)


def split_label(is_train: Column) -> Column:
    """Return 'train' where ``is_train`` is true and 'test' otherwise."""
    return when(is_train, TRAIN).otherwise(TEST)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to the given split and drop the ``split`` column."""
    return df.where(col("split") == split).drop("split")


class TimeSplit:
    """Temporal split of valid ratings: the first ``train_share`` by UTC date, user, movie, time and rating are train.

    This avoids a global sort. Daily counts identify the boundary day, the boundary row is looked up
    within that day, and each split becomes a predicate that is pushed down to the scan.
    """

    def __init__(
        self,
        ratings: DataFrame,
        train_share: float = TRAIN_SHARE,
        heap_rows: int = HEAP_ROWS,
    ):
        self._rows = rows = filter_valid_ratings(ratings).select(
            "user_id", "movie_id", "rating", "rated_at"
        )
        self._is_train = lit(False)
        self._straddling = None
        boundary = _first_test_row(rows, train_share, heap_rows)
        if boundary is None:
            return
        first_test, train_duplicate_count = boundary

        sort_key = struct(*_ORDER_WITHIN_DAY)
        rated_at = col("rated_at")
        values = [
            lit(first_test[name]).cast(rows.schema[name].dataType).alias(name)
            for name in _ORDER_WITHIN_DAY
        ]
        day_start = max(first_test.day * SECONDS_PER_DAY, _LONG.min)
        day_end = min((first_test.day + 1) * SECONDS_PER_DAY - 1, _LONG.max)
        self._is_train = (rated_at <= day_end) & (
            (rated_at < day_start) | (sort_key < struct(*values))
        )
        if train_duplicate_count:
            # Duplicates of the boundary row span both splits, and a filter cannot distinguish them.
            is_boundary_row = rated_at.between(day_start, day_end) & (
                sort_key == struct(*values)
            )
            duplicates = ratings.sparkSession.range(rows.where(is_boundary_row).count())
            self._rows = rows.where(~is_boundary_row)
            # Materialize the duplicates, since literal ids would turn downstream joins into nested loop joins.
            label = split_label(col("id") < train_duplicate_count).alias("split")
            self._straddling = materialize(duplicates.select(*values, label))

    def labelled(self) -> DataFrame:
        """Return all rows with a ``split`` column."""
        rows = self._rows.withColumn("split", split_label(self._is_train))
        return rows if self._straddling is None else rows.unionByName(self._straddling)

    def rows(self, split: str) -> DataFrame:
        """Return the rows of the given split."""
        rows = self._rows.where({TRAIN: self._is_train, TEST: ~self._is_train}[split])
        return (
            rows
            if self._straddling is None
            else rows.unionByName(filter_split(self._straddling, split))
        )


def number_and_split(ratings: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Return the rows of :class:`TimeSplit` with their date and row index. Requires a global sort."""
    rows = filter_valid_ratings(ratings).withColumn("day", epoch_day(col("rated_at")))
    indexed = with_row_index(rows, ["day", *_ORDER_WITHIN_DAY], "row_index")
    return indexed.select(
        "row_index",
        split_label(col("row_index") < train_size(indexed.count(), train_share)).alias(
            "split"
        ),
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        utc_date(col("rated_at")).alias("rated_on"),
    )


def split_by_user(
    df: DataFrame, seed: int, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Take a seeded sample of exactly ``train_share`` of the users and label their rows train, the rest test."""
    shuffle_key = seeded_shuffle_key(seed, "user_id")
    user_keys = materialize(
        df.select("user_id").distinct().select(shuffle_key.alias("ticket"))
    )
    user_count = user_keys.count()
    first_test_key = (
        row_at(user_keys, train_size(user_count, train_share), user_count)[0].ticket
        if user_count
        else ""
    )
    return df.withColumn("split", split_label(shuffle_key < first_test_key))


def _first_test_row(
    rows: DataFrame, train_share: float, heap_rows: int
) -> tuple[Row, int] | None:
    """Return the first test row and the number of its duplicates in the train split, or None for empty input."""
    day = epoch_day(col("rated_at"))
    # Clamp days to the supported date range to bound the number of counts collected to the driver.
    clamped_day = greatest(least(day, lit(LAST_DAY)), lit(FIRST_DAY))
    daily_counts = (
        rows.groupBy(clamped_day.alias("day")).count().toArrow().sort_by("day")
    )
    if daily_counts.num_rows == 0:
        return None
    offsets = np.concatenate([[0], np.cumsum(daily_counts["count"].to_numpy())])
    position = train_size(int(offsets[-1]), train_share)
    day_index = int(np.searchsorted(offsets, position, side="right")) - 1
    boundary_day = daily_counts["day"][day_index].as_py()

    if boundary_day > FIRST_DAY:
        rows = rows.where(col("rated_at") >= boundary_day * SECONDS_PER_DAY)
    if boundary_day < LAST_DAY:
        rows = rows.where(col("rated_at") < (boundary_day + 1) * SECONDS_PER_DAY)
    sort_keys = rows.select(day.alias("day"), *_ORDER_WITHIN_DAY)
    return row_at(
        sort_keys,
        position - int(offsets[day_index]),
        daily_counts["count"][day_index].as_py(),
        heap_rows,
    )
