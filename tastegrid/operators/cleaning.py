"""Validation and deduplication of ratings, events, predictions and requests."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tastegrid.functions.scores import STAR_RANGE, is_finite
from tastegrid.operators.joins import repartition_by_row_count


def is_valid_rating() -> Column:
    """Return a predicate for rows with both ids, a timestamp and a rating within ``STAR_RANGE``. Never null."""
    not_null_checks = [
        col(name).isNotNull() for name in ("user_id", "movie_id", "rated_at", "rating")
    ]
    return reduce(and_, not_null_checks) & col("rating").between(*STAR_RANGE)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop incomplete and out-of-range ratings. Duplicates are kept."""
    return ratings.where(is_valid_rating())


def clean_events(feed: DataFrame) -> DataFrame:
    """Drop invalid events from a batch or streaming feed and deduplicate by ``event_id``."""
    events = filter_valid_ratings(feed)
    if not feed.isStreaming:
        events = repartition_by_row_count(events, feed.count(), "event_id")
    return events.dropDuplicates(["event_id"])


def distinct_event_pairs(feed: DataFrame) -> DataFrame:
    """Return the distinct non-null user-movie pairs in a feed, regardless of rating validity."""
    return (
        feed.select("user_id", "movie_id")
        .where("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .distinct()
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep only logged predictions with a finite ``estimate``."""
    return predictions.where(is_finite(col("estimate")))
