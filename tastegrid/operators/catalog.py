"""Join ratings to the movie catalog and assign contiguous movie ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct

from tastegrid.axes import MOVIES
from tastegrid.functions.dates import epoch_day, utc_date
from tastegrid.functions.scores import nan_to_null
from tastegrid.operators.joins import lookup_join
from tastegrid.operators.matrix import restrict_to
from tastegrid.operators.ordering import with_row_index

# Approximate size of a movie's title and genres, as a multiple of a narrow row.
_DETAILS_WIDTH = 4


@dataclass(frozen=True)
class PreparedTables:
    """Ratings and catalog with contiguous movie ids, plus their join ordered by date."""

    interactions: DataFrame
    movies: DataFrame
    ratings: DataFrame


def with_movie_details(
    df: DataFrame, catalog: DataFrame, join_key: str = "movie_id", how: str = "left"
) -> DataFrame:
    """Add ``title`` and ``genres``. Movies missing from the catalog get nulls, or are dropped with ``how="inner"``.

    Spark broadcasts the catalog if it is small enough, and otherwise splits partitions skewed by popular movies.
    """
    details = catalog.select(col("movie_id").alias(join_key), "title", "genres")
    return df.join(details, join_key, how).select(*df.columns, "title", "genres")


def with_broadcast_movie_details(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like :func:`with_movie_details`, for materialized movie lists that repeat a small set of movies.

    Only the referenced movies' details are broadcast, which avoids shuffling all rows of a hot key into one task.
    """
    movie_ids = df.select("movie_id").distinct()
    n_movies = movie_ids.count()
    details = restrict_to(
        catalog.select("movie_id", "title", "genres"), movie_ids, MOVIES, n_movies
    )
    joined = lookup_join(df, details, "movie_id", at_most=n_movies * _DETAILS_WIDTH)
    return joined.select(*df.columns, "title", "genres")


def with_id_record_count(catalog: DataFrame) -> DataFrame:
    """Add ``id_records``, the number of catalog rows with the same movie id."""
    counts = catalog.groupBy("movie_id").agg(count("*").alias("id_records"))
    return lookup_join(catalog, counts, "movie_id").select(
        *catalog.columns, "id_records"
    )


def renumber_movies(catalog: DataFrame) -> DataFrame:
    """Renumber movies from 1 to N by ascending id, keeping the original id as ``source_movie_id``."""
    duplicate = catalog.groupBy("movie_id").count().where("count > 1").first()
    if duplicate:
        raise ValueError(f"The catalog repeats movie id {duplicate.movie_id}")
    source = catalog.select(col("movie_id").alias("source_movie_id"), "title", "genres")
    numbered = with_row_index(source, ["source_movie_id"], "movie_id", start=1)
    return numbered.select("source_movie_id", "movie_id", "title", "genres")


def prepare_tables(ratings: DataFrame, catalog: DataFrame) -> PreparedTables:
    """Add the UTC date and contiguous movie id to every rating. No ratings are dropped."""
    movies = renumber_movies(catalog)
    dated_ratings = ratings.select(
        "user_id",
        col("movie_id").alias("source_movie_id"),
        nan_to_null(col("rating")).alias("rating"),
        utc_date(col("rated_at")).alias("rated_on"),
    )
    joined = dated_ratings.join(movies, "source_movie_id", "left")
    sort_keys = [
        asc_nulls_last(name)
        for name in ("rated_on", "user_id", "source_movie_id", "rating")
    ]
    interactions = with_row_index(joined, sort_keys, "row_index").select(
        "row_index",
        "user_id",
        "movie_id",
        "source_movie_id",
        "rating",
        "rated_on",
        "title",
        "genres",
    )
    return PreparedTables(
        interactions,
        movies,
        interactions.select("user_id", "movie_id", "rating", "rated_on"),
    )


def first_rated_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate rated movies by title, keeping the movie that was rated first."""
    sort_key = struct(epoch_day(col("rated_at")).alias("day"), "user_id")
    first_ratings = ratings.groupBy("movie_id").agg(
        F.min(sort_key).alias("first_rating")
    )
    joined = first_ratings.join(catalog.where(col("title").isNotNull()), "movie_id")
    earliest = joined.groupBy("title").agg(
        F.min(struct("first_rating", "movie_id", "genres")).alias("movie")
    )
    return earliest.select("title", "movie.movie_id", "movie.genres")
