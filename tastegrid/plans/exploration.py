"""Exploratory analysis jobs: data quality, dataset size, and rating activity by user, movie and time.

Except for the two data-quality jobs, all use the valid ratings without deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tastegrid.axes import USER_MOVIE_KEY
from tastegrid.functions.dates import utc_date
from tastegrid.operators import activity, distributions, sketches
from tastegrid.operators.catalog import with_movie_details
from tastegrid.operators.distributions import histogram
from tastegrid.operators.joins import union_all
from tastegrid.operators.overview import RatingOverview
from tastegrid.operators.profiling import count_duplicates, profile_columns
from tastegrid.plans.inputs import load_clean_ratings, load_split_ratings
from tastegrid.sources.tables import CATALOG, RATING_FEED, RATINGS
from tastegrid.sources.workspace import Workspace


def interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings joined to the catalog: row count, column types and missing values."""
    ratings = RATINGS.read(spark, data_dir).select(
        *USER_MOVIE_KEY, "rating", utc_date(col("rated_at")).alias("rated_on")
    )
    return profile_columns(with_movie_details(ratings, CATALOG.read(spark, data_dir)))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate natural keys in the ratings, the feed and the catalog."""
    return union_all(
        count_duplicates(table.read(spark, data_dir), key).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, key in (
            (RATINGS, USER_MOVIE_KEY),
            (RATING_FEED, USER_MOVIE_KEY),
            (CATALOG, ["title"]),
        )
    )


def split_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, users, movies, dates and titles, with the date range, overall and per split."""
    return RatingOverview(
        load_split_ratings(spark, data_dir), CATALOG.read(spark, data_dir)
    ).sizes()


def frequent_values(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find the ``limit`` most frequent users, movies, dates and titles."""
    return activity.most_frequent_values(
        load_clean_ratings(spark, data_dir), CATALOG.read(spark, data_dir), limit
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per star value, overall and in the train split."""
    return activity.rating_value_counts(load_split_ratings(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per genre. A rating counts once for each of its movie's genres."""
    return activity.genre_totals(
        _per_movie(spark, data_dir), CATALOG.read(spark, data_dir)
    ).drop("rating_sum")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of ratings and of ratings per user."""
    rating_hist = histogram(
        load_clean_ratings(spark, data_dir), lit("rating"), col("rating")
    )
    counts = rating_hist.union(activity.ratings_per_user(_per_user(spark, data_dir)))
    return distributions.describe(counts, ["rating", "ratings_per_user"])


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per calendar month, filling missing months with zero."""
    return activity.monthly_series(
        activity.daily_totals(load_clean_ratings(spark, data_dir))
    )


def counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per day of the week, and for weekdays versus weekends."""
    return activity.weekday_counts(
        activity.daily_totals(load_clean_ratings(spark, data_dir))
    )


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the ratings for each day of the week, for weekdays and for weekends."""
    counts = activity.rating_histogram_by_day_group(load_clean_ratings(spark, data_dir))
    return distributions.box_plot_stats(counts).withColumnsRenamed(
        {"subject": "day_group", "value_count": "rating_count"}
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each user."""
    return activity.with_mean(_per_user(spark, data_dir))


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating for each rated movie."""
    return activity.movie_means_with_titles(
        _per_movie(spark, data_dir), CATALOG.read(spark, data_dir)
    )


def most_rated(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` users and the top ``limit`` movies by rating count."""
    return activity.most_active(
        load_clean_ratings(spark, data_dir), CATALOG.read(spark, data_dir), limit
    )


def popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by rating count to show the long tail."""
    return activity.rank_by_popularity(_per_movie(spark, data_dir))


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 to 100 of the number of ratings per user."""
    return activity.user_percentiles(_per_user(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates and CDFs of ratings per user, user means and movie means."""
    totals = activity.with_mean(
        activity.axis_totals(load_clean_ratings(spark, data_dir))
    )
    metrics = totals.unpivot("axis", ["rating_count", "mean_rating"], "figure", "value")
    subject = when(
        col("figure") == "mean_rating", concat("axis", lit("_mean"))
    ).otherwise("ratings_per_user")
    selected_metrics = metrics.where("figure = 'mean_rating' OR axis = 'user'")
    return distributions.kernel_density(
        histogram(selected_metrics, subject, col("value"))
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and movies that never appear in the train split."""
    return activity.cold_start_counts(load_split_ratings(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analysis, write its chart tables and return its summary metrics."""
    overview = RatingOverview(
        load_split_ratings(spark, data_dir), CATALOG.read(spark, data_dir)
    )
    Workspace(spark, work_dir).store_all(overview.chart_tables())
    return overview.headline_metrics()


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct user and movie counts with HyperLogLog sketches."""
    return sketches.approx_monthly_distinct_counts(load_clean_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating counts per user and per movie, with bounded rank error."""
    return sketches.activity_percentiles(load_clean_ratings(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find the users, movies and dates whose fraction of all ratings exceeds ``min_support`` (0.2% by default)."""
    return sketches.heavy_hitters(load_clean_ratings(spark, data_dir), min_support)


def _per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.totals(load_clean_ratings(spark, data_dir), "user_id")


def _per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.totals(load_clean_ratings(spark, data_dir), "movie_id")
