"""Exploratory analysis of the split ratings. All metrics derive from aggregates computed in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    last_day,
    lit,
    struct,
    when,
)

from tastegrid.functions.dates import date_of_day, epoch_day
from tastegrid.functions.text import genre_list
from tastegrid.operators import activity
from tastegrid.operators.distributions import histogram, percentiles
from tastegrid.operators.joins import union_all
from tastegrid.operators.split import TEST, TRAIN
from tastegrid.session import materialize

ALL = "all"

_KEYS = ("user_id", "movie_id", "day", "stars")


class RatingOverview:
    """Rating totals per user, movie, day and star value, in three scopes: 'all', 'train' and 'test'."""

    def __init__(self, split_ratings: DataFrame, catalog: DataFrame):
        rows = split_ratings.withColumns(
            {"day": epoch_day(col("rated_at")), "stars": col("rating")}
        )
        per_split = rows.groupingSets(
            [["split", key] for key in _KEYS], "split", *_KEYS
        ).agg(*activity.rating_totals())
        scoped = per_split.withColumn("scope", explode(array(lit(ALL), "split"))).drop(
            "split"
        )
        self._totals = materialize(activity.sum_by_key(scoped, "scope", *_KEYS))
        self._catalog = catalog

    def sizes(self) -> DataFrame:
        """Return the row count, distinct user, movie, date and title counts, and date range for each scope."""
        counts = self._totals.groupBy("scope").agg(
            F.sum(_count_per("day")).alias("rating_count"),
            count("user_id").alias("user_count"),
            count("movie_id").alias("movie_count"),
            count("day").alias("date_count"),
            F.min(date_of_day(col("day"))).alias("first_date"),
            F.max(date_of_day(col("day"))).alias("last_date"),
        )
        title_counts = (
            self._movies()
            .groupBy("scope")
            .agg(count_distinct("title").alias("title_count"))
        )
        scopes = counts.sparkSession.range(1).select(
            explode(lit([ALL, TRAIN, TEST])).alias("scope")
        )
        sizes = (
            scopes.join(counts, "scope", "left")
            .join(title_counts, "scope", "left")
            .fillna(0)
        )
        return sizes.select(
            "scope",
            "rating_count",
            "user_count",
            "movie_count",
            "date_count",
            "title_count",
            "first_date",
            "last_date",
        )

    def headline_metrics(self) -> DataFrame:
        """Return summary metrics for all ratings and the train split, as ``scope``, ``metric`` and ``value``."""
        base_metrics = self._totals.groupBy("scope").agg(
            F.sum(_count_per("day")).alias("ratings"),
            count("user_id").alias("users"),
            count("movie_id").alias("movies"),
            count("day").alias("dates"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("mean_rating"),
            F.max(_count_per("day")).alias("busiest_day_ratings"),
            avg(_count_per("user_id")).alias("mean_ratings_per_user"),
            F.max(_count_per("user_id")).alias("max_ratings_per_user"),
            F.max(_count_per("movie_id")).alias("max_ratings_per_movie"),
        )
        monthly_metrics = (
            self._per("day")
            .groupBy("scope", last_day(date_of_day(col("day"))))
            .agg(F.sum("rating_count").alias("rating_count"))
            .groupBy("scope")
            .agg(F.max("rating_count").alias("busiest_month_ratings"))
        )
        catalog_metrics = (
            self._movies()
            .withColumn("genre", explode_outer(genre_list(col("genres"))))
            .groupBy("scope")
            .agg(
                count_distinct("title").alias("titles"),
                count_distinct("genre").alias("genres"),
            )
        )
        metrics = union_all(
            [
                *map(
                    _unpivot_metrics, (base_metrics, monthly_metrics, catalog_metrics)
                ),
                self._medians(),
            ]
        )
        return metrics.where(col("scope") != TEST)

    def chart_tables(self) -> dict[str, DataFrame]:
        """Return the source tables for the report's charts, keyed by name."""

        def get_totals(key: str, scope: str) -> DataFrame:
            return self._per(key).where(col("scope") == scope).drop("scope")

        star_totals = self._per("stars").where(col("scope") != TEST)
        return {
            "rating_histogram": star_totals.selectExpr(
                "scope", "stars AS rating", "rating_count"
            ),
            "genre_counts": activity.genre_totals(
                get_totals("movie_id", ALL), self._catalog
            ).drop("rating_sum"),
            "train_monthly_counts": activity.monthly_series(get_totals("day", TRAIN)),
            "train_counts_by_day": activity.weekday_counts(get_totals("day", TRAIN)),
            "train_user_stats": activity.with_mean(get_totals("user_id", TRAIN)),
            "train_movie_stats": activity.movie_means_with_titles(
                get_totals("movie_id", TRAIN), self._catalog
            ),
            "train_activity_quantiles": activity.user_percentiles(
                get_totals("user_id", TRAIN)
            ),
        }

    def _per(self, key: str) -> DataFrame:
        return self._totals.where(col(key).isNotNull()).select(
            "scope", key, "rating_count", "rating_sum"
        )

    def _movies(self) -> DataFrame:
        return self._per("movie_id").join(self._catalog, "movie_id", "left")

    def _medians(self) -> DataFrame:
        def build_subject(metric: str) -> Column:
            return struct("scope", lit(metric).alias("metric"))

        user_hist = histogram(
            self._per("user_id"),
            build_subject("median_ratings_per_user"),
            col("rating_count"),
        )
        rating_hist = self._per("stars").select(
            build_subject("median_rating"), "stars", "rating_count"
        )
        return percentiles(user_hist.union(rating_hist), [50]).selectExpr(
            "subject.*", "quantile AS value"
        )


def _count_per(key: str) -> Column:
    """Return the rating count for rows in the grouping set of ``key``, and null otherwise."""
    return when(col(key).isNotNull(), col("rating_count"))


def _unpivot_metrics(figures: DataFrame) -> DataFrame:
    metric_cols = [
        col(name).cast("double").alias(name)
        for name in figures.columns
        if name != "scope"
    ]
    return figures.unpivot("scope", metric_cols, "metric", "value")
