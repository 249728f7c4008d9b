"""Rating counts by user, movie, genre and time.

Ratings are pre-aggregated into *totals*: a ``rating_count`` and a ``rating_sum`` per key. Titles, genres and
calendar fields are added after aggregation, so popular movies and busy days do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    try_divide,
    when,
)

from tastegrid.axes import MOVIES, USERS
from tastegrid.functions.dates import (
    WEEKEND,
    date_of_day,
    day_name,
    epoch_day,
    is_day_of_week_in,
    utc_date,
)
from tastegrid.functions.text import genre_list
from tastegrid.operators.distributions import histogram, percentiles
from tastegrid.operators.matrix import explode_axes
from tastegrid.operators.ordering import top_per_group, with_row_index
from tastegrid.operators.split import TRAIN
from tastegrid.session import materialize

COUNTED_COLUMNS = ("user_id", "movie_id", "rated_on")


def rating_totals() -> list[Column]:
    """Return the ``rating_count`` and ``rating_sum`` aggregate expressions."""
    return [count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")]


def totals(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the rating count and sum by ``keys``."""
    return ratings.groupBy(*keys).agg(*rating_totals())


def daily_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rating totals by epoch ``day`` and any additional ``keys``."""
    return totals(ratings, epoch_day(col("rated_at")).alias("day"), *keys)


def axis_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rating totals for every user and movie, keyed by ``axis`` and ``id``."""
    return totals(explode_axes(ratings, "rating"), "axis", "id")


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def with_mean(totals_df: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``mean_rating``."""
    return totals_df.withColumn(
        "mean_rating", col("rating_sum") / col("rating_count")
    ).drop("rating_sum")


def movie_means_with_titles(movie_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each movie's title, rating count and mean rating. Movies missing from the catalog get a null title."""
    joined = with_mean(movie_totals).join(catalog, "movie_id", "left")
    return joined.select("movie_id", "title", "rating_count", "mean_rating")


def genre_totals(movie_totals: DataFrame, catalog: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rating totals by genre and any additional ``keys``. A rating counts once per genre of its movie."""
    genre = explode(genre_list(col("genres"))).alias("genre")
    exploded = movie_totals.join(catalog, "movie_id").select(
        *keys, genre, "rating_count", "rating_sum"
    )
    return sum_by_key(exploded, *keys, "genre")


def rank_by_popularity(movie_totals: DataFrame) -> DataFrame:
    """Rank movies by descending rating count, starting at 1."""
    counts = movie_totals.select("movie_id", "rating_count")
    ranked = with_row_index(
        counts, [desc("rating_count"), "movie_id"], "popularity_rank", start=1
    )
    return ranked.select("popularity_rank", *counts.columns)


def ratings_per_user(user_totals: DataFrame) -> DataFrame:
    """Return a histogram of per-user rating counts."""
    return histogram(user_totals, lit("ratings_per_user"), col("rating_count"))


def user_percentiles(user_totals: DataFrame) -> DataFrame:
    """Compute the exact ``ratings_per_user`` percentile for every ``percent`` from 0 to 100."""
    quantiles = percentiles(materialize(ratings_per_user(user_totals)), range(101))
    return quantiles.selectExpr("percent", "quantile AS ratings_per_user")


def monthly_series(day_totals: DataFrame) -> DataFrame:
    """Count ratings per UTC month, filling gaps between the first and last month with 0."""
    days = day_totals.select(
        last_day(date_of_day(col("day"))).alias("month_end"), "rating_count"
    ).dropna()
    # An unpartitioned window is safe here: there is only one row per month.
    next_month_end = lead("month_end").over(Window.orderBy("month_end"))
    span = coalesce(months_between(next_month_end, "month_end").cast("int"), lit(1))
    months = sum_by_key(days, "month_end").withColumn("span", span)
    return months.withColumn("step", explode(sequence(lit(0), col("span") - 1))).select(
        last_day(add_months("month_end", col("step"))).alias("month_end"),
        when(col("step") == 0, col("rating_count")).otherwise(0).alias("rating_count"),
    )


def weekday_counts(
    day_totals: DataFrame, weekend: Sequence[str] = WEEKEND
) -> DataFrame:
    """Count ratings per day of the week, with the weekday or weekend subtotal as ``group_count``."""
    days = sum_by_key(
        _by_weekday(day_totals, weekend, "rating_count"), "day_name", "is_weekend"
    )
    return days.withColumn(
        "group_count", F.sum("rating_count").over(Window.partitionBy("is_weekend"))
    )


def rating_histogram_by_day_group(
    ratings: DataFrame, weekend: Sequence[str] = WEEKEND
) -> DataFrame:
    """Return a rating histogram per ``subject``: each day of the week, 'weekday' and 'weekend'."""
    days = _by_weekday(
        daily_totals(ratings, "rating"), weekend, "rating", "rating_count"
    )
    groups = array("day_name", when(col("is_weekend"), "weekend").otherwise("weekday"))
    exploded = days.select(explode(groups), "rating", "rating_count").toDF(
        "subject", "value", "frequency"
    )
    return sum_by_key(exploded, "subject", "value")


def with_calendar(ratings: DataFrame, weekend: Sequence[str] = WEEKEND) -> DataFrame:
    """Add the UTC date, its day name and the weekend and Sunday flags to every rating."""
    date = col("rated_on")
    return ratings.withColumn("rated_on", utc_date(col("rated_at"))).withColumns(
        {
            "day_name": day_name(date),
            "is_weekend": is_day_of_week_in(date, weekend),
            "is_sunday": is_day_of_week_in(date, ["Sunday"]),
        }
    )


def select_counted_columns(ratings: DataFrame) -> DataFrame:
    """Select each rating's user id, movie id and epoch day, named as in ``COUNTED_COLUMNS``."""
    return ratings.select(
        "user_id", "movie_id", epoch_day(col("rated_at")).alias("rated_on")
    )


def format_counted_value() -> Column:
    """Format ``id`` as a string: YYYY-MM-DD when ``column_name`` is ``rated_on``, otherwise decimal digits."""
    date_string = date_of_day(col("id")).cast("string")
    return when(col("column_name") == "rated_on", date_string).otherwise(
        col("id").cast("string")
    )


def most_frequent_values(
    ratings: DataFrame, catalog: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent users, movies, dates and titles."""
    values = select_counted_columns(ratings).unpivot(
        [], list(COUNTED_COLUMNS), "column_name", "id"
    )
    counts = materialize(
        values.groupBy("column_name", "id").agg(count("*").alias("rating_count"))
    )
    title_counts = (
        counts.where("column_name = 'movie_id'")
        .join(
            catalog.where(col("title").isNotNull()).withColumnRenamed("movie_id", "id"),
            "id",
        )
        .groupBy(lit("title").alias("column_name"), "title")
        .agg(F.sum("rating_count").alias("rating_count"))
    )
    all_counts = counts.unionByName(title_counts, allowMissingColumns=True)
    top_n = top_per_group(
        all_counts, ["column_name"], [desc("rating_count"), "id", "title"], limit
    )
    return top_n.select(
        "column_name",
        "rank",
        coalesce("title", format_counted_value()).alias("value"),
        "rating_count",
    )


def most_active(ratings: DataFrame, catalog: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` users and movies by rating count, with mean ratings and movie titles."""
    top_n = top_per_group(
        with_mean(axis_totals(ratings)), ["axis"], [desc("rating_count"), "id"], limit
    )
    titles = catalog.select(
        lit(MOVIES.name).alias("axis"), col("movie_id").alias("id"), "title"
    )
    joined = top_n.join(titles, ["axis", "id"], "left")
    return joined.select("axis", "rank", "id", "title", "rating_count", "mean_rating")


def rating_value_counts(split_ratings: DataFrame) -> DataFrame:
    """Count occurrences of each rating value, overall and in the train split."""
    return split_ratings.groupBy("rating").agg(
        count("*").alias("rating_count"),
        count_if(col("split") == TRAIN).alias("train_count"),
    )


def cold_start_counts(split_ratings: DataFrame) -> DataFrame:
    """Count distinct users and movies, and how many of each are absent from the train split."""
    in_train = bool_or(col("split") == TRAIN)
    ids = (
        explode_axes(split_ratings, "split")
        .groupBy("axis", "id")
        .agg(in_train.alias("warm"))
    )
    axis_structs = [
        struct(
            lit(axis.name).alias("axis"),
            count_if(col("axis") == axis.name).alias("total_count"),
            count_if((col("axis") == axis.name) & col("warm")).alias("train_count"),
        )
        for axis in (USERS, MOVIES)
    ]
    counts = ids.agg(array(*axis_structs).alias("lines")).select(inline("lines"))
    n_cold = col("total_count") - col("train_count")
    return counts.withColumns(
        {
            "cold_count": n_cold,
            "cold_percent": try_divide(100.0 * n_cold, "total_count"),
        }
    )


def _by_weekday(
    day_totals: DataFrame, weekend: Sequence[str], *extra_columns: str
) -> DataFrame:
    date = date_of_day(col("day"))
    day_columns = [
        day_name(date).alias("day_name"),
        is_day_of_week_in(date, weekend).alias("is_weekend"),
    ]
    return day_totals.where(date.isNotNull()).select(*day_columns, *extra_columns)
