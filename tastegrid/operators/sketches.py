"""Approximate monitoring metrics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
)

from tastegrid.functions.dates import utc_month_end
from tastegrid.operators.activity import (
    COUNTED_COLUMNS,
    select_counted_columns,
    format_counted_value,
)
from tastegrid.operators.matrix import explode_axes

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_counts(
    ratings: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Estimate distinct user and movie counts, per UTC month and cumulatively."""
    monthly_sketches = ratings.groupBy(
        utc_month_end(col("rated_at")).alias("month_end")
    ).agg(
        count("*").alias("rating_count"),
        hll_sketch_agg("user_id", precision).alias("users"),
        hll_sketch_agg("movie_id", precision).alias("movies"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    sketch_cols = ("users", "movies")
    return monthly_sketches.where(col("month_end").isNotNull()).select(
        "month_end",
        "rating_count",
        *[hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def activity_percentiles(
    ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate percentiles 0 to 100 of the rating counts per user and per movie. The min and max are exact."""
    counts = explode_axes(ratings).groupBy("axis", "id").count()
    approx_percentiles = percentile_approx(
        "count", [percent / 100 for percent in range(1, 100)], accuracy
    )
    summaries = counts.groupBy("axis").agg(
        count("*").alias("id_count"),
        concat(array(F.min("count")), approx_percentiles, array(F.max("count"))).alias(
            "percentiles"
        ),
    )
    exploded = summaries.select(
        "axis", "id_count", posexplode("percentiles").alias("percent", "rating_count")
    )
    return exploded.select("axis", "percent", "id_count", "rating_count")


def heavy_hitters(ratings: DataFrame, min_support: float) -> DataFrame:
    """Find the users, movies and dates whose fraction of all ratings exceeds ``min_support``.

    The first scan finds candidates with no false negatives, using at most ``2 / min_support`` counters per column.
    The second counts the candidates and groups all other values together, so the long tail is never shuffled.
    """
    columns = list(COUNTED_COLUMNS)
    values = select_counted_columns(ratings)
    candidates = (
        values.freqItems(columns, min_support / 2)
        .toDF(*columns)
        .unpivot([], columns, "column_name", "ids")
        .select("column_name", explode("ids").alias("id"))
    )
    counts = (
        values.unpivot([], columns, "column_name", "id")
        .join(
            broadcast(candidates.withColumn("suspect", col("id"))),
            ["column_name", "id"],
            "left",
        )
        .groupBy("column_name", col("suspect").alias("id"))
        .agg(count("*").alias("estimated_count"))
        .withColumn(
            "total_count",
            F.sum("estimated_count").over(Window.partitionBy("column_name")),
        )
    )
    frequent = counts.where(
        col("id").isNotNull()
        & (col("estimated_count") > min_support * col("total_count"))
    )
    return frequent.select(
        "column_name",
        format_counted_value().alias("value"),
        "estimated_count",
        "total_count",
    )
