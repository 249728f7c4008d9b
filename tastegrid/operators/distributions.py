"""Exact quantiles, box plot statistics and kernel density estimates.

All are computed from a histogram with the columns ``subject``, ``value`` and ``frequency``, so equal
values are aggregated before any shuffle and several subjects are summarized in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from tastegrid.functions.hashing import explode_block_ids
from tastegrid.functions.scores import normal_cdf, normal_pdf
from tastegrid.operators.ordering import HEAP_ROWS, with_preceding_total
from tastegrid.session import materialize

QUARTILES = (25, 50, 75)
WHISKER_IQR_MULTIPLIER = 1.5
DENSITY_POINTS = 200
DENSITY_MARGIN = 3

# Bin width in bandwidths. Replacing values with their bin's mean changes a kernel by under a millionth of its peak.
_DENSITY_BIN_WIDTH = 1 / 400


def histogram(df: DataFrame, subject: Column, value: Column) -> DataFrame:
    """Count the occurrences of each value per subject."""
    keys = [subject.alias("subject"), value.cast("double").alias("value")]
    return (
        df.select(*keys).groupBy("subject", "value").agg(count("*").alias("frequency"))
    )


def percentiles(
    counts: DataFrame, percents: Sequence[int], heap_rows: int = HEAP_ROWS
) -> DataFrame:
    """Return the exact, linearly interpolated ``quantile`` for each ``subject`` and ``percent``.

    ``counts`` is read more than once. Small histograms use Spark's built-in aggregate, which holds a
    subject's distinct values in one task; large ones use a distributed sort.
    """
    percents = list(percents)
    if counts.count() <= heap_rows:
        fractions = lit([percent / 100 for percent in percents])
        result = counts.groupBy("subject").agg(
            percentile("value", fractions, col("frequency")).alias("quantile")
        )
        return result.withColumn("percent", lit(percents)).select(
            "subject", inline(arrays_zip("percent", "quantile"))
        )

    ranked = with_preceding_total(counts, ["subject", "value"], "frequency", "before")
    bounds = ranked.groupBy("subject").agg(
        F.min("before").alias("start"), (F.sum("frequency") - 1).alias("last")
    )
    candidates = ranked.join(bounds, "subject").withColumn(
        "percent", explode(lit(percents))
    )
    scaled_rank = col("percent") * col("last")
    position = col("start") + call_function("div", scaled_rank, lit(100))

    def value_at(index: Column) -> Column:
        return F.max(
            when((index - col("before")).between(0, col("frequency") - 1), col("value"))
        )

    delta = coalesce(value_at(position + 1) - value_at(position), lit(0.0))
    quantile = value_at(position) + delta * F.max(scaled_rank % 100) / 100
    return candidates.groupBy("subject", "percent").agg(quantile.alias("quantile"))


def quartiles(counts: DataFrame) -> DataFrame:
    """Return one row per subject with ``q25``, ``q50`` and ``q75``."""
    columns = [
        F.max(when(col("percent") == p, col("quantile"))).alias(f"q{p}")
        for p in QUARTILES
    ]
    return percentiles(counts, QUARTILES).groupBy("subject").agg(*columns)


def moments(counts: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum per subject."""
    value = col("value")
    frequency = col("frequency")
    means = counts.groupBy("subject").agg(
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value")
    )
    sum_of_squares = F.sum(frequency * (value - col("mean_value")) ** 2)
    return (
        counts.join(means, "subject")
        .groupBy("subject")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.max("mean_value").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def describe(counts: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Compute moments and quartiles for each of ``subjects``. Subjects with no values get a count of 0."""
    counts = materialize(counts)
    subjects_df = counts.sparkSession.range(1).select(
        explode(lit(list(subjects))).alias("subject")
    )
    return subjects_df.join(
        moments(counts).join(quartiles(counts), "subject"), "subject", "left"
    ).select(
        "subject",
        coalesce("value_count", lit(0)).alias("value_count"),
        *("mean_value", "std_value", "min_value", "q25", "q50", "q75", "max_value"),
    )


def box_plot_stats(counts: DataFrame) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count per subject."""
    counts = materialize(counts)
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q75") - col("q25"))
    is_inlier = col("value").between(
        col("q25") - max_whisker_length, col("q75") + max_whisker_length
    )
    return (
        counts.join(quartiles(counts), "subject")
        .groupBy("subject")
        .agg(
            F.sum("frequency").alias("value_count"),
            *[F.max(f"q{percent}").alias(f"q{percent}") for percent in QUARTILES],
            F.min(when(is_inlier, col("value"))).alias("low_whisker"),
            F.max(when(is_inlier, col("value"))).alias("high_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )


def kernel_density(counts: DataFrame, num_points: int = DENSITY_POINTS) -> DataFrame:
    """Estimate each subject's PDF and CDF with a Gaussian kernel and Scott's bandwidth, skipping constant subjects."""
    counts = materialize(counts)
    bandwidth = col("bandwidth")
    frequency = col("frequency")
    kde_params = (
        moments(counts)
        .where("max_value > min_value")
        .withColumn("bandwidth", col("std_value") * col("value_count") ** -0.2)
        .select(
            "subject",
            "bandwidth",
            (col("min_value") - DENSITY_MARGIN * bandwidth).alias("low"),
            (col("max_value") + DENSITY_MARGIN * bandwidth).alias("high"),
        )
    )
    bins = (
        counts.join(kde_params, "subject")
        .groupBy(
            *kde_params.columns,
            floor((col("value") - col("low")) / (bandwidth * _DENSITY_BIN_WIDTH)),
        )
        .agg(
            F.sum(frequency).alias("frequency"),
            (F.sum(frequency * col("value")) / F.sum(frequency)).alias("value"),
        )
    )
    x = col("low") + (col("high") - col("low")) * col("point") / (num_points - 1)
    kernels = (
        bins.withColumn("point", explode_block_ids(num_points))
        .withColumn("x", x)
        .withColumn("z", (col("x") - col("value")) / bandwidth)
    )
    return kernels.groupBy("subject", "point").agg(
        F.max(bandwidth).alias("bandwidth"),
        F.max("x").alias("x"),
        (F.sum(frequency * normal_pdf(col("z")) / bandwidth) / F.sum(frequency)).alias(
            "pdf"
        ),
        (F.sum(frequency * normal_cdf(col("z"))) / F.sum(frequency)).alias("cdf"),
    )
