"""Prediction error metrics and model comparison tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    when,
)

from tastegrid.functions.scores import is_finite

_TOTALS = (
    "scored_count",
    "squared_error",
    "absolute_error",
    "relative_count",
    "relative_error",
)


def error_totals(prediction_col: str = "prediction") -> list[Column]:
    """Return the aggregates used to compute error metrics. They are additive across batches.

    A row is scored if its ``rating`` and prediction are both finite. Relative error is undefined for a rating of 0.
    """
    error = when(is_scored(prediction_col), col("rating") - col(prediction_col))
    relative_error = F.abs(try_divide(error, "rating"))
    totals = (
        count(error),
        F.sum(error * error),
        F.sum(F.abs(error)),
        count(relative_error),
        F.sum(relative_error),
    )
    return [total.alias(name) for name, total in zip(_TOTALS, totals)]


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Convert :func:`error_totals` into ``scored_count``, ``rmse``, ``mae`` and ``mape`` (in percent)."""
    metrics = {
        "rmse": sqrt(try_divide("squared_error", "scored_count")),
        "mae": try_divide("absolute_error", "scored_count"),
        "mape": 100 * try_divide("relative_error", "relative_count"),
    }
    return totals.withColumns(metrics).drop(*_TOTALS[1:])


def measure_errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute error metrics of ``prediction`` against ``rating`` per key, or overall if no keys are given."""
    return metrics_from_totals(predictions.groupBy(*keys).agg(*error_totals()))


def with_split_errors(predictions: DataFrame) -> DataFrame:
    """Add per-split ``split_rmse`` and ``split_mape`` to each row. With only two splits, the metrics are broadcast."""
    per_split = measure_errors(predictions, "split").selectExpr(
        "split", "rmse AS split_rmse", "mape AS split_mape"
    )
    return predictions.join(broadcast(per_split), "split")


def errors_by_model(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute error metrics per ``model`` and ``split`` from a table with one prediction column per model."""
    unpivoted = predictions.unpivot(
        ["split", "rating"], list(models), "model", "prediction"
    )
    return measure_errors(unpivoted, "model", "split")


def is_scored(prediction_col: str) -> Column:
    """Return whether a row has both a finite rating and a finite prediction."""
    return is_finite(col("rating")) & is_finite(col(prediction_col))


def logged_errors(prediction_log: DataFrame) -> DataFrame:
    """Compute error metrics per model and split from a prediction log, with counts of skipped rows and fallbacks."""
    totals = prediction_log.groupBy("model_name", "split_name").agg(
        *error_totals("estimate"),
        (count("*") - count_if(is_scored("estimate"))).alias("skipped_count"),
        count_if(is_scored("estimate") & col("details.was_impossible")).alias(
            "fallback_count"
        ),
    )
    return metrics_from_totals(totals)


def pivot_estimates_by_model(
    prediction_log: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per split, user and movie, with the max finite rating and each model's max finite estimate."""
    rating, estimate = (
        when(is_finite(col(name)), col(name)) for name in ("rating", "estimate")
    )
    pivoted = prediction_log.groupBy("split_name", "user_id", "movie_id").agg(
        F.max(rating).alias("rating"),
        *[
            F.max(when(col("model_name") == model, estimate)).alias(model)
            for model in models
        ],
    )
    return pivoted.withColumn(
        "model_count",
        reduce(add, (col(model).isNotNull().cast("int") for model in models)),
    )
