"""Numeric helpers for ratings, scores and factor vectors."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, isnan, lit, rint, when

# The stars a user can give, and the narrower range that predictions are clipped to.
STAR_RANGE = (0.5, 5.0)
PREDICTION_RANGE = (1.0, 5.0)

# Scores are compared at nine decimals, so that the order of a floating-point sum never decides a rank.
RANK_RESOLUTION = 1e9

# Abramowitz and Stegun, formula 26.2.17: the normal tail to within 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def is_finite(value: Column) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    return (value > -math.inf) & (value < math.inf)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def clip(value: Column, bounds: tuple[float, float] = PREDICTION_RANGE) -> Column:
    """Limit a value to ``bounds``; null stays null."""
    low, high = bounds
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def quantize_score(score: Column) -> Column:
    """A score as it is compared in rankings: a whole number of billionths."""
    return rint(score * RANK_RESOLUTION)


def dot(left: Column, right: Column, size: int) -> Column:
    """The dot product of two arrays, written out term by term so that it stays in generated code."""
    return reduce(add, (left[index] * right[index] for index in range(size)), lit(0.0))


def normal_pdf(z: Column) -> Column:
    """The standard normal density."""
    return exp(-z * z / 2) / math.sqrt(2 * math.pi)


def normal_cdf(z: Column) -> Column:
    """The standard normal cumulative probability."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    series = reduce(
        lambda inner, coefficient: (inner + coefficient) * t,
        reversed(_TAIL_COEFFICIENTS),
        lit(0.0),
    )
    tail = normal_pdf(z) * series
    return when(z < 0, tail).otherwise(1 - tail)
