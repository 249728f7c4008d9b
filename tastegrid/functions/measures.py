"""Pairwise measures for comparing rows of the rating matrix.

A measure defines the terms to sum over the entries that two rows share, and computes one or more
scores from those sums. Each formula is written once and accepts both Spark columns and NumPy arrays.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, try_divide

from tastegrid.functions.scores import RANK_RESOLUTION

Values = Column | np.ndarray


class Measure(ABC):
    """Base class for pairwise scores that depend only on sums over two rows' shared entries."""

    #: Whether rows are normalised to unit length before they are compared.
    unit_length = False
    #: Whether each output pair includes the Euclidean norms of its two rows.
    with_norms = False
    #: Pairs that share fewer entries than this score 0.
    min_support = 1
    #: Threshold above which a score counts as positive.
    zero = 0.0
    #: Number of scores per pair.
    variants = 1
    #: Multiplier applied to a score when the two rows are swapped.
    mirror_sign = 1

    @abstractmethod
    def terms(self, left: Values, right: Values) -> list[Values]:
        """Return one shared entry's contribution to each sum."""

    def scores(self, support: Values, sums: list[Values]) -> list[Values]:
        """Compute the scores of a pair with ``support`` shared entries."""
        return [sums[0]]


@dataclass(frozen=True)
class DotProduct(Measure):
    """Dot product over the shared entries."""

    def terms(self, left: Values, right: Values) -> list[Values]:
        return [left * right]


@dataclass(frozen=True)
class CosineParts(DotProduct):
    """Components of cosine similarity: the dot product and both row norms."""

    with_norms = True


@dataclass(frozen=True)
class Cosine(DotProduct):
    """Cosine similarity of two full, uncentred rows."""

    unit_length = True

    def scores(self, support: Values, sums: list[Values]) -> list[Values]:
        return [_minimum(sums[0], 1.0)]


@dataclass(frozen=True)
class ShrunkCorrelation(Measure):
    """Correlation of residuals over the shared entries, shrunk towards 0 when support is low.

    Produces one score per shrinkage value, so a whole tuning grid needs only a single comparison.
    """

    shrinkages: tuple[float, ...]

    min_support = 2
    zero = 0.5 / RANK_RESOLUTION

    @property
    def variants(self) -> int:
        return len(self.shrinkages)

    def terms(self, left: Values, right: Values) -> list[Values]:
        return [left * right, left * left, right * right]

    def scores(self, support: Values, sums: list[Values]) -> list[Values]:
        correlation = _safe_divide(sums[0], (sums[1] * sums[2]) ** 0.5)
        dof = support - _minimum(support, 1)
        return [
            correlation * _safe_divide(dof, dof + shrinkage)
            for shrinkage in self.shrinkages
        ]


@dataclass(frozen=True)
class MeanDifference(Measure):
    """Mean of the left row minus the right row over their shared entries."""

    mirror_sign = -1

    def terms(self, left: Values, right: Values) -> list[Values]:
        return [left - right]

    def scores(self, support: Values, sums: list[Values]) -> list[Values]:
        return [_safe_divide(sums[0], support)]


def _minimum(values: Values, bound: Values | float) -> Values:
    return (
        least(values, lit(bound))
        if isinstance(values, Column)
        else np.minimum(values, bound)
    )


def _safe_divide(numerator: Values, denominator: Values) -> Values:
    """Divide element-wise, returning 0 where the denominator is 0."""
    if isinstance(numerator, Column):
        return coalesce(try_divide(numerator, denominator), lit(0.0))
    return numerator / np.where(denominator == 0, np.inf, denominator)
