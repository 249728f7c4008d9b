"""Cosine similarity between users or between movies: full matrices, thresholded pairs and nearest neighbours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, sqrt, try_divide, when, zeroifnull

from tastegrid.axes import USERS, Axis
from tastegrid.functions.measures import Cosine, CosineParts
from tastegrid.operators.overlap import Overlap
from tastegrid.operators.requests import answer_requests


def cosine_matrix(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute ``similarity`` and ``support`` for every overlapping pair, in both directions, including self-pairs."""
    return decode_similarity(cosine_parts(cells, axis)(), axis)


def cosine_parts(cells: DataFrame, axis: Axis) -> Callable[..., DataFrame]:
    """Return a function that computes the matrix, or the rows for given distinct ids, in its storage format.

    The format stores each pair's ``dot`` product, ``norm`` and ``other_norm`` instead of its similarity. The
    similarity is a high-cardinality double, while its components repeat often and compress far better in Parquet.
    """
    overlap = Overlap(cells, axis, CosineParts())
    return lambda ids=None: overlap.pairs(probes=ids).withColumnRenamed("score", "dot")


def decode_similarity(matrix: DataFrame, axis: Axis) -> DataFrame:
    """Convert a matrix from its storage format to ``similarity`` and ``support``, preserving other columns."""
    if "similarity" in matrix.columns:
        return matrix
    cosine = least(
        zeroifnull(try_divide("dot", col("norm") * col("other_norm"))), lit(1.0)
    )
    extra_cols = matrix.drop(
        axis.key, axis.other_key, "support", "dot", "norm", "other_norm"
    ).columns
    pairs = _as_similarity(matrix.withColumn("score", cosine), axis)
    return pairs.select(axis.key, axis.other_key, "similarity", "support", *extra_cols)


def cosine_neighbours(
    cells: DataFrame,
    axis: Axis,
    limit: int,
    query_ids: DataFrame | None = None,
    include_self: bool = False,
) -> DataFrame:
    """Return the top ``limit`` neighbours per id, or only for the distinct ``query_ids``. Break ties by lower id."""
    return _to_neighbour_lists(
        Overlap(cells, axis, Cosine()).nearest(
            limit, query_ids, include_self=include_self
        ),
        axis,
    )


def requested_neighbours(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the ``top_n`` most similar users for each request's user."""
    results = answer_requests(
        requests,
        lambda users, max_top_n: cosine_neighbours(cells, USERS, max_top_n, users),
    )
    return results.select(
        "request_id", "rank", "user_id", "other_user_id", "similarity"
    )


def pairs_reaching_threshold(
    cells: DataFrame, axis: Axis, threshold: float
) -> DataFrame:
    """Return pairs with cosine >= ``threshold``, lower id first. Bounds prune most other pairs before scoring."""
    pairs = Overlap(cells, axis, Cosine()).pairs(ascending=True, min_score=threshold)
    return pairs.select(axis.key, axis.other_key, col("score").alias("similarity"))


def row_norms(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute the Euclidean ``norm`` of each user's or movie's rating vector."""
    return cells.groupBy(axis.key).agg(sqrt(F.sum(col("rating") ** 2)).alias("norm"))


def _as_similarity(pairs: DataFrame, axis: Axis) -> DataFrame:
    is_self = col(axis.key) == col(axis.other_key)
    return pairs.withColumn("similarity", when(is_self, 1.0).otherwise(col("score")))


def _to_neighbour_lists(neighbours: DataFrame, axis: Axis) -> DataFrame:
    return _as_similarity(neighbours, axis).select(
        axis.key, "rank", axis.other_key, "similarity"
    )
