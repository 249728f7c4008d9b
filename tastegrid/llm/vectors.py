"""Column functions over embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    lpad,
    unhex,
    xxhash64,
)


def is_bounded_vector(vector_col: str, bound: float = math.inf) -> Column:
    """Check that a vector is non-empty, has no null or NaN elements, and has all absolute values below ``bound``."""
    # ``array_contains`` returns null instead of false if the array contains a null.
    has_no_missing = ~array_contains(vector_col, lit(math.nan).cast("float"))
    return (
        has_no_missing
        & (array_min(vector_col) > -bound)
        & (array_max(vector_col) < bound)
    )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for finite, non-zero vectors, with a content hash as ``id``."""
    is_zero = (array_min("embedding") == 0) & (array_max("embedding") == 0)
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    vectors = vectors.where(
        isnotnull("vec_id") & is_bounded_vector("embedding") & ~is_zero
    )
    hash_parts = [
        lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in (0, 1)
    ]
    return vectors.withColumn("id", unhex(concat(*hash_parts)))


def most_common_dimension(df: DataFrame, vector_col: str = "embedding") -> int:
    """Return the most common vector length, preferring the larger on a tie, or 0 for empty input."""
    dimension_counts = df.groupBy(array_size(vector_col).alias("dimension")).count()
    most_common = dimension_counts.orderBy(desc("count"), desc("dimension")).first()
    return most_common.dimension if most_common else 0
