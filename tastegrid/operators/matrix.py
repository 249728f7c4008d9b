"""The sparse user-by-movie matrix, stored as one row per non-empty cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    lit,
    struct,
    try_add,
    try_divide,
)

from tastegrid.axes import MOVIES, USER_MOVIE_KEY, USERS, Axis
from tastegrid.functions.hashing import DEFAULT_SEED, seeded_shuffle_key
from tastegrid.operators.joins import lookup_join
from tastegrid.operators.ordering import HEAP_ROWS, with_row_index


def resolve_duplicates(rule: str) -> Column:
    """Return the aggregate that deduplicates a user-movie pair's ratings: ``sum``, ``mean`` or ``latest``."""
    aggregates = {
        "sum": F.sum("rating"),
        "mean": avg("rating"),
        "latest": F.max(struct("rated_at", "rating"))["rating"],
    }
    if rule not in aggregates:
        raise ValueError(
            f"Unknown rule {rule!r} for repeated ratings; choose from {sorted(aggregates)}"
        )
    return aggregates[rule]


def to_cells(ratings: DataFrame, repeats: str = "sum") -> DataFrame:
    """Aggregate ratings to one row per user-movie pair, and per ``split`` if that column is present."""
    return ratings.groupBy(*_cell_key(ratings)).agg(
        resolve_duplicates(repeats).alias("rating")
    )


def to_detailed_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to cells with their sum, row count, mean and latest rating."""
    return ratings.groupBy(*_cell_key(ratings)).agg(
        resolve_duplicates("sum").alias("rating"),
        count("*").alias("row_count"),
        resolve_duplicates("mean").alias("mean_rating"),
        resolve_duplicates("latest").alias("latest_rating"),
    )


def sparsity(cells: DataFrame) -> DataFrame:
    """Compute the matrix shape and percentage of empty cells per split, treating ids as matrix indices."""
    shape = cells.groupBy("split").agg(
        try_add(F.max("user_id"), lit(1)).alias("matrix_rows"),
        try_add(F.max("movie_id"), lit(1)).alias("matrix_columns"),
        count("*").alias("cell_count"),
    )
    matrix_size = col("matrix_rows").cast("double") * col("matrix_columns")
    return shape.withColumn(
        "sparsity_percent", 100 * (1 - try_divide("cell_count", matrix_size))
    )


def cell_means(cells: DataFrame, *keys: str) -> DataFrame:
    """Compute ``cell_count`` and ``mean_rating`` per key. Unrated pairs do not count as zeros."""
    return cells.groupBy(*keys).agg(
        count("*").alias("cell_count"), avg("rating").alias("mean_rating")
    )


def global_average(cells: DataFrame) -> Column:
    """Return the mean of all cells as a literal, rounded half-even to two decimals, or null for empty input."""
    return lit(cells.agg(bround(avg("rating"), 2)).first()[0]).cast("double")


def explode_axes(frame: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each row into two, with ``axis`` set to 'user' or 'movie' and the corresponding ``id``."""
    ids = frame.select(
        *passthrough_cols, *[col(axis.key).alias(axis.name) for axis in (USERS, MOVIES)]
    )
    return ids.unpivot(list(passthrough_cols), [USERS.name, MOVIES.name], "axis", "id")


def means_by_axis(cells: DataFrame) -> DataFrame:
    """Compute the cell count and mean rating per user and per movie, along with the rounded global average."""
    return cell_means(explode_axes(cells, "rating"), "axis", "id").withColumn(
        "global_average", global_average(cells)
    )


def restrict_to(
    frame: DataFrame, ids: DataFrame, axis: Axis, at_most: int | None = None
) -> DataFrame:
    """Filter to rows whose user or movie is in ``ids``. ``at_most`` is an optional upper bound on the id count."""
    return lookup_join(
        frame, ids.select(axis.key).distinct(), axis.key, "left_semi", at_most
    ).select(*frame.columns)


def sample_ids(
    cells: DataFrame, axis: Axis, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` distinct ids, or all if there are fewer. Sampling is not weighted by rating count."""
    candidates = (
        cells.select(axis.key)
        .distinct()
        .withColumn("ticket", seeded_shuffle_key(seed, axis.key))
    )
    if size <= HEAP_ROWS:
        sample = candidates.orderBy("ticket").limit(size)
    else:
        sample = with_row_index(candidates, ["ticket"], "place").where(
            col("place") < size
        )
    return sample.select(axis.key)


def sample_cells(
    cells: DataFrame, num_users: int, num_movies: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample users and movies, and return the cells or ratings that match both samples."""
    sample = cells
    for axis, size in ((USERS, num_users), (MOVIES, num_movies)):
        sample = restrict_to(
            sample, sample_ids(cells, axis, size, seed), axis, at_most=size
        )
    return sample


def _cell_key(ratings: DataFrame) -> list[str]:
    return ["split", *USER_MOVIE_KEY] if "split" in ratings.columns else USER_MOVIE_KEY
