"""Join and partitioning helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count

from tastegrid.functions.hashing import assign_block, explode_block_ids
from tastegrid.session import block_count, parallelism

# Broadcast threshold for a narrow table (an id and a few numeric columns), roughly tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Maximum tasks per stage; above this, each task processes several blocks sequentially.
MAX_TASKS = 200_000

# Target number of narrow rows for one task to sort or hash.
TASK_ROWS = 500_000

_INT_RANGE = 1 << 31


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | list[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    A narrow lookup table is broadcast if ``at_most``, an upper bound on its row count, is within the threshold.
    Otherwise adaptive query execution (AQE) picks a strategy from runtime sizes and splits skewed partitions.
    AQE splits them only if both sides come directly from a shuffle, which is not true of a table just
    aggregated on the join key; the rebalance hint forces that shuffle.
    """
    can_broadcast = at_most is not None and at_most <= BROADCAST_ROWS
    return rows.join(
        lookup_df.hint("broadcast" if can_broadcast else "rebalance"), key, how
    )


def repartition_by_row_count(df: DataFrame, rows: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a grouping or window, deriving the partition count from the row count ``rows``.

    AQE only coalesces the session's shuffle partitions, so tasks would otherwise grow with the table.
    Input that fits in one task is left to AQE.
    """
    if rows <= TASK_ROWS:
        return df
    return df.repartition(
        min(block_count(rows, TASK_ROWS, parallelism(df.sparkSession)), MAX_TASKS),
        *keys,
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    piece_rows: int = 2000,
) -> DataFrame:
    """Perform a salted many-to-many inner join on ``key``, spreading hot keys across tasks.

    AQE detects skew from input size, so it misses keys where a few thousand rows per side produce
    millions. Each side is salted by its row identifier in ``ids`` into groups of about ``piece_rows``
    rows per key, and every pair of groups is joined independently.
    Non-skewed keys have one salt value per side and are not replicated.
    """
    spark = left.sparkSession
    num_salts = ceil(count("*") / piece_rows)
    salt_counts = (
        left.groupBy(key)
        .agg(num_salts.alias("_lefts"))
        .join(right.groupBy(key).agg(num_salts.alias("_rights")), key)
    )
    join_keys = [key, "_left", "_right"]
    num_partitions = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def add_salt(
        side: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = lookup_join(side, salt_counts, key, "inner").select(
            *side.columns,
            assign_block(col(f"{salt_col}s"), id_col).alias(salt_col),
            explode_block_ids(col(f"{other_salt_col}s")).alias(other_salt_col),
        )
        return salted.repartition(num_partitions, *join_keys)

    joined = add_salt(left, ids[0], "_left", "_right").join(
        add_salt(right, ids[1], "_right", "_left").hint("merge"), join_keys
    )
    return joined.drop("_left", "_right")


def repartition_by_block(df: DataFrame, block: Column, num_blocks: int) -> DataFrame:
    """Assign each zero-based block its own partition, avoiding the collisions of hash partitioning.

    The block id is added as ``task``, so a grouping that includes it needs no further shuffle.
    """
    return df.withColumn("task", (block % _INT_RANGE).cast("int")).repartitionById(
        min(num_blocks, MAX_TASKS), "task"
    )


def in_tiles(
    left: DataFrame,
    right: DataFrame,
    tiles: int,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Cogroup both sides by zero-based ``tile`` and apply ``combine``, skipping tiles where either side is empty.

    By default each tile runs in its own task. If most are small or empty, set ``tasks`` to use fewer.
    """

    def group_by_tile(side: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
        side = side.select(*[col(name).alias(name) for name in side.columns])
        if tiles > (tasks or _INT_RANGE):
            return side.repartition(tasks or MAX_TASKS, "tile").groupBy("tile")
        return repartition_by_block(side, col("tile"), tiles).groupBy("task")

    def combine_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            combine(left_rows, right_rows)
            if left_rows.num_rows and right_rows.num_rows
            else pa.table({})
        )

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(combine_tile, schema)
    )
