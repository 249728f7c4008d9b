"""Tiled pairwise comparison within groups, without materializing pairs or sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tastegrid.functions.hashing import assign_block
from tastegrid.kernels.arrow import numbers
from tastegrid.operators.joins import lookup_join

Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    block_weight: int,
    compare: Comparison,
    schema: str,
) -> DataFrame:
    """Compare each pair of group members in exactly one tile, skipping pairs where both are ``settled``.

    ``members`` has ``group``, ``id``, ``weight`` and ``settled``, and ``payloads`` has the data to compare for
    each ``id``. Each group is hash-partitioned into blocks (the ``piece`` column) of about ``block_weight``,
    and a tile pairs a block with another block or with itself. ``compare`` receives a tile's rows and the row
    indices of its left and right sides, which are identical when a block is paired with itself.
    """
    is_settled = col("settled")
    weight = col("weight")
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"),
        ceil(F.sum(when(~is_settled, weight).otherwise(0)) / block_weight)
        .cast("int")
        .alias("open_pieces"),
        ceil(F.sum(when(is_settled, weight).otherwise(0)) / block_weight)
        .cast("int")
        .alias("settled_pieces"),
    )
    n_open = col("open_pieces")
    n_settled = col("settled_pieces")
    assignments = lookup_join(
        members,
        group_sizes.where((col("members") > 1) & (n_open > 0)),
        "group",
        "inner",
    ).select(
        *members.drop("weight", "settled").columns,
        when(is_settled, n_open + assign_block(n_settled, "id"))
        .otherwise(assign_block(n_open, "id"))
        .alias("piece"),
        when(is_settled, n_open).otherwise(n_open + n_settled).alias("partners"),
    )
    replicated = assignments.join(payloads, "id").withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    replicated = replicated.withColumns(
        {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(numbers(tile["piece"]) == tile[side][0].as_py())
            for side in ("low", "high")
        )
        return (
            compare(tile, left, right)
            if len(left) and len(right) and tile.num_rows > 1
            else pa.table({})
        )

    return (
        replicated.drop("partners", "partner")
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tile, schema)
    )
