"""Global row numbering and top-N per group, without shuffling a table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from tastegrid.functions.hashing import assign_block
from tastegrid.session import block_count, materialize

# Maximum number of rows that one task holds in a sorted heap.
HEAP_ROWS = 100_000

# Up to this rank, Spark applies a ranking window's per-group limit before the shuffle.
_GROUP_LIMIT = 1000

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33

_PAGE_ROWS = 4096

Order = Sequence[str | Column]


def with_row_index(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive row index ordered by ``order_by``. The result is also sorted in that order."""
    sorted_df = _sort_into_ranges(df, order_by)
    local_index = col("_serial").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, _range_offset(sorted_df, lit(1)) + local_index + start
    ).drop("_range", "_serial")


def with_preceding_total(
    df: DataFrame, order_by: Order, count: str, output_col: str
) -> DataFrame:
    """Add a running total of the integer column ``count``, excluding the current row."""
    sorted_df = _sort_into_ranges(df, order_by)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (
        _range_offset(sorted_df, col(count))
        + F.sum(count).over(running_window)
        - col(count)
    )
    return sorted_df.withColumn(output_col, total).drop("_range", "_serial")


def row_at(
    df: DataFrame, position: int, row_count: int, heap_rows: int = HEAP_ROWS
) -> tuple[Row, int]:
    """Return the row at zero-based ``position`` when sorted by all columns, and its number of preceding duplicates."""
    columns = df.columns
    if row_count <= heap_rows:
        leading_rows = df.orderBy(*columns).limit(position + 1)
    else:
        leading_rows = with_row_index(df, columns, "_position").where(
            col("_position") <= position
        )
    duplicate_counts = leading_rows.groupBy(*columns).count()
    row, count = duplicate_counts.agg(F.max(struct(struct(*columns), "count"))).first()[
        0
    ]
    return row, count - 1


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows by ``order_by`` and add a one-based ``rank``.

    The limit is first applied per input partition, so large groups are reduced before reaching their final task.
    """

    def take_top_n(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn("rank", rank).where(col("rank") <= limit)

    if limit > _GROUP_LIMIT:
        df = take_top_n(
            df.withColumn("_origin", spark_partition_id()), [*group_keys, "_origin"]
        ).drop("_origin")
    return take_top_n(df, group_keys)


def merge_ranked_lists(df: DataFrame, num_parts: int, limit: int) -> DataFrame:
    """Merge up to ``num_parts`` partial lists per key and return the top ``limit`` entries as rows with a ``rank``.

    ``lines`` holds a sorted array of at most ``limit`` structs, and all other columns form the key. Shuffling
    whole arrays is far cheaper than ranking individual rows. They are merged by tree aggregation to bound the
    entries collected per group (see ``HEAP_ROWS``). Very long lists are exploded and ranked row by row instead.
    """
    keys = [name for name in df.columns if name != "lines"]
    if num_parts > 1 and limit > _GROUP_LIMIT:
        exploded = df.select(*keys, inline("lines"))
        return top_per_group(exploded, keys, exploded.columns[len(keys) :], limit)
    exploded = merge_lists(df, num_parts, limit).select(
        *keys, posexplode("lines").alias("_place", "_line")
    )
    return exploded.select(*keys, "_line.*", (col("_place") + 1).alias("rank"))


def merge_lists(df: DataFrame, num_parts: int, limit: int) -> DataFrame:
    """Like :func:`merge_ranked_lists`, but return one ``lines`` array per key."""
    keys = [name for name in df.columns if name != "lines"]
    while num_parts > 1:
        num_parts = block_count(num_parts, max(HEAP_ROWS // limit, 2))
        merged = F.slice(sort_array(flatten(collect_list("lines"))), 1, limit)
        salt_cols = [assign_block(num_parts, col("lines")[0])] if num_parts > 1 else []
        df = (
            df.groupBy(*keys, *salt_cols)
            .agg(merged.alias("lines"))
            .select(*keys, "lines")
        )
    return df


def replicate_rows(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 1. Indices are generated in chunks to avoid huge arrays."""
    count = count.cast("long")
    chunks = df.where(count > 0).withColumn(
        "_page", explode(sequence(lit(1), count, lit(_PAGE_ROWS)))
    )
    indices = sequence("_page", least(col("_page") + _PAGE_ROWS - 1, count))
    return chunks.select(*df.columns, explode(indices).alias(output_col))


def _sort_into_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition, sort and materialize the rows, so that executor loss cannot change their positions.

    The input partition id breaks ties, which lets a large run of equal rows span several partitions.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_serial", monotonically_increasing_id())
    )
    return materialize(sorted_df).withColumn(
        "_range", shiftright("_serial", _ROW_BITS).cast("int")
    )


def _range_offset(sorted_df: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding range partitions. Collects one value per partition to the driver."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), col("_range")
    )
