"""Block-partitioned layout for computing factor models and singular vectors.

Cells are packed once into user blocks and stored in a bucketed table. In each pass, a block computes its
user side locally and emits one vector per movie. Spark shuffles and sums these by movie, then routes the
sums back to the buckets of the sending blocks. Cells and user parameters are never reshuffled, and even a
movie rated by every user costs only one message per block. A user too large for one block is split across
several, which first aggregate their partial sums for that user in the same way, so the result does not
depend on the block size.

Blocks are assigned to the fewest *block groups* that saturate the cluster while each fits in one task. A
group pre-aggregates its blocks' vectors, so shuffle volume scales with the number of groups rather than
blocks. Only one total per movie is stored between passes, and the shuffle files and totals of earlier
passes are cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from tastegrid.functions.hashing import assign_block, explode_block_ids
from tastegrid.kernels.arrow import iter_consecutive_groups
from tastegrid.kernels.blocks import (
    Block,
    BlockTotals,
    BlockGroup,
    add_up,
    sum_and_reply,
)
from tastegrid.operators.joins import lookup_join, repartition_by_block
from tastegrid.session import (
    Scratch,
    block_count,
    materialize,
    parallelism,
    run_concurrently,
    temporary_folder,
)
from tastegrid.sources.buckets import Buckets

BLOCK_CELLS = 250_000

#: Maximum total message size for batching passes and computations into a single query.
MESSAGE_BYTES = 1 << 30

# Maximum blocks per group, and maximum values per group message (single-block groups may exceed the latter).
_TEAM_BLOCKS = 32
_TEAM_NUMBERS = 1 << 25

# Maximum passes between checkpoints, which bounds recomputation after an executor is lost.
_PASSES_PER_TABLE = 4

_ADDRESS_BYTES = 16
_MESSAGE = "id bigint, vector binary"

# Task input schema: each row is a block's cells or a reply. Stored blocks lack the reply columns, which read as null.
_MAIL = "slot bigint, cells binary, id bigint, vector binary, owner boolean, about_user boolean, bucket bigint"

#: Per-block function that takes one computation's settings, a block, and the totals sent to that block.
Step = Callable[[Any, Block, BlockTotals], pa.Table]


@dataclass(frozen=True)
class UserBlocks:
    """Cells packed into one record per user block, with summary statistics for the whole dataset.

    The blocks form ``count`` groups. If there are too few groups to saturate the cluster, each is stored as
    several replicas (``lanes``) that divide its computations between them.
    """

    packed: DataFrame
    buckets: Buckets
    count: int
    lanes: int
    user_count: int
    mean_rating: float | None
    has_split_users: bool
    #: Estimated number of vectors sent by all groups in one pass of one computation.
    messages: float

    @classmethod
    def pack(
        cls,
        cells: DataFrame,
        block_cells: int = BLOCK_CELLS,
        computations: int = 1,
        spread: bool = True,
        width: int = 1,
    ) -> UserBlocks:
        """Pack ``cells``, including the ``fold`` column if present, into enough blocks to saturate the cluster.

        With ``spread=False``, blocks are filled to capacity instead, which suits passes dominated by task startup.
        ``width`` is the maximum length of the per-movie vectors that will be sent.
        """
        user_stats = cells.groupBy("user_id").agg(
            F.count("*").alias("size"), F.sum("rating").alias("stars")
        )
        summary = user_stats.agg(
            F.count("*"),
            zeroifnull(F.sum("size")),
            zeroifnull(F.max("size")),
            F.sum("stars") / F.sum("size"),
        )
        popularity = (
            cells.groupBy("movie_id")
            .agg(F.count("*").alias("raters"))
            .groupBy("raters")
            .count()
        )
        spark = cells.sparkSession
        (n_users, n_cells, max_per_user, mean), popularity = run_concurrently(
            spark, summary.first, popularity.collect
        )
        min_groups = block_count(parallelism(spark), computations, at_least=2)
        n_blocks = block_count(
            n_cells, block_cells, at_least=min_groups if spread else 2
        )
        n_groups, movies_per_group = _plan_block_groups(
            n_blocks,
            min_groups,
            width,
            *np.array(popularity, dtype=float).reshape(-1, 2).T,
        )
        n_blocks = n_groups * block_count(n_blocks, n_groups)
        n_lanes = min(computations, block_count(parallelism(spark), n_groups))

        n_splits = lit(1)
        if max_per_user > block_cells:
            cells = lookup_join(
                cells,
                user_stats.where(col("size") > block_cells),
                "user_id",
                at_most=n_blocks,
            )
            n_splits = coalesce(ceil(col("size") / block_cells), n_splits)
        assigned_cells = cells.select(
            *(col(name).cast("long") for name in ("user_id", "movie_id")),
            col("rating").cast("double"),
            (col("fold") if "fold" in cells.columns else lit(0))
            .cast("byte")
            .alias("fold"),
            (n_splits > 1).alias("is_split"),
            (
                (assign_block(n_blocks, "user_id") + assign_block(n_splits, "movie_id"))
                % n_blocks
            ).alias("block"),
        )

        def pack_block(table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "block": table["block"][:1],
                    "cells": [Block.from_cells(table).to_bytes()],
                }
            )

        by_block = repartition_by_block(assigned_cells, col("block"), n_blocks).groupBy(
            "task"
        )
        packed = by_block.applyInArrow(
            pack_block, "block int, cells binary"
        ).withColumn("lane", explode_block_ids(n_lanes))
        # Give the cells a negative slot that maps to their task, so they sort before that task's replies.
        slot = (col("lane") - n_lanes).cast("long") * n_groups + col("block") % n_groups
        buckets = Buckets.for_blocks(spark, n_groups * n_lanes)
        path = temporary_folder(spark, "blocks").qualified()
        packed = packed.select(
            slot.alias("slot"),
            "cells",
            buckets.label(pmod(slot, n_groups * n_lanes)).alias("bucket"),
        )
        buckets.write(packed.write, path)
        stored = buckets.read(path, _MAIL)
        return cls(
            stored,
            buckets,
            n_groups,
            n_lanes,
            n_users,
            mean,
            max_per_user > block_cells,
            n_groups * movies_per_group,
        )

    def message_bytes(self, width: int) -> float:
        """Estimate the bytes sent by all groups in one pass with vectors of ``width`` doubles."""
        return self.messages * (8 * width + _ADDRESS_BYTES)


@dataclass(frozen=True)
class BlockPasses:
    """Runs passes over the blocks, with one computation per element of ``settings`` sharing the same Spark stages.

    A *slot* identifies one block group in one computation and is numbered ``computation * blocks.count + group``.
    """

    blocks: UserBlocks
    settings: Sequence
    #: The dtype of the exchanged vectors.
    precision: type
    #: Step that emits a block's partial sums for its split users. Runs before any other step.
    share_split_users: Step | None = None

    def apply(self, step: Step, replies: DataFrame | None, schema: str) -> DataFrame:
        """Run ``step`` on every block of every slot, adding the slot number to the output rows as ``sender``."""
        return self._run(step, self._with_split_users(replies), schema)

    def exchange(self, step: Step, replies: DataFrame | None) -> DataFrame:
        """Run a ``step`` that emits per-movie vectors, and reply to each slot with the totals for its movies."""
        return self._sum_and_reply(self._send(step, replies))

    def totals(self, step: Step, replies: DataFrame | None) -> DataFrame:
        """Like :meth:`exchange`, but return each total once. :func:`as_replies` fans it out to its ``senders``."""
        return self._sum(
            self._send(step, replies), add_up, f"{_MESSAGE}, senders array<bigint>"
        )

    def repeat(self, step: Step, n_passes: int, widths: Sequence[int]) -> DataFrame:
        """Run ``n_passes`` exchanges and return the final replies. ``widths`` has one vector length per computation."""
        bytes_per_pass = sum(map(self.blocks.message_bytes, widths))
        checkpoint_interval = int(
            np.clip(MESSAGE_BYTES // max(bytes_per_pass, 1), 1, _PASSES_PER_TABLE)
        )
        scratch = Scratch()
        checkpoints = []
        replies = None
        for pass_number in range(1, n_passes + 1):
            if pass_number % checkpoint_interval:
                replies = self.exchange(step, replies)
            else:
                totals = scratch.store(self.totals(step, replies))
                scratch.release(*checkpoints)
                checkpoints = [totals]
                replies = as_replies(totals)
        return replies

    def _send(self, step: Step, replies: DataFrame | None) -> DataFrame:
        return self._run(
            step, self._with_split_users(replies), _MESSAGE, about_users=False
        )

    def _with_split_users(self, replies: DataFrame | None) -> DataFrame | None:
        if not (self.share_split_users and self.blocks.has_split_users):
            return replies
        replies = None if replies is None else materialize(replies)
        partial_sums = self._run(
            self.share_split_users, replies, _MESSAGE, about_users=True
        )
        user_replies = self._sum_and_reply(partial_sums).withColumn(
            "about_user", lit(True)
        )
        return user_replies if replies is None else replies.unionByName(user_replies)

    def _run(
        self,
        step: Step,
        replies: DataFrame | None,
        schema: str,
        about_users: bool | None = None,
    ) -> DataFrame:
        """Run ``step``, with each task reading a group's cells once and running its lane's computations in sequence.

        If the step emits messages, ``about_users`` says whether they are keyed by user or by movie, and they are
        pre-aggregated within the group.
        """
        n_groups = self.blocks.count
        n_lanes = self.blocks.lanes
        settings = self.settings
        precision = self.precision
        output_schema = StructType.fromDDL(f"{schema}, sender bigint")
        columns = output_schema.names

        def run_lane(
            task: int, rows: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            by_slot = iter_consecutive_groups(rows, "slot")
            group = BlockGroup(
                [
                    Block.from_bytes(cells.as_py())
                    for batch in next(by_slot)[1]
                    for cells in batch["cells"]
                ]
            )
            reply_slot, reply_batches = next(by_slot, (None, None))
            for slot in range(task, n_groups * len(settings), n_groups * n_lanes):
                block_inputs = group.deliver(
                    reply_batches if slot == reply_slot else (), precision
                )
                results = (
                    step(settings[slot // n_groups], block, totals)
                    for block, totals in block_inputs
                )
                for table in (
                    results
                    if about_users is None
                    else group.pool(results, precision, about_users)
                ):
                    yield from table.append_column(
                        "sender", [np.full(table.num_rows, slot)]
                    ).select(columns).to_batches()
                if slot == reply_slot:
                    reply_slot, reply_batches = next(by_slot, (None, None))

        def run_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task, rows in iter_consecutive_groups(batches, "task"):
                yield from run_lane(task, rows)

        rows, buckets, task = (
            self.blocks.packed,
            self.blocks.buckets,
            pmod("slot", n_groups * n_lanes),
        )
        if replies is not None:
            replies = replies.withColumn("cells", lit(None).cast("binary")).select(
                *rows.drop("bucket").columns
            )
            rows = rows.union(buckets.deal(replies, task))
        # Both sides of the union already have this partitioning, so Spark does not add a shuffle.
        rows = rows.repartition(buckets.count, "bucket").withColumn("task", task)
        rows = rows.sortWithinPartitions("bucket", "task", "slot")
        return rows.groupBy("bucket").applyInArrow(run_lanes, output_schema)

    def _sum_and_reply(self, messages: DataFrame) -> DataFrame:
        replies = self._sum(
            messages, sum_and_reply, f"slot bigint, {_MESSAGE}, owner boolean"
        )
        return replies.withColumn("about_user", lit(False))

    def _sum(self, messages: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        n_groups = self.blocks.count
        precision = self.precision

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return kernel(batches, precision)

        reducer_slot = (
            col("sender") - col("sender") % n_groups + assign_block(n_groups, "id")
        )
        return self._by_slot(messages.withColumn("slot", reducer_slot)).applyInArrow(
            sum_batches, schema
        )

    def _by_slot(self, df: DataFrame) -> GroupedData:
        n_groups = self.blocks.count
        n_tasks = min(
            n_groups * len(self.settings),
            max(n_groups, 2 * parallelism(df.sparkSession)),
        )
        return repartition_by_block(df, col("slot"), n_tasks).groupBy("task")


def as_replies(totals: DataFrame) -> DataFrame:
    """Explode each total into one reply per slot in ``senders``, marking the last as the ``owner``."""
    exploded = totals.selectExpr(
        "id",
        "vector",
        "size(senders) AS copies",
        "posexplode(senders) AS (place, slot)",
    )
    return exploded.selectExpr(
        "slot", "id", "vector", "place + 1 = copies AS owner", "false AS about_user"
    )


def _plan_block_groups(
    n_blocks: int, step: int, width: int, raters: np.ndarray, movies: np.ndarray
) -> tuple[int, float]:
    """Return the number of block groups and the expected number of distinct movies per group.

    Picks the smallest multiple of ``step`` for which a group fits in one task, falling back to one group per block.
    ``raters`` and ``movies`` form a histogram: ``movies[i]`` movies have ``raters[i]`` raters each.
    """

    def estimate_movies(n_groups: int) -> float:
        return float(movies @ (1 - (1 - 1 / n_groups) ** raters))

    candidates = range(
        step * block_count(n_blocks, step * _TEAM_BLOCKS), n_blocks, step
    )
    n_groups = next(
        (
            n_groups
            for n_groups in candidates
            if estimate_movies(n_groups) * width <= _TEAM_NUMBERS
        ),
        n_blocks,
    )
    return n_groups, estimate_movies(n_groups)
