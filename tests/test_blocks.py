"""Passes over user blocks keep message counts and disk usage low."""

from pathlib import Path

import numpy as np

from tastegrid.kernels import biases
from tastegrid.operators.blocks import BlockPasses, UserBlocks
from tastegrid.session import parallelism, shared_folder


def dense_cells(spark, users: int = 400, num_movies: int = 10):
    id_exprs = f"id DIV {num_movies} AS user_id", f"id % {num_movies} AS movie_id"
    return spark.range(users * num_movies, numPartitions=2).selectExpr(
        *id_exprs, "double(1 + pmod(hash(id), 5)) AS rating"
    )


def list_checkpoint_folders(spark) -> set[str]:
    shared_folder(spark)
    return {
        folder.name
        for folder in Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        ).iterdir()
    }


def new_checkpoint_prefixes(spark, existing_folders: set[str]) -> list[str]:
    return sorted(
        name.split("-")[0] for name in list_checkpoint_folders(spark) - existing_folders
    )


def test_sends_one_message_per_movie_per_core_even_with_small_blocks(spark):
    cores = max(parallelism(spark), 2)
    blocks = UserBlocks.pack(dense_cells(spark, users=40 * cores), block_cells=100)
    messages = BlockPasses(blocks, [biases.FitConfig(3.0, 1, 1)], np.float64).exchange(
        biases.sweep, None
    )
    assert messages.count() == 10 * cores
