"""The bias baseline: a global mean plus a regularised bias for every user and movie."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tastegrid.axes import MOVIES, USERS
from tastegrid.functions.scores import PREDICTION_RANGE, clip
from tastegrid.kernels import biases as kernel
from tastegrid.models.base import Model
from tastegrid.operators.blocks import BLOCK_CELLS, BlockPasses, UserBlocks
from tastegrid.operators.joins import union_all
from tastegrid.session import leaving_one_table


@dataclass(frozen=True)
class BiasBaseline:
    """Fits user and movie biases by alternating least squares, which is independent of row order.

    Ratings are shuffled once into user blocks. Each iteration then transfers two values per movie per block group.
    """

    sweeps: int = 10
    movie_regularisation: float = 10
    user_regularisation: float = 15
    prediction_range: tuple[float, float] = PREDICTION_RANGE

    def __post_init__(self):
        if (
            self.sweeps < 1
            or min(self.movie_regularisation, self.user_regularisation) < 0
        ):
            raise ValueError(
                f"Needs at least one sweep and no negative penalty: {self}"
            )

    def fit(self, ratings: DataFrame, block_cells: int = BLOCK_CELLS) -> BaselineModel:
        """Fit the biases to ``ratings``. The result is independent of the block size."""
        ratings = ratings.select("user_id", "movie_id", "rating")
        with leaving_one_table(ratings.sparkSession) as retain:
            blocks = UserBlocks.pack(
                ratings, block_cells, spread=False, width=kernel.VECTOR_WIDTH
            )
            config = kernel.FitConfig(
                blocks.mean_rating, self.movie_regularisation, self.user_regularisation
            )
            passes = BlockPasses(blocks, [config], np.float64, kernel.share_split_users)
            totals = passes.repeat(kernel.sweep, self.sweeps, [kernel.VECTOR_WIDTH])
            biases = retain(passes.apply(kernel.export, totals, kernel.BIAS_SCHEMA))
        users = biases.where("is_user").selectExpr(
            "id AS user_id", "cell_count", "bias"
        )
        movies = biases.where("NOT is_user").selectExpr(
            "id AS movie_id", "cell_count", "bias"
        )
        return BaselineModel(self, blocks.mean_rating, users, movies)


@dataclass(frozen=True)
class BaselineModel(Model):
    """A fitted bias baseline. ``users`` and ``movies`` each have an id column, ``cell_count`` and ``bias``."""

    settings: BiasBaseline
    global_mean: float | None
    users: DataFrame
    movies: DataFrame

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``baseline``, ``user_known`` and ``movie_known``. Unknown ids get a bias of zero."""
        df = pairs.withColumn("baseline", lit(self.global_mean).cast("double"))
        for axis, biases in ((USERS, self.users), (MOVIES, self.movies)):
            df = df.join(
                biases.select(axis.key, col("bias").alias("_bias")), axis.key, "left"
            )
            is_known = col("_bias").isNotNull()
            baseline = col("baseline") + coalesce("_bias", lit(0.0))
            df = df.withColumns(
                {"baseline": baseline, f"{axis.name}_known": is_known}
            ).drop("_bias")
        return df.select(*pairs.columns, "baseline", "user_known", "movie_known")

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, ``user_known`` and ``movie_known``."""
        prediction = clip(col("baseline"), self.settings.prediction_range)
        return (
            self.estimate(pairs).withColumn("prediction", prediction).drop("baseline")
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Compute each rating's ``residual``: the rating minus the unclipped baseline."""
        return self.estimate(ratings).selectExpr(
            "user_id", "movie_id", "rating - baseline AS residual"
        )

    def parameters(self) -> DataFrame:
        """Return the user and movie biases as one DataFrame keyed by ``axis`` and ``id``."""
        biases = union_all(
            table.select(
                lit(axis.name).alias("axis"),
                col(axis.key).alias("id"),
                "cell_count",
                "bias",
            )
            for axis, table in ((USERS, self.users), (MOVIES, self.movies))
        )
        return biases.withColumn("global_mean", lit(self.global_mean).cast("double"))
