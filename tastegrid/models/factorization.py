"""Biased matrix factorisation and SVD++ (Koren, "Factorization Meets the Neighborhood").

Both predict ``mean + user bias + movie bias + movie factors . taste``, where ``taste`` is the effective user
vector: the user's factors plus, for SVD++, the sum of the implicit factors of the ``k`` movies they rated
divided by ``sqrt(k)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    lit,
    size,
    sqrt,
    zeroifnull,
)

from tastegrid.axes import USER_MOVIE_KEY
from tastegrid.functions.hashing import DEFAULT_SEED, assign_block, explode_block_ids
from tastegrid.functions.scores import PREDICTION_RANGE, clip, dot
from tastegrid.kernels import factors as kernel
from tastegrid.kernels.segments import slice_by_weight
from tastegrid.models.base import Model
from tastegrid.operators.blocks import (
    BLOCK_CELLS,
    MESSAGE_BYTES,
    BlockPasses,
    UserBlocks,
)
from tastegrid.operators.joins import MAX_TASKS, lookup_join, union_all
from tastegrid.session import block_count, leaving_one_table, parallelism

# Target number of implicit factor values aggregated per task.
_TASK_FACTORS = 5_000_000
_PIECES_PER_TASK = 4

_ERROR_COLUMNS = "squared_error double, absolute_error double"


@dataclass(frozen=True)
class Factorization:
    """Estimator that alternates between solving the user parameters exactly and updating the movie parameters.

    Setting ``learning_rate`` selects SVD++, which updates the movie factors and implicit factors by gradient
    descent for ``epochs_per_sweep`` epochs between user solves. The default regularisation was chosen by
    cross-validation on the training cells; use ``tune_factor_penalties`` to tune it for other data.
    """

    n_factors: int = 10
    learning_rate: float | None = None
    sweeps: int = 8
    epochs_per_sweep: float = 5.0
    regularisation: float = 6.0
    bias_regularisation: float = 2.0
    initial_spread: float = 0.1
    seed: int = DEFAULT_SEED
    prediction_range: tuple[float, float] = PREDICTION_RANGE

    def __post_init__(self):
        gradient_params = (
            []
            if self.learning_rate is None
            else [self.learning_rate, self.epochs_per_sweep]
        )
        if (
            min(
                self.n_factors,
                self.sweeps,
                self.regularisation,
                self.bias_regularisation,
                *gradient_params,
            )
            <= 0
        ):
            raise ValueError(
                f"Factor count, sweeps, penalties and learning rate must be positive: {self}"
            )

    def fit(self, cells: DataFrame, block_cells: int = BLOCK_CELLS) -> FactorModel:
        """Fit a factor model to the rating matrix ``cells``."""
        schema = "is_user boolean, id bigint, bias double, factors array<double>, extra array<double>"
        with leaving_one_table(cells.sparkSession) as store_result:
            blocks = UserBlocks.pack(cells, block_cells, width=self.as_fit(0.0).width)
            passes = _passes(blocks, [self.as_fit(blocks.mean_rating)])
            fitted = store_result(
                passes.apply(kernel.export, _train(passes, self.sweeps), schema)
            )
        users = fitted.where("is_user").selectExpr(
            "id AS user_id", "bias", "factors", "extra AS taste"
        )
        movies = fitted.where("!is_user").selectExpr(
            "id AS movie_id", "bias", "factors", "extra AS implicit_factors"
        )
        return FactorModel(self, blocks.mean_rating, users, movies)

    def as_fit(
        self, global_mean: float, held_out_fold: int | None = None
    ) -> kernel.FitConfig:
        """Build the configuration that executor tasks need for a single fit."""
        settings = {
            name: value for name, value in asdict(self).items() if name != "sweeps"
        }
        return kernel.FitConfig(
            **settings, global_mean=global_mean, held_out_fold=held_out_fold
        )


BIASED_MF = Factorization()
SVDPP = Factorization(learning_rate=0.02)


@dataclass(frozen=True)
class FactorModel(Model):
    """A fitted factor model.

    Both tables have ``bias`` and ``factors``. ``users`` also has ``taste``, and ``movies`` has ``implicit_factors``.
    """

    settings: Factorization
    global_mean: float | None
    users: DataFrame
    movies: DataFrame

    @classmethod
    def from_tables(
        cls, users: DataFrame, movies: DataFrame, history: DataFrame, global_mean: float
    ) -> FactorModel:
        """Build an SVD++ model from pretrained factor tables. ``history`` lists the movies each user has rated."""
        rank = (
            movies.select(size("factors")).first()
            or users.select(size("factors")).first()
            or [1]
        )[0]
        scaled_sums = [
            F.sum(col("implicit_factors")[index]) / sqrt(count("*"))
            for index in range(rank)
        ]
        # Duplicates are rare and a user's rows span partitions, so map-side aggregation would only waste memory.
        n_ratings = history.count()
        ratings_per_task = block_count(_TASK_FACTORS, rank)
        n_tasks = min(
            block_count(n_ratings, ratings_per_task, parallelism(users.sparkSession)),
            MAX_TASKS,
        )
        rated, movie_factors = (
            history.select(*USER_MOVIE_KEY)
            .repartition(n_tasks, *USER_MOVIE_KEY)
            .distinct(),
            movies,
        )
        if n_ratings > ratings_per_task:
            rated, movie_factors = _copartition_by_movie(
                history, rated, movies, n_ratings, n_tasks
            )
        rated = rated.join(
            movie_factors, [name for name in rated.columns if name != "user_id"]
        )
        implicit = (
            rated.repartition(n_tasks, "user_id")
            .groupBy("user_id")
            .agg(array(*scaled_sums).alias("implicit"))
        )
        taste = array(
            *[
                col("factors")[index] + zeroifnull(col("implicit")[index])
                for index in range(rank)
            ]
        )
        users = users.join(implicit, "user_id", "left").select(
            "user_id", "bias", "factors", taste.alias("taste")
        )
        return cls(replace(SVDPP, n_factors=rank), global_mean, users, movies)

    @property
    def tag(self) -> str:
        """The model type identifier."""
        return "biased_mf" if self.settings.learning_rate is None else "svdpp"

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score`` (unclipped), ``prediction``, ``user_known`` and ``movie_known`` columns.

        For an unknown user or movie, its bias and the dot product are treated as zero.
        """
        users = self.users.select(
            "user_id", col("bias").alias("_user_bias"), col("taste").alias("_taste")
        )
        movies = self.movies.select(
            "movie_id",
            col("bias").alias("_movie_bias"),
            col("factors").alias("_factors"),
        )
        dot_product = dot(col("_taste"), col("_factors"), self.settings.n_factors)
        mean = lit(self.global_mean).cast("double")
        score = (
            mean
            + zeroifnull("_user_bias")
            + zeroifnull("_movie_bias")
            + zeroifnull(dot_product)
        )
        # The first join's vector is shuffled with every pair. Join movies first: their vectors repeat in long
        # runs, which compress well.
        scored = (
            pairs.join(movies, "movie_id", "left")
            .join(users, "user_id", "left")
            .withColumn("score", score)
        )
        return scored.select(
            *pairs.columns,
            "score",
            clip(col("score"), self.settings.prediction_range).alias("prediction"),
            col("_user_bias").isNotNull().alias("user_known"),
            col("_movie_bias").isNotNull().alias("movie_known"),
        )

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.score(pairs).select(*pairs.columns, "prediction")


def held_out_errors(
    cells: DataFrame,
    grid: Sequence[Factorization],
    train_means: Mapping[int, float],
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Cross-validate ``grid`` and sum the held-out errors per ``setting`` (an index into ``grid``) and ``fold``.

    ``train_means`` maps each fold to the mean rating of the other folds. All fits share the packed cells and run
    in batches that share Spark stages. Batches are limited by message size, so a large grid cannot fill the disk.
    """
    if len({settings.sweeps for settings in grid}) != 1:
        raise ValueError(
            "Settings that are fitted together need the same number of sweeps"
        )
    fits = [
        settings.as_fit(mean, fold)
        for settings in grid
        for fold, mean in train_means.items()
    ]
    if not fits:
        return cells.sparkSession.createDataFrame(
            [], f"setting int, fold int, {_ERROR_COLUMNS}"
        )
    with leaving_one_table(cells.sparkSession) as store_result:
        blocks = UserBlocks.pack(
            cells, block_cells, len(fits), width=max(fit.width for fit in fits)
        )
        errors = store_result(
            union_all(
                _evaluate_fits(blocks, fits, batch, grid[0].sweeps)
                for batch in _batches(blocks, fits)
            )
        )
    fit = col("fit")
    setting = (fit / len(train_means)).cast("int")
    fold = lit(list(train_means))[fit % len(train_means)]
    error_sums = [
        F.sum(name).alias(name) for name in ("squared_error", "absolute_error")
    ]
    return errors.groupBy(setting.alias("setting"), fold.alias("fold")).agg(*error_sums)


def _copartition_by_movie(
    history: DataFrame, pairs: DataFrame, movies: DataFrame, ratings: int, n_tasks: int
) -> list[DataFrame]:
    """Co-partition ``pairs`` and ``movies`` evenly on a salted movie key. ``ratings`` is the row count of ``history``.

    A popular movie's pairs are salted with ``_piece``, and its movie row is replicated per salt value. Adaptive
    query execution would miss the skew, because the pairs are small until the join adds their factors.
    """
    max_salts = _PIECES_PER_TASK * n_tasks
    salt_counts = history.groupBy("movie_id").agg(
        ceil(count("*") * max_salts / ratings).alias("_pieces")
    )
    hot_keys = salt_counts.where("_pieces > 1")
    n_salts = coalesce("_pieces", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = lookup_join(df, hot_keys, "movie_id", at_most=max_salts).select(
            *df.columns, salt.alias("_piece")
        )
        return df.repartition(n_tasks, "movie_id", "_piece")

    replicated_movies = repartition_with_salt(
        movies.select("movie_id", "implicit_factors"), explode_block_ids(n_salts)
    )
    return [
        repartition_with_salt(pairs, assign_block(n_salts, "user_id")),
        replicated_movies,
    ]


def _batches(blocks: UserBlocks, fits: Sequence[kernel.FitConfig]) -> Iterator[slice]:
    """Yield slices of ``fits`` with bounded message size, aligned to the lane count to balance the lanes."""
    bytes_per_round = [
        sum(blocks.message_bytes(fit.width) for fit in chunk)
        for chunk in batched(fits, blocks.lanes)
    ]
    for rounds in slice_by_weight(np.array(bytes_per_round), MESSAGE_BYTES):
        yield slice(int(rounds.start) * blocks.lanes, int(rounds.stop) * blocks.lanes)


def _evaluate_fits(
    blocks: UserBlocks, fits: Sequence[kernel.FitConfig], batch: slice, sweeps: int
) -> DataFrame:
    """Train ``fits[batch]`` and return partial sums of the held-out errors, keyed by ``fit`` index."""
    with leaving_one_table(blocks.packed.sparkSession) as store_result:
        passes = _passes(blocks, fits[batch])
        errors = passes.apply(
            kernel.held_out_errors, _train(passes, sweeps), _ERROR_COLUMNS
        )
        return store_result(
            errors.withColumn(
                "fit", (col("sender") / blocks.count).cast("int") + batch.start
            )
        )


def _passes(blocks: UserBlocks, fits: Sequence[kernel.FitConfig]) -> BlockPasses:
    return BlockPasses(blocks, fits, kernel.PRECISION, kernel.share_split_users)


def _train(passes: BlockPasses, sweeps: int) -> DataFrame:
    return passes.repeat(kernel.improve, sweeps, [fit.width for fit in passes.settings])
