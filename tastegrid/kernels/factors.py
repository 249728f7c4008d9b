"""Per-block kernels for training a matrix factorisation model.

Given the movie parameters, user biases and factors have a closed-form solution, so they are recomputed
in every iteration and never stored. Each block then emits partial sums of a numerator and a denominator
per movie. Aggregating these across blocks gives the updated parameters: the exact bias, and for the
explicit and implicit factors a gradient step of size ``1 / (1 / step + curvature)``. This is close to the
configured step size for movies with few ratings, and remains stable for arbitrarily popular movies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import from_matrix
from tastegrid.kernels.blocks import Block, BlockTotals, build_message, seeded_noise

PRECISION = np.float64

# A gradient step is stable up to twice the inverse curvature.
_STEP_ALLOWANCE = 2


@dataclass(frozen=True)
class FitConfig:
    """Training settings. Without a ``learning_rate``, implicit factors are disabled and only curvature limits steps."""

    n_factors: int
    learning_rate: float | None
    epochs_per_sweep: float
    regularisation: float
    bias_regularisation: float
    initial_spread: float
    seed: int
    prediction_range: tuple[float, float]
    global_mean: float
    held_out_fold: int | None = None

    @property
    def inertia(self) -> float:
        """The inverse of the step size per sweep."""
        return (
            0.0
            if self.learning_rate is None
            else 1 / (self.learning_rate * self.epochs_per_sweep)
        )

    @property
    def width(self) -> int:
        """The number of partial sums a block emits per movie."""
        return 3 + (1 + self.n_factors) * (1 if self.learning_rate is None else 2)

    def train_cells(self, block: Block) -> Block:
        """Return the block's training cells, excluding the held-out fold if there is one."""
        return (
            block
            if self.held_out_fold is None
            else block.where(block.fold != self.held_out_fold)
        )


class MovieParameters:
    """A block's movie parameters, computed from the previous iteration's totals or set to their initial values."""

    def __init__(self, fit: FitConfig, ids: np.ndarray, totals: np.ndarray | None):
        self.factors = fit.initial_spread * seeded_noise(ids, fit.n_factors, fit.seed)
        self.implicit_factors = np.zeros_like(self.factors)
        self.count = self.bias = np.zeros(len(ids))
        if totals is None:
            return
        bias, fraction_sum, explicit, implicit = np.split(
            totals, [2, 3, 4 + fit.n_factors], axis=1
        )
        self.count = bias[:, 0]
        self.bias = bias[:, 1] / (self.count + fit.bias_regularisation)
        # Global rating counts are unknown in the first iteration, so its totals omit the initial factors' inertia term.
        initial_term = (1 - fraction_sum) * fit.inertia * self.factors
        damping = fit.regularisation + fit.inertia
        self.factors = (explicit[:, 1:] + initial_term) / (explicit[:, :1] + damping)
        if fit.learning_rate is not None:
            self.implicit_factors = implicit[:, 1:] / (implicit[:, :1] + damping)


class UserRidgeProblems:
    """Per-user ridge regressions of ratings on movie factors.

    Features are rescaled so that the L2 penalty is 1 for every coefficient.
    """

    def __init__(self, fit: FitConfig, train: Block, movies: MovieParameters):
        self._train = train
        self._scale = 1 / np.sqrt(
            [fit.bias_regularisation] + [fit.regularisation] * fit.n_factors
        )
        self._inputs = np.insert(movies.factors, 0, 1, axis=1) * self._scale
        self._excess = train.rating - fit.global_mean - movies.bias[train.movie]

        #: Aggregates over each user's rated movies: count, sum of squared factor norms, and sum of implicit factors.
        self.history = np.zeros((len(train.user_ids), 2 + fit.n_factors))
        self.history[:, 0] = train.per_user.counts
        if fit.learning_rate is not None:
            self.history[:, 1:] = train.per_user(
                np.c_[_squared_norms(movies.factors), movies.implicit_factors]
            )

    def split_user_shares(self) -> np.ndarray:
        """Return partial sums of the history and normal equations for users split across blocks."""
        users = np.flatnonzero(self._train.user_is_split)
        n_coefficients = len(self._scale)
        equations = np.zeros((len(users), n_coefficients * (n_coefficients + 1)))
        for row, user in zip(equations, users):
            user_mask = self._train.user == user
            design = self._inputs[self._train.movie[user_mask]]
            row[:] = (design.T @ np.c_[design, self._excess[user_mask]]).ravel()
        return np.c_[self.history[users], equations]

    def solve(
        self, split_totals: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each user's bias, explicit factors and combined (explicit plus implicit) factors.

        Users split across blocks are solved from the aggregates in ``split_totals``.
        """
        is_split = self._train.user_is_split
        if split_totals is not None:
            self.history[is_split], equations = np.split(
                split_totals, [self.history.shape[1]], axis=1
            )
        implicit_term = self.history[:, 2:] / np.sqrt(
            np.maximum(self.history[:, :1], 1)
        )
        prior = (np.insert(implicit_term, 0, 0, axis=1) / self._scale)[..., None]

        solution = np.zeros_like(prior)
        for users, cells, movies, is_valid in self._train.per_user.groups:
            design = self._inputs[movies]
            design[~is_valid] = 0
            solution[users] = _solve_ridge(
                design, self._excess[cells][..., None] - design @ prior[users]
            )
        if split_totals is not None:
            gram, moments = np.split(
                equations.reshape(len(equations), len(self._scale), -1), [-1], axis=2
            )
            solution[is_split] = _solve_penalised(
                gram, moments - gram @ prior[is_split]
            )
        solution = solution[..., 0] * self._scale
        return solution[:, 0], solution[:, 1:], solution[:, 1:] + implicit_term


class Parameters:
    """A block's current movie parameters and the user parameters solved from them."""

    def __init__(self, fit: FitConfig, block: Block, inbox: BlockTotals):
        self.fit, self.train = fit, fit.train_cells(block)
        self.movies = MovieParameters(fit, block.movie_ids, inbox.movie_totals)
        problems = UserRidgeProblems(fit, self.train, self.movies)
        self.user_bias, self.user_factors, self.taste = problems.solve(
            inbox.split_user_totals
        )
        self._history = problems.history

    def estimate(self, cells: Block) -> np.ndarray:
        """Predict unclipped ratings for the given cells of the block."""
        interaction = np.einsum(
            "ij,ij->i", self.taste[cells.user], self.movies.factors[cells.movie]
        )
        return (
            self.fit.global_mean
            + self.user_bias[cells.user]
            + self.movies.bias[cells.movie]
            + interaction
        )

    def movie_shares(self) -> np.ndarray:
        """Return the block's partial sums for the next :class:`MovieParameters` update."""
        fit = self.fit
        train = self.train
        movies = self.movies
        error = train.rating - self.estimate(train)
        count = train.per_movie.counts

        def sum_by_movie(cell_values: np.ndarray) -> np.ndarray:
            return np.bincount(train.movie, cell_values, len(count))[:, None]

        rating_fraction = np.divide(
            count, movies.count, out=np.zeros(len(count)), where=movies.count > 0
        )[:, None]
        inertia = rating_fraction * fit.inertia
        partial_sums = [
            count[:, None],
            sum_by_movie(error + movies.bias[train.movie]),
            rating_fraction,
        ]
        curvature = (
            sum_by_movie(_squared_norms(self.taste)[train.user]) / _STEP_ALLOWANCE
        )
        partial_sums += [
            curvature,
            (curvature + inertia) * movies.factors + train.per_movie(self.taste, error),
        ]
        if fit.learning_rate is not None:
            n_rated = self._history[:, :1]
            squared_norm_sum = self._history[:, 1]
            # At a user's optimum, the gradient for the implicit term equals the penalty gradient of the user's factors.
            gradient = train.per_movie(
                fit.regularisation * self.user_factors / np.sqrt(np.maximum(n_rated, 1))
            )
            user_curvature = (
                fit.regularisation
                * squared_norm_sum
                / (fit.regularisation + squared_norm_sum)
            )
            curvature = sum_by_movie(user_curvature[train.user]) / _STEP_ALLOWANCE
            partial_sums += [
                curvature,
                (curvature + inertia) * movies.implicit_factors + gradient,
            ]
        return np.concatenate(partial_sums, axis=1)


def share_split_users(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Build the message of partial sums that lets all blocks of a split user compute the same solution."""
    problems = UserRidgeProblems(
        fit,
        fit.train_cells(block),
        MovieParameters(fit, block.movie_ids, inbox.movie_totals),
    )
    return build_message(
        block.user_ids[block.user_is_split], problems.split_user_shares()
    )


def improve(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Run one training iteration and return the message of per-movie partial sums."""
    return build_message(block.movie_ids, Parameters(fit, block, inbox).movie_shares())


def export(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Export the parameters of the users and movies that the block owns.

    ``extra`` holds the combined factors for users and the implicit factors for movies.
    """
    params = Parameters(fit, block, inbox)

    def select_owned(user_values: np.ndarray, movie_values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [user_values[inbox.owns_user], movie_values[inbox.owns_movie]]
        )

    return pa.table(
        {
            "is_user": np.repeat(
                [True, False], [inbox.owns_user.sum(), inbox.owns_movie.sum()]
            ),
            "id": select_owned(block.user_ids, block.movie_ids),
            "bias": select_owned(params.user_bias, params.movies.bias).astype(
                np.float64
            ),
            "factors": from_matrix(
                select_owned(params.user_factors, params.movies.factors)
            ),
            "extra": from_matrix(
                select_owned(params.taste, params.movies.implicit_factors)
            ),
        }
    )


def held_out_errors(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Sum the squared and absolute errors over the block's cells in the held-out fold."""
    cells = block.where(block.fold == fit.held_out_fold)
    error = cells.rating - np.clip(
        Parameters(fit, block, inbox).estimate(cells), *fit.prediction_range
    )
    return pa.table(
        {
            "squared_error": [float(error @ error)],
            "absolute_error": [float(np.abs(error).sum())],
        }
    )


def _solve_ridge(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve a batch of ridge regressions in primal or dual form, whichever is smaller."""
    _, n_samples, n_coefficients = design.shape
    if n_samples < n_coefficients:
        return design.mT @ _solve_penalised(design @ design.mT, targets)
    return _solve_penalised(design.mT @ design, design.mT @ targets)


def _solve_penalised(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.solve(gram + np.eye(gram.shape[-1]), targets)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
