"""Per-block steps of the alternating updates that fit the bias baseline.

The *totals* of a user or movie are its residual sum, after subtracting the other side's biases, and its rating
count. Totals are additive across blocks, so a block only has to send two numbers per movie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.kernels.blocks import Block, BlockTotals, build_message

BIAS_SCHEMA = "is_user boolean, id bigint, cell_count bigint, bias double"

#: Number of values a block sends per movie.
VECTOR_WIDTH = 2


@dataclass(frozen=True)
class FitConfig:
    """Parameters that each task needs to fit the biases."""

    global_mean: float
    movie_regularisation: float
    user_regularisation: float


def sweep(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Update user biases from the latest movie biases and return partial movie totals. User biases start at 0."""
    user_bias = np.zeros(len(block.user_ids))
    if inbox.movie_totals is not None:
        user_bias = _bias(
            _compute_user_totals(fit, block, inbox), fit.user_regularisation
        )
    return build_message(
        block.movie_ids,
        _totals(block.movie, block.rating - fit.global_mean - user_bias[block.user]),
    )


def share_split_users(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Return this block's partial totals for users whose ratings span multiple blocks."""
    return build_message(
        block.user_ids[block.user_is_split],
        _compute_user_totals(fit, block, inbox)[block.user_is_split],
    )


def export(fit: FitConfig, block: Block, inbox: BlockTotals) -> pa.Table:
    """Return the biases of the users and movies owned by this block."""

    def build_table(
        is_user: bool, ids: np.ndarray, totals: np.ndarray, regularisation: float
    ) -> pa.Table:
        counts = totals[:, 1].astype(np.int64)
        bias = _bias(totals, regularisation)
        return pa.table(
            {
                "is_user": np.full(len(ids), is_user),
                "id": ids,
                "cell_count": counts,
                "bias": bias,
            }
        )

    users = build_table(
        True,
        block.user_ids,
        _compute_user_totals(fit, block, inbox),
        fit.user_regularisation,
    )
    movies = build_table(
        False, block.movie_ids, inbox.movie_totals, fit.movie_regularisation
    )
    return pa.concat_tables(
        [users.filter(inbox.owns_user), movies.filter(inbox.owns_movie)]
    )


def _compute_user_totals(
    fit: FitConfig, block: Block, inbox: BlockTotals
) -> np.ndarray:
    residuals = block.rating - fit.global_mean
    if inbox.movie_totals is not None:
        residuals -= _bias(inbox.movie_totals, fit.movie_regularisation)[block.movie]
    totals = _totals(block.user, residuals)
    if inbox.split_user_totals is not None:
        totals[block.user_is_split] = inbox.split_user_totals
    return totals


def _totals(group_idx: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_idx, residuals), np.bincount(group_idx)])


def _bias(totals: np.ndarray, regularisation: float) -> np.ndarray:
    return totals[:, 0] / (regularisation + totals[:, 1])
