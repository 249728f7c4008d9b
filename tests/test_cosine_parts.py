"""The cosine matrix is stored as dot products and norms, which yield the same similarities with less storage."""

import math

import pandas as pd
import pytest

from tastegrid.axes import USERS
from tastegrid.functions.measures import CosineParts
from tests.checks import assert_same_rows
from tests.test_overlap import RATINGS, TILINGS, _build_overlap


@pytest.mark.parametrize(
    ("tiling", "ascending"),
    [("plain", True), ("heavy_rows", False), ("short_columns", False)],
    ids=str,
)
def test_pairs_include_dot_product_and_both_norms(spark, tiling, ascending):
    expected = [
        (
            user,
            other_user,
            len(shared),
            sum(a[key] * b[key] for key in shared),
            *(math.hypot(*c.values()) for c in (a, b)),
        )
        for user, a in RATINGS.items()
        for other_user, b in RATINGS.items()
        if (shared := a.keys() & b.keys()) and (user < other_user or not ascending)
    ]
    columns = [USERS.key, USERS.other_key, "support", "score", "norm", "other_norm"]
    actual = _build_overlap(spark, RATINGS, CosineParts(), TILINGS[tiling]).pairs(
        ascending
    )
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))
