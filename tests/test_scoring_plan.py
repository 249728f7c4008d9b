"""Scoring does not shuffle a copy of the user vector for every user-movie pair."""

from tastegrid.models.factorization import SVDPP, FactorModel
from tastegrid.session import materialize
from tests.checks import downstream_operators
from tests.test_blocks import dense_cells


def test_user_vectors_are_shuffled_once_regardless_of_pair_count(spark):
    users = materialize(
        spark.range(400).selectExpr(
            "id AS user_id", "0D AS bias", "array_repeat(.5D, 10) AS taste"
        )
    )
    movies = spark.range(10).selectExpr(
        "id AS movie_id", "0D AS bias", "array_repeat(.2D, 10) AS factors"
    )
    scored = FactorModel(
        SVDPP, 3.0, users.hint("merge"), movies.hint("merge")
    ).transform(dense_cells(spark))
    (operators_after_user_scan,) = downstream_operators(scored, "Scan ExistingRDD")
    assert operators_after_user_scan.count("Exchange") == 1
    assert {round(row.prediction, 9) for row in scored.collect()} == {4.0}
