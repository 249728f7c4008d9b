"""Users are processed in batches when many must be scored against the later movie buckets."""

from tastegrid.models.factorization import SVDPP, FactorModel
from tastegrid.recommend import factors
from tests.checks import assert_same_rows, physical_plan


def test_recommendations_are_merged_and_stored_per_batch(spark, monkeypatch):
    vector_expr = "transform(sequence(1, 10), place -> hash(id, place) / 2e9)"
    users = spark.range(40).selectExpr(
        "id AS user_id", "0D AS bias", f"{vector_expr} AS taste"
    )
    movies = spark.range(100, 130).selectExpr(
        "id AS movie_id", "0D AS bias", f"{vector_expr} AS factors"
    )
    seen = spark.range(200).selectExpr(
        "int(id % 40) AS user_id", "100 + pmod(hash(id), 30) AS movie_id"
    )
    model = FactorModel(SVDPP, 3.0, users, movies)
    expected = factors.recommend_unseen_movies(model, seen, movies, 3)
    monkeypatch.setattr(factors, "BATCH_LINES", 130)
    actual = factors.recommend_unseen_movies(model, seen, movies, 3, shelf_movies=10)
    assert physical_plan(actual).count(
        "FileScan parquet"
    ) == 2 and "Exchange" not in physical_plan(actual)
    assert_same_rows(actual, expected)
