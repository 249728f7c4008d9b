"""Recommendation task count scales with the (user, movie bucket) pairs scored, not with their full cross product."""

from tastegrid.models.factorization import Factorization, FactorModel
from tastegrid.recommend import factors
from tastegrid.session import parallelism


def test_movie_buckets_with_few_users_share_partitions(spark, monkeypatch):
    users = spark.range(3).selectExpr(
        "id AS user_id", "0D AS bias", "array(1D) AS factors", "array(1D) AS taste"
    )
    movies = spark.range(40).selectExpr(
        "id AS movie_id", "0D AS bias", "array(-double(id)) AS factors"
    )
    seen = users.selectExpr("user_id", "user_id AS movie_id")
    original_in_tiles = factors.in_tiles
    outputs = []
    monkeypatch.setattr(
        factors,
        "in_tiles",
        lambda *args: outputs.append(original_in_tiles(*args)) or outputs[-1],
    )
    recommendations = factors.recommend_unseen_movies(
        FactorModel(Factorization(1), 3.0, users, movies),
        seen,
        movies,
        1,
        shelf_movies=2,
    )
    assert sorted((row.user_id, row.movie_id) for row in recommendations.collect()) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]
    assert outputs[-1].rdd.getNumPartitions() <= 2 * parallelism(spark)
