"""Bias baseline recommendations only process ratings of movies that rank high enough to be recommended."""

from tastegrid.models.baseline import BaselineModel, BiasBaseline
from tastegrid.recommend import baseline


def test_prunes_ratings_of_low_ranked_movies_without_changing_recommendations(
    spark, monkeypatch
):
    rated = {0: [0, 1, 2, 3], 1: [1, 50], 2: [60, 70, 80], 3: [2], 4: []}
    pairs = [(user, movie) for user, movies in rated.items() for movie in movies]
    seen = spark.createDataFrame(pairs, "user_id long, movie_id long")
    users = spark.range(5).selectExpr("id AS user_id", "0D AS bias")
    model = BaselineModel(
        BiasBaseline(),
        3.0,
        users,
        spark.range(99).selectExpr("id AS movie_id", "-id / 99 AS bias"),
    )
    original_fn = baseline._places_in_the_way
    row_counts = []
    monkeypatch.setattr(
        baseline,
        "_places_in_the_way",
        lambda *args: row_counts.append(args[0].count()) or original_fn(*args),
    )
    recommendations = baseline.recommend_by_baseline(
        model, users.select("user_id"), seen, 2
    )
    top_movies = {0: [4, 5], 1: [0, 2], 2: [0, 1], 3: [0, 1], 4: [0, 1]}
    expected = [
        (user, rank, movie)
        for user, movies in top_movies.items()
        for rank, movie in enumerate(movies, 1)
    ]
    assert sorted(tuple(row[:3]) for row in recommendations.collect()) == expected
    assert row_counts == [6]
