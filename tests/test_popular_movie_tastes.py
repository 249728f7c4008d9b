"""Joining a popular movie's factors to its ratings is spread across tasks to avoid skew."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tastegrid.models import factorization
from tastegrid.models.factorization import FactorModel


def test_popular_movie_ratings_are_spread_across_partitions(spark, monkeypatch):
    history = spark.range(4000).selectExpr(
        "id DIV 2 AS user_id", "IF(id % 2 = 0, -1, id DIV 2) AS movie_id"
    )
    movies = spark.range(-1, 2000).selectExpr(
        "id AS movie_id", "array(1D) AS factors", "array(2D) AS implicit_factors"
    )
    pairs, _ = factorization._copartition_by_movie(history, history, movies, 4000, 16)
    assert (
        pairs.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] < 700
    )

    monkeypatch.setattr(factorization, "_TASK_FACTORS", 250)
    users = spark.range(2000).selectExpr(
        "id AS user_id", "0D AS bias", "array(1D) AS factors"
    )
    tastes = FactorModel.from_tables(
        users, movies, history.union(history.limit(9)), 3.0
    ).users
    assert [user.taste for user in tastes.collect()] == [[1 + 4 / 2**0.5]] * 2000
