"""Tasks that finalize recommendation lists stay bounded in size as the number of users grows."""

from pyspark.sql.functions import spark_partition_id

from tastegrid.models.factorization import Factorization, FactorModel
from tastegrid.operators import catalog, joins
from tastegrid.recommend.factors import recommend_unseen_movies
from tests.checks import assert_same_rows, downstream_operators


def _movies(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS movie_id", "string(id) AS title", "'Drama' AS genres"
    )


def test_movie_details_are_joined_without_shuffling_recommendations(spark):
    recs = spark.range(3000).selectExpr("id AS user_id", "id % 2 - 1 AS movie_id")
    movies = _movies(spark, 10**6)
    enriched = catalog.with_broadcast_movie_details(recs, movies)
    assert [
        "Project",
        "BroadcastHashJoin",
        "Project",
        "AdaptiveSparkPlan",
    ] in downstream_operators(enriched, "(0, 3000,")
    assert_same_rows(enriched, catalog.with_movie_details(recs, movies))


def test_recommendations_from_all_shards_are_merged_in_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    users = spark.range(300).selectExpr(
        "id AS user_id", "0D AS bias", "array(1D) AS factors", "array(1D) AS taste"
    )
    movies = spark.range(6).selectExpr(
        "id AS movie_id", "0D AS bias", "array(1D) AS factors"
    )
    seen = spark.range(300).selectExpr("id AS user_id", "0L AS movie_id")
    recs = recommend_unseen_movies(
        FactorModel(Factorization(1), 3.0, users, movies),
        seen,
        _movies(spark, 6),
        3,
        shelf_movies=3,
    )
    actual = recs.withColumn("task", spark_partition_id()).toPandas()
    assert actual.task.value_counts().max() <= 100
    assert len(actual) == 900 and (actual.movie_id == actual["rank"]).all()
