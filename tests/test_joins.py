"""Skewed join keys are split across tasks without changing the join result."""

import importlib
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tastegrid.operators.joins import BROADCAST_ROWS, lookup_join, skew_join
from tests.checks import assert_same_rows, physical_plan


@pytest.fixture
def cramped(spark):
    """Return a session with automatic broadcast joins disabled and 20 KB AQE partition and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


def make_skewed_rows(session):
    return session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, 0, id % 997) AS key"
    )


def test_lookup_join_with_aggregate_splits_skewed_key(cramped):
    df = make_skewed_rows(cramped)
    joined = lookup_join(
        df, df.groupBy("key").count(), "key", at_most=BROADCAST_ROWS + 1
    )
    assert joined.toArrow().num_rows == 200_000
    assert "SortMergeJoin(skew=true)" in physical_plan(joined)


def test_lookup_join_broadcasts_table_within_row_limit(cramped):
    df = make_skewed_rows(cramped)
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(df, df.groupBy("key").count(), "key", at_most=997)
    )


def test_skew_join_matches_regular_join_and_splits_skewed_key(spark):
    key = when(col("id") < 200, 0).otherwise(col("id") % 50).alias("key")
    left, right = (
        spark.range(300).select(key, col("id").alias(name)) for name in ("a", "b")
    )
    joined = skew_join(left, right, "key", ("a", "b"), piece_rows=20)
    assert_same_rows(joined, left.join(right, "key"))
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 200 * 200 / 3
    )
