"""Tests for row numbering, positional lookup, splits and quantiles on small-input and distributed code paths."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    sort_array,
    spark_partition_id,
)

from tastegrid.operators.distributions import histogram, percentiles
from tastegrid.operators.ordering import (
    replicate_rows,
    merge_ranked_lists,
    row_at,
    top_per_group,
    with_preceding_total,
    with_row_index,
)
from tastegrid.operators.split import (
    SPLITS,
    TRAIN,
    TimeSplit,
    number_and_split,
    filter_split,
    train_size,
)
from tastegrid.sources.tables import RATINGS
from tests.checks import assert_same_rows, physical_plan
from tests.tables import SECONDS_PER_DAY


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_partitions")
def test_row_index_is_contiguous_and_spreads_duplicates_across_partitions(spark):
    df = spark.range(9000, numPartitions=16).selectExpr("if(id % 2 = 0, 7, id) AS v")
    indexed = (
        with_row_index(df, ["v"], "index")
        .withColumn("part", spark_partition_id())
        .toPandas()
    )
    assert indexed["index"].tolist() == list(range(9000))
    assert indexed.v.is_monotonic_increasing
    assert indexed.part.value_counts().max() < 3000


@pytest.mark.usefixtures("many_partitions")
def test_preceding_total_is_exclusive_prefix_sum(spark):
    df = spark.range(500).withColumn("weight", col("id") % 7)
    actual = (
        with_preceding_total(df, [desc("id")], "weight", "before")
        .orderBy(desc("id"))
        .toPandas()
    )
    assert actual.before.tolist() == (actual.weight.cumsum() - actual.weight).tolist()


@pytest.mark.parametrize("heap_rows", [0, 1000])
def test_row_at_counts_preceding_duplicates(spark, heap_rows):
    df = spark.createDataFrame(
        [(2, 1), (1, 9), (2, 1), (2, 0), (2, 1), (3, 0)], "a int, b int"
    )
    assert row_at(df, 3, 6, heap_rows) == ((2, 1), 1)


@pytest.mark.parametrize("limit", [2, 5000])
def test_top_per_group(spark, limit):
    df = spark.range(60, numPartitions=4).withColumn("group", col("id") % 3)
    actual = top_per_group(df, ["group"], [desc("id")], limit)
    ids_by_group = actual.orderBy("rank").toPandas().groupby("group").id.agg(list)
    for group, ids in ids_by_group.items():
        assert ids == list(range(57 + group, -1, -3))[:limit]


@pytest.mark.parametrize("heap_rows", [0, 1000])
@pytest.mark.parametrize(
    "rows",
    [
        [(1, 1, 3.0, 5)],
        [(1, 1, 3.0, 5)] * 11,
        [
            (user % 7, user % 3, 2.0, 3 * SECONDS_PER_DAY + 50 - user)
            for user in range(41)
        ],
        [
            (user, 1, 4.0, time)
            for user, time in enumerate(
                [2**63 - 1, 2**62, 2**61, -(2**63), -1, 0, 2**60]
            )
        ],
    ],
    ids=["one_row", "only_copies", "one_day", "beyond_the_calendar"],
)
def test_split_by_filter_matches_split_by_sort(spark, rows, heap_rows):
    ratings = spark.createDataFrame(rows, RATINGS.schema)
    split = TimeSplit(ratings, heap_rows=heap_rows)
    labelled = split.labelled()
    assert_same_rows(labelled, number_and_split(ratings).select(labelled.columns))
    assert split.rows(TRAIN).count() == len(rows) * 4 // 5
    for name in SPLITS:
        assert_same_rows(split.rows(name), filter_split(labelled, name))


def test_train_split_uses_predicate_pushdown_without_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(TimeSplit(RATINGS.read(spark, small_dir)).rows(TRAIN))
    assert "Exchange" not in plan
    assert "LessThanOrEqual(rated_at" in plan


def test_train_size_is_exact():
    assert train_size(100, 0.29) == 29
    with pytest.raises(ValueError, match="train_share"):
        train_size(10, 1.0)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("heap_rows", [0, 1000])
def test_percentiles_match_numpy(spark, heap_rows):
    rng = random.Random(1)
    samples = {
        "wide": [rng.random() for _ in range(257)],
        "tied": rng.choices([1.0, 4.0], k=90),
        "one": [2.0],
    }
    df = spark.createDataFrame(
        [(name, v) for name, values in samples.items() for v in values],
        "s string, v double",
    )
    actual = (
        percentiles(histogram(df, col("s"), col("v")), range(101), heap_rows)
        .orderBy("percent")
        .toPandas()
    )
    for name, values in samples.items():
        np.testing.assert_allclose(
            actual[actual.subject == name]["quantile"],
            np.percentile(values, range(101)),
        )


@pytest.mark.parametrize(("limit", "parts"), [(3, 40), (900, 50_000), (5000, 40)])
def test_merge_ranked_lists_matches_top_per_group(spark, limit, parts):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "id % 40 AS part", "struct(id % 11 AS cost, id) AS line"
    )
    partial_lists = df.groupBy("key", "part").agg(
        F.slice(sort_array(collect_list("line")), 1, limit).alias("lines")
    )
    expected = top_per_group(df.select("key", "line.*"), ["key"], ["cost", "id"], limit)
    assert_same_rows(
        merge_ranked_lists(partial_lists.drop("part"), parts, limit), expected
    )


def test_replicate_rows_numbers_each_copy(spark):
    replicated = replicate_rows(
        spark.createDataFrame([(0,), (1,), (9000,)], "n int"), col("n"), "copy"
    )
    totals = replicated.groupBy("n").agg(count_distinct("copy"), F.sum("copy"))
    assert sorted(totals.collect()) == [(1, 1, 1), (9000, 9000, 9000 * 9001 // 2)]
