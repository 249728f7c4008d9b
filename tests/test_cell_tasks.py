"""Ratings are aggregated into cells in tasks whose size stays bounded as the rating history grows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tastegrid.operators import joins
from tastegrid.plans import inputs
from tests.checks import assert_same_rows


def _assert_bounded_and_equivalent(
    build_cells, spark, data_dir: str, monkeypatch
) -> None:
    expected = build_cells(spark, data_dir)
    monkeypatch.setattr(joins, "TASK_ROWS", expected.count() // 10)
    cells = build_cells(spark, data_dir)
    assert (
        cells.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 1.5 * joins.TASK_ROWS
    )
    assert_same_rows(cells, expected)


def test_train_cells_are_aggregated_in_tasks_of_bounded_size(
    spark, small_dir, monkeypatch
):
    _assert_bounded_and_equivalent(inputs.train_cells, spark, small_dir, monkeypatch)


def test_split_cells_are_aggregated_in_tasks_of_bounded_size(
    spark, small_dir, monkeypatch
):
    _assert_bounded_and_equivalent(inputs.split_cells, spark, small_dir, monkeypatch)
