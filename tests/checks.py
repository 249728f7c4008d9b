"""Test helpers for computing expected results independently, comparing tables and inspecting query plans."""

import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.plans.inputs_sql import SPLIT_CELLS
from tests.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def expected_cells(data_dir: str) -> pd.DataFrame:
    """Compute the rating matrix cells of both splits without Spark."""
    return run_sql(f"WITH {SPLIT_CELLS} SELECT * FROM cells", data_dir).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def rmse(ratings, predictions) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(ratings) - np.asarray(predictions)) ** 2)))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def downstream_operators(df: DataFrame, substring: str) -> list[list[str]]:
    """Return the downstream operators, nearest first, of each physical plan line containing ``substring``."""
    path, results = [], []
    for line in physical_plan(df).splitlines():
        if operator := re.search("[A-Z][A-Za-z]+", line):
            depth = len(line) - len(line.lstrip(" :+-"))
            path = [*(node for node in path if node[0] < depth), (depth, operator[0])]
            results += [[name for _, name in path[-2::-1]]] if substring in line else []
    return results


def _to_sorted_pandas(table) -> pd.DataFrame:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
