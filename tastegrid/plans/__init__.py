"""Built-in batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
outputs also accept ``work_dir``. Where a job can be expressed in SQL, the matching ``_sql`` module
contains a DuckDB reference query, and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "ingestion",
    "exploration",
    "similarity",
    "training",
    "streams",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name: the public functions in the job modules that take ``spark`` and ``data_dir``."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
