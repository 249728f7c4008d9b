"""Parquet input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


@dataclass(frozen=True)
class InputTable:
    """A table stored as the file or directory ``<data_dir>/<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def fingerprint(self, spark: SparkSession, data_dir: str) -> str:
        """Return a digest of the table's file paths, sizes and modification times, without opening any file."""
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(data_dir))
        )
        file_count, digest = files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{self.name}:{file_count}:{digest}"


RATINGS = InputTable(
    "ratings", "user_id bigint, movie_id bigint, rating double, rated_at bigint"
)
CATALOG = InputTable("movies", "movie_id bigint, title string, genres string")
CSV_LINES = InputTable(
    "csv_lines", "file_path string, line_no bigint, line_text string"
)
RATING_FEED = InputTable(
    "rating_feed",
    "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, received_at timestamp_ntz",
)
TITLE_SEARCHES = InputTable("title_searches", "search_id bigint, search_text string")
USER_REQUESTS = InputTable(
    "user_requests", "request_id bigint, user_id bigint, top_n int"
)
PREDICTION_LOG = InputTable(
    "prediction_log",
    "user_id bigint, movie_id bigint, model_name string, split_name string, rating double, estimate double, "
    "details struct<actual_k: int, was_impossible: boolean>",
)
MODEL_USERS = InputTable(
    "model_users", "user_id bigint, bias double, factors array<double>"
)
MODEL_MOVIES = InputTable(
    "model_movies",
    "movie_id bigint, bias double, factors array<double>, implicit_factors array<double>",
)
