"""Streaming jobs that replay a stored table in micro-batches. Pass a ``work_dir`` to make them resumable."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.requests import DEFAULT_LIST_LENGTH
from tastegrid.plans.inputs import load_stored_model
from tastegrid.session import materialize_as_table
from tastegrid.sources.tables import CATALOG, PREDICTION_LOG, RATING_FEED, RATINGS
from tastegrid.sources.workspace import Workspace
from tastegrid.streaming import jobs
from tastegrid.streaming.source import replay


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and enrich incoming rating events, and write them to an interactions table."""
    workspace = Workspace(spark, work_dir) / "ingested_feed"
    return jobs.ingest_events(
        replay(RATING_FEED, data_dir, workspace),
        CATALOG.read(spark, data_dir),
        workspace,
    )


def stream_upsert_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert incoming events into the stored history, keeping the latest rating per user and movie."""
    workspace = Workspace(spark, work_dir) / "current_ratings"
    return jobs.upsert_ratings(
        replay(RATING_FEED, data_dir, workspace),
        RATINGS.read(spark, data_dir),
        workspace,
    )


def stream_genre_month_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain monthly rating counts and means per genre without dropping late-arriving ratings."""
    workspace = Workspace(spark, work_dir) / "genre_months"
    return jobs.count_genres_by_month(
        replay(RATINGS, data_dir, workspace), CATALOG.read(spark, data_dir), workspace
    )


def stream_running_means(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the running mean rating per user and per movie as events arrive."""
    workspace = Workspace(spark, work_dir) / "running_means"
    return jobs.update_means(
        replay(RATING_FEED, data_dir, workspace),
        RATINGS.read(spark, data_dir),
        workspace,
    )


def stream_model_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor the stored factor model's daily RMSE and MAPE on incoming ratings."""
    workspace = Workspace(spark, work_dir) / "model_errors"
    model = load_stored_model(spark, data_dir)
    # Materialize the users because every micro-batch rereads them. Scoring needs only taste vectors and biases.
    model = replace(model, users=materialize_as_table(model.users.drop("factors")))
    return jobs.monitor_errors(
        replay(RATING_FEED, data_dir, workspace), model, workspace
    )


def stream_top_n_per_user(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limit: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Maintain each user's top ``limit`` movies by score as predictions arrive from multiple models."""
    workspace = Workspace(spark, work_dir) / "best_movies"
    return jobs.update_top_movies(
        replay(PREDICTION_LOG, data_dir, workspace), workspace, limit
    )


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limit: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Maintain each user's top ``limit`` unseen movies, scored by the stored factor model, as ratings arrive."""
    workspace = Workspace(spark, work_dir) / "current_recommendations"
    model = load_stored_model(spark, data_dir)
    history = RATINGS.read(spark, data_dir)
    catalog = CATALOG.read(spark, data_dir)
    feed = replay(RATING_FEED, data_dir, workspace)
    return jobs.update_recommendations(feed, history, model, catalog, workspace, limit)
