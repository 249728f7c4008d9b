"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a workspace, processes all available data, and returns its output
table. Rerunning with the same workspace resumes from the checkpoint. Late rows are never dropped, and
results do not depend on batch boundaries or arrival order. Duplicate events can arrive arbitrarily late,
so jobs that need deduplication keep event ids in the state store without a watermark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tastegrid.axes import USER_MOVIE_KEY, USERS
from tastegrid.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    utc_date,
    utc_month_end,
)
from tastegrid.models.base import Model
from tastegrid.models.factorization import FactorModel
from tastegrid.operators import activity
from tastegrid.operators.catalog import with_broadcast_movie_details, with_movie_details
from tastegrid.operators.cleaning import (
    is_valid_rating,
    clean_events,
    filter_valid_ratings,
)
from tastegrid.operators.matrix import explode_axes, restrict_to
from tastegrid.operators.metrics import measure_errors
from tastegrid.recommend.factors import recommend_unseen_movies
from tastegrid.recommend.lists import best_across_models
from tastegrid.session import materialize, materialize_as_table, run_concurrently
from tastegrid.sources.workspace import Workspace
from tastegrid.streaming.sinks import (
    append_rows,
    empty_like,
    overwrite_with_aggregate,
    upsert_by_key,
)

LATE_AFTER_SECONDS = SECONDS_PER_DAY

#: Name of the initial state table that a job computes from the history before its first batch.
START = "start"


def ingest_events(
    feed: DataFrame, catalog: DataFrame, workspace: Workspace
) -> DataFrame:
    """Append deduplicated valid events to the interactions, with date and movie details; quarantine invalid events."""
    interactions = with_movie_details(clean_events(feed), catalog).select(
        *("event_id", "user_id", "movie_id", "rating"),
        utc_date(col("rated_at")).alias("rated_on"),
        *("title", "genres"),
        (
            epoch_seconds(col("received_at")) - LATE_AFTER_SECONDS > col("rated_at")
        ).alias("is_late"),
    )
    invalid_events = feed.where(~is_valid_rating()).dropDuplicates(["event_id"])
    return run_concurrently(
        workspace.spark,
        partial(append_rows, interactions, workspace / "interactions"),
        partial(append_rows, invalid_events, workspace / "quarantine"),
    )[0]


def upsert_ratings(
    feed: DataFrame, history: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert the latest rating per user and movie. Timestamp ties go to the highest event id; history ranks last."""

    def get_latest_ratings(df: DataFrame) -> DataFrame:
        latest = F.max(struct("rated_at", "event_id", "rating"))
        status = when(latest["event_id"].isNull(), "kept").when(
            bool_or(col("status") != "inserted"), "updated"
        )
        latest_df = df.groupBy(*USER_MOVIE_KEY).agg(
            latest.alias("winner"), status.otherwise("inserted").alias("status")
        )
        return latest_df.select(
            *USER_MOVIE_KEY,
            "winner.rating",
            "winner.rated_at",
            "winner.event_id",
            "status",
        )

    def prepare_ratings(ratings: DataFrame, status: str) -> DataFrame:
        return filter_valid_ratings(ratings).select(
            *USER_MOVIE_KEY,
            "rating",
            "rated_at",
            "event_id",
            lit(status).alias("status"),
        )

    initial_df = prepare_ratings(
        history.withColumn("event_id", lit(None).cast("long")), "kept"
    )
    changes = prepare_ratings(feed, "inserted")
    return upsert_by_key(
        changes,
        workspace,
        get_latest_ratings(initial_df),
        USER_MOVIE_KEY,
        lambda new, old: get_latest_ratings(new.unionByName(old)),
    )


def count_genres_by_month(
    ratings: DataFrame, catalog: DataFrame, workspace: Workspace
) -> DataFrame:
    """Maintain the rating count and mean rating per UTC month and genre."""
    derived_cols = {
        "month_end": utc_month_end(col("rated_at")),
        "rating_count": lit(1),
        "rating_sum": col("rating"),
    }
    totals = activity.genre_totals(
        filter_valid_ratings(ratings).withColumns(derived_cols), catalog, "month_end"
    )
    return overwrite_with_aggregate(activity.with_mean(totals), workspace)


def update_means(
    feed: DataFrame, history: DataFrame, workspace: Workspace
) -> DataFrame:
    """Maintain the rating count and mean rating of every user and movie.

    The history is aggregated once. Feed totals are held in the state store, and the output table combines the two.
    """
    key_cols = ["axis", "id"]

    def compute_totals(ratings: DataFrame, from_feed: bool) -> DataFrame:
        totals = explode_axes(ratings, "rating").groupBy(*key_cols)
        totals = totals.agg(
            count("*").alias("rating_count"), F.sum("rating").alias("stars")
        )
        return totals.withColumn("feed_count", col("rating_count") * int(from_feed))

    def compute_means(totals: DataFrame) -> DataFrame:
        counts = [F.sum(name).alias(name) for name in ("rating_count", "feed_count")]
        return totals.groupBy(*key_cols).agg(
            *counts, (F.sum("stars") / F.sum("rating_count")).alias("mean_rating")
        )

    def merge_batch(batch_df: DataFrame, _: DataFrame) -> DataFrame:
        return compute_means(
            batch_df.unionByName(history_totals.join(batch_df, key_cols, "left_semi"))
        )

    history_totals = workspace.reuse_or_store(
        START,
        START,
        lambda: compute_totals(filter_valid_ratings(history), from_feed=False),
    )
    return upsert_by_key(
        compute_totals(clean_events(feed), from_feed=True),
        workspace,
        compute_means(history_totals),
        key_cols,
        merge_batch,
    )


def monitor_errors(feed: DataFrame, model: Model, workspace: Workspace) -> DataFrame:
    """Score incoming ratings with a fixed model and track its RMSE and MAPE per UTC rating date."""
    scored = model.transform(clean_events(feed)).withColumn(
        "rated_on", utc_date(col("rated_at"))
    )
    daily_metrics = measure_errors(scored, "rated_on").selectExpr(
        "rated_on", "scored_count AS event_count", "rmse", "mape"
    )
    return overwrite_with_aggregate(daily_metrics, workspace)


def update_top_movies(
    predictions: DataFrame, workspace: Workspace, limit: int
) -> DataFrame:
    """Maintain each user's top ``limit`` movies by score across all models."""

    def merge_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return best_across_models(batch_df.unionByName(existing_df.drop("rank")), limit)

    changes = predictions.select(*USER_MOVIE_KEY, "estimate", "model_name")
    return upsert_by_key(
        changes,
        workspace,
        best_across_models(empty_like(changes), limit),
        ["user_id"],
        merge_batch,
    )


def update_recommendations(
    feed: DataFrame,
    history: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    workspace: Workspace,
    limit: int,
) -> DataFrame:
    """Maintain each user's top ``limit`` unseen movies using an SVD++ model fitted on ``history``, without refitting.

    A newly rated movie is removed from the user's recommendations, and its implicit factors update the user vector.
    Other users are unaffected, so only users in the batch are re-ranked. ``starting_rank`` is the rank before any event.
    """
    rated_pairs_path = (workspace.root / "rated_pairs").path

    def rank_movies(factor_model: FactorModel, seen: DataFrame) -> DataFrame:
        recommendations = materialize_as_table(
            recommend_unseen_movies(factor_model, seen, catalog, limit).drop("score")
        )
        recommendations = with_broadcast_movie_details(recommendations, catalog)
        return recommendations.select(
            "user_id", "rank", "movie_id", "title", "genres", "predicted_rating"
        )

    def merge_batch(batch_df: DataFrame, _: DataFrame) -> DataFrame:
        # The pairs are treated as a set, so appending a retried batch does not change the result.
        batch_df.write.parquet(rated_pairs_path, mode="append")
        filter_to_batch_users = partial(
            restrict_to, ids=batch_df, axis=USERS, at_most=batch_df.count()
        )
        seen = materialize(
            filter_to_batch_users(
                history.select(*USER_MOVIE_KEY).union(
                    workspace.spark.read.schema(batch_df.schema).parquet(
                        rated_pairs_path
                    )
                )
            )
        )
        recommendations = rank_movies(
            FactorModel.from_tables(
                filter_to_batch_users(model.users),
                model.movies,
                seen,
                model.global_mean,
            ),
            seen,
        )
        return recommendations.join(
            filter_to_batch_users(initial_df).select(*USER_MOVIE_KEY, "starting_rank"),
            USER_MOVIE_KEY,
            "left",
        )

    initial_df = workspace.reuse_or_store(
        START, START, partial(rank_movies, model, history)
    )
    initial_df = initial_df.withColumn("starting_rank", col("rank"))
    return upsert_by_key(
        filter_valid_ratings(feed).select(*USER_MOVIE_KEY),
        workspace,
        initial_df,
        ["user_id"],
        merge_batch,
    )
