"""Top-N unseen movies per user, scored by the bias baseline.

A user's bias shifts all their estimates equally, so all users share one global movie ranking. Each user's candidates
are a prefix of that ranking, long enough to make up for their seen movies. Most users need only the top N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, zeroifnull

from tastegrid.axes import USER_MOVIE_KEY
from tastegrid.functions.scores import clip, quantize_score
from tastegrid.models.baseline import BaselineModel
from tastegrid.operators.joins import lookup_join
from tastegrid.operators.ordering import replicate_rows, top_per_group, with_row_index
from tastegrid.session import materialize_as_table


def recommend_by_baseline(
    model: BaselineModel, users: DataFrame, seen: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` unseen movies for each of the distinct ``users``, even those unknown to the model.

    ``seen`` must contain distinct user-movie pairs. The result includes ``rank`` and ``predicted_rating``.
    """
    bias_order = [quantize_score(col("bias")).desc(), "movie_id"]
    ranking = with_row_index(
        model.movies.select("movie_id", "bias"), bias_order, "place", start=1
    )
    # No user needs candidates beyond this position, even if they have seen all the top-ranked movies.
    max_position = (
        limit
        + seen.groupBy("user_id").count().agg(zeroifnull(F.max("count"))).first()[0]
    )
    ranking = ranking.where(col("place") <= max_position)
    seen_positions = lookup_join(
        seen.select(*USER_MOVIE_KEY), ranking, "movie_id", "inner", at_most=max_position
    ).select("user_id", "place")
    seen_positions = materialize_as_table(seen_positions)

    user_baseline = lit(model.global_mean).cast("double") + zeroifnull("bias")
    user_cutoffs = materialize_as_table(
        users.join(model.users, "user_id", "left")
        .join(_places_in_the_way(seen_positions, limit), "user_id", "left")
        .select(
            "user_id",
            user_baseline.alias("base"),
            (limit + zeroifnull("in_the_way")).alias("reach"),
        )
    )
    candidates = replicate_rows(user_cutoffs, col("reach"), "place")
    all_unseen = col("reach") == limit
    filtered_candidates = candidates.where(~all_unseen).join(
        seen_positions, ["user_id", "place"], "left_anti"
    )
    unfiltered_top_n = candidates.where(all_unseen).withColumn(
        "rank", col("place").cast("int")
    )
    top_positions = unfiltered_top_n.unionByName(
        top_per_group(filtered_candidates, ["user_id"], ["place"], limit)
    )
    recommendations = lookup_join(
        top_positions, ranking, "place", "inner", at_most=max_position
    )
    predicted_rating = clip(col("base") + col("bias"), model.settings.prediction_range)
    return recommendations.select(
        "user_id", "rank", "movie_id", predicted_rating.alias("predicted_rating")
    )


def _places_in_the_way(taken: DataFrame, limit: int) -> DataFrame:
    """Return a close upper bound, per user, on the number of seen movies ranked above their ``limit``-th unseen one.

    The seen positions in ``taken`` are grouped into log2 buckets, so the window processes at most 64 rows per user.
    """
    bucket = floor(log2("place")).alias("stretch")
    bucket_counts = taken.groupBy("user_id", bucket).agg(
        F.min("place").alias("start"), count("*").alias("taken")
    )
    prior_seen_count = F.sum("taken").over(
        Window.partitionBy("user_id").orderBy("stretch")
    ) - col("taken")
    leading_buckets = bucket_counts.withColumn(
        "free_before", col("start") - 1 - prior_seen_count
    ).where(col("free_before") < limit)
    return leading_buckets.groupBy("user_id").agg(F.sum("taken").alias("in_the_way"))
