"""Top-N unseen movies per user from a factor model, without scoring every user against the full catalog.

Movies are sorted by descending score upper bound and split into fixed-size blocks (the ``shelf`` column).
Every user is scored against the first block. A movie contributes at most its bias plus the product of the
two vector norms, so later blocks that cannot beat a user's Nth score are pruned. If many (user, block)
candidates remain, users are processed in batches, and only each batch's final top-N lists stay on disk.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tastegrid.axes import MOVIES, USER_MOVIE_KEY
from tastegrid.functions.hashing import assign_block, explode_block_ids
from tastegrid.functions.scores import RANK_RESOLUTION, clip, dot
from tastegrid.kernels import shelves as kernel
from tastegrid.models.factorization import FactorModel
from tastegrid.operators.joins import (
    MAX_TASKS,
    repartition_by_row_count,
    in_tiles,
    lookup_join,
    union_all,
)
from tastegrid.operators.matrix import restrict_to
from tastegrid.operators.ordering import with_row_index
from tastegrid.recommend.lists import best_of_shelves
from tastegrid.session import (
    block_count,
    materialize,
    materialize_as_table,
    parallelism,
)

SHELF_MOVIES = 8192
BLOCK_USERS = 50_000

#: Approximate number of rows produced per batch when scoring the movie blocks after the first.
BATCH_LINES = 100_000_000

_TILES_PER_LANE = 128


def recommend_unseen_movies(
    model: FactorModel,
    seen: DataFrame,
    catalog: DataFrame,
    limit: int,
    shelf_movies: int = SHELF_MOVIES,
) -> DataFrame:
    """Return the top ``limit`` movies in ``catalog`` for each user in the model, excluding ``seen`` pairs.

    The result includes ``rank``, the unclipped ``score`` used for ranking, and ``predicted_rating``. It is exact
    for any block size. An optional ``top_n`` column in ``model.users`` lowers the limit for individual users.
    """
    size = model.settings.n_factors
    baseline = lit(model.global_mean).cast("double") + col("bias")
    user_norm = _l2_norm("taste", size)
    top_n = least("top_n", lit(limit)) if "top_n" in model.users.columns else lit(limit)
    users = materialize(
        model.users.withColumns(
            {"base": baseline, "reach": user_norm, "top_n": top_n}
        ).drop("bias", "factors")
    )
    user_count, mean_user_norm = users.agg(count("*"), zeroifnull(avg("reach"))).first()
    num_user_blocks = block_count(
        user_count, BLOCK_USERS, at_least=parallelism(seen.sparkSession)
    )

    movies = restrict_to(model.movies, catalog, MOVIES).select(
        "movie_id", "bias", "factors"
    )
    index = _MovieBlockIndex.stock(
        movies.withColumn("length", _l2_norm("factors", size)),
        mean_user_norm,
        shelf_movies,
    )
    recs = index.visit(
        users.withColumn("shelf", lit(0).cast("long")), range(1), seen, num_user_blocks
    )
    if index.aisles:
        recs = materialize(recs)
        threshold = col("score") - 2 / RANK_RESOLUTION
        thresholds = recs.where("rank = top_n").select(
            "user_id", threshold.alias("bar")
        )
        recs = index.improve(
            recs,
            materialize(users.join(thresholds, "user_id", "left")),
            seen,
            num_user_blocks,
            limit,
        )
    predicted = clip(col("score"), model.settings.prediction_range)
    return recs.select(
        "user_id", "rank", "movie_id", "score", predicted.alias("predicted_rating")
    )


@dataclass(frozen=True)
class _MovieBlockIndex:
    """Movies assigned to blocks (``shelf``) by descending score upper bound (``promise``).

    The bound is a movie's maximum contribution for a user with the mean vector norm, ``usual_reach``.
    ``aisles`` holds summary statistics for groups of blocks after the first. Each group is about 1.4 times
    the size of the previous one, so any catalog has fewer than a hundred groups.
    """

    movies: DataFrame
    shelf_movies: int
    usual_reach: float
    aisles: list[Row]

    @classmethod
    def stock(
        cls, movies: DataFrame, mean_user_norm: float, shelf_movies: int
    ) -> _MovieBlockIndex:
        movies = movies.withColumn(
            "promise", col("bias") + mean_user_norm * col("length")
        )
        movies = with_row_index(movies, [desc("promise"), "movie_id"], "place")
        movies = movies.withColumn("shelf", floor(col("place") / shelf_movies))
        block_groups = (
            movies.where("shelf > 0")
            .groupBy(floor(2 * log2("shelf")))
            .agg(
                F.min("shelf").alias("first_shelf"),
                F.max("shelf").alias("last_shelf"),
                F.max("promise").alias("promise"),
                F.min("length").alias("shortest"),
                F.max("length").alias("longest"),
            )
        )
        return cls(movies, shelf_movies, mean_user_norm, sorted(block_groups.collect()))

    def improve(
        self,
        recs: DataFrame,
        users: DataFrame,
        seen: DataFrame,
        num_user_blocks: int,
        limit: int,
    ) -> DataFrame:
        """Score the remaining movie blocks and merge the results into ``recs``.

        ``users`` must be materialized and include the score threshold column ``bar``.
        """
        candidates = self.worth_a_visit(users)
        remaining_blocks = range(1, self.aisles[-1].last_shelf + 1)
        num_rows = candidates.agg(zeroifnull(F.sum("top_n"))).first()[0]
        num_batches = block_count(num_rows, BATCH_LINES)
        rows_per_batch = (num_rows + recs.count()) / num_batches

        def merge_batch(in_batch: Column) -> DataFrame:
            new_recs = self.visit(
                candidates.where(in_batch),
                remaining_blocks,
                seen.where(in_batch),
                num_user_blocks,
            )
            return best_of_shelves(
                repartition_by_row_count(
                    recs.where(in_batch).union(new_recs), rows_per_batch, "user_id"
                ),
                limit,
            )

        if num_batches == 1:
            return merge_batch(lit(True))
        batch_id = assign_block(num_batches, lit("batch"), col("user_id").cast("long"))
        return union_all(
            materialize_as_table(merge_batch(batch_id == i)) for i in range(num_batches)
        )

    def worth_a_visit(self, users: DataFrame) -> DataFrame:
        """Return one row per user and remaining movie block whose upper bound meets the user's threshold (``bar``).

        Users with a null threshold are paired with every remaining block.
        """
        norm_delta = col("reach") - self.usual_reach
        min_contribution = coalesce(col("bar") - col("base"), lit(-math.inf))

        def get_candidate_blocks(group: Row) -> Column:
            upper_bound = group.promise + greatest(
                norm_delta * group.shortest, norm_delta * group.longest
            )
            return when(
                upper_bound >= min_contribution,
                sequence(lit(group.first_shelf).cast("long"), lit(group.last_shelf)),
            )

        candidate_groups = users.withColumn(
            "aisle", explode(array(*map(get_candidate_blocks, self.aisles)))
        )
        return candidate_groups.select(
            "user_id", "base", "taste", "top_n", explode("aisle").alias("shelf")
        )

    def visit(
        self, visits: DataFrame, shelves: range, seen: DataFrame, num_user_blocks: int
    ) -> DataFrame:
        """Return the top unseen movies for each (user, movie block) pair in ``visits``.

        A user's seen movies are collected per movie block, never all at once. Few users are scored against
        the later movie blocks, so those get only as many user blocks and tasks as their row counts require.
        """
        movies = self.movies.where(col("shelf").between(shelves[0], shelves[-1]))
        block_lookup = movies.select("movie_id", "shelf")
        seen_by_block = (
            lookup_join(
                seen.select(*USER_MOVIE_KEY),
                block_lookup,
                "movie_id",
                "inner",
                at_most=len(shelves) * self.shelf_movies,
            )
            .groupBy("user_id", "shelf")
            .agg(collect_set("movie_id").alias("seen"))
        )
        tiles_per_block = lit(num_user_blocks)
        num_tasks = None
        if shelves.start:
            num_candidates = visits.count()
            num_tasks = min(
                block_count(
                    num_candidates, BLOCK_USERS, 2 * parallelism(seen.sparkSession)
                ),
                MAX_TASKS,
            )
            tile_counts = visits.groupBy("shelf").agg(
                ceil(count("*") / max(num_candidates / num_tasks, 1)).alias("filled")
            )
            visits = lookup_join(
                visits, tile_counts, "shelf", "inner", at_most=len(shelves)
            )
            tiles_per_block = least("filled", tiles_per_block)
        visits = visits.withColumn(
            "tile",
            col("shelf") * num_user_blocks + assign_block(tiles_per_block, "user_id"),
        )
        tiles = (
            visits.select("tile")
            .distinct()
            .withColumn("shelf", floor(col("tile") / num_user_blocks))
        )
        movies_by_block = movies.groupBy("shelf").agg(
            collect_list(struct("movie_id", "bias", "factors")).alias("movies")
        )
        # The join inputs are tiny but the output is large, so repartition explicitly on a salted key.
        # Each movie block is replicated for every salt value (the "lane" column).
        num_salts = block_count(num_user_blocks, _TILES_PER_LANE)
        num_partitions = min(len(shelves) * num_salts, num_tasks or MAX_TASKS)
        tiles = tiles.withColumn(
            "lane", (col("tile") % num_salts).cast("int")
        ).repartition(num_partitions, "shelf", "lane")
        movies_by_block = movies_by_block.withColumn(
            "lane", explode_block_ids(num_salts)
        ).repartition(num_partitions, "shelf", "lane")
        return in_tiles(
            visits.join(seen_by_block, ["user_id", "shelf"], "left"),
            tiles.join(movies_by_block.hint("merge"), ["shelf", "lane"]),
            shelves.stop * num_user_blocks,
            kernel.best_by_factors,
            kernel.LIST_COLUMNS,
            num_tasks,
        )


def _l2_norm(vector: str, size: int) -> Column:
    return sqrt(dot(col(vector), col(vector), size))
