"""The movie-movie cosine similarity matrix, stored as a partitioned and bucketed table.

Movies are hash-partitioned by ``shelf``. Each shelf is a partition directory sorted by movie, so a search reads
only the partitions of the matching movies. Each shelf is also a table bucket, so user histories can be
co-partitioned with it for ranking, while the matrix, by far the larger side, is never shuffled or hashed. In a very
large catalog, shelves are split into *bands* by ``other_movie_id``, because one movie may overlap with all others.

Tables with many shelves are written and queried in batches, so the disk never holds shuffle data for the whole
matrix, or for all the histories joined to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tastegrid.axes import MOVIES
from tastegrid.functions.hashing import assign_block
from tastegrid.kernels.lookups import closest_rated
from tastegrid.operators.joins import MAX_TASKS, lookup_join, union_all
from tastegrid.operators.matrix import restrict_to
from tastegrid.operators.ordering import merge_lists
from tastegrid.operators.similarity import cosine_parts, decode_similarity
from tastegrid.session import (
    block_count,
    enable_shuffle_cleanup,
    intermediates,
    materialize,
    materialize_as_table,
    parallelism,
    run_concurrently,
)
from tastegrid.sources.buckets import Buckets
from tastegrid.sources.files import Location
from tastegrid.sources.workspace import Workspace

BLOCK_ROWS = 4_000_000

#: Average number of similarity lookups per task. Each rating sent to a task counts as ``_LOOKUPS_PER_RATING`` lookups.
PIECE_LOOKUPS = 200_000_000
_LOOKUPS_PER_RATING = 40

# Every batch rescans all ratings, so the batch count is capped and batches grow once the cap is reached.
_BATCH_BLOCKS = 32
_MAX_BATCHES = 8

_RATING = ("movie_id", "rating")
_PARTS = "movie_id bigint, other_movie_id bigint, support bigint, dot double, norm double, other_norm double"
_LISTS = "user_id bigint, movie_id bigint, lines array<struct<cost bigint, other bigint, score double, value double>>"


@dataclass(frozen=True)
class CosineTable:
    """A similarity matrix stored as plain partitioned Parquet. A *block* is one band of one shelf."""

    spark: SparkSession
    shelves: int
    bands: int
    _open: Callable[[], Location]
    #: The stored schema as DDL: cosine components, or final cosines for tables written by an earlier release.
    _columns: str = _PARTS

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> CosineTable:
        """Load an existing matrix from the workspace."""
        version = workspace.require(name)
        details = version.details
        schema_ddl = StructType.fromJson(version.details["schema"]).toDDL()
        return cls(
            workspace.spark,
            details["shelves"],
            details["bands"],
            lambda: version.location,
            schema_ddl,
        )

    @classmethod
    def reuse_or_store(
        cls,
        workspace: Workspace,
        name: str,
        recipe: str,
        cells: Callable[[], DataFrame],
        block_rows: int = BLOCK_ROWS,
    ) -> CosineTable:
        """Load a committed matrix with a matching ``recipe``, or compute one from ``cells`` and write it."""
        with intermediates():
            cls.on_demand(workspace, name, recipe, cells, block_rows)._open()
        return cls.load(workspace, name)

    @classmethod
    def on_demand(
        cls,
        workspace: Workspace,
        name: str,
        recipe: str,
        cells: Callable[[], DataFrame],
        block_rows: int = BLOCK_ROWS,
    ) -> CosineTable:
        """Like :meth:`reuse_or_store`, but only plan a missing matrix's layout and defer the write until first use."""
        spark = workspace.spark
        version = workspace.current(name)
        if (
            version
            and version.details.get("recipe") == recipe
            and "shelves" in version.details
        ):
            return cls.load(workspace, name)
        cells_df = cells()
        movie_count, product_count, parts = run_concurrently(
            spark,
            cells_df.select("movie_id").distinct().count,
            lambda: cells_df.groupBy("user_id")
            .count()
            .agg(zeroifnull(F.sum(col("count") ** 2)))
            .first()[0],
            partial(cosine_parts, cells_df, MOVIES),
        )
        bands = block_count(movie_count, block_rows / 4)
        shelves = block_count(
            min(product_count, movie_count**2) / bands,
            block_rows,
            at_least=parallelism(spark) / bands,
        )
        return cls(
            spark,
            shelves,
            bands,
            partial(
                _write_table, workspace, name, recipe, cells_df, parts, shelves, bands
            ),
        )

    @cached_property
    def location(self) -> Location:
        """The directory of the committed matrix. The first access triggers any deferred write."""
        return self._open()

    def rows(self) -> DataFrame:
        """Return ``similarity``, ``support`` and ``shelf`` for every pair of movies with a common rater."""
        return decode_similarity(
            self.spark.read.schema(f"{self._columns}, shelf int").parquet(
                self.location.path
            ),
            MOVIES,
        )

    def rows_of(self, movies: DataFrame) -> DataFrame:
        """Return the rows for ``movies``. If they are few enough to broadcast, Spark prunes all other partitions."""
        keys = materialize(
            movies.select(
                assign_block(self.shelves, "movie_id").alias("shelf"), "movie_id"
            ).distinct()
        )
        # Dynamic partition pruning requires a filter on the lookup side, even one that is always true.
        matched = lookup_join(
            self.rows(),
            keys.where("shelf >= 0"),
            keys.columns,
            "left_semi",
            at_most=keys.count(),
        )
        return matched.drop("shelf")

    def closest_rated(
        self,
        pairs: DataFrame,
        history: DataFrame,
        limit: int,
        piece_lookups: int = PIECE_LOOKUPS,
        summary: Column | None = None,
    ) -> DataFrame:
        """For each distinct user-movie pair, return the ``limit`` most similar other movies that the user rated.

        Both the user and the movie must appear in ``history``. The ``lines`` array holds each neighbor's ``other``
        id, ``score`` and rating ``value``, best first. Each block receives one request per user. Skewed blocks, such
        as one with a movie that everyone rated, are salted by ``piece``: piece 0 uses the stored bucket, and every
        other piece gets a replica of the block. If given, ``summary`` replaces ``lines`` before results are stored.
        """
        buckets = Buckets.for_blocks(self.spark, self.shelves * self.bands)
        build_requests = partial(self._requests, pairs, history, piece_lookups)
        location, (requests, hot_blocks) = run_concurrently(
            self.spark, lambda: self.location, build_requests
        )
        cosines = decode_similarity(
            buckets.read(location.qualified(), f"{self._columns}, bucket bigint"),
            MOVIES,
        )

        def rank_batch(requests_df: DataFrame, cosines_df: DataFrame) -> DataFrame:
            neighbors = self._ranked(
                requests_df, cosines_df, hot_blocks, buckets, limit
            )
            return (
                neighbors
                if summary is None
                else neighbors.select(*neighbors.drop("lines").columns, summary)
            )

        if (num_batches := _batches(self.shelves, self.bands)) == 1:
            return rank_batch(requests, cosines)
        results = []
        for batch in range(num_batches):
            blocks = (
                block
                for block in range(self.shelves * self.bands)
                if block // self.bands % num_batches == batch
            )
            batch_requests = requests.where(col("shelf") % num_batches == batch)
            results.append(
                materialize_as_table(
                    rank_batch(batch_requests, cosines.where(buckets.holding(blocks)))
                )
            )
        return union_all(results)

    def _ranked(
        self,
        requests: DataFrame,
        cosines: DataFrame,
        hot_blocks: pa.Table,
        buckets: Buckets,
        limit: int,
    ) -> DataFrame:
        rank, requests = partial(_rank_by, limit=limit), requests.drop("shelf")
        if not hot_blocks.num_rows:
            return merge_lists(
                rank(["bucket"], buckets.deal(requests, col("block")), cosines),
                self.bands,
                limit,
            )

        tasks = min(sum(hot_blocks["pieces"].to_pylist()), MAX_TASKS)
        hot_blocks = self.spark.createDataFrame(hot_blocks)
        salt = assign_block(coalesce("pieces", lit(1)), "user_id")
        requests = lookup_join(requests, hot_blocks, "block", at_most=tasks).withColumn(
            "piece", salt
        )
        replicas = lookup_join(
            _with_partition_columns(cosines, self.shelves, self.bands),
            hot_blocks,
            "block",
            "inner",
            at_most=tasks,
        )
        replicas = replicas.withColumn(
            "piece", explode(sequence(lit(1), col("pieces") - 1))
        )
        salted_sides = [
            side.repartition(tasks, "block", "piece")
            for side in (requests.where("piece > 0"), replicas)
        ]
        bucketed_results = rank(
            ["bucket"], buckets.deal(requests.where("piece = 0"), col("block")), cosines
        )
        return merge_lists(
            bucketed_results.union(rank(["block", "piece"], *salted_sides)),
            self.bands,
            limit,
        )

    def _requests(
        self, pairs: DataFrame, history: DataFrame, piece_lookups: int
    ) -> tuple[DataFrame, pa.Table]:
        """Return the lookup requests and the salt count (``pieces``) of each skewed block.

        A request pairs a user's ``targets`` in one shelf with the movies they ``rated`` in one band. This depends
        only on the partition layout, so it runs concurrently with the matrix write.
        """
        shelf = assign_block(self.shelves, "movie_id").alias("shelf")
        band = _band(self.bands, "movie_id").alias("band")
        targets = restrict_to(pairs, history, MOVIES).groupBy("user_id", shelf)
        targets = targets.agg(collect_set("movie_id").alias("targets"))
        ratings = history.groupBy("user_id", band).agg(
            collect_list(struct(*_RATING)).alias("rated")
        )
        targets, ratings = run_concurrently(
            self.spark, partial(materialize, targets), partial(materialize, ratings)
        )

        block = _block(self.bands).alias("block")
        rating_counts = ratings.withColumn("rated", size("rated"))
        sizes = targets.withColumn("targets", size("targets")).join(
            rating_counts, "user_id"
        )
        lookups = col("rated").cast("double") * (col("targets") + _LOOKUPS_PER_RATING)
        salt_counts = sizes.groupBy(block).agg(
            ceil(F.sum(lookups) / piece_lookups).cast("int").alias("pieces")
        )
        requests = targets.join(ratings, "user_id").select(
            "user_id", "targets", "rated", "shelf", block
        )
        return requests, salt_counts.where("pieces > 1").toArrow()


def _write_table(
    workspace: Workspace,
    name: str,
    recipe: str,
    cells: DataFrame,
    parts: Callable,
    shelves: int,
    bands: int,
) -> Location:
    spark = workspace.spark
    num_batches = _batches(shelves, bands)
    buckets = Buckets.for_blocks(spark, shelves * bands)
    movies = cells.select("movie_id").distinct()
    enable_shuffle_cleanup(spark)

    def build_writer(batch: int) -> DataFrameWriter:
        batch_df = parts(
            movies.where(assign_block(shelves, "movie_id") % num_batches == batch)
            if num_batches > 1
            else None
        )
        bucketed = buckets.deal(
            _with_partition_columns(batch_df, shelves, bands), col("block")
        ).drop("band", "block")
        return (
            bucketed.write.option("compression", "zstd")
            .partitionBy("shelf")
            .sortBy("movie_id")
        )

    def write(path: str) -> None:
        buckets.write_all(
            map(build_writer, range(num_batches)), Location(spark, path).qualified()
        )

    schema = StructType.fromDDL(_PARTS).jsonValue()
    details = {"schema": schema, "recipe": recipe, "shelves": shelves, "bands": bands}
    return workspace.commit(name, write, format="parquet", **details).location


def _batches(shelves: int, bands: int) -> int:
    return min(block_count(shelves * bands, _BATCH_BLOCKS), _MAX_BATCHES, shelves)


def _with_partition_columns(cosines: DataFrame, shelves: int, bands: int) -> DataFrame:
    partition_columns = {
        "shelf": assign_block(shelves, "movie_id"),
        "band": _band(bands, "other_movie_id"),
    }
    return cosines.withColumns(partition_columns).withColumn("block", _block(bands))


def _band(bands: int, movie_col: str) -> Column:
    return assign_block(bands, lit("band"), movie_col)


def _block(bands: int) -> Column:
    return col("shelf").cast("long") * bands + col("band")


def _rank_by(
    keys: list[str], requests: DataFrame, cosines: DataFrame, limit: int
) -> DataFrame:
    def rank_group(group_requests: pa.Table, group_cosines: pa.Table) -> pa.Table:
        return closest_rated(group_requests, group_cosines, limit)

    cosines = cosines.select(*keys, "movie_id", "other_movie_id", "similarity")
    return (
        requests.groupBy(*keys)
        .cogroup(cosines.groupBy(*keys))
        .applyInArrow(rank_group, _LISTS)
    )
