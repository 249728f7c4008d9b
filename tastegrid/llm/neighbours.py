"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is encoded as a binary code using a rotation learned on a bounded sample. Vectors are stored in
shards of bounded size in descending norm order, and a task keeps a hash table for each substring of a shard's
codes. A query probes the tables with an increasing number of flipped bits, which by the pigeonhole principle
retrieves every code within a growing Hamming radius, and reranks those candidates by exact inner product.

The radius is not configurable. It is derived from the query's *threshold* (the ``bar`` column), the lowest score
in its current top-k: a few bits when neighbours are close, all bits while the top-k is incomplete, and none in a
shard whose norms are too small to reach the threshold. Shards are searched in batches that carry the thresholds
forward, so such shards are pruned for that query. Vectors with no close neighbours need a radius of almost half
the code length, in which case hashing saves little.

Identical query vectors are searched once, and duplicates are indexed only up to the number that fits in a top-k.

Edge cases: a row is skipped if its ``vec_id`` is null, or if its vector is null, empty or zero, has a null or
non-finite entry, or does not have the index's most common dimension. Duplicate rows count once. Different vectors
with the same id are separate candidates, but share one result list as queries. Ties go to the smaller id. An empty
table yields no results, and only the ``vec_id`` and ``embedding`` columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    posexplode,
    when,
)

from tastegrid.functions.hashing import DEFAULT_SEED, assign_block, explode_block_ids
from tastegrid.kernels.arrow import numbers, pack_rows, to_matrix, unpack_rows
from tastegrid.llm.kernels.hamming import (
    WORD_BITS,
    Coder,
    Shard,
    inner_products,
    largest,
    lengths,
)
from tastegrid.llm.vectors import filter_valid_vectors, most_common_dimension
from tastegrid.operators.joins import in_tiles, lookup_join
from tastegrid.operators.ordering import top_per_group, with_row_index
from tastegrid.session import (
    Scratch,
    block_count,
    materialize_as_table,
    parallelism,
    growing_block_ranges,
)
from tastegrid.sources.workspace import Workspace

_NEIGHBOURS_SCHEMA = "id binary, vec_id bigint, other_id binary, score double"

_TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class NeighbourSearch:
    """Settings for a top-k search, where k is ``neighbours`` and the binary code length is ``bits``.

    The k-th neighbour is found with a probability of about ``confidence``, and closer ones with higher
    probability. The rotation is fitted on a sample of at most ``sample_values`` scalar values. A shard holds at
    most ``shard_values`` scalar values, and a task processes ``block_queries`` queries on average.
    """

    neighbours: int = 20
    bits: int = 128
    confidence: float = 0.9
    sample_values: int = 1 << 20
    rotation_steps: int = 20
    shard_values: int = 1 << 23
    block_queries: int = 10_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.neighbours < 1
            or self.bits < 1
            or self.bits % WORD_BITS
            or not 0.5 <= self.confidence < 1
        ):
            raise ValueError(
                f"Needs a neighbour, codes of whole {WORD_BITS}-bit words and a confidence in [0.5, 1)"
            )

    def index(self, embeddings: DataFrame) -> HashIndex:
        """Fit the encoder and build an index from a table with ``vec_id`` and ``embedding`` columns."""
        rows = filter_valid_vectors(embeddings)
        dimension = most_common_dimension(rows) or 1
        duplicate_rank = dense_rank().over(Window.partitionBy("id").orderBy("vec_id"))
        rows = rows.where(array_size("embedding") == dimension).withColumn(
            "copy", duplicate_rank
        )
        rows = rows.where(col("copy") <= self.neighbours + 1).dropDuplicates(
            ["id", "vec_id"]
        )
        with Scratch() as scratch:
            rows = scratch.store(_with_norm(rows))
            coder = self._learn(rows.where("copy = 1"), dimension)
            rows = with_row_index(
                rows.drop("copy"), [desc("length"), "id", "vec_id"], "number"
            )

        code = arrow_udf(
            lambda vectors: pack_rows(coder.encode(to_matrix(vectors))), "binary"
        )("embedding")
        shard = expr(f"number DIV {block_count(self.shard_values, dimension)}")
        rows = materialize_as_table(
            rows.withColumns({"shard": shard, "code": code}).drop("number")
        )
        max_norms = [
            norm for _, norm in sorted(rows.groupBy("shard").max("length").collect())
        ]
        return HashIndex(self, coder, rows, max_norms)

    def _learn(self, vectors: DataFrame, dimension: int) -> Coder:
        sample = (
            vectors.orderBy("id")
            .limit(block_count(self.sample_values, dimension))
            .select("embedding")
            .toArrow()
        )
        matrix = (
            to_matrix(sample["embedding"])
            if sample.num_rows
            else np.ones((1, dimension))
        )
        return Coder.learn(
            matrix,
            self.bits,
            self.rotation_steps,
            self.neighbours,
            self.confidence,
            self.seed,
        )


@dataclass(frozen=True)
class HashIndex:
    """An index of ``rows`` with their ``shard`` and ``code``. ``longest`` holds each shard's maximum vector norm."""

    settings: NeighbourSearch
    coder: Coder
    rows: DataFrame
    longest: list[float]

    def save(self, workspace: Workspace, name: str = "index") -> None:
        """Save the rows and the learned rotation as one version, so the codes always match the rotation."""
        coder_params = {
            "rotation": self.coder.rotation.tolist(),
            "margin": float(self.coder.margin),
        }
        workspace.store(
            name,
            self.rows,
            search=asdict(self.settings),
            longest=self.longest,
            **coder_params,
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str = "index") -> HashIndex:
        """Load a saved index. It can be searched without the source embeddings or the application that built it."""
        version = workspace.require(name)
        if "search" not in (metadata := version.details):
            raise TypeError(f"{version.location.path} does not hold a {cls.__name__}")
        coder = Coder(np.array(metadata["rotation"]), metadata["margin"])
        return cls(
            NeighbourSearch(**metadata["search"]),
            coder,
            version.read(),
            metadata["longest"],
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return neighbours per ``query_id`` with ``rank``, ``vec_id`` and exact ``score``, excluding self-matches."""
        return self._lists(
            queries,
            partial(_probe_tile, coder=self.coder, count=self.settings.neighbours + 1),
        )

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of the true neighbours, computed by brute force, that ``search`` retrieves."""
        ground_truth = self._lists(
            queries, partial(_scan_tile, count=self.settings.neighbours + 1)
        )
        hits = ground_truth.join(
            self.search(queries), ["query_id", "vec_id"], "left_semi"
        )
        return hits.count() / total if (total := ground_truth.count()) else 1.0

    def _lists(self, queries: DataFrame, search_fn: _TileSearch) -> DataFrame:
        """Return each query's top-k. Identical queries share k + 1 candidates until each drops its self-match."""
        count = self.settings.neighbours + 1
        order_by = [desc("score"), "vec_id", "other_id"]
        valid_queries = filter_valid_vectors(queries).where(
            array_size("embedding") == len(self.coder.rotation)
        )
        top_k = queries.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA).limit(0)
        with Scratch() as scratch:
            vectors = scratch.store(
                _with_norm(valid_queries.drop("vec_id").dropDuplicates(["id"]))
            )
            n_cores = parallelism(queries.sparkSession)
            n_shards = len(self.longest)
            n_blocks = block_count(
                vectors.count(), self.settings.block_queries, at_least=n_cores
            )
            # Shards are replicated to every query block, so cap each batch's shuffle at about the index size.
            for shards in growing_block_ranges(
                n_shards, widest=max(n_shards // n_blocks, 1)
            ):
                thresholds = top_k.groupBy("id").agg(
                    when(F.count("*") == count, F.min("score")).alias("bar")
                )
                with_thresholds = vectors.join(thresholds, "id", "left").fillna(
                    {"bar": -math.inf}
                )
                candidates = top_k.union(
                    self._search_wave(with_thresholds, shards, n_blocks, search_fn)
                )
                top_k, previous = (
                    scratch.store(
                        top_per_group(candidates, ["id"], order_by, count).drop("rank")
                    ),
                    top_k,
                )
                scratch.release(*[previous] if shards.start else [])

            results = lookup_join(
                valid_queries.selectExpr("id", "vec_id AS query_id").distinct(),
                top_k,
                "id",
                "inner",
            )
            results = results.where("vec_id != query_id OR other_id != id")
            results = top_per_group(results, ["query_id"], order_by, count - 1)
            return materialize_as_table(
                results.select("query_id", "rank", "vec_id", "score")
            )

    def _search_wave(
        self, queries: DataFrame, shards: range, n_blocks: int, search_fn: _TileSearch
    ) -> DataFrame:
        max_norms = posexplode(lit(self.longest[shards.start : shards.stop])).alias(
            "place", "longest"
        )
        probes = queries.select("*", max_norms).where(
            "length * longest * (1 + 1e-9) >= bar"
        )
        probes = probes.select(
            (col("place") * n_blocks + assign_block(n_blocks, "id")).alias("tile"),
            *queries.columns,
        )
        rows = self.rows.where(col("shard").between(shards[0], shards[-1])).withColumn(
            "block", explode_block_ids(n_blocks)
        )
        rows = rows.withColumn(
            "tile", (col("shard") - shards.start) * n_blocks + col("block")
        )
        return in_tiles(
            probes,
            rows.drop("shard", "block", "length"),
            len(shards) * n_blocks,
            search_fn,
            _NEIGHBOURS_SCHEMA,
        )


def _with_norm(rows: DataFrame) -> DataFrame:
    norm_udf = arrow_udf(
        lambda vectors: pa.array(lengths(to_matrix(vectors).astype(np.float64))),
        "double",
    )
    return rows.withColumn("length", norm_udf("embedding"))


def _probe_tile(
    queries: pa.Table, rows: pa.Table, coder: Coder, count: int
) -> pa.Table:
    rows, vectors, query_vectors = _prepare_tile(rows, queries)
    shard = Shard(vectors, unpack_rows(rows["code"], np.uint64), coder)
    probes = zip(query_vectors, coder.encode(query_vectors), queries["bar"].to_pylist())
    return _lines(
        queries,
        rows,
        (
            shard.nearest(query, code, count, threshold)
            for query, code, threshold in probes
        ),
    )


def _scan_tile(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    rows, vectors, query_vectors = _prepare_tile(rows, queries)
    indices = np.arange(len(vectors))
    return _lines(
        queries,
        rows,
        (
            largest(indices, inner_products(vectors, query), count)
            for query in query_vectors
        ),
    )


def _prepare_tile(
    rows: pa.Table, queries: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a shard's rows in tie-breaking order, plus the row and query vectors as float64 matrices."""
    rows = rows.sort_by([("vec_id", "ascending"), ("id", "ascending")])
    return rows, *(
        to_matrix(table["embedding"]).astype(np.float64) for table in (rows, queries)
    )


def _lines(
    queries: pa.Table, rows: pa.Table, results: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    indices, scores = zip(*results)
    query_indices = np.repeat(np.arange(len(indices)), list(map(len, indices)))
    indices = np.concatenate(indices)
    neighbour_cols = {
        "vec_id": numbers(rows["vec_id"])[indices],
        "other_id": rows["id"].take(indices),
    }
    return pa.table(
        {
            "id": queries["id"].take(query_indices),
            **neighbour_cols,
            "score": np.concatenate(scores),
        }
    )
