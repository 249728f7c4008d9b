"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's descriptor is the ordered list of its nearest pivots, and the vector is added to the posting lists of the
first few. Two vectors are candidates if they co-occur in at least two lists and their full descriptors share
enough pivots. Candidates are verified by cosine similarity in double precision.

Pivots are Gaussian points centred on the mean direction of a bounded sample, and are ranked by inner product
relative to that centre. Pivots sampled from the data would concentrate in a large duplicate cluster and split it, and
pivots centred on the origin would skew vectors that share a direction into the same few lists. Tasks derive the pivots
from the seed. Descriptor depth is calibrated: each sampled vector is paired with the worst-case neighbour that the
threshold allows, and the depth grows until enough of those pairs are candidates. If that takes too many pivots,
or the search is ``exact``, all vectors share one list and no link can be missed.

Lists are searched in tiles that return link counts and a spanning forest, never the pairs. A pair is
counted only in the list of its lowest shared pivot. When lists grow long, each is partitioned by the second lowest.

Edge cases: a vector that is null, empty or zero, or has a null or non-finite component, has no links, and neither
does a row with a null ``vec_id``. Vectors of different dimensions never link. Duplicate rows count once, and distinct
vectors that share an id form one item with all their links. The threshold is inclusive. An empty table
returns no rows, and other columns are never read, so their names cannot collide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from tastegrid.functions.hashing import DEFAULT_SEED, assign_block, explode_block_ids
from tastegrid.kernels.arrow import numbers, to_matrix
from tastegrid.llm.components import connected_components
from tastegrid.llm.kernels.forest import union_find
from tastegrid.llm.kernels.hamming import normalize_rows
from tastegrid.llm.tiles import compare_in_tiles
from tastegrid.llm.vectors import filter_valid_vectors
from tastegrid.operators.joins import in_tiles, lookup_join
from tastegrid.session import (
    Scratch,
    block_count,
    materialize,
    materialize_as_table,
    parallelism,
)

_MIN_PIVOTS = 256
_TINY = 1e-150
_GROWTH = (1, 1.5, 2, 3)
_BLOCK_PRODUCTS = 1 << 20
_DESCRIPTORS_SCHEMA = "id binary, dimension int, pivots array<int>"
_LINKS_SCHEMA = "id binary, first_id bigint, other_id bigint, n_links bigint"


@dataclass(frozen=True)
class PivotIndex:
    """Links (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    A descriptor has at least ``depth`` pivots, of which the first ``posted`` are indexed. Candidates share at least
    ``min_shared`` pivots. Recall for pairs at the threshold must reach ``min_recall`` on a sample of at most
    ``sample_rows``. Posting lists are sized to about ``list_rows``, and each side of a tile holds ``piece_rows``.
    """

    threshold: float = 0.95
    depth: int = 20
    posted: int = 10
    min_shared: int = 5
    max_pivots: int = 16_384
    list_rows: int = 256
    piece_rows: int = 1024
    seed: int = DEFAULT_SEED
    sample_rows: int = 1024
    min_recall: float = 0.99
    exact: bool = False

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 2 <= self.posted <= self.depth <= min(_MIN_PIVOTS, self.max_pivots)
        ):
            raise ValueError(
                "Needs a threshold in (0, 1] and 2 <= posted <= depth <= the number of pivots"
            )

    def group(self, embeddings: DataFrame) -> DataFrame:
        """Return each row's ``vec_id``, ``n_links``, ``component_id`` (smallest reachable id) and ``kept`` flag."""
        valid = filter_valid_vectors(embeddings)
        with Scratch() as scratch:
            members = scratch.store(valid.select("vec_id", "id").distinct())
            copy_counts = members.groupBy("id").agg(
                F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
            )
            vectors = scratch.store(
                valid.select("id", "embedding")
                .dropDuplicates(["id"])
                .join(copy_counts, "id")
            )
            near_links = scratch.store(self._search(vectors))

            exact_links = vectors.select(
                "id", "first_id", (col("copies") - 1).alias("n_links")
            )
            totals = (
                exact_links.union(near_links.drop("other_id"))
                .groupBy("id", "first_id")
                .agg(F.sum("n_links").alias("n_links"))
            )
            members = scratch.store(lookup_join(members, totals, "id", "inner"))
            edges = members.select("vec_id", "first_id").union(
                near_links.select("first_id", "other_id")
            )
            components = connected_components(
                edges.toDF("id", "other_id")
            ).withColumnRenamed("id", "vec_id")
            linked = (
                members.where(col("n_links") > 0)
                .groupBy("vec_id")
                .agg(F.sum("n_links").alias("n_links"))
            )
            linked = materialize_as_table(linked.join(components, "vec_id", "left"))

        ids = embeddings.select(col("vec_id").cast("long"))
        component = coalesce("component_id", "vec_id")
        return lookup_join(ids, linked, "vec_id", at_most=linked.count()).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def recall(self, embeddings: DataFrame, query_modulus: int = 20) -> float:
        """Return link recall against a brute-force search of all rows, for ids divisible by ``query_modulus``."""
        valid = (
            filter_valid_vectors(embeddings).dropDuplicates(["vec_id", "id"]).drop("id")
        )
        is_query = col("vec_id") % query_modulus == 0
        grid_cols, grid_rows = (
            block_count(side.count(), 2 * self.piece_rows)
            for side in (valid.where(is_query), valid)
        )
        queries = valid.where(is_query).withColumns(
            {
                "row": explode_block_ids(grid_rows),
                "column": assign_block(grid_cols, "vec_id"),
            }
        )
        corpus = valid.withColumns(
            {
                "row": assign_block(grid_rows, "vec_id"),
                "column": explode_block_ids(grid_cols),
            }
        )
        tile = col("row").cast("long") * grid_cols + col("column")
        sides = [side.withColumn("tile", tile) for side in (queries, corpus)]
        n_true = (
            in_tiles(*sides, grid_cols * grid_rows, self._count_all, "n_links bigint")
            .agg(F.sum("n_links"))
            .first()[0]
        )
        n_found = (
            self.group(embeddings)
            .where(is_query)
            .distinct()
            .agg(F.sum("n_links"))
            .first()[0]
        )
        return n_found / n_true if n_true else 1.0

    def _search(self, vectors: DataFrame) -> DataFrame:
        index, splits, descriptors = self._described(vectors)
        postings = descriptors.select(
            "id", explode(index._lists_of(splits)).alias("group")
        )
        postings = postings.withColumns({"weight": lit(1), "settled": lit(False)})
        search = partial(index._search_tile, splits=splits)
        return compare_in_tiles(
            postings,
            vectors.join(descriptors, "id"),
            self.piece_rows,
            search,
            _LINKS_SCHEMA,
        )

    def _described(self, vectors: DataFrame) -> tuple[PivotIndex, int, DataFrame]:
        """Return an index calibrated to the target recall, its splits per posting list and the vector descriptors."""
        count = vectors.count()
        sample = (
            vectors.orderBy("id").limit(self.sample_rows).select("embedding").toArrow()
        )
        samples = {
            dimension: _normalize_embeddings(group["embedding"])
            for dimension, group in _group_by_dimension(sample)
        }
        centres = {
            dimension: unit_vectors.mean(axis=0)
            for dimension, unit_vectors in samples.items()
        }
        configs = (self._grown(factor) for factor in _GROWTH if not self.exact)
        index = next(
            (config for config in configs if config._reaches_recall(samples, count)),
            replace(self, exact=True),
        )
        n_pivots, splits = index._layout(count)
        n_partitions = block_count(
            count, 100 * self.piece_rows, parallelism(vectors.sparkSession)
        )
        encode = partial(index._describe, n_pivots=n_pivots, centres=centres)
        descriptors = (
            vectors.select("id", "embedding")
            .repartition(n_partitions, "id")
            .mapInArrow(encode, _DESCRIPTORS_SCHEMA)
        )
        return index, splits, materialize(descriptors)

    def _grown(self, factor: float) -> PivotIndex:
        depth = min(int(self.depth * factor), _MIN_PIVOTS - 1, self.max_pivots)
        return replace(self, depth=depth, posted=min(int(self.posted * factor), depth))

    def _layout(self, count: int) -> tuple[int, int]:
        """Return the number of pivots and the number of splits per posting list for ``count`` vectors."""
        n_lists = block_count(
            count * self.posted * (not self.exact), self.list_rows, _MIN_PIVOTS
        )
        n_pivots = min(n_lists, self.max_pivots)
        return n_pivots, (
            1
            if n_lists == n_pivots
            else min(block_count(n_lists * self.posted / 2, n_pivots), n_pivots)
        )

    def _pivots(self, dimension: int, n_pivots: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimension]).standard_normal(
            (dimension, n_pivots)
        )

    def _reaches_recall(self, samples: Mapping[int, np.ndarray], count: int) -> bool:
        rng, n_found = np.random.default_rng(self.seed), 0
        for dimension, unit_vectors in samples.items():
            centred, pivots = unit_vectors - unit_vectors.mean(axis=0), self._pivots(
                dimension, self._layout(count)[0]
            )
            neighbours = _worst_case_neighbours(
                centred, math.sqrt(2 - 2 * self.threshold), rng
            )
            sample_pivots, neighbour_pivots = (
                _nearest_pivots(side, pivots, self.depth)
                for side in (centred, neighbours)
            )
            shared = sample_pivots[:, :, None] == neighbour_pivots[:, None, :]
            n_shared_lists = shared[:, : self.posted, : self.posted].sum(axis=(1, 2))
            n_found += np.count_nonzero(
                (n_shared_lists >= 2) & (shared.sum(axis=(1, 2)) >= self.min_shared)
            )
        return n_found >= self.min_recall * sum(map(len, samples.values()))

    def _describe(
        self,
        batches: Iterator[pa.RecordBatch],
        n_pivots: int,
        centres: Mapping[int, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        pivots = np.empty((0, 0))
        for dimension, group in (
            item for batch in batches for item in _group_by_dimension(batch)
        ):
            if len(pivots) != dimension:
                pivots = self._pivots(dimension, n_pivots)
            nearest = _nearest_pivots(
                _normalize_embeddings(group["embedding"]) - centres.get(dimension, 0),
                pivots,
                self.depth,
            )
            offsets = np.arange(len(nearest) + 1, dtype=np.int32) * self.depth
            descriptors = pa.ListArray.from_arrays(
                offsets, nearest.astype(np.int32).ravel()
            )
            dimensions = np.full(len(nearest), dimension, dtype=np.int32)
            yield pa.record_batch(
                {"id": group["id"], "dimension": dimensions, "pivots": descriptors}
            )

    def _lists_of(self, splits: int) -> Column:
        """Return a vector's posting list keys, covering every possible pair of lowest shared pivots."""
        if self.exact:
            return array(struct("dimension"))
        indexed_pivots = sort_array(F.slice("pivots", 1, self.posted))

        def build_list_keys(pivot: Column, position: Column) -> Column:
            higher_pivots = F.slice(indexed_pivots, position + 2, self.posted)
            parts = array_distinct(
                transform(higher_pivots, lambda second_pivot: second_pivot % splits)
            )
            return transform(
                parts,
                lambda part: struct(
                    "dimension", pivot.alias("pivot"), part.alias("part")
                ),
            )

        return flatten(transform(indexed_pivots, build_list_keys))

    def _search_tile(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray, splits: int
    ) -> pa.Table:
        candidates = self._candidates(
            to_matrix(tile["pivots"]), left, right, tile["group"][0].as_py(), splits
        )
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        candidates = candidates[np.ix_(left_mask, right_mask)]
        unit_vectors = _normalize_embeddings(tile["embedding"])
        rows, columns = np.nonzero(
            candidates & (unit_vectors[left] @ unit_vectors[right].T >= self.threshold)
        )
        left, right = left[rows], right[columns]

        copies = numbers(tile["copies"])
        first_ids = numbers(tile["first_id"])
        size = tile.num_rows
        n_links = (
            np.bincount(left, copies[right], size)
            + np.bincount(right, copies[left], size)
        ).astype(np.int64)
        roots = first_ids[union_find(size, left, right)]
        links = pa.table(
            {
                "id": tile["id"],
                "first_id": first_ids,
                "other_id": roots,
                "n_links": n_links,
            }
        )
        return links.filter(n_links > 0)

    def _candidates(
        self,
        pivots: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        list_key: dict,
        splits: int,
    ) -> np.ndarray:
        """Flag pairs that share enough pivots and whose two lowest shared indexed pivots map to ``list_key``."""
        if self.exact:
            return np.less.outer(left, right) | (left[0] != right[0])
        pivot_ids, pivots = np.unique(pivots, return_inverse=True)
        inverted_index = np.zeros((len(pivot_ids), len(right)), dtype=bool)
        inverted_index[pivots[right, : self.posted].T, np.arange(len(right))] = True
        n_shared = np.zeros((len(left), len(right)), dtype=np.uint8)
        n_key_matches = np.zeros_like(n_shared)
        for pivot in np.sort(pivots[left, : self.posted]).T:
            is_shared = inverted_index[pivot]
            n_key_matches += (
                is_shared
                & (n_shared == 0)
                & (pivot_ids[pivot, None] == list_key["pivot"])
            )
            n_key_matches += (
                is_shared
                & (n_shared == 1)
                & (pivot_ids[pivot, None] % splits == list_key["part"])
            )
            n_shared += is_shared

        inverted_index[pivots[right].T, np.arange(len(right))] = True
        n_shared[:] = 0
        for pivot in pivots[left].T:
            n_shared += inverted_index[pivot]
        candidates = (n_key_matches == 2) & (n_shared >= self.min_shared)
        return np.triu(candidates, 1) if left[0] == right[0] else candidates

    def _count_all(self, queries: pa.Table, corpus: pa.Table) -> pa.Table:
        n_links, corpus = 0, dict(_group_by_dimension(corpus))
        for left, right in (
            (group, corpus[dim])
            for dim, group in _group_by_dimension(queries)
            if dim in corpus
        ):
            linked = (
                _normalize_embeddings(left["embedding"])
                @ _normalize_embeddings(right["embedding"]).T
                >= self.threshold
            )
            n_links += np.count_nonzero(
                linked & (numbers(left["vec_id"])[:, None] != numbers(right["vec_id"]))
            )
        return pa.table({"n_links": [n_links]})


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dimensions = numbers(pc.list_value_length(rows["embedding"]))
    return (
        (dimension, rows.filter(dimensions == dimension))
        for dimension in np.unique(dimensions).tolist()
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    return normalize_rows(to_matrix(embeddings))


def _worst_case_neighbours(
    centred: np.ndarray, distance: float, rng: np.random.Generator
) -> np.ndarray:
    """Return, for each vector, the direction of a point within ``distance`` at the widest angle about the centre."""
    norms = np.linalg.norm(centred, axis=1, keepdims=True).clip(_TINY)
    noise = rng.standard_normal(centred.shape)
    radial = centred / norms
    sine = np.minimum(distance / norms, 1)
    orthogonal = noise - radial * (noise * radial).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(_TINY)
    return np.where(
        sine < 1, np.sqrt(1 - sine**2) * radial + sine * orthogonal, orthogonal - radial
    )


def _nearest_pivots(centred: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    descriptors = []
    for block in np.array_split(
        centred, block_count(len(centred) * pivots.shape[1], _BLOCK_PRODUCTS)
    ):
        similarities = block @ pivots
        nearest = np.argpartition(similarities, -depth, axis=1)[:, -depth:]
        descriptors.append(
            np.take_along_axis(
                nearest, np.argsort(-np.take_along_axis(similarities, nearest, 1)), 1
            )
        )
    return np.concatenate(descriptors)
