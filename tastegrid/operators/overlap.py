"""Exact user-user or movie-movie comparison over shared entries of the rating matrix.

A naive self-join would shuffle one record per pair of ratings of the same movie or user. Instead, matrix
rows are hash-partitioned into blocks of bounded size, and each block's entries are grouped into one posting
list per column. Joining the posting lists on the column sends each pair of blocks (a *tile*) only the columns
that both use. Each task then aggregates its tile's products and emits only the requested output.

Tiling is only worthwhile while a posting list holds several entries. If the number of blocks is large relative
to the column sizes, the entries are joined and aggregated in the JVM instead (see ``overlap_join``).

When there are few blocks, they share most of their columns and are sent whole (see ``kernels.bundles``). If top-k
lists or totals span several tiles, the probe rows are processed in *batches*. Each batch's partial results are merged
and materialized before the next starts, so only one batch's shuffle files are on disk at a time. The candidates are
bundled once and reused. The size of the partial lists is only known once the tiles run, so without threshold pruning
the first batch is small and later batches are sized from the number of list items observed so far.

Skewed keys are handled separately, without affecting the result:

* A *popular* column has a cost quadratic in its size. For top-k cosine similarity, a tile scans it only while
  its rows can still beat the k-th best score (see ``kernels.thresholds``). The candidate blocks are searched in
  rounds of increasing size, each starting from the thresholds found so far. A minimum cosine for pairs prunes
  in the same way. For a measure that needs two shared entries, each row's most popular column is skipped when
  generating pairs (see ``kernels.overlap``).
* A *hub* is one of the few columns that link a large share of all row pairs. For the join and for mean
  differences, hub values are attached to each row instead, and added to the pairs generated by other columns.
  Pairs that share only hubs can reach a top-k list only if they include one of a few top candidates, and their
  mean differences can be summed without enumerating them.
* A *heavy* row has too many entries to share a block. It gets its own, and a tile receives only the part that
  the other block needs. Pairs of heavy rows are compared by the join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import pyarrow as pa
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tastegrid.axes import Axis
from tastegrid.functions.hashing import assign_block
from tastegrid.functions.measures import Cosine, MeanDifference, Measure
from tastegrid.functions.scores import RANK_RESOLUTION
from tastegrid.kernels import bundles, thresholds
from tastegrid.kernels import overlap as kernel
from tastegrid.kernels.entries import hub_field_name
from tastegrid.operators.joins import (
    lookup_join,
    repartition_by_block,
    skew_join,
    union_all,
)
from tastegrid.operators.ordering import (
    HEAP_ROWS,
    merge_lists,
    merge_ranked_lists,
    top_per_group,
)
from tastegrid.operators.overlap_join import OverlapJoin
from tastegrid.session import (
    Scratch,
    block_count,
    leaving_one_table,
    materialize_as_table,
    parallelism,
    growing_block_ranges,
)

_PAIRS = "row bigint, other bigint, support bigint, score double"
_ROW_LISTS = "row bigint, depth int, lines array<struct<cost bigint, other bigint, score double, support bigint>>"
_COLUMN_LISTS = (
    "row bigint, column bigint, variant int, rated boolean, "
    "lines array<struct<cost bigint, other bigint, score double, value double>>"
)
_COLUMN_TOTALS = "row bigint, column bigint, score_sum double, score_count bigint"

# Optional probe columns that tell a tile what to compute.
_REQUESTS = {"wanted", "depth", "hubs_wanted", "bar_cost", "bar_other"}

# Capped because every batch replicates the candidates again.
_MAX_BATCHES = 64

# Every batch's output stays on disk until it is read. Similar rows have similar lists, so large pages compress well.
_LIST_FILES = {"compression": "zstd", "parquet.page.row.count.limit": str(1 << 17)}


@dataclass(frozen=True)
class Tiling:
    """Size limits and skew thresholds that bound the work per task."""

    #: Average number of entries per block. A task holds at most two blocks.
    block_cells: int = 5_000_000
    #: A row with more entries than this is heavy.
    heavy_row_cells: int = 1_000_000
    #: Number of candidates at which a column counts as popular within a tile.
    popular_cells: int = 400
    #: Minimum number of entries for the largest column to be treated as a hub.
    hub_cells: int = 2_000
    #: Factor by which the size threshold grows per extra hub, as each multiplies the top candidates by about this much.
    hub_growth: int = 10
    #: Maximum number of columns treated as hubs.
    max_hubs: int = 5
    #: Average number of products per tile.
    tile_products: int = 200_000_000
    #: With more candidate blocks than this, columns are replicated to their tiles by a skew join.
    fan_out: int = 8
    #: Minimum average number of products per shuffled record for tiling to be used.
    record_products: float = 8
    #: Maximum number of blocks per side for sending whole blocks to the tiles.
    whole_blocks: int = 24
    #: Probe entries per batch, and nearest-neighbour list items per batch.
    batch_cells: int = 8_000_000
    batch_lines: int = 25_000_000
    #: Items per batch across all partial per-entry lists, when there is no threshold search.
    batch_part_lines: int = 100_000_000
    #: Entries that a tile of full blocks compares at a time, on each side that can be sliced.
    slice_cells: int = bundles.SLICE_ENTRIES


@dataclass(frozen=True)
class _Output:
    """The output ``schema`` of a comparison, with its tile and join implementations.

    Cosines can also be computed by a threshold ``search``, as pairs or as lists of up to ``limit`` items.
    ``finish`` merges the partial results for a set of probe entries, and ``batches`` is the base batch count.
    ``both_sides`` lets a tile slice both inputs. It is used where merging is cheap: pairs need no merge,
    selected rows have few partial lists, and a threshold keeps per-entry lists short.
    ``lots`` is the maximum number of row hash buckets per batch; fewer are used if the output would be too large.
    """

    schema: str
    of_tile: Callable[[kernel.ProbeBatch], Iterator[dict]]
    of_join: Callable[[OverlapJoin], DataFrame]
    search: Callable[[thresholds.Tile], Iterator[dict]] | None = None
    limit: int | None = None
    finish: Callable[[DataFrame, DataFrame], DataFrame] = lambda partials, _: partials
    batches: int = 1
    both_sides: bool = False
    lots: int = 1


@dataclass(frozen=True)
class _Candidates:
    """The candidate ``entries`` and, if materialized, their ``bundles``."""

    entries: DataFrame
    bundles: DataFrame | None = None


class Overlap:
    """Compares the rows along one axis of a matrix using a given measure.

    ``cells`` needs one row per user and movie, with a finite ``value`` column, and is read several times.
    """

    def __init__(
        self,
        cells: DataFrame,
        axis: Axis,
        measure: Measure,
        value: str = "rating",
        tiling: Tiling = Tiling(),
    ):
        self._axis = axis
        self._measure = measure
        self._tiling = tiling
        self._cells = self._generic(cells, col(value).alias("value"))
        self._shape = _measure_shape(self._cells, tiling)
        self._hubs = self._choose_hubs()
        self._hub_values = [hub_field_name(index) for index in range(len(self._hubs))]
        self._effort = cells.sparkSession.sparkContext.accumulator(
            Counter(), AddingAccumulatorParam(Counter())
        )
        self._candidate_blocks = block_count(self._shape.cells, tiling.block_cells)
        self._parts_per_list = self._candidate_blocks + self._shape.heavy_rows

    @property
    def effort(self) -> Counter:
        """Accumulated tile metrics: entry ``visits``, ``products``, scored ``pairs`` and list items (``lines``)."""
        return self._effort.value.copy()

    def pairs(
        self,
        ascending: bool = False,
        min_score: float = -math.inf,
        probes: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``support`` and ``score`` of every row pair that meets the measure's minimum support.

        Includes both directions and self pairs, or with ``ascending`` only pairs whose first id is lower.
        ``probes``, a DataFrame of distinct ids, filters the first row of each pair. A measure with norms adds
        ``norm`` and ``other_norm``.
        """
        probe_rows = self._rows_in(probes)
        hub_depth = self._hub_depth(0) if self._measure.min_support > 1 else None
        # An all-pairs comparison is symmetric, so only one triangle of the tile grid is computed.
        one_triangle = ascending and probes is None
        filters = {"ascending": ascending, "min_score": min_score}
        output = _Output(
            (
                f"{_PAIRS}, norm double, other_norm double"
                if self._measure.with_norms
                else _PAIRS
            ),
            partial(kernel.list_pairs, **filters, one_triangle=one_triangle),
            partial(OverlapJoin.list_pairs, **filters),
            (
                partial(thresholds.list_pairs, **filters, one_triangle=one_triangle)
                if min_score > 0
                else None
            ),
            both_sides=self._candidate_blocks > 1,
        )
        entries = self._entries(probe_rows).withColumns(
            {"wanted": lit(False), "depth": lit(0)}
        )
        return self._named(
            self._compare(
                entries, self._rows, hub_depth, output, probes is not None, one_triangle
            )
        )

    def nearest(
        self,
        limit: int,
        probes: DataFrame | None = None,
        among: DataFrame | None = None,
        include_self: bool = False,
    ) -> DataFrame:
        """Return each row's top ``limit`` neighbours with a positive ``score``, with their ``rank`` and ``support``.

        ``probes`` and ``among`` are DataFrames of distinct ids that filter the probe rows and the candidate
        rows respectively. A ``top_n`` column in ``probes`` lowers the limit for individual rows.
        """
        probe_rows = self._rows_in(probes)
        candidate_rows = self._rows_in(among)
        depth = (
            least("top_n", lit(limit)) if "top_n" in probe_rows.columns else lit(limit)
        )
        entries = self._entries(probe_rows).withColumns(
            {"wanted": lit(False), "depth": depth}
        )

        both_sides = probes is not None and self._candidate_blocks > 1
        num_parts = self._parts_per_list * self._slices(both_sides)

        def merge_and_rank(lists: DataFrame, _: DataFrame) -> DataFrame:
            return (
                merge_ranked_lists(lists, num_parts, limit)
                .where("rank <= depth")
                .drop("depth", "cost")
            )

        output = _Output(
            _ROW_LISTS,
            partial(kernel.list_nearest, include_self=include_self),
            partial(OverlapJoin.list_nearest, limit=limit, include_self=include_self),
            partial(thresholds.list_nearest, include_self=include_self),
            limit,
            merge_and_rank,
            (
                self._batches(lines=min(self._shape.rows * limit, self._shape.products))
                if probes is None
                else 1
            ),
            both_sides,
        )
        return self._named(
            self._compare(
                entries,
                candidate_rows,
                self._hub_depth(limit),
                output,
                probes is not None,
            )
        )

    def nearest_in_column(
        self, targets: DataFrame, limit: int, positive_only: bool
    ) -> DataFrame:
        """For each distinct user-movie pair, return the top ``limit`` other rows that have a value in its column.

        On the user axis these are the movie's raters who are most similar to the user. Each record has the
        neighbour's ``value``, ``score`` and ``rank`` under one ``variant`` of the measure, and flags
        whether the pair itself is ``rated``. Unless ``positive_only``, rows without overlap qualify too.
        """
        lists = self.lists_in_column(targets, limit, positive_only)
        exploded = lists.select(*lists.drop("lines").columns, posexplode("lines"))
        return self._named(
            exploded.select("*", "col.*", (col("pos") + 1).alias("rank")).drop(
                "pos", "col", "cost"
            )
        )

    def lists_in_column(
        self,
        targets: DataFrame,
        limit: int,
        positive_only: bool,
        summary: Column | None = None,
    ) -> DataFrame:
        """Like :meth:`nearest_in_column`, but return each pair's neighbours in one ``lines`` array, best first.

        If given, the ``summary`` expression replaces the array before anything is materialized.
        """
        both_sides = not positive_only and self._candidate_blocks > 1

        def merge_partial_lists(lists: DataFrame, _: DataFrame) -> DataFrame:
            lists = merge_lists(
                lists, self._parts_per_list * self._slices(both_sides), limit
            )
            return (
                lists
                if summary is None
                else lists.select(*lists.drop("lines").columns, summary)
            )

        min_score = self._measure.zero if positive_only else -math.inf
        output = _Output(
            _COLUMN_LISTS,
            partial(kernel.list_nearest_in_column, limit=limit, min_score=min_score),
            partial(
                OverlapJoin.list_nearest_in_column, limit=limit, min_score=min_score
            ),
            (
                None
                if positive_only
                else partial(thresholds.list_nearest_in_column, limit=limit)
            ),
            limit,
            merge_partial_lists,
            self._batches(),
            both_sides,
            self._lots(limit) if positive_only else 1,
        )
        return self._named(
            self._compare(
                self._target_entries(targets),
                self._rows,
                self._hub_depth(limit),
                output,
            )
        )

    def totals_in_column(self, targets: DataFrame) -> DataFrame:
        """For each distinct user-movie pair, return the ``score_sum`` and ``score_count`` of the rows in its column.

        Only rows that overlap with the pair's own row are counted. Pairs whose user or movie has no cell are dropped.
        """
        prune_hubs = bool(self._hubs) and isinstance(self._measure, MeanDifference)

        def sum_partial_totals(totals: DataFrame, entries: DataFrame) -> DataFrame:
            if prune_hubs:
                totals = totals.union(self._totals_over_hubs(entries))
            if prune_hubs or self._parts_per_list > 1:
                sums = [
                    F.sum(name).alias(name) for name in ("score_sum", "score_count")
                ]
                totals = totals.groupBy("row", "column").agg(*sums)
            return totals

        output = _Output(
            _COLUMN_TOTALS,
            kernel.total_in_column,
            OverlapJoin.total_in_column,
            finish=sum_partial_totals,
            batches=self._batches(),
        )
        return self._named(
            self._compare(
                self._target_entries(targets),
                self._rows,
                0 if prune_hubs else None,
                output,
            )
        )

    # Tiled execution

    def _compare(
        self,
        probes: DataFrame,
        candidate_rows: DataFrame,
        hub_depth: int | None,
        output: _Output,
        probes_filtered: bool = False,
        one_triangle: bool = False,
    ) -> DataFrame:
        """Compare rows using tiles or the join. Hubs are pruned for top-``hub_depth`` lists; None disables pruning."""
        measure = self._measure
        hubs = [] if hub_depth is None else [hub.id for hub in self._hubs]
        searches = output.search is not None and isinstance(measure, Cosine)
        blocks = self._block_counts(
            probes if probes_filtered else None, hubs, one_triangle, searches
        )
        if not self._tiles_pay(probes if probes_filtered else None, hubs, *blocks):
            join = OverlapJoin(
                probes, self._trimmed(candidate_rows, hubs, hub_depth), measure, hubs
            )
            return output.finish(output.of_join(join), probes)

        hubs = hubs if isinstance(measure, MeanDifference) else []
        candidates = _Candidates(self._trimmed(candidate_rows, hubs, hub_depth))
        probe_blocks, candidate_blocks = blocks
        compare = partial(
            self._compare_tiles,
            hubs=hubs,
            output=output,
            searches=searches,
            one_triangle=one_triangle,
        )
        if (num_buckets := output.batches * output.lots) == 1:
            return compare(probes, candidates, blocks)

        spark = probes.sparkSession
        results = []
        write_options = _LIST_FILES if output.schema == _ROW_LISTS else {}
        blocks = (
            block_count(
                probe_blocks, output.batches, 2 * parallelism(spark) / candidate_blocks
            ),
            candidate_blocks,
        )
        with Scratch() as scratch:
            probes, candidates = scratch.store(probes), self._for_all_batches(
                candidates, blocks, hubs, scratch
            )
            for batch in self._runs_of_lots(num_buckets, output.lots):
                with leaving_one_table(spark) as materialize:
                    batch_probes = probes.where(
                        assign_block(num_buckets, lit("batch"), "row").between(
                            batch[0], batch[-1]
                        )
                    )
                    results.append(
                        materialize(
                            compare(batch_probes, candidates, blocks), **write_options
                        )
                    )
        return union_all(results)

    def _for_all_batches(
        self,
        candidates: _Candidates,
        blocks: tuple[int, int],
        hubs: list[int],
        scratch: Scratch,
    ) -> _Candidates:
        """Materialize the candidates in the format sent to the tiles, for reuse across batches."""
        if not self._travel_whole(*blocks):
            return _Candidates(scratch.store(candidates.entries))
        packed = _bundles(
            candidates.entries, "candidate", blocks[1], *self._fields(hubs)
        )
        return _Candidates(candidates.entries, scratch.store(packed))

    def _batches(self, lines: float = 0) -> int:
        """Return the batch count for all rows, given ``lines`` list items. A single block has no partial results."""
        if self._candidate_blocks == 1:
            return 1
        tiling = self._tiling
        cells = self._shape.cells * self._measure.variants
        return min(
            block_count(cells, tiling.batch_cells, at_least=lines / tiling.batch_lines),
            _MAX_BATCHES,
        )

    def _lots(self, limit: int) -> int:
        """Return the number of hash buckets per batch, assuming every partial per-entry list has ``limit`` items."""
        if self._candidate_blocks == 1:
            return 1
        max_items = (
            min(self._shape.cells * limit * self._parts_per_list, self._shape.products)
            * self._measure.variants
        )
        return min(
            block_count(max_items / self._batches(), self._tiling.batch_part_lines),
            _MAX_BATCHES // self._batches(),
        )

    def _runs_of_lots(self, num_buckets: int, longest: int) -> Iterator[range]:
        """Yield each batch's bucket range. Finish a batch before requesting the next, which is sized from its metrics."""
        processed = 0
        batch_size = 1
        initial_items = self.effort["lines"]
        while processed < num_buckets:
            yield range(
                processed, processed := min(processed + batch_size, num_buckets)
            )
            bucket_budget = (
                self._tiling.batch_part_lines
                * processed
                // max(self.effort["lines"] - initial_items, 1)
            )
            batch_size = max(min(bucket_budget, longest), 1)

    def _slices(self, both_sides: bool) -> int:
        """Estimate the number of partial lists a tile produces per key."""
        return (
            block_count(self._tiling.block_cells, self._tiling.slice_cells, at_least=2)
            if both_sides
            else 1
        )

    def _compare_tiles(
        self,
        probes: DataFrame,
        candidates: _Candidates,
        blocks: tuple[int, int],
        hubs: list[int],
        output: _Output,
        searches: bool,
        one_triangle: bool,
    ) -> DataFrame:
        measure, tile_fn = self._measure, output.of_tile

        def aggregate_tile(table: pa.Table, metrics: Counter) -> Iterator[dict]:
            return chain.from_iterable(
                map(tile_fn, kernel.Tile(table, measure, hubs, metrics).runs())
            )

        if searches and output.limit is not None:
            partials = self._search_in_waves(probes, candidates, *blocks, output)
        elif searches:
            tile_inputs = self._route(
                _with_top_k_thresholds(probes, None, 0),
                candidates,
                *blocks,
                one_triangle=one_triangle,
            )
            partials = self._search_tiles(tile_inputs, output)
        else:
            tile_inputs = self._route(
                probes, candidates, *blocks, hubs=hubs, one_triangle=one_triangle
            )
            partials = self._in_tiles(tile_inputs, aggregate_tile, output)
        if heavy_rows := self._shape.heavy_rows:
            heavy_join = OverlapJoin(
                probes.where("heavy"),
                candidates.entries.where("heavy"),
                measure,
                hubs,
                heavy_rows**2,
            )
            partials = partials.unionByName(output.of_join(heavy_join))
        return output.finish(partials, probes)

    def _search_in_waves(
        self,
        probes: DataFrame,
        candidates: _Candidates,
        probe_blocks: int,
        candidate_blocks: int,
        output: _Output,
    ) -> DataFrame:
        """Build partial top-k lists in rounds, pruning each round with the thresholds from all earlier rounds."""
        partials = None
        for block_range in growing_block_ranges(candidate_blocks):
            if partials is not None:
                num_parts = (block_range.start + self._shape.heavy_rows) * self._slices(
                    output.both_sides
                )
                partials = materialize_as_table(
                    merge_lists(partials, num_parts, output.limit)
                )
            with_thresholds = _with_top_k_thresholds(probes, partials, output.limit)
            blocks = max(
                probe_blocks, parallelism(probes.sparkSession) // len(block_range)
            )
            lists = self._search_tiles(
                self._route(
                    with_thresholds, candidates, blocks, candidate_blocks, block_range
                ),
                output,
            )
            partials = lists if partials is None else partials.unionByName(lists)
        return partials

    def _search_tiles(self, tile_inputs: DataFrame, output: _Output) -> DataFrame:
        popular_cells = self._tiling.popular_cells
        search_fn = output.search

        def search_tile(table: pa.Table, metrics: Counter) -> Iterator[dict]:
            return search_fn(thresholds.Tile(table, popular_cells, metrics))

        return self._in_tiles(tile_inputs, search_tile, output)

    def _in_tiles(
        self,
        tile_inputs: DataFrame,
        compare: Callable[[pa.Table, Counter], Iterator[dict]],
        output: _Output,
    ) -> DataFrame:
        metrics_accumulator = self._effort
        is_bundled = "bundle" in tile_inputs.columns
        slice_cells = self._tiling.slice_cells
        both_sides = output.both_sides

        def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Avoid keeping a reference to a table, so it is freed as soon as its tile has made a sorted copy.
            tables = map(pa.Table.from_batches, [batches])
            if is_bundled:
                tables = bundles.iter_shared_columns(
                    next(tables), slice_cells, both_sides
                )
            elif both_sides:
                tables = bundles.iter_tile_slices(next(tables), slice_cells)
            results = map(partial(compare, metrics=(metrics := Counter())), tables)
            for result in chain.from_iterable(results):
                metrics["lines"] += (
                    len(result["lines"].values) if "lines" in result else 0
                )
                yield pa.record_batch(result)
            metrics_accumulator.add(metrics)

        tile_keys = [
            "task",
            "probe_heavy",
            "probe_block",
            "candidate_heavy",
            "candidate_block",
        ]
        return tile_inputs.groupBy(*tile_keys).applyInArrow(compare_tile, output.schema)

    def _block_counts(
        self,
        probes: DataFrame | None,
        hubs: list[int],
        one_triangle: bool,
        searches: bool,
    ) -> tuple[int, int]:
        """Return the number of probe and candidate blocks. If ``probes`` is given, only its matrix columns count."""
        tiling, shape = self._tiling, self._shape
        probe_cells = candidate_cells = shape.cells
        products = shape.products - sum(hub.size**2 for hub in self._hubs[: len(hubs)])
        cores = parallelism(self._cells.sparkSession)
        if probes is not None and (
            self._candidate_blocks > 1 or products > cores * tiling.tile_products
        ):
            probe_cells, candidate_cells, products = self._column_totals(
                probes, hubs, "probes", "size", "products"
            )
        candidate_blocks = block_count(candidate_cells, tiling.block_cells)
        if searches:
            products = min(
                products, probe_cells * candidate_blocks * tiling.popular_cells
            )

        num_tiles = block_count(
            products, tiling.tile_products, at_least=cores * (1 + one_triangle)
        )
        if one_triangle:
            blocks_per_side = block_count(
                shape.cells, tiling.block_cells, at_least=math.sqrt(num_tiles)
            )
            return blocks_per_side, blocks_per_side
        return (
            block_count(
                probe_cells, tiling.block_cells, at_least=num_tiles / candidate_blocks
            ),
            candidate_blocks,
        )

    def _tiles_pay(
        self,
        probes: DataFrame | None,
        hubs: list[int],
        probe_blocks: int,
        candidate_blocks: int,
    ) -> bool:
        """Return whether tiling would shuffle far fewer records than a join would produce."""
        if self._candidate_blocks == 1:
            return True
        probe_lists = least("probes", lit(probe_blocks + self._shape.heavy_rows)).cast(
            "double"
        )
        candidate_lists = least("size", lit(candidate_blocks + self._shape.heavy_rows))
        products, records = self._column_totals(
            probes, hubs, "products", probe_lists * candidate_lists
        )
        return products >= self._tiling.record_products * records

    def _column_totals(
        self, probes: DataFrame | None, hubs: list[int], *exprs: str | Column
    ) -> Row:
        """Sum ``exprs`` over the probed columns. They may use the per-column ``probes``, ``size`` and ``products``."""
        stats = (
            self._cells.where(~col("column").isin(hubs))
            .groupBy("column")
            .agg(count("*").alias("size"))
        )
        if probes is None:
            stats = stats.withColumn("probes", col("size"))
        else:
            stats = (
                probes.groupBy("column")
                .agg(count("*").alias("probes"))
                .join(stats, "column", "left")
            )
        stats = stats.withColumn("products", col("probes").cast("double") * col("size"))
        return stats.agg(*[zeroifnull(F.sum(expr)) for expr in exprs]).first()

    def _route(
        self,
        probes: DataFrame,
        candidates: _Candidates,
        probe_blocks: int,
        candidate_blocks: int,
        block_range: range | None = None,
        hubs: Sequence[int] = (),
        one_triangle: bool = False,
    ) -> DataFrame:
        """Shuffle each tile's input to its partition, optionally only for the candidate blocks in ``block_range``.

        A tile's input is either the bundles of its two blocks or one record per column that they share.
        """
        fields = self._fields(hubs)
        fan_out = self._tiling.fan_out
        entries = candidates.entries
        probe_fields = (*fields, *sorted(_REQUESTS.intersection(probes.columns)))
        block_range, block = block_range or range(candidate_blocks), pmod(
            "candidate_block", candidate_blocks
        )
        if len(block_range) < candidate_blocks:
            entries = entries.where(
                pmod(_block(candidate_blocks), candidate_blocks).between(
                    block_range[0], block_range[-1]
                )
            )
        if self._travel_whole(probe_blocks, candidate_blocks):
            heavy_ids = [
                row for row in self._heavy_ids if row % candidate_blocks in block_range
            ]
            left = _replicate_to_blocks(
                _bundles(probes, "probe", probe_blocks, *probe_fields),
                "candidate",
                block_range,
                heavy_ids,
            )
            if candidates.bundles is None:
                right = _bundles(entries, "candidate", candidate_blocks, *fields)
            else:
                right = candidates.bundles.where(
                    block.between(block_range[0], block_range[-1])
                )
            tile_inputs = left.unionByName(
                _replicate_to_blocks(
                    right, "probe", range(probe_blocks), self._heavy_ids
                )
            )
        else:
            left = _build_posting_lists(probes, "probe", probe_blocks, *probe_fields)
            right = _build_posting_lists(
                entries, "candidate", candidate_blocks, *fields
            )
            if len(block_range) + self._shape.heavy_rows > fan_out:
                tile_inputs = skew_join(
                    left, right, "column", ("probe_block", "candidate_block"), fan_out
                )
            else:
                tile_inputs = left.join(right.hint("merge"), "column")
        tile_inputs = tile_inputs.where("NOT (probe_heavy AND candidate_heavy)")
        if one_triangle:
            tile_inputs = tile_inputs.where(
                "NOT probe_heavy AND (candidate_heavy OR probe_block <= candidate_block)"
            )
        partition_id = (
            pmod("probe_block", probe_blocks) * len(block_range)
            + block
            - block_range.start
        )
        return repartition_by_block(
            tile_inputs, partition_id, probe_blocks * len(block_range)
        )

    def _fields(self, hubs: Sequence[int]) -> tuple[str, ...]:
        """Return the fields a tile needs for every entry."""
        norm_cols = ["norm"] if self._measure.with_norms else []
        return "row", "value", "scale", *self._hub_values[: len(hubs)], *norm_cols

    def _travel_whole(self, probe_blocks: int, candidate_blocks: int) -> bool:
        """Return whether to send whole blocks: they must be few and fit in a task even with unused columns."""
        has_few_blocks = (
            candidate_blocks > 1
            and max(probe_blocks, candidate_blocks) <= self._tiling.whole_blocks
        )
        return (
            has_few_blocks
            and 2 * candidate_blocks > self._candidate_blocks
            and not self._shape.oversized_rows
        )

    # Hub columns

    def _choose_hubs(self) -> list[Row]:
        """Select the largest columns as hubs, if they are large enough and the measure can handle hub-only pairs.

        For any set of hubs, a cosine of positive values can be pruned to its top candidates and mean differences have
        a closed form. A measure that needs two shared entries can ignore the pairs of one hub, but not those of two.
        """
        tiling = self._tiling
        hubs = []
        has_closed_form = isinstance(self._measure, MeanDifference)
        for column in self._shape.fullest:
            is_positive_cosine = isinstance(self._measure, Cosine) and column.lowest > 0
            is_large = column.size >= tiling.hub_cells * tiling.hub_growth ** len(hubs)
            if not (
                is_large
                and (
                    is_positive_cosine
                    or has_closed_form
                    or len(hubs) + 1 < self._measure.min_support
                )
            ):
                break
            hubs.append(column)
        return hubs

    def _hub_depth(self, limit: int) -> int | None:
        """Return the hub pruning depth, or None. Pruning only helps if ``limit`` is well below the hub size."""
        if not self._hubs or isinstance(self._measure, MeanDifference):
            return None
        return (
            limit
            if self._measure.min_support > 1
            or limit < min(self._hubs[0].size / 2, HEAP_ROWS)
            else None
        )

    def _trimmed(
        self, candidate_rows: DataFrame, hubs: list[int], depth: int | None
    ) -> DataFrame:
        """Return the candidate entries, excluding hub entries that cannot add a row to a top-``depth`` list."""
        entries = self._entries(candidate_rows).where(~col("column").isin(hubs))
        if hubs and isinstance(self._measure, Cosine):
            return entries.unionByName(self._hub_leaders(candidate_rows, depth))
        return entries

    def _hub_leaders(self, candidate_rows: DataFrame, limit: int) -> DataFrame:
        """Return the hub entries of all rows that could reach a top-``limit`` list through hub columns alone.

        Among rows whose hub values have the same proportions, a hub-only pair's cosine increases with the row's hub
        weight. So keep the highest weights, and the lowest ids among those that may round to the same score. A probe
        that rated none of their hubs scores 0 with all of them, so keep the lowest ids overall too. One extra row
        allows for the self pair. Star ratings have few distinct proportions, so the result does not grow with the
        row count.
        """
        values = array(*self._hub_values)
        largest = array_max(values)
        smallest = array_min(values)
        proportions = array(*[col(name) / largest for name in self._hub_values])
        raters = candidate_rows.where(largest.isNotNull())
        raters = raters.withColumns(
            {"proportions": proportions, "weight": largest * col("scale")}
        )

        def take_top(
            rows: DataFrame, order: str | Column, *group_cols: str
        ) -> DataFrame:
            return top_per_group(
                rows, ["proportions", *group_cols], [order], limit + 1
            ).select(*raters.columns)

        cutoffs = (
            take_top(raters, desc("weight"))
            .groupBy("proportions")
            .agg(F.min("weight").alias("bar"))
        )
        tolerance = self._rows.agg(
            2
            / RANK_RESOLUTION
            / F.min(smallest * col("scale"))
            / F.min(smallest / largest)
        )
        eligible = lookup_join(raters, cutoffs, "proportions", "inner").where(
            col("weight") >= col("bar") - tolerance.scalar()
        )
        top_candidates = (
            take_top(eligible, "row", "weight")
            .union(take_top(raters, "row"))
            .select(*candidate_rows.columns)
            .distinct()
        )
        entries = explode(
            map_from_arrays(
                lit([hub.id for hub in self._hubs]).cast("array<bigint>"), values
            )
        )
        return top_candidates.select("*", entries.alias("column", "value")).where(
            isnotnull("value")
        )

    def _totals_over_hubs(self, entries: DataFrame) -> DataFrame:
        """Compute the totals for the target hub entries as if rows shared only hub columns.

        Rows are grouped by which hubs they have values in, giving only a few groups. The sum of a row's
        differences from all group members equals the group size times its difference from the group means.
        """
        means = [avg(name).alias(name) for name in self._hub_values]
        groups = self._rows.groupBy(*map(isnotnull, self._hub_values))
        groups = groups.agg(struct(count("*").alias("size"), *means).alias("group"))
        targets = entries.where(
            col("wanted") & col("column").isin([hub.id for hub in self._hubs])
        )
        targets = targets.withColumn(
            "groups", groups.agg(sort_array(collect_list("group"))).scalar()
        )

        group, column = col("group"), col("column")
        diffs = array_compact(
            array(*[col(name) - group[name] for name in self._hub_values])
        )
        mean_diff = try_divide(
            aggregate(diffs, lit(0.0), lambda acc, x: acc + x), F.size(diffs)
        )
        column_means = [
            when(column == hub.id, group[name])
            for hub, name in zip(self._hubs, self._hub_values)
        ]
        contributes = isnotnull(coalesce(*column_means)) & isnotnull(mean_diff)
        size = when(contributes, group["size"]).otherwise(0)
        return targets.withColumn("group", explode("groups")).select(
            "row", "column", zeroifnull(mean_diff) * size, size
        )

    # Rows and their entries

    @cached_property
    def _rows(self) -> DataFrame:
        """Per-row attributes that are joined onto every entry."""
        norm = sqrt(F.sum(col("value") ** 2))
        length = norm if self._measure.unit_length else lit(1.0)
        rows = self._cells.groupBy("row").agg(
            (count("*") > self._tiling.heavy_row_cells).alias("heavy"),
            try_divide(lit(1.0), length).alias("scale"),
            *([norm.alias("norm")] if self._measure.with_norms else []),
            *[
                F.max(when(col("column") == hub.id, col("value"))).alias(name)
                for hub, name in zip(self._hubs, self._hub_values)
            ],
        )
        return (
            materialize_as_table(rows) if self._hubs or self._shape.heavy_rows else rows
        )

    @cached_property
    def _heavy_ids(self) -> list[int]:
        return (
            [row for (row,) in self._rows.where("heavy").select("row").collect()]
            if self._shape.heavy_rows
            else []
        )

    def _rows_in(self, ids: DataFrame | None) -> DataFrame:
        return (
            self._rows
            if ids is None
            else self._rows.join(ids.withColumnRenamed(self._axis.key, "row"), "row")
        )

    def _entries(self, rows: DataFrame) -> DataFrame:
        return lookup_join(self._cells, rows, "row", "inner", at_most=self._shape.rows)

    def _target_entries(self, targets: DataFrame) -> DataFrame:
        """Return the entries of the rows that have a target, plus a null-valued entry for each unrated target."""
        target_cells = self._generic(targets, lit(True).alias("wanted"))
        hub_bits = [
            when(col("column") == hub.id, 1 << index)
            for index, hub in enumerate(self._hubs)
        ]
        target_rows = target_cells.groupBy("row").agg(
            bit_or(coalesce(*hub_bits, lit(0))).alias("hubs_wanted")
        )
        entries = (
            self._cells.unionByName(target_cells, allowMissingColumns=True)
            .groupBy("row", "column")
            .agg(F.max("value").alias("value"), (count("wanted") > 0).alias("wanted"))
        )
        return lookup_join(
            entries,
            self._rows.join(target_rows, "row"),
            "row",
            "inner",
            at_most=self._shape.rows,
        )

    def _generic(self, df: DataFrame, extra: Column) -> DataFrame:
        row = col(self._axis.key).cast("long")
        column = col(self._axis.across).cast("long")
        return df.select(row.alias("row"), column.alias("column"), extra)

    def _named(self, df: DataFrame) -> DataFrame:
        axis = self._axis
        return df.withColumnsRenamed(
            {"row": axis.key, "column": axis.across, "other": axis.other_key}
        )


def _measure_shape(cells: DataFrame, tiling: Tiling) -> Row:
    """Compute the statistics that determine how the matrix is partitioned, in a single pass."""
    grouped = cells.unpivot("value", ["row", "column"], "kind", "id").groupBy(
        "kind", "id"
    )
    size = col("size")
    is_column = col("kind") == "column"
    totals = {
        "rows": count_if(~is_column),
        "heavy_rows": count_if(~is_column & (size > tiling.heavy_row_cells)),
        "oversized_rows": count_if(~is_column & (size > tiling.block_cells)),
        "cells": F.sum(when(is_column, size)),
        "products": F.sum(when(is_column, size**2)),
    }

    def take_largest(columns: Column) -> Column:
        return F.slice(sort_array(columns, asc=False), 1, tiling.max_hubs).alias(
            "fullest"
        )

    hub_candidate = when(
        is_column & (size >= tiling.hub_cells), struct("size", "id", "lowest")
    )
    return (
        grouped.agg(count("*").alias("size"), F.min("value").alias("lowest"))
        .groupBy(spark_partition_id())
        .agg(
            *[total.alias(name) for name, total in totals.items()],
            take_largest(collect_list(hub_candidate)),
        )
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in totals],
            take_largest(flatten(collect_list("fullest"))),
        )
        .first()
    )


def _with_top_k_thresholds(
    probes: DataFrame, lists: DataFrame | None, limit: int
) -> DataFrame:
    """Add a threshold to each probe entry: the cost and id of the last item in its top-k list, if the list is full."""
    if lists is None:
        probes = probes.withColumn(
            "bar", lit(None).cast("struct<cost bigint, other bigint>")
        )
    else:
        join_keys = [name for name in ("row", "column") if name in lists.columns]
        kth_item = get(
            "lines", (col("depth") if "depth" in lists.columns else lit(limit)) - 1
        )
        probes = lookup_join(
            probes, lists.select(*join_keys, kth_item.alias("bar")), join_keys
        )
    cost = coalesce("bar.cost", lit(thresholds.NO_CUTOFF))
    return probes.withColumns(
        {"bar_cost": cost, "bar_other": zeroifnull("bar.other")}
    ).drop("bar")


def _build_posting_lists(
    entries: DataFrame, side: str, blocks: int, *fields: str
) -> DataFrame:
    """Group the entries into one posting list per block and column."""
    grouped = entries.groupBy(
        "column",
        col("heavy").alias(f"{side}_heavy"),
        _block(blocks).alias(f"{side}_block"),
    )
    return grouped.agg(collect_list(struct(*fields)).alias(f"{side}s"))


def _bundles(entries: DataFrame, side: str, blocks: int, *fields: str) -> DataFrame:
    """Pack each block's entries into a few compressed records."""
    block_entries = entries.select(
        "heavy", _block(blocks).alias("block"), "column", *fields
    )
    packed = block_entries.mapInArrow(bundles.bundle, bundles.BUNDLE_SCHEMA).withColumn(
        "is_probe", lit(side == "probe")
    )
    return packed.withColumnsRenamed(
        {"heavy": f"{side}_heavy", "block": f"{side}_block"}
    )


def _replicate_to_blocks(
    records: DataFrame, side: str, blocks: range, heavy_rows: list[int]
) -> DataFrame:
    """Replicate each record to all the given blocks and heavy rows of the opposite ``side``."""
    destinations = [
        *((False, block) for block in blocks),
        *((True, row) for row in heavy_rows),
    ]
    block_keys = [
        struct(lit(is_heavy), lit(block).cast("long"))
        for is_heavy, block in destinations
    ]
    return records.select(
        "*", inline(array(*block_keys)).alias(f"{side}_heavy", f"{side}_block")
    )


def _block(blocks: int) -> Column:
    """Return an entry's block id. Each heavy row gets its own block."""
    return when(col("heavy"), col("row")).otherwise(assign_block(blocks, "row"))
