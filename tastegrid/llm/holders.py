"""Search all earlier occurrences of the seeds that no known passage covers.

Every document containing a seed has an anchor to its first occurrence. Those positions are partitioned into cells,
and an anchor emits one *visit* row per cell it overlaps, so documents sharing a common line are compared once rather
than once per seed. Visits are selected from ids and positions alone: a seed counts only if it is among as many shared
seeds as a passage leaves intact. Context words are fetched only for the visits that match a probe.

A *probe* is a seed that contains an uncovered word or lies just inside a passage boundary. The latter is needed
because an overlapping passage may have no seed beyond that boundary.

A skewed cell with too many visits for one task is split into pieces that are compared pairwise. That work is
quadratic, but each piece is serialized and stored once, and only one batch's replicated pieces are on disk at a time.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastegrid.functions.hashing import assign_block, explode_block_ids
from tastegrid.kernels.arrow import numbers, pack_rows, unpack_rows
from tastegrid.kernels.segments import expand_ranges
from tastegrid.llm.kernels.chains import merge_on_diagonals
from tastegrid.llm.kernels.hashes import changes, mix64, runs
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.spans import Spans
from tastegrid.llm.kernels.surroundings import (
    SEEDS_PER_CELL,
    MIN_WORD_HASH,
    MAX_SLACK,
    CellSearch,
    ContextConstraints,
)
from tastegrid.llm.parcels import bucket_count, exchange
from tastegrid.llm.seeds import ANCHOR_COLUMNS
from tastegrid.llm.word_store import WordBucket, WordStore
from tastegrid.operators.joins import (
    MAX_TASKS,
    lookup_join,
    repartition_by_block,
    union_all,
)
from tastegrid.session import Scratch, block_count

# The visits of a skewed cell are split into pieces of this size. A tile is a pair of pieces.
SEEDS_PER_PIECE = 1 << 14

# Column 0 of a visit's context window is word ``origin`` of its document; its anchor spans columns ``low`` to ``high``.
# ``holds`` and ``probes`` are bitmasks over the cell's seeds. For covered probes, ``border`` is the boundary's column,
# negated for the start of a passage. In a run of one repeated word, a seed also represents the next ``slack`` seeds.
_VISIT_COLUMNS = (
    "cell",
    "doc_id",
    "origin",
    "low",
    "high",
    "holds",
    "probes",
    "border",
    "slack",
)
_VISITS_SCHEMA = ", ".join(f"{name} bigint" for name in _VISIT_COLUMNS)
_PIECES_SCHEMA = (
    "cell bigint, piece bigint, pieces bigint, n_bytes bigint, packed binary"
)
_MATCH_COLUMNS = (*ANCHOR_COLUMNS, "source_origin", "seed")
_MATCHES_SCHEMA = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
_COVERAGE_COLUMNS = ("doc_id", "start", "end", "has_prelude", "has_sequel")

# Small cells share a UDF call, which receives this many visits on average.
_VISITS_PER_CALL = 1 << 12
_MIN_WAVE_BYTES = 1 << 28


class HolderSearch:
    """Search the ``anchors`` of all seeds in ``words``. Results are valid for the lifetime of ``scratch``."""

    def __init__(
        self,
        words: WordStore,
        anchors: DataFrame,
        around: ContextConstraints,
        buckets: int,
        scratch: Scratch,
    ):
        self._words = words
        self._around = around
        self._buckets = buckets
        self._scratch = scratch
        first_occurrences = (
            anchors.where("doc_id != source_id")
            .groupBy("source_id", "y")
            .agg(F.max("length").alias("length"))
        )
        self._anchors = anchors.select(*ANCHOR_COLUMNS).union(
            first_occurrences.select("source_id", "source_id", "y", "y", "length")
        )

    def visits(self, passages: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Build the visits of all documents, or those in ``only``, deriving probes from the known ``passages``."""
        start = col("start")
        end = col("end")
        seed_words = self._around.seed_words
        coverage = passages.select(
            "doc_id",
            start + col("offset"),
            end + col("offset"),
            start >= seed_words,
            end + seed_words <= col("n_words"),
        )
        rows = self._anchors.unionByName(
            coverage.toDF(*_COVERAGE_COLUMNS), allowMissingColumns=True
        )
        buckets = self._buckets
        if only is not None:
            rows = rows.join(only.select("doc_id"), "doc_id", "left_semi")
            buckets = min(
                buckets,
                bucket_count(rows.sparkSession, only.agg(F.sum("n_words")).first()[0]),
            )
        rows = rows.withColumn("bucket", assign_block(buckets, "doc_id"))
        return self._scratch.store(
            exchange(
                rows, buckets, partial(_visits, around=self._around), _VISITS_SCHEMA
            )
        )

    def matches(
        self, visits: DataFrame, text_bytes: int, piece_seeds: int
    ) -> DataFrame:
        """For each probe, return an anchor to the earliest document that shares a passage containing it.

        Runs in batches, each of which shuffles about twice the size of the texts.
        """
        probes_by_cell = (
            visits.where("probes != 0")
            .groupBy("cell")
            .agg(bit_or("probes"), F.max("doc_id"))
        )
        candidates = lookup_join(
            visits, probes_by_cell.toDF("cell", "sought", "last"), "cell", "inner"
        )
        candidates = self._scratch.store(
            candidates.where("(holds & sought) != 0 AND doc_id <= last").select(
                *_VISIT_COLUMNS
            )
        )
        cell_sizes = candidates.groupBy("cell").agg(
            count("*").alias("size"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        cell_sizes = self._scratch.store(cell_sizes.where("shared").drop("shared"))
        size = col("size")
        n_pieces = ceil(col("size") / piece_seeds)
        skew_aggs = [
            F.sum(when(n_pieces > 1, metric))
            for metric in (size, size * n_pieces, n_pieces * (n_pieces + 1) / 2)
        ]
        totals = cell_sizes.agg(
            count("*"), *map(zeroifnull, [F.sum(size), *skew_aggs])
        ).first()
        n_cells, n_visits, n_skewed, n_copies, n_tiles = totals
        candidates = lookup_join(
            candidates, cell_sizes, "cell", "inner", n_cells
        ).withColumn("pieces", n_pieces)
        candidates = candidates.withColumn(
            "piece", assign_block(col("pieces"), "doc_id", "origin").cast("long")
        )

        batch_size = max(2 * text_bytes, _MIN_WAVE_BYTES) / (4 * self._around.width)
        search = partial(_search_cells, around=self._around)
        match_dfs = self._in_calls(
            candidates.where("pieces = 1"),
            n_visits - n_skewed,
            batch_size,
            search,
            _MATCHES_SCHEMA,
        )
        if n_skewed:
            piece_dfs = self._in_calls(
                candidates.where("pieces > 1"),
                n_skewed,
                batch_size,
                _serialize_piece,
                _PIECES_SCHEMA,
            )
            n_batches = block_count(n_copies, batch_size)
            n_tasks = min(
                block_count(n_tiles, n_batches),
                _task_count(visits, n_copies / n_batches),
            )
            match_dfs += self._in_tiles(union_all(piece_dfs), n_batches, n_tasks)
            self._scratch.release(*piece_dfs)
        earliest = min_by(
            struct(*ANCHOR_COLUMNS), struct("source_id", "source_origin")
        ).alias("earliest")
        return self._scratch.store(
            union_all(match_dfs)
            .groupBy("doc_id", "seed")
            .agg(earliest)
            .select("earliest.*")
        )

    def _in_calls(
        self,
        visits: DataFrame,
        n_visits: int,
        batch_size: float,
        func: Callable,
        schema: str,
    ) -> list[DataFrame]:
        """Fetch context words and apply ``func``, keeping each piece within one call. Store each batch's result."""
        n_batches = block_count(n_visits, batch_size)
        width = self._around.width
        n_tasks = _task_count(visits, n_visits / n_batches)
        piece_hash = xxhash64("cell", "piece")
        is_large = (col("pieces") > 1) | (col("size") > _VISITS_PER_CALL // 2)
        group_key = when(is_large, piece_hash).otherwise(
            pmod(piece_hash, lit(4 * n_tasks))
        )
        visits = visits.select(
            *_VISIT_COLUMNS, "piece", "pieces", group_key.alias("call")
        )
        context_schema = ", ".join(
            [*(f"{name} bigint" for name in visits.columns), "words binary"]
        )

        def process_batch(batch_id: int) -> DataFrame:
            batch = visits.where(
                assign_block(n_batches, lit("wave"), "cell", "piece") == batch_id
            )
            rows = self._words.serve(
                batch, partial(_add_context_words, width=width), context_schema
            )
            grouped = repartition_by_block(
                rows, pmod("call", n_tasks), n_tasks
            ).groupBy("task", "call")
            return grouped.applyInArrow(lambda rows: func(rows), schema)

        return [
            self._scratch.store(process_batch(batch_id))
            for batch_id in range(n_batches)
        ]

    def _in_tiles(
        self, pieces: DataFrame, n_batches: int, n_tasks: int
    ) -> list[DataFrame]:
        """Compare each cell's stored pieces pairwise. Consecutive tile ids distribute a cell's work evenly."""
        around = self._around
        low = least("piece", "partner")
        high = greatest("piece", "partner")
        tile_id = shiftrightunsigned("cell", 2) + shiftright(high * (high + 1), 1) + low
        replicated = pieces.withColumn(
            "partner", explode_block_ids(col("pieces"))
        ).withColumn("tile", tile_id)

        def process_batch(batch_id: int) -> DataFrame:
            batch = replicated.where(col("tile") % n_batches == batch_id)
            tile_index = expr(f"tile DIV {n_batches}")
            tiles = repartition_by_block(batch, tile_index % n_tasks, n_tasks).groupBy(
                "task", "cell", "tile"
            )
            return tiles.applyInArrow(
                lambda tile: _search_tile(tile, around), _MATCHES_SCHEMA
            )

        return [
            self._scratch.store(process_batch(batch_id))
            for batch_id in range(n_batches)
        ]


def _task_count(visits: DataFrame, n_visits: float) -> int:
    return min(
        bucket_count(visits.sparkSession, n_visits, 4 * _VISITS_PER_CALL), MAX_TASKS
    )


def _visits(rows: pa.Table, around: ContextConstraints) -> pa.Table:
    """Build the visits for a bucket of documents from their anchors and covered ranges."""
    doc_ids = np.unique(numbers(rows["doc_id"]))
    anchors = Records.of(
        rows.filter(rows["source_id"].is_valid()).select(ANCHOR_COLUMNS)
    )
    anchors.length = anchors.length - around.seed_words + 1
    anchors = merge_on_diagonals(anchors)
    anchors.place = (np.searchsorted(doc_ids, anchors.doc_id) << 32) + anchors.x
    anchors = anchors[np.argsort(anchors.place)]
    seeds = Records(anchor=np.repeat(np.arange(len(anchors.x)), anchors.length))
    seeds.place = expand_ranges(anchors.place, anchors.length)
    seeds = seeds[around.are_dense(seeds.place)]

    coverage = Records.of(
        rows.filter(rows["source_id"].is_null()).select(_COVERAGE_COLUMNS)
    )
    is_probe, side, boundary = _probes(
        seeds.place, np.searchsorted(doc_ids, coverage.doc_id), coverage, around
    )
    cells, seeds.bit = np.divmod(
        seeds.place + (anchors.y - anchors.place)[seeds.anchor], SEEDS_PER_CELL
    )
    seeds.cell = mix64(anchors.source_id).view(np.int64)[seeds.anchor] ^ cells
    seeds.probe = is_probe & (anchors.doc_id != anchors.source_id)[seeds.anchor]
    seeds.border = (
        seeds.probe * side * (boundary - seeds.place + seeds.bit + around.reach)
    )

    indices = np.arange(len(cells))
    is_singleton = anchors.length[seeds.anchor] == 1
    seed_runs = runs(
        seeds.cell,
        seeds.bit,
        seeds.place - indices,
        is_singleton,
        seeds.probe,
        seeds.probe * side,
    )
    selected = np.flatnonzero(
        ~is_singleton | ((indices - np.repeat(*seed_runs)) % (MAX_SLACK + 1) == 0)
    )
    return _build_cell_visits(
        Records(
            **vars(seeds[selected]), slack=np.diff(selected, append=len(cells)) - 1
        ),
        anchors,
        around,
    )


def _build_cell_visits(
    seeds: Records, anchors: Records, around: ContextConstraints
) -> pa.Table:
    """Build one visit per anchor and cell, repeated for each run of probes with the same boundary."""
    is_visit_start = changes(seeds.anchor, seeds.cell)
    run_starts = np.flatnonzero(is_visit_start | changes(seeds.probe, seeds.border))
    visit_ids = np.cumsum(is_visit_start)[run_starts] - 1
    first_seeds = seeds[run_starts]
    run_anchors = anchors[seeds.anchor[run_starts]]
    seed_masks, has_probe = (
        np.bitwise_or.reduceat(bits, np.flatnonzero(is_visit_start))[visit_ids]
        for bits in (1 << seeds.bit, seeds.probe)
    )
    low = around.reach + first_seeds.bit + run_anchors.place - first_seeds.place
    visits = Records(
        cell=mix64(first_seeds.cell).view(np.int64),
        doc_id=run_anchors.doc_id,
        origin=run_anchors.x - low,
        low=low.clip(0),
        high=(
            low + run_anchors.length + first_seeds.slack + around.seed_words - 1
        ).clip(max=around.width),
        holds=seed_masks,
        probes=np.bitwise_or.reduceat(seeds.probe << seeds.bit, run_starts),
        border=first_seeds.border,
        slack=first_seeds.slack,
    )
    return pa.table(vars(visits[first_seeds.probe | ~has_probe]))


def _probes(
    positions: np.ndarray,
    doc_indices: np.ndarray,
    coverage: Records,
    around: ContextConstraints,
) -> tuple[np.ndarray, ...]:
    """Return each seed's probe flag, boundary side (-1 for start, 1 for end, 0 for none) and boundary position."""
    spans = Spans(doc_indices, coverage.start, coverage.end).union()
    starts, ends = (
        np.append(-1, (spans.rows << 32) + bound)
        for bound in (spans.starts, spans.ends)
    )
    has_prefix = np.isin(
        starts, ((doc_indices << 32) + coverage.start)[coverage.has_prelude]
    )
    has_suffix = np.isin(
        ends, ((doc_indices << 32) + coverage.end)[coverage.has_sequel]
    )
    span_indices = np.searchsorted(starts, positions, "right") - 1
    start_distance = positions - starts[span_indices]
    end_distance = ends[span_indices] - around.seed_words - positions
    at_end = has_suffix[span_indices] & (end_distance <= around.border_depth)
    at_start = (
        has_prefix[span_indices]
        & (start_distance <= around.border_depth)
        & ~(at_end & (end_distance < start_distance))
    )
    side = np.where(at_start, -1, at_end) * (end_distance >= 0)
    return (
        (end_distance < 0) | (side != 0),
        side,
        np.where(at_start, starts[span_indices], ends[span_indices]),
    )


def _add_context_words(shelf: WordBucket, visits: pa.Table, width: int) -> pa.Table:
    """Append a ``words`` column with the word hashes of each visit's context window."""
    origins = numbers(visits["origin"])
    matched, text_indices = shelf.locate(
        numbers(visits["doc_id"]), origins + numbers(visits["low"])
    )
    if not len(matched):
        return pa.table({})
    starts = origins[matched] - shelf.offset[text_indices]
    columns = np.arange(width)
    windows = []
    padded_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(shelf.hashes.clip(MIN_WORD_HASH), width), width
    )
    for batch in (
        slice(low, low + _VISITS_PER_CALL)
        for low in range(0, len(matched), _VISITS_PER_CALL)
    ):
        in_bounds = (columns >= -starts[batch, None]) & (
            columns < (shelf.counts[text_indices[batch]] - starts[batch])[:, None]
        )
        windows.append(
            pack_rows(
                padded_windows[
                    shelf.starts[text_indices[batch]] + starts[batch] + width
                ]
                * in_bounds
            )
        )
    return visits.take(matched).append_column("words", pa.chunked_array(windows))


def _serialize_piece(piece: pa.Table) -> pa.Table:
    """Serialize a piece to one record. Words are dictionary-encoded, so common words' high bytes compress well."""
    encoded = pa.array(
        unpack_rows(piece["words"], np.uint32).ravel()
    ).dictionary_encode()
    buffer = io.BytesIO()
    byte_planes = np.ascontiguousarray(
        numbers(encoded.indices).view(np.uint8).reshape(len(encoded), -1).T
    )
    visits = np.array([numbers(piece[name]) for name in _VISIT_COLUMNS])
    np.savez(
        buffer,
        visits=visits,
        vocabulary=numbers(encoded.dictionary),
        planes=byte_planes,
    )
    payload = buffer.getvalue()
    key_columns = {name: piece[name][:1] for name in ("cell", "piece", "pieces")}
    return pa.table(
        {
            **key_columns,
            "n_bytes": [len(payload)],
            "packed": [pa.compress(payload, "zstd", asbytes=True)],
        }
    )


def _deserialize_piece(record: dict) -> tuple[Records, np.ndarray]:
    """Deserialize a piece into its visits, tagged with the ``partner`` piece, and their context words."""
    arrays = np.load(
        io.BytesIO(
            pa.decompress(record["packed"], record["n_bytes"], "zstd", asbytes=True)
        )
    )
    visits = Records(**dict(zip(_VISIT_COLUMNS, arrays["visits"])))
    visits.piece, visits.partner = (
        np.full(len(visits.cell), record[name]) for name in ("piece", "partner")
    )
    codes = np.stack(list(arrays["planes"]), axis=1).view(np.int32)
    return visits, arrays["vocabulary"][codes.reshape(len(visits.cell), -1)]


def _search_cells(call: pa.Table, around: ContextConstraints) -> pa.Table:
    visits = Records.of(call.select([*_VISIT_COLUMNS, "piece"]))
    visits.partner = visits.piece
    return _search(visits, unpack_rows(call["words"], np.uint32), around)


def _search_tile(tile: pa.Table, around: ContextConstraints) -> pa.Table:
    visits, words = zip(*map(_deserialize_piece, tile.to_pylist()))
    visits = Records.concatenate(list(visits))
    words = np.concatenate(words)
    return _search(visits, words, around)


def _search(visits: Records, words: np.ndarray, around: ContextConstraints) -> pa.Table:
    """Return a row for each probe with a source among the visits. In a two-piece tile, each piece probes the other."""
    visits.row = np.arange(len(words))
    visits = visits[np.lexsort((visits.low, visits.origin, visits.doc_id, visits.cell))]
    matches = []
    search = CellSearch(around, visits, words)
    for piece in np.unique(visits.piece):
        for probe_index, source_index, run, seeds in search.sources(
            visits.piece == piece, visits.partner == piece
        ):
            doc_ids, (x, y) = (
                visits.doc_id[[probe_index, source_index]].tolist(),
                visits.origin[[probe_index, source_index]].tolist(),
            )
            matches += [
                (*doc_ids, x + run.x, y + run.y, run.length, y, x + seed)
                for seed in seeds
            ]
    return pa.table(
        dict(
            zip(
                _MATCH_COLUMNS,
                np.array(matches, dtype=np.int64).reshape(-1, len(_MATCH_COLUMNS)).T,
            )
        )
    )
