"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are normalised, hashed and broadcast. Each task hashes every window of its
documents, looks it up, and verifies each hit word by word, so the corpus is read once and not shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
consecutive words of an item; a shorter item is a single window, and an item without words has no windows.

Edge cases: null text has no words. Every input row is checked on its own text, regardless of its id. Items
that share an id count as one item; an item with a null id still matches words but is omitted from ``item_ids``.
Very long texts and items are scanned in full, and empty ones have no windows. An empty benchmark matches nothing,
and an empty corpus returns no rows. ``decontaminate`` preserves all other columns, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
)

from tastegrid.kernels.arrow import to_contiguous_array
from tastegrid.kernels.segments import expand_ranges
from tastegrid.llm.columns import (
    join_decisions,
    broadcast,
    remove_spans,
    apply_text_kernel,
    unique_column_name,
)
from tastegrid.llm.kernels.hashes import GOLDEN_RATIO_64, hash_to_range, changes
from tastegrid.llm.kernels.spans import SPANS_TYPE, Spans
from tastegrid.llm.kernels.texts import ALPHANUMERIC, Texts, Words, lengths_to_offsets
from tastegrid.operators.joins import union_all
from tastegrid.operators.ordering import with_preceding_total
from tastegrid.session import materialize_as_table

WINDOW_WORDS = 10

# Target size of the benchmark text in one broadcast. A larger benchmark is processed shard by shard.
SHARD_BYTES = 16 << 20

_ITEM_OVERHEAD_BYTES = 32
_PREFILTER_SLOTS_PER_WINDOW = 32
_HITS_SCHEMA = f"n_words bigint, n_hit bigint, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find overlaps between each document's ``text`` and the benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), the matched
    ``word_spans``, the same ``spans`` in bytes, and the sorted ``item_ids`` of the matching items, as strings.
    """
    marked, hits_col = _with_hits(
        docs.select("doc_id", "text"), benchmark, window, shard_bytes
    )
    return marked.select("doc_id", f"{hits_col}.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the contaminated ``"documents"`` or only the matched ``"spans"``, preserving all columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    marked, hits_col = _with_hits(docs, benchmark, window, shard_bytes)
    if remove == "documents":
        return marked.where(col(hits_col)["n_hit"] == 0).drop(hits_col)
    return remove_spans(marked.withColumn(hits_col, col(hits_col)["spans"]), hits_col)


@dataclass(frozen=True)
class WindowSet:
    """Index of the distinct windows in a set of benchmark items, sorted by hash.

    Window ``i`` is ``widths[i]`` words starting at word ``firsts[i]``, and the items that contain it are
    ``items[item_offsets[i]:item_offsets[i + 1]]``. ``screen`` is a prefilter that rejects most non-matching
    hashes with a single lookup.
    """

    words: Words
    hashes: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    distinct_widths: frozenset[int]
    items: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array
    screen: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> WindowSet:
        """Build the index from a table of ``item_id`` and ``text``."""
        words = Words.of(Texts.of(items["text"]), ALPHANUMERIC)
        rows = words.rows()
        widths = np.minimum(words.counts, window)[rows]
        hashes = np.zeros(len(rows), dtype=np.uint64)
        for width, window_hashes in _rolling_hashes(words, window):
            np.copyto(
                hashes[: len(window_hashes)],
                window_hashes,
                where=widths[: len(window_hashes)] == width,
            )
        starts = np.flatnonzero(words.remaining() >= widths)
        starts = starts[np.argsort(hashes[starts], kind="stable")]

        is_new = changes(hashes[starts], widths[starts])
        repeats = np.flatnonzero(~is_new)
        is_new[repeats] = ~_windows_equal(
            words, starts[repeats], words, starts[repeats - 1], widths[starts[repeats]]
        )
        distinct = starts[is_new]
        prefilter = np.zeros(
            _PREFILTER_SLOTS_PER_WINDOW * len(distinct) + 1, dtype=bool
        )
        prefilter[hash_to_range(hashes[distinct], len(prefilter))] = True
        return cls(
            words=words,
            hashes=hashes[distinct],
            firsts=distinct,
            widths=widths[distinct],
            distinct_widths=frozenset(np.unique(widths).tolist()),
            items=rows[starts],
            item_offsets=np.append(np.flatnonzero(is_new), len(starts)),
            item_ids=to_contiguous_array(items["item_id"]),
            screen=prefilter,
        )

    def find(self, words: Words) -> tuple[Spans, np.ndarray]:
        """Return the word span and window index of every verified match."""
        starts = [np.empty(0, dtype=np.int64)]
        windows = [np.empty(0, dtype=np.int64)]
        for width, window_hashes in _rolling_hashes(
            words, max(self.distinct_widths, default=0)
        ):
            if width in self.distinct_widths:
                positions = np.flatnonzero(
                    self.screen[hash_to_range(window_hashes, len(self.screen))]
                )
                low, high = (
                    np.searchsorted(self.hashes, window_hashes[positions], side)
                    for side in ("left", "right")
                )
                candidates = expand_ranges(low, high - low)
                is_same_width = self.widths[candidates] == width
                starts.append(np.repeat(positions, high - low)[is_same_width])
                windows.append(candidates[is_same_width])
        starts = np.concatenate(starts)
        windows = np.concatenate(windows)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        widths = self.widths[windows]
        is_hit = starts + widths <= words.offsets[rows + 1]
        is_hit[is_hit] = _windows_equal(
            words,
            starts[is_hit],
            self.words,
            self.firsts[windows[is_hit]],
            widths[is_hit],
        )
        span_starts = starts[is_hit] - words.offsets[rows[is_hit]]
        return (
            Spans(rows[is_hit], span_starts, span_starts + widths[is_hit]),
            windows[is_hit],
        )

    def items_of(self, rows: np.ndarray, windows: np.ndarray, n_texts: int) -> pa.Array:
        """Return, for each text, the ids of the items that contain any of its matched windows."""
        rows, windows = np.divmod(np.unique(rows << 32 | windows), 1 << 32)
        counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        items = self.items[expand_ranges(self.item_offsets[windows], counts)]
        rows, items = np.divmod(
            np.unique(np.repeat(rows, counts) << 32 | items), 1 << 32
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=n_texts)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, self.item_ids.take(items))


def _rolling_hashes(words: Words, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``max_width``, with the hash of the window of that width starting at each word."""
    word_hashes = window_hashes = words.hashes()
    for width in range(1, max_width + 1):
        yield width, window_hashes
        window_hashes = window_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[width:]


def _windows_equal(
    words: Words,
    starts: np.ndarray,
    other: Words,
    other_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(starts), dtype=bool)
    for offset in range(widths.max(initial=0)):
        pending = np.flatnonzero(is_equal & (widths > offset))
        is_equal[pending] = words.equal(
            starts[pending] + offset, other, other_starts[pending] + offset
        )
    return is_equal


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of hits, and return the DataFrame and that column's name.

    Hits from all but the last shard are materialised as tables and joined back on the text digest.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    *earlier_shards, last_shard = _split_into_shards(benchmark, shard_bytes)
    hits_col = unique_column_name(docs, "hits")
    word_spans = array().cast(SPANS_TYPE)
    item_ids = array().cast("array<string>")
    if earlier_shards:
        digest, tables = sha2("text", 256), []
        for shard in earlier_shards:
            shard_hits = docs.select(
                digest.alias("key"),
                inline(array(_find_shard_hits(shard, window, word_spans))),
            )
            tables.append(
                materialize_as_table(
                    shard_hits.where(col("n_hit") > 0).dropDuplicates(["key"])
                )
            )
        merged = [
            flatten(collect_list(field)).alias(field)
            for field in ("word_spans", "item_ids")
        ]
        docs, hits_col = join_decisions(
            docs,
            digest,
            union_all(tables).groupBy("key").agg(struct(*merged).alias("decision")),
        )
        word_spans = col(hits_col)["word_spans"]
        item_ids = coalesce(col(hits_col)["item_ids"], item_ids)
    hits = _find_shard_hits(last_shard, window, word_spans)
    non_null_ids = array_except(
        concat(hits["item_ids"], item_ids), array(lit(None).cast("string"))
    )
    return (
        docs.withColumn(hits_col, hits.withField("item_ids", sort_array(non_null_ids))),
        hits_col,
    )


def _split_into_shards(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed ``shard_bytes`` by at most one item."""
    items = benchmark.where(isnotnull("text")).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    items = items.withColumn("size", length("text").cast("long") + _ITEM_OVERHEAD_BYTES)
    total = items.agg(F.sum("size")).first()[0] or 0
    if total <= shard_bytes:
        return [items]
    items = with_preceding_total(items, ["item_id"], "size", "before")
    return [
        items.where(col("before").between(low, low + shard_bytes - 1))
        for low in range(0, total, shard_bytes)
    ]


def _find_shard_hits(items: DataFrame, window: int, known_spans: Column) -> Column:
    """Match ``text`` against one shard. The resulting spans and counts include the word spans in ``known_spans``."""
    broadcast_index = broadcast(
        items.sparkSession, WindowSet.of(items.toArrow(), window)
    )

    def scan(texts: Texts, known_span_lists: pa.Array) -> dict:
        words = Words.of(texts, ALPHANUMERIC)
        occurrences, windows = broadcast_index.value.find(words)
        spans = occurrences.union(Spans.of(known_span_lists))
        return {
            "n_words": words.counts,
            "n_hit": spans.covered(len(texts)),
            "word_spans": spans.to_arrow(len(texts)),
            "spans": spans.in_bytes(texts, words).to_arrow(len(texts)),
            "item_ids": broadcast_index.value.items_of(
                occurrences.rows, windows, len(texts)
            ),
        }

    return apply_text_kernel(scan, _HITS_SCHEMA, "text", known_spans)
