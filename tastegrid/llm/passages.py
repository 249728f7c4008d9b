"""Fuzzy substring deduplication by seeding, collinear chaining and alignment.

1. Every word n-gram is a seed. Seeds are short enough that ``min_identity`` guarantees exact matches in any passage.
2. Each seed is joined to its first occurrence in the corpus (``seeds``). This is linear however common a passage is.
3. The matches between a document and each earlier source are chained in order, with a gap penalty.
4. The words around each chain are fetched and aligned, which gives the passage's boundaries and edit count.

All seeds of a passage may have first occurred somewhere else. Uncovered seeds are therefore matched against every
earlier document that contains them (``holders``), and those matches are chained and aligned in turn, until coverage
stops growing. Nothing is capped: the only limits are ``min_words`` and ``min_identity``. A passage is not extended over
a span with more edits than matching words, unless it would otherwise be too short. A passage that overlaps another and
has no seed outside the overlap is reported if its matching words there outnumber its edits by the seed length.

Text is tokenized on ASCII whitespace, and A-Z is lowercased.

Edge cases: null and empty texts have no words, very long texts are not truncated, and rows with a null ``doc_id`` are
not searched. If rows share an id, each distinct text is searched and positions are relative to that text. Repeats
within one id are kept, and ties between sources go to the earliest. An empty table has no passages.
``remove`` preserves all other columns, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tastegrid.functions.hashing import assign_block
from tastegrid.kernels.arrow import flatten, numbers
from tastegrid.kernels.segments import expand_ranges
from tastegrid.llm.columns import (
    join_decisions,
    remove_spans,
    select_hashed_texts,
    split_by_duplicate_id,
    text_key,
    total_bytes,
    word_count,
)
from tastegrid.llm.holders import SEEDS_PER_PIECE, HolderSearch
from tastegrid.llm.kernels.alignment import Alignment, align
from tastegrid.llm.kernels.chains import (
    Anchor,
    iter_anchor_groups,
    chain_anchors,
    merge_on_diagonals,
    drop_redundant_anchors,
)
from tastegrid.llm.kernels.hashes import changes, runs
from tastegrid.llm.kernels.records import Records
from tastegrid.llm.kernels.surroundings import ContextConstraints
from tastegrid.llm.kernels.texts import NON_SPACE, Texts, lengths_to_offsets
from tastegrid.llm.parcels import bucket_count, exchange
from tastegrid.llm.seeds import ANCHOR_COLUMNS, MAX_POSITIONS, find_first_occurrences
from tastegrid.llm.word_store import WordBucket, WordStore
from tastegrid.operators.joins import lookup_join, union_all
from tastegrid.session import Scratch, leaving_one_table, materialize_as_table

_CHAIN_KEY = ("doc_id", "source_doc_id", "x", "y")
_CHAIN_NUMERIC_COLUMNS = (*_CHAIN_KEY, "x_end", "y_end")
_CHAINS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _CHAIN_NUMERIC_COLUMNS), "anchors binary"]
)
_TEXT_NUMERIC_COLUMNS = ("text_hash", "offset", "n_words")
_PAGES_SCHEMA = "holder bigint, page bigint, text_hash bigint, offset bigint, n_words bigint, words binary"
_PASSAGE_COLUMNS = (
    "doc_id",
    *_TEXT_NUMERIC_COLUMNS,
    "source_doc_id",
    *Alignment._fields,
)
_PASSAGES_SCHEMA = ", ".join(f"{name} bigint" for name in _PASSAGE_COLUMNS)

_PAGE_WORDS = 256
_BYTES_PER_WORD = 6
_ROWS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class PassageSearch:
    """Finds passages of at least ``min_words`` that match a document with a smaller ``doc_id`` at ``min_identity``.

    ``gap_cost`` is the chaining penalty per skipped word. Occurrences of a frequent seed are compared in chunks of
    ``piece_seeds``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.1
    piece_seeds: int = SEEDS_PER_PIECE

    def __post_init__(self) -> None:
        if self.min_words < 2 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "Needs passages of two words or more, and an identity in (0, 1]"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicated passage: words ``start`` to ``end`` (zero-based) of ``doc_id``.

        Its source is words ``source_start`` to ``source_end`` of ``source_doc_id``; ``edits`` and ``identity`` describe
        the alignment. Of passages that end at the same word, only the longest is returned, with the earliest source
        found for it.
        """
        max_length = greatest(
            col("end") - col("start"), col("source_end") - col("source_start")
        )
        passages = self._passages(docs).drop(*_TEXT_NUMERIC_COLUMNS)
        return passages.withColumn("identity", (max_length - col("edits")) / max_length)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicated passages, preserving all columns. Documents that lose all their text are dropped."""
        by_text = self._passages(docs).groupBy(
            array("doc_id", "text_hash").alias("key")
        )
        decisions = by_text.agg(collect_list(struct("start", "end")).alias("decision"))
        return remove_spans(
            *join_decisions(docs, text_key(), decisions), alphabet=NON_SPACE
        )

    def _passages(self, docs: DataFrame) -> DataFrame:
        texts = self._texts(docs)
        constraints = self._around
        n_bytes = total_bytes(texts)
        buckets = bucket_count(docs.sparkSession, n_bytes / _BYTES_PER_WORD)
        with leaving_one_table(docs.sparkSession) as store_result, Scratch() as scratch:
            anchors = scratch.store(
                find_first_occurrences(
                    texts, constraints.seed_words, self.min_words, buckets
                )
            )
            word_store = WordStore(texts, n_bytes / _BYTES_PER_WORD)
            # Shorter chains are mostly boilerplate, so defer them to the search over all seed occurrences below.
            aligned = self._aligned(
                anchors,
                math.ceil(self.min_words * self.min_identity),
                word_store,
                scratch,
            )
            passages = scratch.store(_keep_longest_per_end(aligned))

            search = HolderSearch(
                word_store, anchors.where("NOT is_long"), constraints, buckets, scratch
            )
            occurrences = search.visits(passages)
            non_probing = occurrences.withColumn("probes", lit(0))
            while not (
                matches := search.matches(occurrences, n_bytes, self.piece_seeds)
            ).isEmpty():
                aligned = scratch.store(
                    self._aligned(matches, constraints.seed_words, word_store, scratch)
                )
                ranked = union_all(
                    df.withColumn("rank", lit(rank))
                    for rank, df in enumerate([passages, aligned])
                )
                added = scratch.store(
                    _apply_by_document(
                        ranked, _select_passages_adding_coverage, _PASSAGES_SCHEMA
                    )
                )
                if added.isEmpty():
                    break
                passages = passages.union(added)
                occurrences = non_probing.union(
                    search.visits(passages, only=added).where("border != 0")
                )
            return store_result(_keep_longest_per_end(passages))

    def _texts(self, docs: DataFrame) -> DataFrame:
        """Return the distinct texts of each id, with the ``offset`` added to their word positions in seeds and pages.

        Texts that share an id are at least a page apart, so no match or page spans two of them.
        """
        unique_id_docs, duplicate_id_docs = split_by_duplicate_id(
            docs.select("doc_id", "text")
        )
        texts = select_hashed_texts(unique_id_docs).withColumn(
            "offset", lit(0).cast("long")
        )
        if duplicate_id_docs is None:
            return texts
        duplicate_id_docs = materialize_as_table(select_hashed_texts(duplicate_id_docs))
        padded_length = (ceil(word_count("text") / _PAGE_WORDS) + 1) * _PAGE_WORDS
        end = F.sum("room").over(Window.partitionBy("doc_id").orderBy("text_hash"))
        overflow_error = raise_error(
            lit("The texts of one doc_id have too many words to number")
        )
        offset = (
            when(end < MAX_POSITIONS, end - col("room"))
            .otherwise(overflow_error)
            .alias("offset")
        )
        offsets = duplicate_id_docs.select(
            "doc_id", "text_hash", padded_length.alias("room")
        ).select("doc_id", "text_hash", offset)
        return texts.unionByName(
            materialize_as_table(
                duplicate_id_docs.join(offsets, ["doc_id", "text_hash"])
            )
        )

    def _aligned(
        self, anchors: DataFrame, min_span: int, word_store: WordStore, scratch: Scratch
    ) -> DataFrame:
        """Chain materialized anchors and align the chains spanning at least ``min_span`` words into passages."""
        anchors = anchors.where("doc_id != source_id").select(*ANCHOR_COLUMNS)
        chains = scratch.store(
            _apply_by_document(
                anchors, partial(self._chains, min_span=min_span), _CHAINS_SCHEMA
            )
        )
        return self._with_words(chains, word_store).mapInArrow(
            self._align, _PASSAGES_SCHEMA
        )

    def _chains(self, matches: pa.Table, min_span: int) -> pa.Table:
        anchors = drop_redundant_anchors(
            merge_on_diagonals(Records.of(matches.select(ANCHOR_COLUMNS))),
            self.min_words,
        )
        overlap = self._around.seed_words - 1
        bounds = []
        packed = []
        # All seeds in a run of one repeated word have the same first occurrence, so a chain can use only one of them.
        is_run_start = changes(
            anchors.doc_id,
            anchors.source_id,
            anchors.y,
            anchors.x - np.arange(len(anchors.x)),
        )
        anchors = anchors[
            is_run_start | (anchors.length > overlap + 1) | (anchors.length >= min_span)
        ]
        for doc_id, source_id, group in iter_anchor_groups(anchors, min_span, overlap):
            # The number of words that can match in and around the anchors bounds a passage's edit budget.
            max_matches = sum(
                anchor.length + overlap + self.min_words for anchor in group
            )
            for chain in chain_anchors(
                group,
                self.gap_cost,
                max_gap=math.ceil(max_matches / self.min_identity) - max_matches,
            ):
                first, last = chain[0], chain[-1]
                if last.x + last.length + overlap - first.x >= min_span:
                    bounds.append(
                        (
                            doc_id,
                            source_id,
                            first.x,
                            first.y,
                            last.x + last.length,
                            last.y + last.length,
                        )
                    )
                    packed.append(np.array(chain, dtype=np.int32).tobytes())
        return pa.table(
            {
                **_columns(bounds, _CHAIN_NUMERIC_COLUMNS),
                "anchors": pa.array(packed, pa.binary()),
            }
        )

    @cached_property
    def _around(self) -> ContextConstraints:
        return ContextConstraints(self.min_words, self.min_identity)

    def _reach(self, span: int | Column) -> int | Column:
        """Return how far a passage can extend beyond a chain of ``span`` words without another seed match.

        Such an extension has at least one edit per seed length, which exhausts the chain's remaining edit budget.
        """
        edit_rate = 1 - self.min_identity
        constraints = self._around
        return constraints.reach + span * math.ceil(
            round(edit_rate / (1 / constraints.seed_words - edit_rate), 9)
        )

    def _with_words(self, chains: DataFrame, word_store: WordStore) -> DataFrame:
        """Join each chain to the pages of words around it. Paging avoids copying a frequently quoted source in full."""

        def context_pages(id_col: str, start_col: str, end_col: str) -> Column:
            max_extension = self._reach(col("x_end") - col("x"))
            first = greatest(col(start_col) - max_extension, lit(0))
            last = col(end_col) + max_extension
            page_numbers = sequence(
                floor(first / _PAGE_WORDS), floor(last / _PAGE_WORDS)
            )
            return transform(
                page_numbers,
                lambda page: struct(col(id_col).alias("holder"), page.alias("page")),
            )

        page_keys = concat(
            context_pages("doc_id", "x", "x_end"),
            context_pages("source_doc_id", "y", "y_end"),
        )
        requests = chains.select(*_CHAIN_KEY, "anchors", inline(page_keys))
        is_start_page = (col("holder") == col("doc_id")) & (
            col("page") == floor(col("x") / _PAGE_WORDS)
        )
        requests = requests.withColumn("anchors", when(is_start_page, col("anchors")))
        needed = requests.selectExpr("holder AS doc_id", "page").distinct()
        joined = lookup_join(
            requests,
            word_store.serve(needed, _load_pages, _PAGES_SCHEMA),
            ["holder", "page"],
            "inner",
        )
        pages = sort_array(
            collect_list(struct("holder", "page", *_TEXT_NUMERIC_COLUMNS, "words"))
        )
        return joined.groupBy(*_CHAIN_KEY).agg(
            collect_list("anchors")[0].alias("anchors"), pages.alias("pages")
        )

    def _align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            flat_pages, counts = flatten(chunk["pages"])
            names, fields = flat_pages.type.names, [
                numbers(field).tolist() for field in flat_pages.flatten()
            ]
            pages = (dict(zip(names, values)) for values in zip(*fields))
            chains = zip(
                *(
                    numbers(chunk[name]).tolist()
                    for name in ("doc_id", "source_doc_id", "anchors")
                )
            )
            aligned = (
                self._align_chain(*chain, list(islice(pages, count)))
                for chain, count in zip(chains, counts)
            )
            yield pa.record_batch(
                _columns(
                    [passage for passages in aligned for passage in passages],
                    _PASSAGE_COLUMNS,
                )
            )

    def _align_chain(
        self, doc_id: int, source_doc_id: int, anchors: bytes, pages: list[dict]
    ) -> Iterator[tuple]:
        sides = [
            [page for page in pages if page["holder"] == side_id]
            for side_id in (doc_id, source_doc_id)
        ]
        page_offsets = [
            {page["page"]: page["offset"] for page in side} for side in sides
        ]

        def get_text_offsets(anchor: list[int]) -> list[int]:
            return [
                by_page[position // _PAGE_WORDS]
                for by_page, position in zip(page_offsets, anchor)
            ]

        for offsets, chain in groupby(
            np.frombuffer(anchors, np.int32).reshape(-1, 3).tolist(), get_text_offsets
        ):
            doc_pages, source_pages = (
                [page for page in side if page["offset"] == offset]
                for side, offset in zip(sides, offsets)
            )
            words, source = (
                memoryview(b"".join(page["words"] for page in side)).cast("I")
                for side in (doc_pages, source_pages)
            )
            dx, dy = (
                doc_pages[0]["page"] * _PAGE_WORDS,
                source_pages[0]["page"] * _PAGE_WORDS,
            )
            chain = [Anchor(x - dx, y - dy, length) for x, y, length in chain]
            if not (
                chain := [
                    Anchor(x, y, n)
                    for x, y, n in chain
                    if words[x : x + n] == source[y : y + n]
                ]
            ):
                continue
            max_extension, dx, dy = (
                self._reach(chain[-1].x + chain[-1].length - chain[0].x),
                dx - offsets[0],
                dy - offsets[1],
            )
            for match in align(
                chain, words, source, self.min_words, self.min_identity, max_extension
            ):
                bounds = (
                    match.start + dx,
                    match.end + dx,
                    match.source_start + dy,
                    match.source_end + dy,
                )
                yield doc_id, *map(
                    doc_pages[0].get, _TEXT_NUMERIC_COLUMNS
                ), source_doc_id, *bounds, match.edits


def _keep_longest_per_end(passages: DataFrame) -> DataFrame:
    origin = F.min(
        struct("start", "source_doc_id", "edits", "source_start", "source_end")
    ).alias("origin")
    longest = (
        passages.groupBy("doc_id", *_TEXT_NUMERIC_COLUMNS, "end")
        .agg(origin)
        .select("*", "origin.*")
    )
    return longest.select(*_PASSAGE_COLUMNS)


def _apply_by_document(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Bucket a materialized DataFrame by ``doc_id`` and apply ``func`` to each bucket."""
    buckets = bucket_count(df.sparkSession, df.count(), _ROWS_PER_BUCKET)
    return exchange(
        df.withColumn("bucket", assign_block(buckets, "doc_id")), buckets, func, schema
    )


def _select_passages_adding_coverage(offers: pa.Table) -> pa.Table:
    """Greedily select, longest first, the ``rank`` 1 passages that add word coverage to those of ``rank`` 0."""
    rows = Records.of(offers)
    tiebreakers = (
        rows.source_end,
        rows.source_start,
        rows.edits,
        rows.source_doc_id,
        rows.start,
    )
    order = np.lexsort(
        (*tiebreakers, rows.start - rows.end, rows.rank, rows.text_hash, rows.doc_id)
    )
    rows = rows[order]
    is_selected = np.zeros(len(order), dtype=bool)
    for first, count in zip(*runs(rows.doc_id, rows.text_hash)):
        covered = np.zeros(rows.end[first : first + count].max(), dtype=bool)
        for row in range(first, first + count):
            span_covered = covered[rows.start[row] : rows.end[row]]
            is_selected[row] = rows.rank[row] and not span_covered.all()
            span_covered[:] = True
    return offers.select(_PASSAGE_COLUMNS).take(order[is_selected])


def _load_pages(shelf: WordBucket, needed: pa.Table) -> pa.Table:
    """Return the requested pages with their word hashes, skipping pages that do not exist."""
    pages = numbers(needed["page"])
    found, text_indices = shelf.locate(numbers(needed["doc_id"]), pages * _PAGE_WORDS)
    page_starts = pages[found] * _PAGE_WORDS - shelf.offset[text_indices]
    counts = np.minimum(shelf.counts[text_indices] - page_starts, _PAGE_WORDS)
    hashes = shelf.hashes[
        expand_ranges(shelf.starts[text_indices] + page_starts, counts)
    ]
    metadata = {
        "holder": shelf.doc_id[text_indices],
        "page": pages[found],
        "text_hash": shelf.text_hash[text_indices],
    }
    metadata |= {
        "offset": shelf.offset[text_indices],
        "n_words": shelf.counts[text_indices],
    }
    return pa.table(
        {
            **metadata,
            "words": Texts(
                hashes.tobytes(), lengths_to_offsets(counts) * hashes.itemsize
            ).to_arrow(),
        }
    )


def _columns(rows: list[tuple], names: tuple[str, ...]) -> dict[str, np.ndarray]:
    return dict(zip(names, np.array(rows, dtype=np.int64).reshape(-1, len(names)).T))
