"""Precomputed word hashes for a corpus, bucketed by document.

Searches look up words repeatedly. Routing requests to the buckets avoids reshuffling and retokenising the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tastegrid.functions.hashing import assign_block
from tastegrid.kernels.arrow import numbers
from tastegrid.llm.kernels.texts import NON_SPACE, Texts, Words, iter_text_slices
from tastegrid.llm.parcels import bucket_count
from tastegrid.session import temporary_folder
from tastegrid.sources.buckets import Buckets

_TEXT_METADATA_COLUMNS = ("doc_id", "text_hash", "offset")
_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _TEXT_METADATA_COLUMNS), "words binary"]
)
_BUCKET_WORDS = 2_000_000


class WordBucket:
    """The word hashes of one bucket. Text ``i`` spans ``hashes[starts[i] : starts[i] + counts[i]]``."""

    def __init__(self, texts: pa.Table):
        texts = texts.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        self.doc_id, self.text_hash, self.offset = (
            numbers(texts[name]) for name in _TEXT_METADATA_COLUMNS
        )
        words = Texts.of(texts["words"])
        self.hashes = np.frombuffer(words.data, np.uint32)
        self.starts, self.counts = (
            words.offsets[:-1] // self.hashes.itemsize,
            words.lengths // self.hashes.itemsize,
        )

    def locate(
        self, doc_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (document, position) pairs that match a word, and the text index of each match."""

        def make_key(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return (np.searchsorted(self.doc_id, ids) << 32) + offsets

        text_idx = (
            np.searchsorted(
                make_key(self.doc_id, self.offset),
                make_key(doc_ids, positions),
                "right",
            )
            - 1
        )
        rel_pos = positions - self.offset[text_idx]
        hits = np.flatnonzero(
            (self.doc_id[text_idx] == doc_ids)
            & (rel_pos >= 0)
            & (rel_pos < self.counts[text_idx])
        )
        return hits, text_idx[hits]


class WordStore:
    """Bucketed word hashes of ``texts``, which must include ``doc_id``, ``text_hash`` and ``offset`` columns.

    ``n_words`` is the estimated total word count. The store is valid for the lifetime of its :func:`temporary_folder`.
    """

    def __init__(self, texts: DataFrame, n_words: float):
        spark = texts.sparkSession
        self._buckets = buckets = Buckets.for_blocks(
            spark, bucket_count(spark, n_words, _BUCKET_WORDS)
        )
        temp_dir = temporary_folder(spark, "words").qualified()
        buckets.write(
            buckets.deal(texts.mapInArrow(_hash_words, _SCHEMA), self._block).write,
            temp_dir,
        )
        self._stored = buckets.read(temp_dir, f"{_SCHEMA}, bucket bigint")

    def serve(
        self,
        requests: DataFrame,
        handler: Callable[[WordBucket, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Route requests to buckets by ``doc_id`` and call ``handler`` with each bucket and its requests."""

        def process_bucket(texts: pa.Table, lookups: pa.Table) -> pa.Table:
            return (
                handler(WordBucket(texts), lookups.drop_columns("bucket"))
                if len(texts) and len(lookups)
                else pa.table({})
            )

        requests = requests.withColumn("bucket", self._buckets.label(self._block))
        return (
            self._stored.groupBy("bucket")
            .cogroup(requests.groupBy("bucket"))
            .applyInArrow(process_bucket, schema)
        )

    @property
    def _block(self) -> Column:
        return assign_block(self._buckets.count, col("doc_id").cast("long"))


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words = Words.of(Texts.of(chunk["text"]), NON_SPACE)
        hashes = words.hashes().astype(np.uint32)
        packed = Texts(hashes.tobytes(), words.offsets * hashes.itemsize).to_arrow()
        yield chunk.select(_TEXT_METADATA_COLUMNS).append_column("words", packed)
