"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over byte n-grams, estimated from all labelled documents. A document
is a mixture of these: expectation-maximisation estimates the proportions, and a penalised likelihood selects
the number of languages. Predictions depend only on the text.

Edge cases: a text that is null or has no letters is ``und`` with score 0 and no languages, as is every
text if no language was learned. Rows with a null text or language are excluded from training, and duplicate
rows are counted each time they occur. Ties between languages are broken by code point order. Long texts are
not truncated. The prediction is a single column expression, so it cannot collide with other column names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, struct, when

from tastegrid.kernels.arrow import build_struct_lists, numbers
from tastegrid.llm.columns import apply_text_kernel
from tastegrid.llm.kernels.mixtures import SEGMENT_BYTES, NGrams, infer_mixtures
from tastegrid.llm.kernels.texts import Texts, iter_text_slices

UNDETERMINED = "und"

_RESULT_TYPE = "struct<lang: string, score: double, languages: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Estimator that fits a :class:`LanguageModel` on labelled documents.

    A document may have any number of languages, but each after the first must improve the log-likelihood by
    ``penalty``. Each language's n-gram distribution is interpolated with the average one, weighted by ``smoothing``.
    N-grams are hashed to ``2 ** bucket_bits`` buckets regardless of the number of languages. The model is broadcast
    and takes four bytes per language and bucket; fitting raises ``ValueError`` if that exceeds ``max_model_bytes``.
    """

    penalty: float = 6.0
    iterations: int = 10
    smoothing: float = 0.01
    bucket_bits: int = 18
    max_model_bytes: int = 256 << 20

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Fit a model on the n-gram counts of all rows with a non-null ``text`` and ``lang``."""
        labelled = docs.where(isnotnull("lang") & isnotnull("text"))
        labelled = labelled.select(
            col("lang").cast("string"), col("text").cast("binary")
        )
        bits = self.bucket_bits
        max_languages = self.max_model_bytes // 4 >> self.bucket_bits
        names = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(names) > max_languages:
            raise ValueError(
                f"lang has more than {max_languages} values; lower bucket_bits or raise max_model_bytes"
            )
        partial_counts = labelled.mapInArrow(
            partial(_count_ngrams, names=names, bits=bits), "cell bigint, count bigint"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(names), 1 << bits))
        counts.flat[numbers(cell_counts["cell"])] = numbers(cell_counts["count"])
        counts[:, 0] = 0
        has_ngrams = counts.any(axis=1)
        return LanguageModel(
            [name for name, ok in zip(names, has_ngrams) if ok],
            self._table(counts[has_ngrams]),
            self,
        )

    def _table(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed log-likelihood ratios against the average, by bucket and language; 0 for unseen buckets."""
        freqs = counts / counts.sum(axis=1, keepdims=True)
        average = freqs.sum(axis=0) / max(len(freqs), 1)
        ratios = np.divide(freqs, average, out=np.ones_like(freqs), where=average > 0)
        return np.ascontiguousarray(
            np.log((1 - self.smoothing) * ratios + self.smoothing).T, dtype=np.float32
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the language ``names`` and a ``table`` of their log-likelihoods by n-gram bucket."""

    names: list[str]
    table: np.ndarray
    settings: LanguageIdentifier

    def identify(self, spark: SparkSession, text: str = "text") -> Column:
        """Return a struct of the primary ``lang``, a ``score`` and all ``languages`` by descending ``share``.

        The score is the primary language's share times its probability relative to the excluded languages.
        """
        unknown = struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_TYPE)
        if not self.names:
            return unknown
        table = spark.sparkContext.broadcast(self.table)
        names = pa.array(self.names)
        settings = self.settings

        def infer(texts: Texts) -> dict:
            ngrams = NGrams(texts)
            likelihoods = ngrams.log_likelihoods(table.value)
            shares, confidence = infer_mixtures(
                likelihoods, ngrams.segments, settings.penalty, settings.iterations
            )
            languages, rows = np.nonzero(shares)
            order = np.lexsort((-shares[languages, rows], rows))
            mixture = {
                "lang": names.take(languages[order]),
                "share": np.round(shares[languages, rows][order], 4),
            }
            return {
                "lang": names.take(shares.argmax(axis=0)),
                "score": np.round(shares.max(axis=0) * confidence, 4),
                "languages": build_struct_lists(np.bincount(rows), **mixture),
            }

        return when(
            col(text).rlike(r"\p{L}"), apply_text_kernel(infer, _RESULT_TYPE, text)
        ).otherwise(unknown)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str], bits: int
) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams by language and bucket, and yield the non-zero counts."""
    counts = np.zeros(len(names) << bits, dtype=np.int64)
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        ngrams = NGrams(Texts.of(chunk["text"]))
        language_ids = numbers(pc.index_in(chunk["lang"], pa.array(names))).astype(
            np.intp
        )
        language_offsets = np.repeat(
            language_ids << bits, ngrams.segments * SEGMENT_BYTES
        )
        for buckets in ngrams.buckets(bits):
            np.add.at(counts, language_offsets + buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})
