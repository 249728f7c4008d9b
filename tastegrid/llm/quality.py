"""A k-nearest-neighbours classifier for document quality.

Latent semantic analysis, fitted on the labelled examples, maps each text to a low-dimensional unit vector. The example
vectors are broadcast, each task multiplies its document vectors by all of them in blocks, and the labels of the
nearest examples are averaged with weights that increase with cosine similarity. A score depends only on the text.

Edge cases: null, empty and blank texts have no neighbours; they get the positive rate among blank examples, smoothed
towards the overall rate. Labels other than 0 and 1 are ignored, duplicate labels are averaged, and all examples tied
with the k-th neighbour are included. With no examples, every score is 0.5. Very long texts are not truncated,
duplicate rows get the same score, and an empty input returns no rows. The score is a single column expression,
so no other column is affected, whatever its name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tastegrid.functions.hashing import DEFAULT_SEED, unit_hash
from tastegrid.kernels.arrow import pack_rows
from tastegrid.llm.columns import broadcast, apply_text_kernel
from tastegrid.llm.kernels.terms import N_TERMS, term_vectors
from tastegrid.llm.kernels.texts import Texts
from tastegrid.operators.joins import lookup_join

ACCEPTED_SCORE = 0.5

_BLOCK_PRODUCTS = 1 << 19
_TIE_TOLERANCE = 1e-9
_GROUPS_PER_NEIGHBOUR = 16


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the projection from terms to latent vectors, and the labelled ``examples`` in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    blank_score: float
    neighbours: int
    sharpness: float

    def score(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return a column estimating the probability that each text is high quality."""
        broadcast_model = broadcast(spark, self)
        return apply_text_kernel(
            lambda texts: {"score": broadcast_model.value.score_texts(texts)},
            "score double",
            text,
        )["score"]

    def keep_good(
        self, docs: DataFrame, min_score: float = ACCEPTED_SCORE
    ) -> DataFrame:
        """Filter to documents whose ``text`` scores at least ``min_score``, preserving all columns."""
        return docs.where(self.score(docs.sparkSession) >= min_score)

    def score_texts(self, texts: Texts) -> np.ndarray:
        """Score a batch of texts."""
        vectors = latent_vectors(term_vectors(texts), self.projection)
        scores = np.full(len(texts), self.blank_score)
        nonzero_rows = np.flatnonzero(vectors.any(axis=1))
        block_rows = _BLOCK_PRODUCTS // max(len(self.examples), 1) + 1
        for rows in (
            nonzero_rows[start : start + block_rows]
            for start in range(0, len(nonzero_rows), block_rows)
        ):
            scores[rows] = self._vote(vectors[rows] @ self.examples.T)
        return scores

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        n_texts, n_examples = cosines.shape
        k = min(self.neighbours, n_examples)
        # The k-th largest group maximum is a cheap lower bound on the k-th largest similarity overall.
        n_groups = min(_GROUPS_PER_NEIGHBOUR * k, n_examples)
        maxima = (
            cosines[:, : n_examples // n_groups * n_groups]
            .reshape(n_texts, -1, n_groups)
            .max(axis=1)
        )
        lower_bounds = np.partition(maxima, -k, axis=1)[:, -k, None] - _TIE_TOLERANCE
        rows, columns = np.divmod(np.flatnonzero(cosines >= lower_bounds), n_examples)
        candidates = cosines[rows, columns]
        ranked = candidates[np.lexsort((-candidates, rows))]
        starts = np.searchsorted(rows, np.arange(n_texts))
        weights = np.exp(self.sharpness * (candidates - ranked[starts][rows]))
        weights[candidates < ranked[starts + k - 1][rows] - _TIE_TOLERANCE] = 0
        return np.round(
            np.bincount(rows, weights * self.labels[columns])
            / np.bincount(rows, weights),
            9,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Hyperparameters for fitting a ``QualityModel``.

    At most ``max_examples`` labelled documents are sampled using ``seed``, which bounds the training cost and the
    broadcast size. A neighbour's weight is ``exp(sharpness * cosine)``.
    """

    max_examples: int = 10_000
    dimensions: int = 32
    neighbours: int = 15
    sharpness: float = 20.0
    seed: int = DEFAULT_SEED

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        """Fit a model on the ``text`` of documents whose ``doc_id`` is labelled 1 (good) or 0 in ``label_col``."""
        terms, targets = self._examples(
            docs, labels.select("doc_id", col(label_col).cast("double").alias("label"))
        )
        is_blank = ~terms.any(axis=1)
        prior = (targets.sum() + 0.5) / (len(targets) + 1)
        blank_score = float((targets[is_blank].sum() + prior) / (is_blank.sum() + 1))

        # Deduplicate the examples so that copies of one text cannot fill all k neighbour slots.
        rows = (
            np.ascontiguousarray(terms[~is_blank])
            .view(f"V{terms.itemsize * N_TERMS}")
            .ravel()
        )
        rows, inverse = np.unique(rows, return_inverse=True)
        terms = rows.view(terms.dtype).reshape(-1, N_TERMS)
        targets = np.bincount(inverse, targets[~is_blank]) / np.bincount(inverse)
        projection = self._projection(terms)
        examples = latent_vectors(terms, projection)
        return QualityModel(
            projection, examples, targets, blank_score, self.neighbours, self.sharpness
        )

    def _examples(
        self, docs: DataFrame, labels: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = (
            labels.where(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        # Prefilter by hash so the sort sees only about twice the sample size, however many labels there are.
        sample_key = unit_hash(self.seed, "doc_id")
        fraction = (2 * self.max_examples + 100) / max(labels.count(), 1)
        sampled = (
            labels.where(sample_key < fraction)
            .orderBy(sample_key, "doc_id")
            .limit(self.max_examples)
        )
        examples = lookup_join(
            docs.select("doc_id", "text"),
            sampled,
            "doc_id",
            "inner",
            at_most=self.max_examples,
        )
        terms = apply_text_kernel(
            lambda texts: {"terms": pack_rows(term_vectors(texts))},
            "terms binary",
            "text",
        )["terms"]
        examples = examples.select("doc_id", "label", terms.alias("terms"))
        table = (
            examples.groupBy("doc_id", "label")
            .agg(F.max("terms").alias("terms"))
            .toArrow()
        )
        return (
            np.frombuffer(Texts.of(table["terms"]).data, np.float32).reshape(
                -1, N_TERMS
            ),
            table["label"].to_numpy(),
        )

    def _projection(self, terms: np.ndarray) -> np.ndarray:
        """Return the IDF weights times the leading right singular vectors of the IDF-weighted term matrix."""
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        eigenvalues, eigenvectors = np.linalg.eigh(
            (terms.T @ terms) * np.outer(idf, idf)
        )
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        return idf[:, None] * eigenvectors[:, is_significant][:, -self.dimensions :]


def latent_vectors(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project term vectors into the latent space and L2-normalize them. Zero projections stay zero."""
    vectors = terms @ projection
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
