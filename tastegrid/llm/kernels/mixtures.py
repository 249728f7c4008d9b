"""Byte n-gram extraction and language mixture estimation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tastegrid.kernels.segments import expand_ranges, segment_starts
from tastegrid.llm.kernels.texts import Texts, lengths_to_offsets

NGRAM_ORDERS = (2, 4)

# Texts are split into segments of this many bytes, each assumed to be monolingual.
SEGMENT_BYTES = 16

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else _SPACE for byte in range(256)
).lower()
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_LIKELIHOODS_PER_BATCH = 1 << 18
_MIN_LOG_RATIO = -60


class NGrams:
    """Byte n-grams of lowercased texts, with each run of non-letters collapsed to a single space.

    Each text is padded to a whole number of segments. ``segments`` holds the segment count per text.
    """

    def __init__(self, texts: Texts):
        normalized = np.frombuffer(texts.data.translate(_NORMALIZATION_TABLE), np.uint8)
        codes = np.insert(normalized, np.repeat(texts.offsets, 2)[1:-1], _SPACE)
        starts = texts.offsets[:-1] + 2 * np.arange(len(texts))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= codes[:-1] != _SPACE
        keep_mask[starts] = True
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        self.segments = (
            lengths + max(NGRAM_ORDERS) + SEGMENT_BYTES - 2
        ) // SEGMENT_BYTES
        offsets = lengths_to_offsets(self.segments) * SEGMENT_BYTES
        padded = np.zeros(offsets[-1] + max(NGRAM_ORDERS), dtype=np.uint8)
        padded[expand_ranges(offsets[:-1], lengths)] = codes[keep_mask]
        self._grams = np.ndarray(offsets[-1], "<u4", padded, strides=(1,))

    def buckets(
        self, bits: int, positions: slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """Yield the hash bucket at every position for each n-gram order. N-grams overlapping padding map to bucket 0."""
        for order in NGRAM_ORDERS:
            ngrams = self._grams[positions] & np.uint32((1 << 8 * order) - 1)
            ngrams *= (ngrams & 0xFF != 0) & (ngrams >> 8 * (order - 1) != 0)
            yield (ngrams * _GOLDEN_RATIO_32 >> 32 - bits).astype(np.intp)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute (language, segment) log-likelihoods from the (bucket, language) table ``log_probs``.

        Each byte appears in several overlapping n-grams, so the sums are divided by that overlap count.
        """
        bits = len(log_probs).bit_length() - 1
        n_languages = log_probs.shape[1]
        batch_size = (
            _LIKELIHOODS_PER_BATCH // n_languages // SEGMENT_BYTES + 1
        ) * SEGMENT_BYTES
        batch_scores = []
        for start in range(0, len(self._grams), batch_size):
            by_position = (
                buckets.reshape(-1, SEGMENT_BYTES).T
                for buckets in self.buckets(bits, slice(start, start + batch_size))
            )
            batch_scores.append(
                sum(
                    log_probs.take(buckets, axis=0).sum(axis=0)
                    for buckets in by_position
                )
            )
        return np.ascontiguousarray(np.concatenate(batch_scores).T) / sum(NGRAM_ORDERS)


def infer_mixtures(
    log_likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's language proportions (one row per language) and the confidence in its primary language.

    Languages are ranked by an expectation-maximisation fit over all of them. Forward selection then adds them
    in rank order, refitting the proportions, while each improves the log-likelihood by more than ``penalty``
    plus the Bayesian information criterion term, half the log of the text's segment count.
    """
    log_ratios = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_RATIO
    )
    likelihoods = np.exp(log_ratios)
    text_ids = np.arange(len(segment_counts))
    monolingual_scores = np.add.reduceat(
        log_ratios, segment_starts(segment_counts), axis=1, dtype=np.float64
    )
    full_mixture, _ = _fit_proportions(
        likelihoods, segment_counts, np.ones_like(monolingual_scores), iterations
    )
    ranking = np.argsort(-full_mixture, axis=0, kind="stable")

    proportions = np.zeros_like(monolingual_scores)
    best_scores = monolingual_scores[ranking[0], text_ids]
    active_ids = text_ids
    proportions[ranking[0], text_ids] = 1
    for n_components in range(2, len(monolingual_scores) + 1):
        # Scores cannot exceed 0: no mixture fits a segment better than its best language, whose log-ratio is 0.
        thresholds = (
            best_scores[active_ids] + penalty + np.log(segment_counts[active_ids]) / 2
        )
        active_ids = active_ids[thresholds < 0]
        thresholds = thresholds[thresholds < 0]
        if not len(active_ids):
            break
        language_mask = np.zeros((len(monolingual_scores), len(active_ids)))
        np.put_along_axis(language_mask, ranking[:n_components, active_ids], 1, axis=0)
        columns = expand_ranges(
            segment_starts(segment_counts)[active_ids], segment_counts[active_ids]
        )
        fitted, scores = _fit_proportions(
            likelihoods[:, columns],
            segment_counts[active_ids],
            language_mask,
            iterations,
        )
        improved = scores > thresholds
        active_ids = active_ids[improved]
        proportions[:, active_ids], best_scores[active_ids] = (
            fitted[:, improved],
            scores[improved],
        )

    primary = proportions.argmax(axis=0)
    alternative_odds = np.where(
        proportions > 0,
        0,
        np.exp(
            np.minimum(
                monolingual_scores - monolingual_scores[primary, text_ids],
                -_MIN_LOG_RATIO,
            )
        ),
    )
    return proportions, 1 / (1 + alternative_odds.sum(axis=0))


def _fit_proportions(
    likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    language_mask: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the languages in ``language_mask`` by expectation-maximisation; return proportions and log-likelihoods."""
    starts = segment_starts(segment_counts)
    proportions = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    joint = likelihoods * np.repeat(proportions, segment_counts, axis=1)
    for _ in range(iterations):
        joint /= joint.sum(axis=0)
        proportions = np.add.reduceat(joint, starts, axis=1) / segment_counts.astype(
            np.float32
        )
        joint = likelihoods * np.repeat(proportions, segment_counts, axis=1)
    log_likelihoods = np.add.reduceat(
        np.log(joint.sum(axis=0)), starts, dtype=np.float64
    )
    return proportions / proportions.sum(axis=0, dtype=np.float64), log_likelihoods
