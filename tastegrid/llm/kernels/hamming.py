"""Binary vector encoding and per-shard maximum inner product search using multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from tastegrid.kernels.segments import expand_ranges, segment_starts

SUBSTRING_BITS = 16
WORD_BITS = 64

_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class Coder:
    """Encoder that maps a vector to the sign bits of its product with ``rotation``.

    The codes of two vectors at angle t differ in a fraction of about t / pi of their bits. The search radius
    adds ``margin`` binomial standard deviations to this expected distance.
    """

    rotation: np.ndarray
    margin: float

    @classmethod
    def learn(
        cls,
        sample: np.ndarray,
        bits: int,
        iterations: int,
        neighbours: int,
        confidence: float,
        seed: int,
    ) -> Coder:
        """Fit the rotation to a sample using iterative quantisation (Gong and Lazebnik, 2011).

        The margin is the larger of the random-hyperplane margin and one calibrated on the sample's nearest neighbours.
        """
        unit_vectors = normalize_rows(sample)
        rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal((unit_vectors.shape[1], bits))
        )
        for _ in range(iterations if len(unit_vectors) > max(rotation.shape) else 0):
            rotation = _nearest_rotation(
                unit_vectors.T @ np.sign(unit_vectors @ rotation)
            )
        encoder = cls(rotation, NormalDist().inv_cdf(confidence))
        return replace(
            encoder,
            margin=max(
                encoder.margin,
                np.quantile(encoder._excesses(unit_vectors, neighbours), confidence),
            ),
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits(normalize_rows(vectors) @ self.rotation > 0, axis=1).view(
            np.uint64
        )

    def radius(self, cosine: float) -> int:
        """Return the Hamming radius likely to cover any vector with at least this cosine, or -1 if it exceeds 1."""
        bits = self.rotation.shape[1]
        if cosine > 1 + 1e-9:
            return -1
        if not cosine > 0:
            return bits
        flip_prob = math.acos(min(cosine, 1)) / math.pi
        return math.ceil(
            bits * flip_prob
            + self.margin * math.sqrt(max(bits * flip_prob * (1 - flip_prob), 1))
        )

    def _excesses(self, unit_vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return z-scores of nearest-neighbour Hamming distances against the distances expected from their angles."""
        bits = self.rotation.shape[1]
        codes = self.encode(unit_vectors)
        cosines = unit_vectors[:_CALIBRATION_QUERIES] @ unit_vectors.T
        nearest = np.argpartition(
            -cosines, min(neighbours, len(unit_vectors) - 1), axis=1
        )[:, : neighbours + 1]
        flip_prob = (
            np.arccos(np.take_along_axis(cosines, nearest, 1).clip(-1, 1)) / math.pi
        )
        distances = np.bitwise_count(codes[nearest] ^ codes[: len(nearest), None]).sum(
            axis=2
        )
        return (distances - bits * flip_prob) / np.sqrt(
            np.maximum(bits * flip_prob * (1 - flip_prob), 1)
        )


class SubstringTables:
    """One hash table per 16-bit code substring (multi-index hashing; Norouzi, Punjani and Fleet, 2012)."""

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.T)
        self._tables = (
            np.arange(codes.shape[1] * WORD_BITS // SUBSTRING_BITS) << SUBSTRING_BITS
        )
        buckets = (codes.view(np.uint16) + self._tables).ravel()
        self._rows = np.argsort(buckets, kind="stable") // len(self._tables)
        self._sizes = np.bincount(
            buckets, minlength=len(self._tables) << SUBSTRING_BITS
        )
        self._starts, self._is_filled = segment_starts(self._sizes), self._sizes > 0
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == n_flips)
            for n_flips in range(SUBSTRING_BITS + 1)
        ]
        self._last_visit = np.full(len(codes), -1)
        self._visits = 0

    def probe(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Probe each substring with 0, 1, 2, ... bits flipped, yielding (covered radius, new rows, Hamming distances).

        A code not found in any of the m tables after f flips differs by more than f bits in every substring.
        Every code within radius m (f + 1) - 1 has therefore been yielded exactly once by that point.
        """
        query_buckets = (code.view(np.uint16) + self._tables)[:, None]
        first_visit_id = self._visits
        for n_flips, flip_masks in enumerate(self._flips):
            buckets = (query_buckets ^ flip_masks).ravel()
            buckets = buckets.compress(self._is_filled.take(buckets))
            rows = self._rows.take(
                expand_ranges(self._starts.take(buckets), self._sizes.take(buckets))
            )
            rows = rows.compress(self._last_visit.take(rows) < first_visit_id)
            visit_ids = np.arange(self._visits, self._visits + len(rows))
            self._last_visit[rows], self._visits = visit_ids, self._visits + len(rows)
            rows = rows.compress(self._last_visit.take(rows) == visit_ids)
            distances = np.zeros(len(rows), dtype=np.uint16)
            for indexed_words, query_word in zip(self._words, code):
                distances += np.bitwise_count(indexed_words.take(rows) ^ query_word)
            yield len(query_buckets) * (n_flips + 1) - 1, rows, distances


class Shard:
    """Vectors sorted by id, with a multi-index hash of their binary codes."""

    def __init__(self, vectors: np.ndarray, codes: np.ndarray, coder: Coder):
        self._vectors = vectors
        self._tables = SubstringTables(codes)
        self._coder = coder
        self._longest = float(lengths(vectors).max())

    def nearest(
        self, query: np.ndarray, code: np.ndarray, count: int, bar: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``count`` rows with the largest inner products of at least ``bar``, and their scores.

        The score threshold rises as results accumulate, and so does the minimum cosine required at the largest
        vector norm. Probing stops once every code within that cosine's Hamming radius has been retrieved and scored.
        """
        scale = self._longest * float(lengths(query))
        top_rows = np.empty(0, dtype=np.intp)
        scores = np.empty(0)
        radius = self._radius(bar, scale)
        pending_rows = top_rows
        distances = np.empty(0, dtype=np.uint16)
        for covered_radius, new_rows, new_distances in self._tables.probe(code):
            pending_rows = np.append(pending_rows, new_rows)
            distances = np.append(distances, new_distances)
            candidates = pending_rows.compress(distances <= min(covered_radius, radius))
            is_deferred = distances > covered_radius
            products = inner_products(self._vectors.take(candidates, axis=0), query)
            keep_mask = products >= bar
            top_rows, scores = largest(
                np.append(top_rows, candidates[keep_mask]),
                np.append(scores, products[keep_mask]),
                count,
            )
            bar = float(scores[-1]) if len(top_rows) == count else bar
            if (radius := self._radius(bar, scale)) <= covered_radius:
                break
            is_deferred &= distances <= radius
            pending_rows = pending_rows.compress(is_deferred)
            distances = distances.compress(is_deferred)
        return top_rows, scores

    def _radius(self, bar: float, scale: float) -> int:
        return self._coder.radius(bar / scale if scale else 0.0)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute each row's inner product with the query. Unlike matmul, the result is independent of row position."""
    return np.einsum("ij,j->i", vectors, query)


def largest(
    rows: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` rows and their scores by descending score, breaking ties by lowest row index."""
    if len(rows) > count:
        keep_mask = scores >= np.partition(scores, -count)[-count]
        rows, scores = rows[keep_mask], scores[keep_mask]
    order = np.lexsort((rows, -scores))[:count]
    return rows[order], scores[order]


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, avoiding overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=-1)
    return max_abs * np.linalg.norm(vectors / max_abs[..., None], axis=-1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, first rescaling by a power of two to avoid overflow and underflow."""
    vectors = np.ldexp(
        vectors,
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
        dtype=np.float64,
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
