"""Term frequency vectors for texts.

Each word contributes a term to three feature families: the hashed word, its shape, and the distance to the
previous occurrence of the same bigram. A vector therefore captures vocabulary, typography and repetitiveness.
"""

from __future__ import annotations

import string

import numpy as np

from tastegrid.llm.kernels.hashes import hash_to_range, hash_windows, stable_argsort
from tastegrid.llm.kernels.texts import NON_SPACE, Texts, Words

_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"\"'()[]-",
)
_N_CLASSES = len(_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        [*(byte in char_class for char_class in _CLASSES), True].index(True)
        for byte in range(256)
    ]
)

_WORD_TERMS = 512
_LENGTH_BANDS = 5
_DISTANCE_BANDS = 12
FAMILY_SIZES = (_WORD_TERMS, _N_CLASSES**2 * _LENGTH_BANDS, _DISTANCE_BANDS + 1)
N_TERMS = sum(FAMILY_SIZES)


def term_vectors(texts: Texts) -> np.ndarray:
    """Return the square roots of the relative term frequencies, one row per text. A text without words is all zeros."""
    words = Words.of(texts, NON_SPACE)
    rows, hashes = words.rows(), words.hashes()
    families = (
        hash_to_range(hashes, _WORD_TERMS),
        _word_shape_terms(texts, words),
        _recurrence_terms(hashes, rows),
    )
    counts = [
        np.bincount(rows * size + terms, minlength=len(texts) * size).reshape(
            len(texts), size
        )
        for terms, size in zip(families, FAMILY_SIZES)
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _word_shape_terms(texts: Texts, words: Words) -> np.ndarray:
    first, last = (
        _BYTE_TO_CLASS[texts.codes[offsets]]
        for offsets in (words.starts, words.starts + words.lengths - 1)
    )
    return (first * _N_CLASSES + last) * _LENGTH_BANDS + _log2_band(
        words.lengths, _LENGTH_BANDS
    )


def _recurrence_terms(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each word's binned distance to the previous occurrence of its bigram in the text, or 0 if none."""
    bigrams = hash_windows(hashes, 2) >> 32
    order = stable_argsort(bigrams)
    sorted_bigrams = bigrams[order]
    duplicates = np.flatnonzero(sorted_bigrams[1:] == sorted_bigrams[:-1])
    previous = order[duplicates]
    current = order[duplicates + 1]
    same_text = rows[previous] == rows[current + 1]
    terms = np.zeros(len(hashes), dtype=np.int64)
    terms[current[same_text]] = 1 + _log2_band(
        (current - previous)[same_text], _DISTANCE_BANDS
    )
    return terms


def _log2_band(counts: np.ndarray, n_bands: int) -> np.ndarray:
    """Bin counts on a log2 scale: 0 for 1, 1 for 2-3, 2 for 4-7, and so on, capped at the last band."""
    return np.minimum(np.frexp(counts.astype(np.float32))[1], n_bands) - 1
