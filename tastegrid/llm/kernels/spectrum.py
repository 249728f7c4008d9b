"""Exact-arithmetic routines for the eigendecomposition of a symmetric integer matrix.

Matrices hold Python integers. Polynomials are lists of coefficients, highest power first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

_LIMB_BITS = 16

#: Products of two limbs can be summed over this many rows without float64 rounding error.
EXACT_ROWS = 1 << 20

# Root precision in bits. Each inverse iteration step gains about this many bits, minus those lost to the eigengap.
_ROOT_BITS = 128
_ITERATIONS = 2
_GUARD_BITS = 64


class RootInterval(NamedTuple):
    """An interval (``low``, ``high``] containing ``multiplicity`` roots, with ``larger`` roots above it."""

    low: Fraction
    high: Fraction
    larger: int
    multiplicity: int


def product_sums(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (bit shift, partial product) pairs whose shifted sum is ``vectors.T @ vectors``, avoiding int64 overflow."""
    limbs = [vectors]
    while np.abs(limbs[-1]).max(initial=0) >= 1 << _LIMB_BITS:
        limbs[-1:] = limbs[-1] & ((1 << _LIMB_BITS) - 1), limbs[-1] >> _LIMB_BITS
    limbs = [limb.astype(np.float64) for limb in limbs]
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            yield (i + j) * _LIMB_BITS, (left.T @ right).astype(np.int64)


def select_moduli(scatter: np.ndarray) -> list[int]:
    """Select enough primes to reconstruct the characteristic polynomial of a positive semi-definite matrix.

    The absolute values of its coefficients sum to the product of 1 + e over the eigenvalues e, which is largest
    when they are all equal. The primes are small enough that a row's dot product fits in 64 bits.
    """
    size = len(scatter)
    modulus_bound = 2 * (2 + scatter.trace() // size) ** size
    primes = []
    product = 1
    candidate = (1 << (62 - size.bit_length()) // 2) - 1
    divisors = np.arange(3, math.isqrt(candidate) + 1, 2)
    while product <= modulus_bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo a prime by recurrence over the Hessenberg form's leading minors."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    # Row k holds the polynomial of the leading k-by-k minor, lowest power first.
    minors = np.zeros((len(hessenberg) + 1, len(hessenberg) + 1), dtype=np.int64)
    minors[0, 0], subdiagonal_products = 1, np.empty(0, dtype=np.int64)
    for k in range(len(hessenberg)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weights = hessenberg[: k + 1, k] * subdiagonal_products % prime
        minors[k + 1] = (np.roll(minors[k], 1) - weights @ minors[: k + 1]) % prime
    return minors[-1, ::-1].tolist()


def reconstruct_from_residues(residues: Mapping[int, list[int]]) -> list[int]:
    """Return the smallest-magnitude integers with the given residues modulo each prime (Chinese remainder theorem)."""
    modulus = math.prod(residues)
    total = sum(
        np.array(values, dtype=object)
        * (modulus // prime * pow(modulus // prime, -1, prime))
        for prime, values in residues.items()
    )
    return ((total + modulus // 2) % modulus - modulus // 2).tolist()


def count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots greater than ``point`` using Descartes' rule of signs, which is exact when all roots are real."""
    quotient, signs = _scale_roots(polynomial, point.denominator), []
    while quotient:
        *quotient, coefficient = _horner(quotient, point.numerator)
        signs += [coefficient > 0] if coefficient else []
    return sum(left != right for left, right in pairwise(signs))


def isolate_root(polynomial: list[int], root_index: int) -> RootInterval:
    """Isolate the positive root at ``root_index`` (0 is the largest) of a monic polynomial with no negative roots.

    Bisection uses root counts until the interval contains a single root, then switches to the polynomial's sign.
    """
    low, high = Fraction(0), Fraction(-polynomial[1])
    n_above_low = count_roots_above(polynomial, low)
    n_above_high = 0
    while (high - low) * (1 << _ROOT_BITS) > high:
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above_mid = count_roots_above(polynomial, mid)
        else:
            *_, value = _horner(
                _scale_roots(polynomial, mid.denominator), mid.numerator
            )
            n_above_mid = n_above_high + (value * (-1) ** n_above_high < 0)
        if n_above_mid > root_index:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return RootInterval(low, high, n_above_high, n_above_low - n_above_high)


def null_space(matrix: np.ndarray, root: RootInterval) -> np.ndarray:
    """Return orthonormal columns spanning the eigenspace of ``root``, using high-precision decimal inverse iteration."""
    shift = 2 * root.high - root.low
    precision_bits = (
        _ROOT_BITS + _GUARD_BITS + math.ceil(matrix.trace() / shift).bit_length()
    )
    initial_vectors = np.random.default_rng(root.larger).integers(
        -(1 << 30), 1 << 30, (len(matrix), root.multiplicity)
    )
    with localcontext(prec=math.ceil(precision_bits * math.log10(2))):
        shifted = matrix * Decimal(1)
        shifted[np.diag_indices(len(matrix))] -= (
            Decimal(shift.numerator) / shift.denominator
        )
        permutation, vectors = _lu_factorise(shifted), initial_vectors.astype(object)
        for _ in range(_ITERATIONS):
            vectors = _lu_solve(shifted, vectors[permutation])
            vectors /= np.abs(vectors).max(axis=0)
    return np.linalg.qr(vectors.astype(np.float64)).Q


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix in place to upper Hessenberg form modulo a prime, using similarity transformations."""
    for column in range(len(matrix) - 2):
        pivot, below = column + 1, slice(column + 2, None)
        nonzero = np.flatnonzero(matrix[pivot:, column])
        if not len(nonzero):
            continue
        swap = [pivot, pivot + nonzero[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[below, column] * pow(int(matrix[pivot, column]), -1, prime) % prime
        )
        matrix[below, column:] = (
            matrix[below, column:] - np.outer(factors, matrix[pivot, column:])
        ) % prime
        matrix[:, pivot] = (matrix[:, pivot] + matrix[:, below] @ factors) % prime
    return matrix


def _scale_roots(polynomial: list[int], factor: int) -> list[int]:
    """Return the polynomial with its roots multiplied by ``factor``."""
    return [coefficient * factor**power for power, coefficient in enumerate(polynomial)]


def _horner(polynomial: list[int], point: int) -> Iterator[int]:
    """Divide by x - ``point`` using Horner's method, yielding the quotient's coefficients and then the remainder."""
    return accumulate(polynomial, lambda acc, coefficient: acc * point + coefficient)


def _lu_factorise(matrix: np.ndarray) -> np.ndarray:
    """LU-factorise a matrix in place with partial pivoting and return the row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix) - 1):
        swap = [k, k + np.argmax(np.abs(matrix[k:, k]))]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return permutation


def _lu_solve(factors: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for k in range(1, len(factors)):
        rhs[k] -= factors[k, :k] @ rhs[:k]
    for k in reversed(range(len(factors))):
        rhs[k] /= factors[k, k]
        rhs[:k] -= np.outer(factors[:k, k], rhs[k])
    return rhs
