"""Eigenvalues and eigenvectors of a symmetric integer matrix, through exact arithmetic.

The characteristic polynomial is computed modulo many primes, each time by
reducing the matrix to Hessenberg form, and put together by Chinese
remaindering.  All its roots are real, so by Descartes' rule the sign changes
of the polynomial shifted by ``a`` are exactly the roots above ``a``: bisection
on that count isolates the eigenvalues, whatever their distance, and shows
which of them are equal.  Eigenvectors follow by inverse iteration and are then
corrected with exactly computed residuals.

The matrix has one row per dimension of the data, so this is small work for one
process however many rows the data have.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

#: Eigenvalues are found to this many bits below the largest possible one.
ROOT_BITS = 110
#: Eigenvalues closer than this share of the largest are treated together.
CLOSE = 1e-9


def _is_prime(n: int) -> bool:
    """Miller-Rabin, exact below 3,215,031,751 with these bases."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime below 2**31, lowest coefficient first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(1)) % p
    # Polynomials of the leading blocks, each from the ones before.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(d):
        weights = np.empty(k + 1, np.int64)
        weights[k], product = h[k, k], 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % p
            weights[i] = int(h[i, k]) * product % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(0)) % p
    return leading[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semi-definite integer matrix, lowest first.

    Coefficients are sums of products of eigenvalues, so none exceeds
    ``(1 + trace / d) ** d``; primes are added until their product is above
    twice that.
    """
    d = len(matrix)
    bound = 2 * (2 + int(np.trace(matrix)) // d) ** d
    product, total = 1, [0] * (d + 1)
    for p in filter(_is_prime, count(2 ** 31 - 1, -2)):
        rest = _polynomial_modulo(matrix, p).tolist()
        step = pow(product, -1, p)
        total = [t + product * ((r - t) * step % p) for t, r in zip(total, rest)]
        product *= p
        if product > bound:
            return [t - product if t > product // 2 else t for t in total]
    raise AssertionError("there are primes enough")


def roots_above(coefficients: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``a``, with multiplicity."""
    shifted = list(coefficients)
    for low in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, low - 1, -1):
            shifted[i] += a * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(coefficients: list[int], x: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * x + c
    return total


def largest_roots(coefficients: list[int], top: int, limit: int) -> tuple[list[int], int]:
    """At least the ``top`` largest positive roots, falling, as ``(numerators, bits)``.

    A root is its numerator over ``2 ** bits``, rounded up, and appears as often
    as its multiplicity says.  ``limit`` is a bound on all roots.
    """
    bits = max(0, ROOT_BITS - limit.bit_length())
    d = len(coefficients) - 1
    scaled = [c << (bits * (d - i)) for i, c in enumerate(coefficients)]
    high = limit << bits
    found: list[int] = []
    # Intervals (low, high] with the roots above each end, largest on top.
    waiting = [(0, roots_above(scaled, 0), high, 0)]
    while waiting and len(found) < top:
        low, above_low, high, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:
            # The polynomial changes sign at every root, starting positive.
            positive = above_high % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                if value == 0 or (value > 0) == positive:
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found += [high] * inside
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        waiting += [(low, above_low, middle, above), (middle, above, high, above_high)]
    return found, bits


@dataclass(frozen=True)
class Spectrum:
    values: np.ndarray       # largest eigenvalues, falling
    vectors: np.ndarray      # one unit column for each


def _null_space(matrix: np.ndarray, root: int, bits: int, size: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``size`` eigenvalues at ``root / 2 ** bits``."""
    d, scale = len(matrix), int(np.trace(matrix))
    exact = (matrix << bits) - root * np.eye(d, dtype=int).astype(object)
    near = (exact / (scale << bits)).astype(float)
    vectors = np.random.default_rng(d).normal(size=(d, size))
    # A tiny shift keeps the matrix invertible where the root is exact.
    shifted = near + np.eye(d) * 1e-15
    for _ in range(4):
        vectors = np.linalg.qr(np.linalg.solve(shifted, vectors))[0]
    border = np.block([[near, vectors], [vectors.T, np.zeros((size, size))]])
    held = np.vectorize(int, otypes=[object])(np.ldexp(vectors, 60)) << 40
    for _ in range(3):
        residual = ((exact @ held) / (scale << (bits + 100))).astype(float)
        within = vectors.T @ residual
        right = np.vstack([vectors @ within - residual, np.zeros((size, size))])
        step = np.linalg.solve(border, right)[:d]
        held = held + (np.vectorize(int, otypes=[object])(np.ldexp(step, 100)))
    vectors = (held / (1 << 100)).astype(float)
    # Rounding aside the columns are orthonormal; near but different values are told apart here.
    values, turn = np.linalg.eigh((within + within.T) / 2)
    vectors = vectors @ turn[:, ::-1] if size > 1 else vectors
    return vectors / np.linalg.norm(vectors, axis=0)


def largest_eigenpairs(matrix: np.ndarray, top: int) -> Spectrum:
    """Up to ``top`` positive eigenvalues of a positive semi-definite matrix of Python integers.

    Zero eigenvalues are recognised exactly and left out.  Each vector's entry
    of largest absolute value is positive; equal eigenvalues get some
    orthonormal basis of their space, the same in every run.
    """
    limit = int(np.trace(matrix))
    if limit == 0:
        return Spectrum(np.zeros(0), np.zeros((len(matrix), 0)))
    roots, bits = largest_roots(characteristic_polynomial(matrix), top, limit + 1)
    columns, at = [], 0
    while at < min(top, len(roots)):
        close = sum(roots[at] - r <= CLOSE * roots[0] for r in roots[at:])
        columns.append(_null_space(matrix, roots[at], bits, close))
        at += close
    kept = min(top, len(roots))
    vectors = np.hstack(columns)[:, :kept]
    pivots = np.abs(vectors).argmax(0)
    vectors *= np.sign(vectors[pivots, np.arange(kept)])
    return Spectrum(np.array([r / (1 << bits) for r in roots[:kept]]), vectors)
