"""Whitened principal components of embeddings, from an exact characteristic polynomial.

Embeddings are turned into whole numbers, so their scatter matrix is known
exactly, whatever the order in which tasks add it up.

1. Tasks sum the products of the entries of all distinct vectors.  Only these
   sums, as many as the matrix has entries, reach the Spark driver.
2. The characteristic polynomial of the scatter matrix is worked out modulo many
   primes, each time by reduction to Hessenberg form, and put together by the
   Chinese remainder theorem.  Its coefficients are exact.
3. All roots of a scatter matrix are real, so the number of roots above a point
   equals the number of sign changes of the polynomial shifted there (Descartes'
   rule).  Halving intervals by that count isolates each eigenvalue.
4. Inverse iteration on the nearly singular matrix gives the component of each
   eigenvalue, with 60 decimal digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.sources.tables import table_path

COMPONENTS = 16
STEPS_PER_UNIT = 64
# Whole numbers are stored around this one; sums are taken around zero.
ORIGIN = 1_000_000
DIGITS = 60
# Eigenvalues are known to one part in 2**ROOT_BITS of the largest.
ROOT_BITS = 120
EXACT = 1 << 53
# Entries from here on, infinite ones included, are taken for faults; sums of squares of all others fit in 38 digits.
LIMIT = float(1 << 40)


@dataclass(frozen=True)
class Scatter:
    """``n`` distinct vectors: sums of their entries, and n squared times their covariance."""

    n: int
    sums: list[int]
    matrix: list[list[int]]


def whole_numbers(embedding: Column | str) -> Column:
    """Each entry c as floor(64 * c) + 1,000,000."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + ORIGIN)


def complete(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers, of the vectors that are not null, not empty and have known entries within ``LIMIT`` only."""
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False)))
    return embeddings.where(sound).select("vec_id", whole_numbers("embedding").alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _products(y: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns of ``y``."""
    largest = int(np.abs(y).max(initial=0))
    if largest * largest * len(y) < EXACT:
        return (y.astype(float).T @ y.astype(float)).astype(np.int64).astype(object)
    if len(y) > 1 and largest * largest < EXACT:
        half = len(y) // 2
        return _products(y[:half]) + _products(y[half:])
    exact = y.astype(object)
    return exact.T @ exact


def scatter_of(vectors: DataFrame) -> Scatter | None:
    """The scatter of the distinct vectors ``x`` of the commonest length; None without vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column("x").offsets.to_numpy())
            for width in np.unique(sizes).tolist():
                rows = batch.column("x").filter(pa.array(sizes == width))
                # A first column of ones gives the count and the sums.
                y = np.pad(_matrix(rows, width) - ORIGIN, ((0, 0), (1, 0)), constant_values=1)
                total[width] = total.get(width, 0) + _products(y)
        for width, products in total.items():
            i, j = np.triu_indices(width + 1)
            value = pa.array([Decimal(v) for v in products[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_pydict({"width": pa.array([width] * len(i)), "i": pa.array(i), "j": pa.array(j), "value": value})

    parts = vectors.select("x").distinct().mapInArrow(run, "width long, i long, j long, value decimal(38, 0)")
    cells = {(r.width, r.i, r.j): int(r.value) for r in parts.groupBy("width", "i", "j").agg(F.sum("value").cast("decimal(38, 0)").alias("value")).collect()}
    if not cells:
        return None
    n, width = max((count, width) for (width, i, j), count in cells.items() if i == j == 0)
    sums = [cells[width, 0, k + 1] for k in range(width)]
    product = lambda i, j: cells[width, min(i, j) + 1, max(i, j) + 1]
    matrix = [[n * product(i, j) - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    return Scatter(n, [s + n * ORIGIN for s in sums], matrix)


def _primes() -> Iterator[int]:
    """Primes from 2**31 downwards; products of two remainders fit in 64 bits."""
    small = [p for p in range(3, isqrt(1 << 31) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    divisors = np.array(small)
    yield from (p for p in range((1 << 31) - 1, 0, -2) if (p % divisors).all())


def _polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``p``, from the constant up."""
    h, size = matrix.copy(), len(matrix)
    for k in range(1, size - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        pivot = k + int(filled[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        # The inverse step on columns keeps the eigenvalues.
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - h[k - 1, k - 1] * found[k - 1] % p) % p
        below = 1
        for i in range(k - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            if not below:
                break
            found[k] = (found[k] - below * int(h[i - 1, k - 1]) % p * found[i - 1] % p) % p
    return found[size]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(t - matrix), from the constant up, for a scatter matrix."""
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # The eigenvalues aren't negative, so no coefficient exceeds the one for equal eigenvalues.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    whole = np.array(matrix, dtype=object)
    product, found = 1, np.zeros(size + 1, dtype=object)
    for p in _primes():
        rest = _polynomial_modulo((whole % p).astype(np.int64), p)
        found = found + (rest.astype(object) - found) * pow(product, -1, p) % p * product
        product *= p
        if product > 2 * bound:
            return [int(c) - product if 2 * c > product else int(c) for c in found]
    raise AssertionError("the primes were not enough")


def _roots_above(coefficients: list[int], point: int) -> int:
    """How many roots are greater than ``point``, for a polynomial with real roots only."""
    shifted = np.array(coefficients, dtype=object)
    for i in range(len(shifted) - 1):
        # One synthetic division by (t - point), from the top coefficient down.
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int, highest: int) -> tuple[list[int], int]:
    """The ``count`` largest roots, falling, as whole numbers over a power of two, and that power.

    No root may exceed ``highest``.  A repeated root is listed as often as it occurs.
    """
    power = max(0, ROOT_BITS - highest.bit_length())
    size = len(coefficients) - 1
    scaled = [c << power * (size - k) for k, c in enumerate(coefficients)]
    seen: dict[int, int] = {}

    def above(point: int) -> int:
        if point not in seen:
            seen[point] = _roots_above(scaled, point)
        return seen[point]

    roots = []
    for place in range(1, count + 1):
        low = max((p for p, n in seen.items() if n >= place), default=-1)
        high = min((p for p, n in seen.items() if n < place), default=(highest << power) + 1)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= place else (low, middle)
        roots.append(high)
    return roots, power


def _null_vector(matrix: np.ndarray, root: Decimal, known: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix`` only stretches by ``root``, orthogonal to the ``known`` ones."""
    size = len(matrix)
    system = matrix.copy()
    system[range(size), range(size)] -= root
    order, tiny = np.arange(size), abs(root) * Decimal(10) ** (10 - DIGITS) + Decimal(10) ** -DIGITS
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(system[k + i, k]))
        system[[k, pivot]], order[[k, pivot]] = system[[pivot, k]], order[[pivot, k]]
        system[k, k] = system[k, k] or tiny
        system[k + 1 :, k] = system[k + 1 :, k] / system[k, k]
        system[k + 1 :, k + 1 :] -= np.outer(system[k + 1 :, k], system[k, k + 1 :])
    vector = np.array([Decimal(v) for v in np.random.default_rng(size + len(known)).standard_normal(size).tolist()])
    for _ in range(4):
        vector = vector[order]
        for k in range(size):
            vector[k] -= system[k, :k] @ vector[:k] if k else 0
        for k in reversed(range(size)):
            vector[k] = (vector[k] - (system[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / system[k, k]
        vector = vector / max(abs(vector))
        for other in known:
            vector = vector - (vector @ other) * other
        vector = vector / (vector @ vector).sqrt()
    return vector


@dataclass(frozen=True)
class Whitening:
    """Components (one a row), their standard deviations and shares of the variance; see ``fit_whitening``."""

    n: int
    sums: list[int]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """The ``count`` components with the most variance among distinct vectors ``x``; None without vectors.

    Components without variance are left out.  ``identity_error`` is the
    largest entry of the whitened vectors' covariance less the identity.
    """
    scatter = scatter_of(vectors)
    if scatter is None:
        return None
    size = len(scatter.sums)
    trace = sum(scatter.matrix[i][i] for i in range(size))
    roots, power = largest_roots(characteristic_polynomial(scatter.matrix), min(count, size), trace) if trace else ([], 0)
    with localcontext() as context:
        context.prec = DIGITS + len(str(trace))
        matrix = np.array([[Decimal(v) for v in row] for row in scatter.matrix])
        # A root within the last place of zero is zero.
        values = [Decimal(r) / (1 << power) for r in roots if r > 1]
        found: list[np.ndarray] = []
        for value in values:
            found.append(_null_vector(matrix, value, found))
        scales = [v.sqrt() for v in values]
        white = np.array([f / s for f, s in zip(found, scales, strict=True)]).reshape(len(found), size)
        error = white @ matrix @ white.T - np.identity(len(found), dtype=int) if found else np.zeros((1, 1))
        return Whitening(
            scatter.n,
            scatter.sums,
            np.array(found, dtype=float).reshape(len(found), size),
            np.array([float(s / scatter.n) for s in scales]),
            np.array([float(v / trace) for v in values]),
            float(max(abs(e) for e in error.ravel())),
        )


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each usable row's place on each component, in units of that component's standard deviation.

    Returns ``vec_id``, ``component`` (from 1, most variance first), ``n`` (the
    distinct vectors that the fit knows), ``deviation`` (squared distance from
    their sum, both times n, as an exact whole number; null if it takes more
    than 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``.

    Rows whose vector is null, empty, or holds null or non-finite entries (or
    ones of a million million and more) are left out, as are vectors of another length than most.  Repeated vectors
    count once for the fit and each have their rows.  Where all vectors are
    equal no component has variance, and no row is returned.
    """
    rows = complete(embeddings)
    fit = fit_whitening(rows, count)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.components):
        return embeddings.sparkSession.createDataFrame([], schema)
    width, parts = len(fit.sums), len(fit.components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Around a whole number near the mean, n times the difference stays small.
        centre = np.array([s // fit.n for s in fit.sums])
        rest = np.array([s % fit.n for s in fit.sums])
        for batch in batches:
            if not len(batch):
                continue
            away = _matrix(batch.column("x"), width) - centre
            largest = (int(np.abs(away).max()) + 1) * fit.n
            exact = away * fit.n - rest if largest < 1 << 62 else away.astype(object) * fit.n - rest
            if largest * largest * width < 1 << 63:
                squares = (exact * exact).sum(axis=1).tolist()
            else:
                squares = [s if s < 1 << 63 else None for s in (exact.astype(object) ** 2).sum(axis=1)]
            places = (away - rest / fit.n) @ fit.components.T / fit.deviations
            repeat = np.repeat(np.arange(len(batch)), parts)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(repeat)),
                "component": pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(repeat), fit.n)),
                "deviation": pa.array(squares, pa.int64()).take(pa.array(repeat)),
                "whitened": pa.array(places.ravel()),
                "explained": pa.array(np.tile(fit.explained, len(batch))),
                "identity_error": pa.array(np.full(len(repeat), fit.identity_error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.where(F.size("x") == width).mapInArrow(run, schema)


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened components of all stored embeddings."""
    return whiten(spark.read.parquet(table_path(source_dir, "embeddings")))
