"""Whitening of embeddings by the exact principal components of their covariance.

Entries become whole numbers, so the scatter matrix is an integer matrix that Spark sums without rounding. Its
characteristic polynomial comes from its remainders by many primes: each is reduced to Hessenberg form, a task per prime,
and the remainders are put together. All roots of the polynomial are real. The signs of its coefficients,
moved to any point, thus tell exactly how many lie beyond, which isolates the largest roots to any number of digits.
Inverse iteration in long decimals then finds the component of each root. Close or equal variances lose no digits.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treevote.llm.vectors import is_complete, matrix, to_integers
from treevote.session import new_output_dir

#: Binary digits of a root after the point, in units of the integer scatter matrix.
ROOT_BITS = 64
#: Whole numbers up to this size are exact as double.
_EXACT = 1 << 53


def _products(x: np.ndarray) -> np.ndarray:
    """x^T x for whole numbers, exactly, as Python integers."""
    largest = max(1, int(x.max(initial=0)), -int(x.min(initial=0)))
    rows = _EXACT // largest**2
    if not rows:
        x = x.astype(object)
        return x.T @ x
    parts = (x[k : k + rows].astype(float) for k in range(0, len(x), rows))
    return sum(((p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((x.shape[1], x.shape[1]), object))


def scatter_matrix(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows n, the sum S of each dimension, and n * sum((x - S/n) (x - S/n)^T), all exact.

    vectors: x array<long> of that many entries. Each task sends one row for each pair of dimensions.
    """
    upper = np.triu_indices(dimensions + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for rows in batches:
            x = matrix(rows.column("x"))
            if len(x):
                total = total + _products(np.column_stack([np.ones(len(x), np.int64), x]))
        sums = pa.array([Decimal(int(v)) for v in total[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), sums], names=["cell", "total"])

    summed = vectors.select("x").mapInArrow(add_up, "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for cell, value in summed.collect():
        i, j = upper[0][cell], upper[1][cell]
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    return n, sums.tolist(), n * total[1:, 1:] - np.outer(sums, sums)


def polynomial_mod(matrix_mod: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(tI - M) modulo a prime below 2^31, constant first, through the Hessenberg form of M."""
    h, size = matrix_mod.copy(), len(matrix_mod)
    for m in range(1, size - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        p = m + int(pivots[0])
        h[[m, p]] = h[[p, m]]
        h[:, [m, p]] = h[:, [p, m]]
        ratio = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1 :] = (h[m + 1 :] - ratio[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * ratio % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    below = np.ones(1, np.int64)
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        factors = h[: k + 1, k] * below % prime
        leading[k + 1] = (leading[k + 1] - (factors[:, None] * leading[: k + 1] % prime).sum(axis=0)) % prime
        if k + 1 < size:
            below = np.append(below * h[k + 1, k] % prime, 1)
    return leading[size]


def _primes(count: int) -> list[int]:
    """The largest primes below 2^31."""
    small = np.arange(2, 46_341)
    found, candidate = [], (1 << 31) - 1
    while len(found) < count:
        if (candidate % small).all():
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of det(tI - M), constant first, for a positive semidefinite integer matrix M."""
    size = len(scatter)
    # No coefficient is larger than (1 + trace / size)^size.
    bits = size * (int(np.trace(scatter)) // size + 2).bit_length() + 2
    primes = _primes(bits // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            numbers = rows.column("prime").to_pylist()
            found = [polynomial_mod((scatter % p).astype(np.int64), p).tolist() for p in numbers]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["prime", "remainders"])

    asked = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 4 * spark.sparkContext.defaultParallelism))
    value, modulus = np.zeros(size + 1, object), 1
    for prime, remainders in asked.mapInArrow(reduce, "prime long, remainders array<long>").collect():
        step = (np.array(remainders, object) - value) * pow(modulus, -1, prime) % prime
        value, modulus = value + modulus * step, modulus * prime
    return [int(v if 2 * v < modulus else v - modulus) for v in value]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots are larger than a point, by the signs of its coefficients there."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += point * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _is_positive(polynomial: list[int], point: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value > 0


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots, repeated ones as often as they occur, times 2^bits and rounded up, less one.

    polynomial: whole coefficients, constant first, the last one 1; no root is complex or negative.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    positive, top = _roots_above(scaled, 0), -scaled[-2] + 1
    found: list[int] = []
    for rank in range(1, min(count, positive) + 1):
        low, above_low, high, above_high = 0, positive, top, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:
                # Between a root and the next one the polynomial keeps its sign.
                value_above = _is_positive(scaled, middle) if above_low % 2 == 0 else _is_positive([-c for c in scaled], middle)
                above = above_low if value_above else above_high
            else:
                above = _roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(low)
    return found


def components(scatter: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """Unit eigenvectors of an integer matrix, a column for each root, by inverse iteration in long decimals.

    The middle between two neighbouring multiples of 2^-bits is no eigenvalue of such a matrix, so each system can be solved.
    """
    size, draw = len(scatter), random.Random(1)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = 60 + len(str(int(np.trace(scatter)) << bits))
        for root in roots:
            system = np.array([[Decimal(int(v)) for v in row] for row in scatter], object)
            system[np.diag_indices(size)] -= Decimal(2 * root + 1) / Decimal(2 << bits)
            order = np.arange(size)
            for k in range(size):
                pivot = k + max(range(size - k), key=lambda i: abs(system[k + i, k]))
                system[[k, pivot]], order[[k, pivot]] = system[[pivot, k]], order[[pivot, k]]
                system[k + 1 :, k] = system[k + 1 :, k] / system[k, k]
                system[k + 1 :, k + 1 :] -= np.outer(system[k + 1 :, k], system[k, k + 1 :])
            vector = np.array([Decimal(draw.randrange(1, 1000)) for _ in range(size)], object)
            for _ in range(3):
                for other in found:
                    vector = vector - vector.dot(other) * other
                vector = vector[order]
                for k in range(size):
                    vector[k] -= system[k, :k].dot(vector[:k]) if k else 0
                for k in reversed(range(size)):
                    vector[k] = (vector[k] - (system[k, k + 1 :].dot(vector[k + 1 :]) if k + 1 < size else 0)) / system[k, k]
                vector = vector / vector.dot(vector).sqrt()
            found.append(vector)
    return np.array([[float(v) for v in vector] for vector in found]).reshape(-1, size).T


@dataclass(frozen=True)
class Whitening:
    """Fitted components: x, whole numbers, is centred by sums / n and projected on the columns of axes."""

    scale: int
    n: int
    sums: list[int]
    #: One column per component: its unit vector over the square root of its variance.
    axes: np.ndarray
    #: Each component's share of the whole variance, the largest first.
    explained: list[float]
    #: Largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float


def _projected(x: np.ndarray, n: int, sums: list[int], axes: np.ndarray) -> np.ndarray:
    return (x - np.array([s / n for s in sums])) @ axes


def fit(rows: DataFrame, vector: str = "embedding", count: int = 4, scale: int = 256) -> Whitening:
    """Learns up to `count` components from the distinct vectors of a table.

    vector: column of arrays of numbers. Vectors that are null or hold a null or an infinite or undefined entry take no
    part, nor do those of another length than the most common one (the longer one in a tie). Components without
    variance are left out, so few or equal vectors give fewer components, and an empty table none. Spark reads the rows;
    what the driver does depends on the length of a vector alone.
    """
    spark, folder = rows.sparkSession, new_output_dir(rows.sparkSession, "vectors")
    rows.where(is_complete(F.col(vector))).select(to_integers(F.col(vector), scale).alias("x")).distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or not lengths.length:
        return Whitening(scale, 0, [], np.zeros((0, 0)), [], 0.0)
    distinct = distinct.where(F.size("x") == lengths.length)
    n, sums, scatter = scatter_matrix(distinct, lengths.length)
    roots = largest_roots(characteristic_polynomial(spark, scatter), count)
    values = [(2 * r + 1) / (2 << ROOT_BITS) for r in roots]
    axes = components(scatter, roots) * n / np.sqrt(values)
    shares = [v / int(np.trace(scatter)) for v in values]
    return Whitening(scale, n, sums, axes, shares, _identity_error(distinct, n, sums, axes))


def _identity_error(distinct: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> float:
    count = axes.shape[1]
    if not count:
        return 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _projected(matrix(rows.column("x")), n, sums, axes).T], names=[f"w{k}" for k in range(count)])

    whitened = distinct.mapInArrow(project, ", ".join(f"w{k} double" for k in range(count)))
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    covariance = whitened.agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """Rows that `fit` would learn from, with whitened array<double>, a value per component, and deviation decimal(38,0).

    deviation is the sum over the dimensions of (n * x - sum)^2, exactly. keep: columns to pass on (None: all). Columns
    named like the new ones are replaced. Rows that take no part in fitting are left out.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c not in ("whitened", "deviation")]
    schema = StructType([rows.schema[c] for c in kept] + StructType.fromDDL("whitened array<double>, deviation decimal(38,0)").fields)
    numbered = rows.where(is_complete(F.col(vector))).select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(0)).alias("row"), to_integers(F.col(vector), fitted.scale).alias("x"))
    numbered = numbered.where((F.size("x") == len(fitted.sums)) & F.lit(fitted.n > 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if not len(part):
                continue
            x = matrix(part.column("x"))
            found = _projected(x, fitted.n, fitted.sums, fitted.axes)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
            largest = fitted.n * max(int(x.max()), -int(x.min())) + max(map(abs, fitted.sums))
            if x.shape[1] * largest**2 < 1 << 63:
                squares = pa.array(((fitted.n * x - np.array(fitted.sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                differ = fitted.n * x.astype(object) - np.array(fitted.sums, object)
                squares = pa.array([Decimal(int(v)) for v in (differ * differ).sum(axis=1)], pa.decimal128(38, 0))
            added = [pa.ListArray.from_arrays(offsets, pa.array(found.ravel())), squares]
            yield pa.RecordBatch.from_arrays([*(part.column("row").flatten() if kept else []), *added], names=schema.names)

    return numbered.mapInArrow(project, schema)
