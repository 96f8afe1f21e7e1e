"""Whitening of embeddings by principal components that are computed exactly.

Vectors become whole numbers, so their sums and products are exact, and with
them the scatter matrix ``n * sum(x x^T) - sum(x) sum(x)^T``.  Its
characteristic polynomial has whole coefficients.  They are computed modulo
many primes, one task each, by reduction to Hessenberg form, and put together
by the Chinese remainder theorem.  All roots of that polynomial are real, so
the sign changes of its coefficients count the roots above any number; this
isolates the largest ones to any precision.  A component then follows from its
root by inverse iteration in decimal numbers of high precision.

The result depends on neither the order nor the partitions of the rows.  What
reaches the driver is the matrix and the polynomial, whose size depends on the
dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate, combinations_with_replacement
from math import isqrt, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, named, product, usable, whole_numbers
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

#: Binary digits of a root behind the point, and of its relative precision.
POINT, PRECISION = 64, 90
#: Decimal digits in inverse iteration.
DIGITS = 60
#: Sums travel in parts of so many bits, which Spark adds without overflow.
PART = 42


class Components(NamedTuple):
    """Principal components: ``vectors`` (one per row) with the variance and its share for each.

    ``count`` and ``sums`` describe the distinct vectors they come from.
    """

    count: int
    sums: list[int]
    vectors: np.ndarray
    variances: list[float]
    shares: list[float | None]


def scatter_matrix(fit: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum per dimension, and the exact scatter matrix (``n**2`` times the covariance) of ``vector``."""
    ship_package(fit.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            x = np.hstack([matrix(batch.column(0), dims), np.ones((batch.num_rows, 1), np.int64)])
            total += product(x.T, x)
        i, j = np.triu_indices(dims + 1)
        values = total[i, j].tolist()
        parts = [[v & (1 << PART) - 1 for v in values], [v >> PART & (1 << PART) - 1 for v in values], [v >> 2 * PART for v in values]]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(p, pa.int64()) for p in parts)],
                                         ["i", "j", "low", "middle", "high"])

    sums = fit.select("vector").mapInArrow(add_up, "i int, j int, low long, middle long, high long").groupBy("i", "j").agg(
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("low", "middle", "high")])
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, low, middle, high in sums.collect():
        products[i, j] = products[j, i] = int(low) + (int(middle) << PART) + (int(high) << 2 * PART)
    count, total = products[-1, -1], products[-1, :-1]
    return count, total.tolist(), count * products[:-1, :-1] - np.outer(total, total)


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    width = 64 * (count + 8)
    small = np.ones(isqrt(limit) + 1, bool)
    small[:2] = False
    for k in range(2, isqrt(len(small)) + 1):
        small[k * k::k] = False
    is_prime = np.ones(width, bool)
    for p in np.flatnonzero(small).tolist():
        is_prime[-(limit - width) % p::p] = False
    return (np.flatnonzero(is_prime) + limit - width)[::-1][:count].tolist()


def polynomial_modulo(m: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - m)`` modulo the prime ``p`` (below 2**31), the constant one first."""
    h, size = (m % p).astype(np.int64), len(m)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    for k in range(size):
        beside = accumulate((int(h[i + 1, i]) for i in range(k - 1, -1, -1)), lambda a, b: a * b % p, initial=1)
        weights = np.array([b * int(h[i, k]) % p for b, i in zip(beside, range(k, -1, -1), strict=True)])[::-1]
        minors[k + 1] = (np.roll(minors[k], 1) - (weights[:, None] * minors[:k + 1] % p).sum(axis=0)) % p
    return minors[size]


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - m)``, the constant one first, for a scatter matrix of whole numbers.

    Spark works through the primes; their number follows from the largest
    coefficient that the matrix's trace allows.
    """
    size, trace = len(m), int(np.trace(m))
    bits = size * (trace // size + 2).bit_length() + 2
    primes = primes_below(2 ** 31, bits // 30 + 1)
    shared = spark.sparkContext.broadcast((m, primes))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix_, all_primes = shared.value
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([polynomial_modulo(matrix_, all_primes[k])])], ["k", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = sorted(spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "k long, rest array<long>").collect())
    whole = prod(primes)
    shares = [whole // p * pow(whole // p, -1, p) for p in primes]
    found = [sum(s * r for s, r in zip(shares, column, strict=True)) % whole for column in zip(*(r.rest for r in rests), strict=True)]
    return [c - whole if c > whole // 2 else c for c in found]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, for a polynomial whose roots are all real.

    The sign changes in the coefficients of ``f(y + x)`` are the number of its
    positive roots (Descartes' rule, exact for real roots).
    """
    shifted = polynomial[::-1]
    for last in range(len(shifted), 1, -1):
        shifted[:last] = accumulate(shifted[:last], lambda a, b: a * x + b)
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots times ``2**POINT``, falling and repeated by multiplicity, of a polynomial without negative or complex roots."""
    size = len(polynomial) - 1
    scaled = [c << POINT * (size - k) for k, c in enumerate(polynomial)]
    top = -scaled[-2] + 1  # The sum of all roots.
    found, positive = [], _roots_above(scaled, 0)
    for k in range(1, count + 1):
        if k > positive:
            found.append(0)
            continue
        low, high, above_low, above_high = 0, top, positive, 0
        while high - low > 1 + (low >> PRECISION):
            middle = (low + high) // 2
            if above_low - above_high == 1:  # One root is left: the sign tells on which side it lies.
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
            else:
                above = _roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found


def _solve(a: np.ndarray, b: np.ndarray, least: Decimal) -> np.ndarray:
    """``x`` with ``a x = b``, by elimination; pivots that vanish count as ``least``."""
    a, b = a.copy(), b.copy()
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        factors = a[k + 1:, k] / a[k, k]
        a[k + 1:, k:] -= np.outer(factors, a[k, k:])
        b[k + 1:] -= factors * b[k]
    for k in range(len(a) - 1, -1, -1):
        b[k] = (b[k] - a[k, k + 1:] @ b[k + 1:]) / a[k, k] if k + 1 < len(a) else b[k] / a[k, k]
    return b


def null_vectors(m: np.ndarray, roots: list[int]) -> np.ndarray:
    """One unit vector for each root (times ``2**POINT``) that ``m`` only stretches by it; equal roots get orthogonal vectors."""
    found, rng = [], np.random.default_rng(0)
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(v) for v in row] for row in m.tolist()], object).reshape(m.shape)
        least = (1 + sum(np.diag(exact))).scaleb(5 - DIGITS)
        for root in roots:
            shifted = exact - np.diag([Decimal(root) / 2 ** POINT] * len(m))
            vector = np.array([Decimal(int(v)) for v in rng.integers(1, 1000, len(m))], object)
            for _ in range(2):
                vector = _solve(shifted, vector, least)
                vector = vector / max(np.abs(vector))
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector * (1 if vector[np.argmax(np.abs(vector))] > 0 else -1))
    return np.array(found, float).reshape(len(roots), len(m))


def find_components(fit: DataFrame, dims: int, count: int) -> Components:
    """The first ``count`` principal components of the whole-number vectors in ``vector``."""
    n, sums, scatter = scatter_matrix(fit, dims)
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, scatter), min(count, dims))
    trace = int(np.trace(scatter))
    return Components(n, sums, null_vectors(scatter, roots), [r / (n * n << POINT) for r in roots],
                      [r / (trace << POINT) if trace else None for r in roots])


def project(rows: DataFrame, model: Components) -> DataFrame:
    """``rows`` (``key``, ``vector``) as ``key``, ``deviation`` and ``whitened``, one number per component.

    ``deviation`` is the exact sum of ``(n * x - sum(x))**2`` over the
    dimensions, or NULL beyond 38 digits.  A component without variance gives NULL.
    """
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        sums = np.array(own.sums, object)
        means = (sums / own.count).astype(float)
        scale = np.array([1 / v ** 0.5 if v else np.nan for v in own.variances])
        small = max(abs(s) for s in own.sums) < 2 ** 62
        for batch in batches:
            x = matrix(batch.column(1), len(sums))
            whitened = (x - means) @ own.vectors.T * scale
            squares = (x.astype(float) ** 2).sum(axis=1).max(initial=0)
            a = (x * x).sum(axis=1) if squares < 2 ** 62 else (x.astype(object) ** 2).sum(axis=1)
            b = product(x, (sums.astype(np.int64) if small else sums)[:, None])[:, 0]
            deviation = own.count ** 2 * a.astype(object) - 2 * own.count * b.astype(object) + int(sums @ sums)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([Decimal(d) if d < 10 ** 38 else None for d in deviation], pa.decimal128(38, 0)),
                pa.array([[None if np.isnan(w) else w for w in row] for row in whitened.tolist()], pa.list_(pa.float64()))],
                ["key", "deviation", "whitened"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "vector").mapInArrow(run, f"key {key}, deviation decimal(38,0), whitened array<double>")


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)`` per row and component, numbered from 1.

    Components come from the distinct vectors, so copies don't weigh more; all
    rows are projected.  ``explained`` is a component's share of the whole
    variance.  ``identity_error`` measures the result: how far the covariance
    of the whitened distinct vectors is from the identity matrix.

    Rows with a vector that is NULL or holds NULL or non-finite components are
    left out; NULL and repeated keys are kept.  Shorter vectors count as filled
    up with zeros.  There are no more components than dimensions; those without
    variance have NULL in ``whitened``.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.select(named(key).alias("key"), named(vector).alias("vector")).where(usable(F.col("vector"))).select(
        "key", whole_numbers(F.col("vector")).alias("vector"))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if not dims:
        kind = rows.schema["key"].dataType.simpleString()
        return spark.createDataFrame([], f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))
    stored = run_dir(spark, "distinct-vectors")
    rows.select(F.concat("vector", missing).alias("vector")).distinct().write.parquet(stored)
    fit = spark.read.parquet(stored)
    model = find_components(fit, dims, components)

    varied = [k for k, v in enumerate(model.variances) if v]
    pairs = list(combinations_with_replacement(varied, 2))
    whitened = project(fit.select(F.lit(0).alias("key"), "vector"), model).select("whitened")
    errors = whitened.agg(*[F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]).first() if pairs else [None]
    table = spark.createDataFrame([(model.count, k + 1, s, max(errors)) for k, s in enumerate(model.shares)],
                                  "n long, component int, explained double, identity_error double")
    each = project(rows, model).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.join(F.broadcast(table), F.col("at") + 1 == F.col("component")).select(
        "key", "component", "n", "deviation", "whitened", "explained", "identity_error")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``."""
    found = whiten(read_table(spark, base, "embeddings")).withColumnRenamed("key", "vec_id")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
