"""Exact components against numpy, fractions and known matrices."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import whitening
from tessera.sources.tables import read_table


def vectors_of(rows):
    return [(k, [math.floor(256 * float(c)) for c in v]) for k, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]


def compare(found, rows, components=4):
    """``found`` rows of the operator against numpy over the distinct vectors."""
    fit = np.array(sorted({tuple(v) for _, v in rows}), float)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors.T[::-1]
    got = {(r.key, r.component): r for r in found}
    assert len(got) == len(found) == len(rows) * components
    sums = [int(s) for s in fit.sum(axis=0)]
    for k in range(components):
        want = [float((np.array(v) - fit.mean(axis=0)) @ vectors[k] / values[k] ** 0.5) for _, v in rows]
        own = np.array([got[key, k + 1].whitened for key, _ in rows])
        assert np.allclose(own, want, atol=1e-9) or np.allclose(-own, want, atol=1e-9)
        for key, v in rows:
            r = got[key, k + 1]
            assert r.n == len(fit) and int(r.deviation) == sum((len(fit) * c - s) ** 2 for c, s in zip(v, sums, strict=True))
            assert math.isclose(r.explained, values[k] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_all_embeddings(spark, mid_dir):
    rows = vectors_of((r.vec_id, r.embedding) for r in read_table(spark, mid_dir, "embeddings").collect())
    found = whitening.whitened_embeddings(spark, mid_dir)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(found.dtypes)["deviation"] == "bigint"
    compare(found.withColumnRenamed("vec_id", "key").collect(), rows)


def test_odd_embeddings(spark, odd_dir):
    table = read_table(spark, odd_dir, "embeddings")
    compare(whitening.whiten(table, components=3).collect(), vectors_of((r.vec_id, r.embedding) for r in table.collect()), 3)


def test_copies_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 1, 5).tolist()) for k in range(40)]
    rows += [(100 + k, rows[0][1]) for k in range(300)]  # Copies must not pull the components.
    odd = [(None, rows[3][1]), (500, None), (501, [1.0, None, 0.0, 0.0, 0.0]), (502, [float("nan")] * 5), (503, [float("-inf")] * 5)]
    df = spark.createDataFrame([(v, k, 0) for k, v in rows + odd], "`the.vector` array<double>, component long, whitened int")
    found = whitening.whiten(df, "component", "the.vector", 5).collect()
    assert sum(r.key is None for r in found) == 5
    compare([r for r in found if r.key is not None], vectors_of(rows), 5)
    short = whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], "vec_id int, embedding array<double>")).collect()
    assert {r.n for r in short} == {2} and [r.whitened for r in short if r.component == 2] == [None] * 3
    assert sorted(round(abs(r.whitened), 9) for r in short if r.component == 1) == [1, 1, 1]
    assert whitening.whiten(df.where("component = 500"), "component", "the.vector").count() == 0
    assert [r.explained for r in whitening.whiten(df.where("component = 1"), "component", "the.vector", 2).collect()] == [None, None]


def test_large_components(spark):
    """Sums beyond 64 bits stay exact."""
    rows = [(k, [float(2 ** 44 * k), 3.0 * (k % 3), -float(2 ** 46)]) for k in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).collect()
    exact = vectors_of(rows)
    sums = [sum(v[i] for _, v in exact) for i in range(3)]
    assert {r.key: int(r.deviation) for r in found} == {k: sum((9 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for k, v in exact}


def polynomial(m):
    """Coefficients of det(x - m) by Faddeev and LeVerrier's rule in fractions."""
    size, found, last = len(m), [Fraction(1)], [[Fraction(0)] * len(m) for _ in m]
    for k in range(1, size + 1):
        last = [[sum(m[i][t] * last[t][j] for t in range(size)) + (found[-1] if i == j else 0) for j in range(size)] for i in range(size)]
        found.append(-sum(m[i][t] * last[t][i] for i in range(size) for t in range(size)) / k)
    return [int(c) for c in reversed(found)]


def test_characteristic_polynomial(spark):
    rng = np.random.default_rng(7)
    for size, rank in ((1, 1), (2, 1), (6, 6), (9, 4)):
        x = rng.integers(-10 ** 6, 10 ** 6, (size, rank)).astype(object)
        m = x @ x.T
        assert whitening.characteristic_polynomial(spark, m) == polynomial(m.tolist())
    assert whitening.characteristic_polynomial(spark, np.zeros((3, 3), object)) == [0, 0, 0, 1]


def test_primes():
    assert whitening.primes_below(2 ** 31, 3) == [2147483647, 2147483629, 2147483587]


def test_repeated_and_close_roots():
    m = np.diag([5, 5, 2, 0]).astype(object)
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    m = turn @ m @ turn.T  # Four times the values above.
    roots = whitening.largest_roots(polynomial(m.tolist()), 4)
    assert [round(r / 2 ** whitening.POINT, 12) for r in roots] == [20, 20, 8, 0]
    vectors = whitening.null_vectors(m, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(m.astype(float) @ vectors.T, vectors.T * [20, 20, 8, 0], atol=1e-9)
    a = 10 ** 20
    close = whitening.largest_roots([a * (a + 1), -2 * a - 1, 1], 2)
    assert [r >> whitening.POINT - 1 for r in close] == [2 * a + 2, 2 * a]
