"""Hard negatives against a direct search over all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.sources.tables import read_table


def mined(rows, is_anchor, positives=5, negatives=5, low=80, high=100):
    """``rows`` of (key, label, vector): every row that takes part is scored with every anchor."""
    rows = [(k, g, [math.floor(256 * float(c)) for c in v]) for k, g, v in rows
            if k is not None and g is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for key, group, vector in rows:
        if not is_anchor(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), k, g) for k, g, v in rows if k != key)
        for s, p, _ in [x for x in scored if x[2] == group][:positives]:
            fitting = [(-t, n) for t, n, g in scored if g != group and low * -s <= 100 * -t <= high * -s]
            out += [(key, p, r + 1, n, -s, t) for r, (t, n) in enumerate(fitting[:negatives])]
    return sorted(out)


def test_all_embeddings(spark, mid_dir):
    found = hard_negatives.embedding_negatives(spark, mid_dir)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding)
            for r in read_table(spark, mid_dir, "embeddings").collect()]
    want = mined(rows, lambda k: k % 100 == 0)
    assert want and sorted(map(tuple, found.collect())) == want


def test_odd_embeddings(spark, odd_dir):
    rows = [(r.vec_id, r.label, r.embedding) for r in read_table(spark, odd_dir, "embeddings").collect()]
    found = hard_negatives.mine_hard_negatives(read_table(spark, odd_dir, "embeddings"), F.col("vec_id") % 3 == 0, low=50, high=90)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda k: k % 3 == 0, low=50, high=90)


def test_ties_blocks_and_odd_rows(spark, monkeypatch):
    """Small numbers give many equal scores, negative and zero ones included; anchors come in several blocks."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 500)
    monkeypatch.setattr(hard_negatives, "SCORES", 50)
    rng = np.random.default_rng(5)
    rows = [(k, int(rng.integers(0, 3)), (rng.integers(-2, 3, 3) / 16).tolist()) for k in range(300)]
    rows += [(300 + k, 1, [0.125, 0.125, 0.0]) for k in range(200)]  # A large group of copies.
    rows += [(600, None, [0.1]), (601, 1, None), (602, 1, [float("nan"), 0.0, 0.0]), (603, 1, [None, 0.0, 0.0]), (None, 1, [0.5, 0.5, 0.5]),
             (605, 2, [0.25]), (606, 1, []), (610, 2, [float("inf"), 1.0, 1.0])]
    df = spark.createDataFrame([(g, v, k, "x", 1) for k, g, v in rows], "`the.label` int, anchor array<double>, `the key` long, score string, tile int")
    found = hard_negatives.mine_hard_negatives(df, F.col("`the key`") % 5 == 0, "the key", "the.label", "anchor", positives=4, negatives=3)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda k: k % 5 == 0, 4, 3)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True), "the key", "the.label", "anchor").count() == 0
    assert hard_negatives.mine_hard_negatives(df, F.lit(False), "the key", "the.label", "anchor").count() == 0


def test_large_components_are_exact(spark):
    big = float(2 ** 20 + 1)
    rows = [(0, "a", [big, 1.0]), (1, "a", [big, 2.0]), (2, "b", [big, 1.5]), (3, "b", [big - 1, 1.0])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda k: k == 0)
