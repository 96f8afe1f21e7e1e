"""The quality model on held-out labels, its gradient, and odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import passage_attention as attention
from tessera.sources.tables import read_table


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = attention.quality_scores(spark, base).cache()
    assert found.count() == 10_000
    held = found.join(read_table(spark, base, "labels"), "doc_id").where("held_out and quality is not null")
    rates = held.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(rates) == 2 and min(r.right for r in rates) > 0.95


def test_attention_finds_the_bad_passage():
    """Made-up bags: one passage decides the label, its place is random."""
    rng = np.random.default_rng(2)
    sizes, labels = rng.integers(1, 9, 600), rng.integers(0, 2, 600)
    first = np.concatenate([[0], np.cumsum(sizes)])
    x = rng.normal(0, 1, (first[-1], 4))
    x[:, 0] = 0
    for k in np.flatnonzero(labels == 0):
        x[rng.integers(first[k], first[k + 1]), 0] = 3
    model = attention.train(x[:first[400]], first[:401], labels[:400].astype(float))
    assert ((attention.scores(model, x, first)[400:] > 0.5) == labels[400:]).mean() > 0.97


def test_odd_texts(spark):
    texts = [None, "", " \n", "word", "é" * 50_000, "a b " * 30_000]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string").withColumn("a.b c", F.lit(1))
    labelled = spark.createDataFrame([("good words here", 1), ("### $$$", 0), (None, 0), ("x", None)], "text string, label int")
    found = attention.score_quality(df, attention.fit(labelled)).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    assert found[0].score == found[1].score == found[2].score
    assert attention.fit(labelled.limit(0)) is None
    assert {r.score for r in attention.score_quality(df, None).collect()} == {0.5}
