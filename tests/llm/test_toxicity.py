"""The clause grammar by hand, and its scores on held-out labels."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import toxicity
from tessera.sources.tables import read_table


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = toxicity.toxicity_scores(spark, base).cache()
    assert found.count() == 10_000
    held = found.join(read_table(spark, base, "labels"), "doc_id").where("held_out and toxic is not null")
    rates = {r.toxic: r.right for r in held.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert rates[0] > 0.98 and rates[1] > 0.85, rates


def test_patterns_of_clauses():
    """Made-up clauses; the only insult known here is a made-up word."""
    grammar = toxicity.Grammar((toxicity._hash_words(["blorb"]), np.array([2.0])), {}, np.ones(5), 0.0)
    texts = {"What a blorb": 0, "You are a blorb!": 1, "He is not a blorb, no": 2, "She said: what a blorb": 3, "I will hurt you": 4,
             "a blorb is not here": 0, "it can hurt": None, "She said. What a BLORB": 0, "": None, "blorbs": None}
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    found = toxicity.clause_patterns(grammar, np.frombuffer(data, np.uint8), offsets)
    assert [int(np.argmax(x)) if x.any() else None for x in found] == list(texts.values())


def test_odd_texts(spark):
    texts = [None, "", " ...", "word", "é" * 50_000, "a b. " * 30_000]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string").withColumn("a.b c", F.lit(1))
    labelled = spark.createDataFrame([(f"{k} some blorb text", 1) for k in range(9)] + [(f"{k} some text", 0) for k in range(9)] + [(None, 0), ("x", None)], "text string, label int")
    grammar = toxicity.fit(labelled)
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(df, grammar).collect())
    bad = spark.createDataFrame([("what a BLORB",), ("what a text",)], "text string")
    assert [r.score > 0.5 for r in toxicity.score_toxicity(bad, grammar).collect()] == [True, False]
    assert toxicity.score_toxicity(df, toxicity.fit(labelled.limit(0))).count() == len(texts)


def test_texts_with_one_opening_all_count(spark):
    """Made-up pages of one site open with the same banner; the insult (a made-up word) occurs in them only."""
    banner = "Welcome to the pages of our little town and all of its many friends. "
    filler = [" ".join(f"w{k}x{n}" for n in range(40)) for k in range(40)]
    rows = [(f"{banner}{filler[k]} what a blorb", 1) for k in range(12)] + [(f"{banner}{filler[k]} what a friend", 0) for k in range(12, 40)]
    rows += [(f"{banner}{filler[0]} what a blorb. Copy {k}", 1) for k in range(20)]
    grammar = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    found = toxicity.score_toxicity(spark.createDataFrame([("what a blorb",), ("what a friend",)], "text string"), grammar)
    assert [r.score > 0.5 for r in found.collect()] == [True, False]
