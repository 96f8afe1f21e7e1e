"""The language model on held-out documents, mixed texts and odd texts."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language
from tessera.sources.tables import read_table


def test_chances_equal_all_paths():
    rng = np.random.default_rng(4)
    emission, move, start = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    held = np.array([[True, True, True, False]])
    chance, pairs = language.forward_backward(emission, held, move, start)
    wanted, moves = np.zeros((3, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=3):
        weight = np.exp(start[path[0]] + sum(emission[0, t, y] for t, y in enumerate(path)) + sum(move[a, b] for a, b in itertools.pairwise(path)))
        for t, y in enumerate(path):
            wanted[t, y] += weight
        for a, b in itertools.pairwise(path):
            moves[a, b] += weight
    assert np.allclose(chance[0, :3], wanted / wanted.sum(1, keepdims=True))
    assert np.allclose(pairs, moves / wanted[0].sum())


def test_held_out_accuracy_and_switches(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    found = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).cache()
    assert found.count() == docs.count()
    held = found.join(docs.select("doc_id", "lang", "text"), "doc_id").where("held_out and lang is not null and length(text) > 40")
    assert held.where("lang_pred = lang").count() > 0.97 * held.count()

    field = language.fit(docs.limit(3000), label="lang")
    parts = {r.lang: r.text.split()[:60] for r in docs.where("length(text) > 600").orderBy("doc_id").limit(200).collect()}
    mixed = " ".join(parts["de"] + parts["en"]).encode()
    chances, _ = language.word_chances(field, np.frombuffer(mixed, np.uint8), np.array([0, len(mixed)]))
    names = np.array(field.languages)[chances.argmax(1)]
    assert (names[:55] == "de").mean() > 0.85 and (names[-55:] == "en").mean() > 0.85


def test_odd_texts(spark):
    texts = [None, "", " 12 …", "🙂", "word", "é" * 50_000, "a b. " * 30_000]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string").withColumn("a.b c", F.lit(1))
    labelled = spark.createDataFrame([("one two", "en"), ("eins zwei", "de"), (None, "de"), ("x", None), ("", "fr")], "text string, label string")
    found = language.predict_language(df, language.fit(labelled)).collect()
    assert [r.lang_pred for r in found[:4]] == ["und"] * 4 and all(r.lang_pred in ("en", "de") for r in found[4:])
    assert {r.lang_pred for r in language.predict_language(df, language.fit(labelled.limit(0))).collect()} == {"und"}
