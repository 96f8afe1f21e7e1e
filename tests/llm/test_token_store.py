"""Stored token ids against the library, and the perfect hash against a dictionary."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import token_store

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def description():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def test_perfect_hash():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 7, 1000, 20_000):
        keys = np.unique(rng.integers(-2 ** 62, 2 ** 62, size))
        index = token_store.build_index(keys)
        assert sorted(index[1].tolist()) == list(range(size))
        assert token_store.find_places(keys, *index).tolist() == list(range(size))
        assert (token_store.find_places(keys + 1, *index) < 0).all()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t'sabTHE.,!1éÉ́東🙂\x1c "), max_size=30), max_size=5))
def test_words_equal_the_library(texts):
    with open(PATH, encoding="utf-8") as file:
        own = token_store.word_encoder(file.read())
    texts = [*texts, "a<|endoftext|>b <|startoftext|>", "It's é İ ß"]
    library = Tokenizer.from_file(PATH)
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tmp_path, description, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_CHARS", 3000)
    texts = [None, "", "One two", "x" * 5000, "naïve 東京"] + [f"text number {k} " * (k % 9) for k in range(300)]
    rows = [(7 * k - 50, t, "x") for k, t in enumerate(texts)] + [(6, "again", "x"), (6, None, "x"), (6, "again", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    token_store.write_store(df, str(tmp_path / "store"), description, end=2)
    found = sorted(map(tuple, token_store.read_store(spark, str(tmp_path / "store")).collect()), key=lambda r: r[1])
    library, start, wanted = Tokenizer.from_file(PATH), 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((key, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == wanted
    assert spark.read.parquet(str(tmp_path / "store")).count() > 1
    token_store.write_store(df.limit(0), str(tmp_path / "none"), description, end=2)
    assert token_store.read_store(spark, str(tmp_path / "none")).count() == 0
