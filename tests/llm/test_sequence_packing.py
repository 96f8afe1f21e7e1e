"""Packed sequences against the tokenizer library, their capacities and the least possible number."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import sequence_packing as packing
from tessera.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def description():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def check_places(rows):
    """Pieces stand in their sequence without gaps; returns the lengths per sequence."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts]).tolist()[:-1]]
    return [[n for _, n in parts] for parts in sequences.values()]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 9), st.integers(2500, 4000), st.booleans())
def test_no_capacity_is_exceeded(lengths, documents, attention, by_product):
    lengths = np.array(lengths, float)
    needs, limits = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1), np.array([50, documents, attention], float)
    bins = packing.best_fit(needs, limits, by_product) if len(needs) else np.zeros(0, int)
    used = np.zeros((bins.max(initial=-1) + 1, 3))
    np.add.at(used, bins, needs)
    assert (used <= limits).all() and (used[:, 1] > 0).all()
    if len(used) > 1:  # Two sequences that fit together would have been one.
        emptiest = np.sort(used[:, 0])[:2].sum()
        assert emptiest > 50 or documents < 50 or attention < 2500 + emptiest ** 2


def test_all_documents(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 300)
    rows = packing.packed_documents(spark, mid_dir).collect()
    library, pieces = Tokenizer.from_file(PATH), []
    for r in read_table(spark, mid_dir, "documents").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        pieces += [(r.doc_id, k, 4096 * k, len(ids[4096 * k:][:4096]), crc32(np.array(ids[4096 * k:][:4096], "<u4").tobytes()))
                   for k in range(-(-len(ids) // 4096))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(pieces)
    sequences = check_places(rows)
    assert max(map(sum, sequences)) <= 4096
    assert len(sequences) <= -(-sum(p[3] for p in pieces) // 4096) * 1.01 + 2


def test_capacities_and_odd_rows(spark, description):
    texts = [None, "", "One two", "word " * 1000, "naïve 東京"] + [f"text number {k} " * (k % 9) for k in range(200)]
    data = [(k if k % 7 else None, t, 0, "x") for k, t in enumerate(texts)] + [(1, "One two", 0, "x")] * 30
    df = spark.createDataFrame(data, "`doc.id` long, length string, row int, sequence_id string").repartition(3)
    rows = packing.pack_documents(df, description, 1, tokens=60, documents=4, attention=1600, by_product=True, key="doc.id", text="length").collect()
    assert sum(r.piece == 0 for r in rows) == len(data) and max(r.length for r in rows) == 40
    for lengths in check_places(rows):
        assert sum(lengths) <= 60 and len(lengths) <= 4 and sum(n * n for n in lengths) <= 1600
    assert Counter(r.key for r in rows if r.piece == 0)[1] == 31
    assert packing.pack_documents(df.limit(0), description, 1, key="doc.id", text="length").count() == 0


def test_joined_sequences(spark, description):
    df = spark.createDataFrame([(k, "some words " * k) for k in range(40)], "doc_id long, text string")
    packed = packing.pack_documents(df, description, 1, tokens=64).cache()
    pieces = {(r.sequence_id, r.offset): np.frombuffer(r.ids, "<u2").tolist() for r in packed.collect()}
    for r in packing.joined_sequences(packed).collect():
        assert np.frombuffer(r.ids, "<u2").tolist() == [i for o in r.offsets for i in pieces.pop((r.sequence_id, o))]
    assert not pieces
