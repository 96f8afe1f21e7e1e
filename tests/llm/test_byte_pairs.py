"""Byte-pair encoding against the library that the vocabulary was made for."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts: white space of every kind, special tokens, other scripts, long runs.
ODD = ["", " ", "\n", "a", " a", "a ", "a  b", "a\nb c", "a \nb", "a\n b", "a\n\nb", "it's we'll 'tis", "x" * 3000, " a b c",
       "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>c", "naïve Füße 東京 🙂 é", "1234 a1b2", "a\tb\r\nc", "a\0b c",
       "tab\tin word", "\x1c a\x1fb", "don't stop!!! ((now)) 'll", "ab " * 400]


@pytest.fixture(scope="module")
def pair():
    return byte_pairs.encoder(byte_pairs.read_description(PATH, "")), Tokenizer.from_file(PATH)


def test_odd_texts(pair):
    own, library = pair
    for text, ids in zip(ODD, own.encode_batch(ODD), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted, text[:40]
        assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n'sabtheTHE.,!1é東🙂\t"), max_size=40), max_size=5))
def test_made_up_texts(pair, texts):
    own, library = pair
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_columns_and_digests(spark, pair):
    rows = [(k, t, "x") for k, t in enumerate([None, *ODD])] + [(1, "", "y"), (None, "a b", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    description = byte_pairs.read_description(PATH, "")
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(df, description), description).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in back) == sorted((str(k), t or "") for k, t, _ in rows)
    found = sorted(map(tuple, byte_pairs.round_trip(df, description).collect()), key=str)
    wanted = []
    for k, t, _ in rows:
        ids = pair[1].encode(t or "", add_special_tokens=False).ids
        wanted.append((k, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((t or "").encode()).hexdigest()))
    assert found == sorted(wanted, key=str)
    assert byte_pairs.round_trip(df.limit(0), description).count() == 0
