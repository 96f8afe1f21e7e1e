"""Corpus and retrieval jobs against direct Python computations on small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
import regex
from tessera.functions.tokens import count_tokens_py, spaced_tokens_py
from tessera.operators import corpus as co
from tessera.plans import corpus as cp
from tests.oracle import assert_same

TERM_PY = regex.compile(
    r"(?:(?![一-鿿])[\p{L}\p{N}])++(?:['\-](?:(?![一-鿿])[\p{L}\p{N}])++)?|[一-鿿]++")


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_split_paragraphs_round_trip(spark, small_dir, docs):
    paras = cp.split_paragraphs(spark, small_dir)
    got = {r.doc_id: r.text for r in co.plain_text(paras).collect()}
    want = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect() if r.text is not None}
    assert got == want
    counts = {(r.doc_id, r.para_id): r.tokens for r in paras.collect()}
    for r in docs.collect():
        for i, p in enumerate((r.text or "").split("\n")):
            if r.text is not None:
                assert counts[(r.doc_id, i)] == count_tokens_py(p)


def test_token_count(spark, small_dir, docs):
    got = {r.doc_id: r for r in cp.token_count(spark, small_dir).collect()}
    for r in docs.collect():
        if r.text is None:
            continue
        toks = spaced_tokens_py(r.text)
        g = got[r.doc_id]
        assert g.tokens == len(toks)
        if len(toks) <= 1000:
            assert g.head == r.text and g.both == r.text
        else:
            assert g.head == "".join(toks[:1000])
            assert g.both == "".join(toks[:500]) + "..." + "".join(toks[-500:])


def test_token_rule_cases(spark):
    from pyspark.sql import functions as F

    from tessera.functions.tokens import token_count

    cases = ["", "a", "Hello, world!", "中文字", "été 12.5%", "  x  ", "ab中cd"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(token_count(F.col("t"))).collect()]
    assert got == [0, 1, 4, 3, 5, 1, 3]


def test_clean_paragraph_matches_sql(spark, mid_dir):
    assert_same(cp.clean_paragraph(spark, mid_dir), mid_dir, cp.CLEAN_PARAGRAPH_SQL)


def test_extract_links_matches_sql(spark, mid_dir):
    assert_same(cp.extract_links(spark, mid_dir), mid_dir, cp.EXTRACT_LINKS_SQL)


def test_chunk_rules_by_hand():
    # Three paragraphs of 3, 3 and 3 tokens with a page of 5 tokens: no two fit together.
    chunks = co.chunk_text("a b c\nd e f\ng h i", page_size=5, overlap_chars=0)
    assert chunks == [("a b c", 3), ("d e f", 3), ("g h i", 3)]
    # With overlap, the next chunk opens with the previous paragraph when it is short enough.
    chunks = co.chunk_text("a b c\nd e f\ng h i", page_size=7, overlap_chars=5)
    assert chunks == [("a b c\nd e f", 6), ("d e f\ng h i", 6)]
    # A paragraph larger than a page splits into sentences, then into token slices.
    long = "one two three. four five six seven eight nine ten eleven"
    chunks = co.chunk_text(long, page_size=4, overlap_chars=0)
    assert [t for _, t in chunks] == [3, 4, 4]
    assert chunks[0][0] == "one two three"


def test_chunk_overlap_by_hand():
    # Three short trailing pieces carry over one by one, as long as their lengths fit: "e", "" and "f".
    chunks = co.chunk_text("a b c d\ne\n\nf\ng h i", page_size=6, overlap_chars=2)
    assert chunks == [("a b c d\ne\n\nf", 6), ("e\n\nf\ng h i", 5)]
    # What carried over counts again for the chunk after the next.
    chunks = co.chunk_text("a\nb\nc\nd\ne", page_size=3, overlap_chars=2)
    assert chunks == [("a\nb\nc", 3), ("b\nc\nd", 3), ("c\nd\ne", 3)]
    # A sentence that fits a page but not beside the overlap is taken whole.
    chunks = co.chunk_text("a b\nc d e f", page_size=4, overlap_chars=3)
    assert chunks == [("a b", 2), ("a b\nc d e f", 6)]
    # A long sentence is cut, and its rest is packed with what follows.
    chunks = co.chunk_text("1 2 3 4 5\n6 7", page_size=4, overlap_chars=0)
    assert [t for _, t in chunks] == [4, 3]


def test_chunk_documents_spark_equals_python(spark, docs):
    got = sorted((r.doc_id, r.chunk_id, r.content, r.tokens)
                 for r in co.chunk_documents(docs, page_size=500, whole_doc_limit=300).collect())
    want = []
    for r in docs.collect():
        if r.text is None:
            continue
        n = count_tokens_py(r.text)
        if n <= 300:
            want.append((r.doc_id, 0, r.text, n))
        else:
            want += [(r.doc_id, i, c, t) for i, (c, t) in enumerate(co.chunk_text(r.text, 500))]
    assert got == sorted(want)
    assert all(count_tokens_py(c) == t for _, _, c, t in got)


def test_vector_search_against_numpy(spark, mid_dir):
    got = {(r.vec_id, r.rank): (r.neighbor_id, r.distance) for r in cp.vector_search(spark, mid_dir).collect()}
    emb = spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()
    ok = [(r.vec_id, np.array(r.embedding, dtype=np.float64)) for r in emb
          if r.embedding is not None and all(x is not None for x in r.embedding)]
    for vid, v in ok[:60]:
        cands = sorted((float(((v - w) ** 2).sum()), wid) for wid, w in ok if wid != vid and len(w) == len(v))
        for rank, (dist, wid) in enumerate(cands[:10], 1):
            gid, gdist = got[(vid, rank)]
            assert abs(gdist - dist) < 1e-9 * max(1.0, dist)
            assert gid == wid or abs(gdist - dist) < 1e-12


def test_retrieve_respects_budget(spark, small_dir):
    out = cp.retrieve(spark, small_dir)
    per_item = {}
    for r in out.collect():
        per_item[r.item_id] = per_item.get(r.item_id, 0) + r.tokens
        assert count_tokens_py(r.content) == r.tokens
    assert per_item and max(per_item.values()) <= 20000


def test_url_features_cases(spark):
    from urllib.parse import unquote

    # URLs made up for the test.
    urls = ["https://example.org/a/b/R%C3%A9sum%C3%A9+1.PNG?x=1#f", "http://example.org/dir/", "/local/file.pdf",
            "ftp://host/x.jpeg", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    got = {r.page_id: r for r in co.url_features(pages).collect()}
    assert got[0].base_name == unquote("R%C3%A9sum%C3%A9") + "+1.PNG" and got[0].is_image and got[0].is_http
    assert got[1].base_name == "dir" and not got[1].is_image
    assert got[2].base_name == "file.pdf" and not got[2].is_http
    assert got[3].is_image and not got[3].is_http
    assert got[4].url_key is None and got[4].base_name is None


def test_vector_ranking_reads_whole_chunks(spark):
    passage = "copper lanterns drift above the quiet harbour"
    filler = "ordinary words about nothing in particular " * 140
    chunks = spark.createDataFrame([(1, 0, filler), (2, 0, filler[:4000] + passage), (3, 0, "copper and other words"), (4, 0, None)],
                                   "doc_id long, chunk_id int, content string")
    queries = spark.createDataFrame([(7, passage)], "item_id long, text string")
    ranks = {r.doc_id: r["rank"] for r in cp.vector_ranking(spark, chunks, queries).collect()}
    assert sorted(ranks.values()) == [1, 2, 3, 4] and ranks[2] == 1


def test_short_texts_are_told_apart_by_length(docs):
    """Tokens of a text too short to need the packer are counted once, for the result."""
    plan = co.chunk_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert len(filters) == 2
    assert all(line.index("length(text") < line.index("regexp_extract_all") for line in filters)
