"""Search quality and the fallbacks of retrieval against direct Python computations."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tessera.functions.tokens import count_tokens_py, spaced_tokens_py
from tessera.operators import inference as inf
from tessera.plans import corpus as cp


@pytest.fixture(scope="module")
def chunks(spark, small_dir):
    found = defaultdict(list)
    for c in sorted(cp.chunk_documents(spark, small_dir).collect(), key=lambda c: (c.doc_id, c.chunk_id)):
        found[c.doc_id].append(c)
    return found


def test_search_quality(spark, mid_dir):
    docs = [(d.doc_id, d.text or "") for d in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    best = defaultdict(dict)
    for r in cp.bm25_search(spark, mid_dir).collect():
        best[r.item_id][r.doc_id] = max(r.score, best[r.item_id].get(r.doc_id, r.score))
    want = {}
    for q in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect():
        relevant = [d for d, text in docs if q.text in text]
        scores = best[q.item_id]
        places = [1 + sum(s - scores[d] > 1e-9 * abs(s) for s in scores.values()) for d in relevant if d in scores]
        if relevant:
            want[q.item_id] = (len(relevant), min(places, default=None), max(places, default=None),
                               sum(p <= 10 for p in places) / len(relevant))
    got = {r.item_id: (r.n_relevant, r.first_place, r.last_place, r.recall_10) for r in cp.search_quality(spark, mid_dir).collect()}
    assert want and got == want


def test_front_part_shares_the_budget(spark, small_dir, chunks):
    share = 20000 // len(chunks)
    want = {}
    for doc, own in chunks.items():
        left = share
        for c in own:
            if c.tokens > left:
                if left > 0:
                    want[doc, c.chunk_id] = spaced_tokens_py(c.content)[:left], left
                break
            want[doc, c.chunk_id] = spaced_tokens_py(c.content), c.tokens
            left -= c.tokens
    got = {(r.doc_id, r.chunk_id): (spaced_tokens_py(r.content), r.tokens) for r in cp.front_part(spark, small_dir).collect()}
    assert {k: ("".join(t).strip(), n) for k, (t, n) in got.items()} == {k: ("".join(t).strip(), n) for k, (t, n) in want.items()}
    assert all(count_tokens_py("".join(t)) == n for t, n in got.values())


def test_context_joins_what_was_retrieved(spark, small_dir):
    ranks = {(r.item_id, r.doc_id, r.chunk_id): r["rank"] for r in cp.bm25_search(spark, small_dir).collect()}
    found = defaultdict(lambda: defaultdict(list))
    for r in cp.retrieve(spark, small_dir).collect():
        found[r.item_id][r.doc_id].append((r.chunk_id, r.content))
    want = {}
    for item, docs in found.items():
        def order(doc, item=item, docs=docs):
            return min(ranks.get((item, doc, c), 10**9) for c, _ in docs[doc]), doc

        blocks = [f"## {doc}\n\n" + "\n\n...\n\n".join(text for _, text in sorted(docs[doc])) for doc in sorted(docs, key=order)]
        want[item] = (len(docs), "\n\n".join(blocks))
    assert {r.item_id: (r.n_docs, r.context) for r in cp.assemble_context(spark, small_dir).collect()} == want


def test_chunks_are_embedded_by_their_opening(spark, small_dir, chunks):
    embed = inf.hashing_embedder()
    want = {(c.doc_id, c.chunk_id): embed([(c.content or "")[:2000]])[0] for own in chunks.values() for c in own}
    assert {(r.doc_id, r.chunk_id): r.embedding for r in cp.embed_chunks(spark, small_dir).collect()} == want


@pytest.fixture(scope="module")
def many_chunks(spark):
    """A corpus far larger than the budget of the test."""
    text = "array_join(transform(sequence(0L, id % 7), x -> if(x = 3, 'amber', concat('w', (id * 31 + x) % 50))), ' ')"
    return spark.range(2000).selectExpr("id AS doc_id", "0 AS chunk_id", f"{text} AS content", "int(id % 7 + 1) AS tokens").persist()
