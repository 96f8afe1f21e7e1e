"""Benchmark passages in texts, against a direct search for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.llm import decontamination
from tessera.llm.decontamination import find_contamination, is_contaminated, remove_contaminated, remove_spans

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(text, items):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit.update(range(at, at + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def made_up():
    """Random words, some texts with parts of items, and odd texts and items."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(40)] + ["Été", "É", "x-ray"]
    items = [(k, " ".join(rng.choices(vocabulary, k=30))) for k in range(9)]
    items += [(20, "Only Five Words stand here"), (21, "w1 w2"), (22, None), (23, " .. "), (24, items[0][1]), (25, "")]
    texts = [None, "", "...", "w1", "w1, W2!", "only five-words stand HERE"]
    for _ in range(60):
        parts = rng.choices(vocabulary, k=rng.choice([3, 60, 300]))
        own = rng.choice(items)[1] or ""
        cut = own.upper().split()[rng.randrange(5):rng.randrange(12, 31)]
        texts.append(", ".join([*parts[:9], *cut, *parts[9:]]))
    return items, texts


def test_equals_a_direct_search(spark, monkeypatch):
    items, texts = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_words string")
    wanted = [(k, *brute_force(t, items)) for k, t in enumerate(texts)]
    for block in (decontamination.BLOCK, 50):
        monkeypatch.setattr(decontamination, "BLOCK", block)
        rows = find_contamination(df, benchmark).select("doc_id", "contamination.*", is_contaminated().alias("bad")).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == wanted
        assert all(r.bad == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)
        assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in rows)


def test_removal(spark):
    passage = " ".join(f"q{k}" for k in range(15))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    df = spark.createDataFrame([(1, f"(Before) {passage}, after."), (2, "clean text"), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in remove_contaminated(df, benchmark).collect()) == [2, 3]
    assert dict(remove_spans(df, benchmark).collect()) == {1: "(Before) after.", 2: "clean text", 3: None}
    assert remove_contaminated(df.limit(0), benchmark).count() == 0
    nameless = spark.createDataFrame([(1, passage), (None, passage)], "item_id long, text string")
    found = find_contamination(df.withColumn("a.b c", F.lit(1)), nameless).where("doc_id = 1").first()
    assert (found["a.b c"], found.contamination.n_hit, found.contamination["items"]) == (1, 15, ["1"])
    assert remove_contaminated(df, benchmark.limit(0)).count() == 3
