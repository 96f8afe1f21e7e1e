"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tessera.llm.components import connected_components
from tessera.llm.ngram_join import near_copies, one_of_each_group

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, size, up, down):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    part = list(range(len(rows)))

    def root(k):
        while part[k] != k:
            k = part[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and down * common >= up * len(sets[a] | sets[b]):
                part[root(a)] = root(b)
    least = {}
    for k, (key, _) in enumerate(rows):
        least[root(k)] = min(key, least.get(root(k), key))
    return sorted((key, len(sets[k]), least[root(k)] if sets[k] else key) for k, (key, _) in enumerate(rows))


def made_up_rows():
    """Families of copies with a few changed words each, and odd texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n\t", "One", "one", "one two", "One TWO", "é É", "É é", "x " * 500]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([12, 40, 90, 200]))
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(k * 3, t) for k, t in enumerate(texts)]


def test_components_equal_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, n long, set_id string").repartition(5)
    for size, up in ((3, 90), (5, 80)):
        found = sorted(map(tuple, near_copies(df, size=size, share=(up, 100)).collect()))
        assert found == brute_force(rows, size, up, 100)


def test_repeated_and_missing_keys(spark):
    """Versions of a text under one key are compared by their own words."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for key in range(12):
        for changes in (0, 5, 5, 6, 7, 8):
            copy = [f"{w}-{key}" for w in base]
            for at in rng.sample(range(200), changes):
                copy[at] = f"new{rng.random()}"
            rows.append((key, " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copies(df).collect())) == brute_force(rows, 3, 90, 100)
    loose = [(None, rows[0][1]), (None, rows[0][1] + " end"), (None, rows[6][1]), (7, rows[6][1] + " end"), (None, None)]
    found = near_copies(spark.createDataFrame(loose, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == [
        (-1, 0, -1), (-1, 198, -1), (-1, 198, 7), (-1, 199, -1), (7, 199, 7)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(3, text), (1, text + " more"), (2, None), (4, ""), (5, "other words")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in one_of_each_group(df).collect()) == [1, 2, 4, 5]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:], strict=False)) + [(7, 7), (100, 101), (101, 100)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}
