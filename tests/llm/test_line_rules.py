"""Quality rules: counts against SQL and a direct count, line limits on made-up hosts."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from tessera.llm.line_rules import TEXT_COUNTS_SQL, judged_documents, kept_documents, quality_rules, text_counts


def repeated(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for k in range(len(words) - 4):
        places.setdefault(tuple(words[k:k + 5]), []).append(k)
    return len({k + n for found in places.values() if len(found) > 1 for k in found for n in range(5)})


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_counts_equal_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = judged_documents(spark, base).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    wanted = {r[0]: r[1:] for r in con.execute(TEXT_COUNTS_SQL).fetchall()}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) for r in found} == wanted
    texts = dict(con.execute("SELECT doc_id, text FROM documents").fetchall())
    for r in found:
        assert r.n_repeat_words == repeated(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_odd_texts(spark):
    texts = [None, "", " ", "\n\n", "a b c d e a b c d e", "x " * 30, "a\x0bb\x1cc d", "\n a \n a \n a", "#*$ %&|<>", "Ünï çödé 🙂"]
    rows = {r.text: r for r in text_counts(spark.createDataFrame([(t, "x") for t in texts], "text string, extra string")).collect()}
    assert [rows[t].n_repeat_words for t in texts] == [repeated(t) for t in texts]
    assert [rows[t].n_words for t in texts] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_lines_above_the_limit(spark):
    notice = "This made-up notice stands on every page of the host and says nothing at all about it"
    own = " ".join(f"{{0}}w{k}" for k in range(12))
    rows = [(k, f"{notice}\n{own.format(k)}", "a", 1) for k in range(40)]
    rows += [(100 + k, f"{notice.upper()} \n w{k}", "a", 1) for k in range(5)]
    rows += [(200, notice, "b", 1), (201, None, None, 1), (202, "word " * 3, None, 1)]
    rows += [(300 + k, "One text that was copied a great many times stays as it is, all of it", "c", 1) for k in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, row int").repartition(3)
    kept = {r.doc_id: r.kept for r in quality_rules(df).collect()}
    assert len(kept) == len(rows)
    assert all(kept[k] for k in [*range(40), 200, *range(300, 350)])
    assert sum(kept[k] for k in range(100, 105)) <= 1 and not kept[201] and not kept[202]
    assert quality_rules(df.limit(0)).count() == 0


def test_removed_lines_are_gone_from_the_text(spark):
    notice = "This made-up notice stands on every page of the host"
    own = [f"page {k} has a line of its own with more than ten words in it\n\n  and this one {k}\n" for k in range(40)]
    rows = [(k, f"{notice.upper()} \n{text}", "a", 1) for k, text in enumerate(own)] + [(100, f"{notice}\n{own[0]}", "b", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, above int").coalesce(1)
    whole = {r[0]: r[1] for r in rows}
    wanted = {k: whole[k] if k in (0, 100) else own[k] for k in whole}
    found = quality_rules(df).collect()
    assert {r.doc_id: r.text for r in found} == wanted
    assert {r.doc_id: r.removed_chars for r in found} == {k: 0 if k in (0, 100) else len(notice) for k in whole}
    left = kept_documents(df)
    assert left.columns == df.columns and {r.doc_id: r.text for r in left.collect()} == wanted


def test_copies_do_not_lower_a_lines_share(spark):
    notice = "This made-up notice stands on a good part of the pages of the host"
    words = "has ten words or more of its own so that it passes"
    rows = [(k, f"{notice}\npage {k} {words}" if k < 30 else f"page {k} {words}", "a") for k in range(200)]
    rows += [(1000 + k, f"one text {words}", "a") for k in range(300)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(r.removed_chars > 0 for r in found) == 29
