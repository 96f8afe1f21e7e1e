"""URL verdicts: listed rules against SQL, mined combinations on made-up URLs."""

from __future__ import annotations

import os

import duckdb
import pytest

from tessera.llm.url_rules import LISTED_PAGES_SQL, filter_urls, filtered_pages, mine_combinations


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listed_rules_equal_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{base}/pages.parquet'")
    wanted = {r[0]: r[1:] for r in con.execute(LISTED_PAGES_SQL).fetchall()}
    found = filtered_pages(spark, base).collect()
    assert len(found) == len(wanted)
    for r in found:
        host, path, rule, verdict = wanted[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_mined_combinations(spark):
    """Made-up URLs: ``win`` and ``cheap`` together mark a rejected page, either alone doesn't."""
    rows = [(f"http://{h}{k % 7}.example.org/x/{p}/{k}?ref=1", h == "win." and p == "cheap")
            for k in range(60) for h in ("win.", "good.") for p in ("cheap", "news")]
    labelled = spark.createDataFrame([*rows, (None, True), ("http://a.org/", None)], "url string, blocked boolean")
    mined = mine_combinations(labelled, support=0.05).collect()
    assert [sorted(r.tokens) for r in mined] == [["host:win", "path:cheap"]]
    urls = ["https://new.win.example.org/cheap/", "http://win.example.org/news/", "http://example.org/cheap", None, "cheap win", "",
            "HTTP://WIN.com/CHEAP#x", "http://a.NET/", "http://a.net", "http://en.example.net/en/1", "x://org/fr/://b"]
    df = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = sorted(map(tuple, filter_urls(df, labelled, support=0.05).collect()))
    assert [r[4] for r in found] == ["block", "allow", "allow", "allow", "allow", "allow", "block", "block", "allow", "allow", "allow"]
    assert found[3][1:3] == ("", "") and found[6][1:3] == ("win.com", "/CHEAP") and found[10][1:4] == ("org", "/fr/://b", "org/fr/")
    assert {r.verdict for r in filter_urls(df, labelled.limit(0)).collect()} == {"allow", "block"}
    assert filter_urls(df.limit(0), labelled).count() == 0
