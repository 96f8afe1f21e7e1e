"""Documents to paragraphs, token budgets, cleaned text and retrieval chunks.

All operators are row-local except :func:`chunk_documents`, whose greedy
packing is sequential within a document; it runs in ``mapInPandas`` on the
executors, and only for documents too large to be one chunk.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, takewhile
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import (
    count_tokens_py,
    head_and_tail_tokens,
    head_tokens,
    spaced_tokens_py,
    token_count,
)
from tessera.operators.relational import ordered_join, spread
from tessera.session import ship_package

PAGE_SIZE = 500
WHOLE_DOC_LIMIT = 20000
OVERLAP_CHARS = 150
SENTENCE_SPLIT = re.compile(r"\. |。")


def split_paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per newline-separated paragraph (empty ones kept) with its token count."""
    p = spread(docs).select("doc_id", F.posexplode(F.split(F.col(text), "\n", -1)).alias("para_id", "text"))
    return p.select("doc_id", F.col("para_id").cast("int"), "text", token_count(F.col("text")).alias("tokens"))


def plain_text(paragraphs: DataFrame) -> DataFrame:
    """Inverse of :func:`split_paragraphs`: paragraphs joined by newlines in order."""
    g = paragraphs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("para_id", "text"))).alias("_p"))
    return g.select("doc_id", F.array_join(F.transform("_p", lambda s: s["text"]), "\n").alias("text"))


def token_budget(docs: DataFrame, n: int = 1000) -> DataFrame:
    """Token count, the head cut to ``n`` tokens, and head plus tail around ``...``."""
    t = F.col("text")
    return spread(docs).select("doc_id", token_count(t).alias("tokens"), head_tokens(t, n).alias("head"),
                       head_and_tail_tokens(t, n).alias("both"))


def clean_paragraph(text: Column) -> Column:
    """Drop ``(cid:N)`` font ids and 21+ hex runs, collapse 7+ filler runs to a tab and
    3+ newlines to two, in that order."""
    out = F.regexp_replace(text, r"\(cid:[0-9]+\)", "")
    out = F.regexp_replace(out, r"[0-9a-fA-F]{21,}", "")
    # Runs of 7 or more of these filler characters: . - space — 。 _ *
    out = F.regexp_replace(out, r"[.\- —。_*]{7,}", "\t")
    return F.regexp_replace(out, r"\n{3,}", "\n\n")


# --- chunking -------------------------------------------------------------------------


class Piece(NamedTuple):
    """A stretch of a document that is packed whole if it can be; ``kind`` names how it was cut."""

    text: str
    tokens: int
    kind: str


def _finer(piece: Piece, page_size: int) -> list[Piece]:
    """What a piece falls apart into: paragraphs into sentences, too long sentences into slices."""
    if piece.kind == "paragraph":
        sentences = [(s, count_tokens_py(s)) for s in SENTENCE_SPLIT.split(piece.text)]
        return [Piece(s, n, "sentence") for s, n in sentences if n]
    if piece.kind == "sentence" and piece.tokens > page_size:
        tokens = spaced_tokens_py(piece.text)
        cuts = [tokens[k:k + page_size] for k in range(0, len(tokens), page_size)]
        return [Piece("".join(c), len(c), "slice") for c in cuts]
    return []


def _trailing(pieces: list[Piece], chars: int) -> list[Piece]:
    """The last pieces whose lengths sum to at most ``chars``."""
    sums = accumulate(len(p.text) for p in reversed(pieces))
    return pieces[len(pieces) - sum(1 for _ in takewhile(lambda n: n <= chars, sums)):]


def chunk_text(text: str, page_size: int = PAGE_SIZE, overlap_chars: int = OVERLAP_CHARS) -> list[tuple[str, int]]:
    """One document's chunks of about ``page_size`` tokens, as ``(content, tokens)``.

    Pieces wait in a queue, at first the paragraphs.  A piece joins the chunk
    if it fits.  If not, the chunk is closed, and the next one opens with the
    trailing pieces of up to ``overlap_chars`` characters.  A piece that does
    not even fit beside those goes back to the queue in finer pieces, or is
    taken anyway if it has none.
    """
    waiting = deque(Piece(p, count_tokens_py(p), "paragraph") for p in text.split("\n"))
    chunks: list[list[Piece]] = []
    chunk: list[Piece] = []
    opening = 0
    while waiting:
        piece = waiting.popleft()
        if sum(p.tokens for p in chunk) + piece.tokens <= page_size:
            chunk.append(piece)
        elif len(chunk) > opening:
            chunks.append(chunk)
            chunk = _trailing(chunk, overlap_chars)
            opening = len(chunk)
            waiting.appendleft(piece)
        elif finer := _finer(piece, page_size):
            waiting.extendleft(reversed(finer))
        else:
            chunk.append(piece)
    if len(chunk) > opening:
        chunks.append(chunk)
    return [("\n".join(p.text for p in c), sum(p.tokens for p in c)) for c in chunks]


CHUNK_SCHEMA = "doc_id bigint, chunk_id int, content string, tokens int"


def _chunk_batches(page_size: int, overlap_chars: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                for i, (content, tokens) in enumerate(chunk_text(text, page_size, overlap_chars)):
                    rows.append((doc_id, i, content, tokens))
            yield pd.DataFrame(rows, columns=["doc_id", "chunk_id", "content", "tokens"])

    return run


def chunk_documents(docs: DataFrame, page_size: int = PAGE_SIZE, whole_doc_limit: int = WHOLE_DOC_LIMIT,
                    overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Retrieval chunks ``(doc_id, chunk_id, content, tokens)``.

    Documents within ``whole_doc_limit`` tokens are one chunk, built in the JVM;
    only larger ones go through the Python packer.  A text without more
    characters than that has no more tokens either, so the two kinds are told
    apart without counting tokens in short texts.
    """
    text = F.col("text")
    d = spread(docs.where(text.isNotNull())).select("doc_id", "text")
    large = F.when(F.length(text) <= whole_doc_limit, F.lit(False)).otherwise(token_count(text) > whole_doc_limit)
    whole = d.where(~large).select(
        "doc_id", F.lit(0).alias("chunk_id"), text.alias("content"), token_count(text).alias("tokens"))
    big = d.where(large).select("doc_id", "text")
    ship_package(docs.sparkSession)
    packed = big.mapInPandas(_chunk_batches(page_size, overlap_chars), CHUNK_SCHEMA)
    return whole.unionByName(packed)


# --- links and URLs ----------------------------------------------------------------------

BARE_URL = r"https?://[^\p{IsWhite_Space}]+"
MARKDOWN_LINK = r"!?\[[^\]]*\]\(([^)]+)\)"
# Image files referenced by path in generated replies (charts saved by executed code).
FIGURE_PATH = r"[^\p{IsWhite_Space}()\[\]'\"]+\.(?:png|jpe?g|gif|svg|webp)"


def figure_paths(text: Column) -> Column:
    """Image file paths mentioned in the text, in order."""
    return F.regexp_extract_all(text, F.lit(FIGURE_PATH), 0)


def extract_links(docs: DataFrame) -> DataFrame:
    """Bare URLs and Markdown link targets per document, numbered per kind."""
    urls = docs.select("doc_id", F.lit("url").alias("kind"),
                       F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(BARE_URL), 0)).alias("pos", "url"))
    md = docs.select("doc_id", F.lit("markdown").alias("kind"),
                     F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(MARKDOWN_LINK), 1)).alias("pos", "url"))
    return urls.unionByName(md).select("doc_id", "kind", F.col("pos").cast("int"), "url")


_SCHEME_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
WS = r"\p{IsWhite_Space}"
IMAGE_SUFFIXES = ("jpg", "jpeg", "png", "webp")


def url_base_name(url: Column) -> Column:
    path = F.when(url.rlike(_SCHEME_PATH), F.regexp_extract(url, _SCHEME_PATH, 1)).otherwise(
        F.regexp_extract(url, r"^([^?#]*)", 1))
    last = F.substring_index(path, "/", -1)
    decoded = F.coalesce(F.try_url_decode(F.replace(last, F.lit("+"), F.lit("%2B"))), last)
    name = F.regexp_replace(decoded, rf"^{WS}+|{WS}+$", "")
    segments = F.filter(F.transform(F.split(url, "/"), lambda s: F.regexp_replace(s, rf"^{WS}+|{WS}+$", "")),
                        lambda s: s != "")
    return F.when(name != "", name).otherwise(F.try_element_at(segments, F.lit(-1)))


def url_features(pages: DataFrame) -> DataFrame:
    u = F.col("url")
    base = url_base_name(u)
    lower = F.lower(base)
    is_image = F.lit(False)
    for suffix in IMAGE_SUFFIXES:
        is_image = is_image | lower.endswith(suffix)
    return pages.select(
        "page_id", F.sha2(u, 256).alias("url_key"), base.alias("base_name"),
        (u.startswith("http://") | u.startswith("https://")).alias("is_http"),
        F.when(base.isNotNull(), is_image).alias("is_image"),
    )


# --- web pages ----------------------------------------------------------------------------------


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.title, self.skip, self.in_title = [], [], 0, False

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "title":
            self.in_title = True

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        elif tag == "title":
            self.in_title = False

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        elif not self.skip:
            self.parts.append(data)


def page_text(html: str) -> tuple[str, str]:
    """Title and visible text of one page: tags add no separator, script and style are dropped."""
    c = _PageParser()
    c.feed(html or "")
    c.close()
    return "".join(c.title).strip(), "".join(c.parts)


#: Pages that a task holds as Python texts at once.
PAGE_ROWS = 64


def _pages_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for start in range(0, b.num_rows, PAGE_ROWS):
            part = b.slice(start, PAGE_ROWS)
            found = [page_text(h) for h in part.column(1).to_pylist()]
            titles, bodies = (pa.array([row[k] for row in found], pa.string()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([part.column(0), titles, bodies], ["page_id", "title", "body"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Title and cleaned non-blank paragraphs of every raw web page.

    HTML is parsed in Python, few pages at a time (its standard parser tolerates
    unclosed tags and script text such as ``</p>``); splitting into
    paragraphs, cleaning and blank-line removal are Spark expressions.
    """
    ship_package(pages.sparkSession)
    text = spread(pages.select(F.col("page_id").cast("bigint"), "html")).mapInArrow(_pages_batches,
                                                                                   "page_id bigint, title string, body string")
    paras = text.select("page_id", "title", F.posexplode(F.split("body", "\n", -1)).alias("_pos", "_p"))
    cleaned = paras.withColumn("text", F.regexp_replace(clean_paragraph(F.col("_p")), rf"^{WS}+|{WS}+$", ""))
    kept = cleaned.where(F.col("text") != "")
    w = Window.partitionBy("page_id").orderBy("_pos")
    return kept.select("page_id", "title", (F.row_number().over(w) - 1).cast("int").alias("para_id"), "text")


# --- tables to Markdown ---------------------------------------------------------------------------


def tables_to_markdown(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """One Markdown pipe table per ``group`` value, rows in ``order``.

    Columns that are NULL on every row of a group and rows that are NULL in
    every column are dropped; other NULLs are blank cells.  Only column
    counts are aggregated per group before rows are rendered, so a large
    group is rendered in parallel and only joined into one text at the end.
    """
    cols = [c for c in df.columns if c != group]
    counts = df.groupBy(group).agg(*[F.count(c).alias(f"_n_{c}") for c in cols])
    rows = df.where(F.greatest(*[F.col(c).isNotNull() for c in cols]) if len(cols) > 1
                    else F.col(cols[0]).isNotNull()).join(counts, group)
    kept = [F.when(F.col(f"_n_{c}") > 0, F.lit(c)) for c in cols]
    cells = [F.when(F.col(f"_n_{c}") > 0,
                    F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"\|", "\\\\|")) for c in cols]
    rows = rows.select(group, *order, F.array_compact(F.array(*kept)).alias("_head"),
                       F.concat(F.lit("| "), F.array_join(F.array_compact(F.array(*cells)), " | "), F.lit(" |"))
                       .alias("_line"))
    body = rows.groupBy(group).agg(F.first("_head").alias("_head"),
                                   ordered_join(F.col("_line"), [F.col(o) for o in order], "\n").alias("_body"))
    header = F.concat(F.lit("| "), F.array_join("_head", " | "), F.lit(" |\n|"),
                      F.array_join(F.transform("_head", lambda _: F.lit(" --- ")), "|"), F.lit("|\n"))
    return body.select(group, F.concat(header, F.col("_body")).alias("markdown"))


# --- incremental chunk store -----------------------------------------------------------------------


def cache_key(text: Column, page_size: int, whole_doc_limit: int) -> Column:
    """SHA-256 hex of a document's text together with the chunking settings."""
    return F.sha2(F.concat_ws("\u0000", F.coalesce(text, F.lit("")), F.lit(str(page_size)),
                              F.lit(str(whole_doc_limit))), 256)


def stale_documents(docs: DataFrame, stored: DataFrame, page_size: int = PAGE_SIZE,
                    whole_doc_limit: int = WHOLE_DOC_LIMIT) -> DataFrame:
    """``(doc_id, cache_key)`` of the documents whose stored chunks are missing or out of date.

    ``cache_key`` is that of the text as it is now, NULL for documents that are
    no longer present."""
    now = docs.where(F.col("text").isNotNull()).select("doc_id", cache_key(F.col("text"), page_size, whole_doc_limit).alias("cache_key"))
    have = stored.select("doc_id", F.col("cache_key").alias("_stored")).distinct()
    return now.join(have, "doc_id", "full_outer").where(~F.col("cache_key").eqNullSafe(F.col("_stored"))).select("doc_id", "cache_key")


def refresh_chunks(docs: DataFrame, stale: DataFrame, page_size: int = PAGE_SIZE, whole_doc_limit: int = WHOLE_DOC_LIMIT) -> DataFrame:
    """New chunks of the ``stale`` documents, and one row without a chunk for each of them, which removes the old ones."""
    todo = docs.select("doc_id", "text").join(stale, "doc_id", "left_semi")
    fresh = chunk_documents(todo, page_size, whole_doc_limit).join(stale, "doc_id").select(
        "doc_id", "chunk_id", "cache_key", "content", "tokens")
    return fresh.unionByName(stale.select("doc_id"), allowMissingColumns=True)


def replace_documents(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` chunks with those of the documents in ``changes`` replaced."""
    kept = stored.join(changes.select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.unionByName(changes.where(F.col("chunk_id").isNotNull()))
