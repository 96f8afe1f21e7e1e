"""Corpus and retrieval jobs over ``documents``, ``benchmark`` (queries), ``embeddings``
and ``pages``.

Retrieval jobs chunk the documents once per run, write the chunks to the
session's shared folder and read them back, so the index, the corpus
statistics and the budget filling all start from the same committed chunks
instead of re-running the chunker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus as co
from tessera.operators import inference as inf
from tessera.operators import retrieval as rt
from tessera.session import run_dir
from tessera.sources import sinks
from tessera.sources.buckets import BucketedTable
from tessera.sources.tables import Tables


def stored_chunks(spark: SparkSession, base: str) -> DataFrame:
    chunks = co.chunk_documents(Tables(spark, base).documents)
    return sinks.overwrite_table(chunks, run_dir(spark, "chunks"))


def stored_index(spark: SparkSession, chunks: DataFrame) -> DataFrame:
    """The chunks' postings, written once per run: document frequencies, the mean
    IDF and the scores all read the same stored postings."""
    return sinks.overwrite_table(rt.term_index(chunks), run_dir(spark, "postings"))


def keyword_scores(spark: SparkSession, chunks: DataFrame, queries: DataFrame) -> DataFrame:
    """Stored BM25 scores ``(item_id, doc_id, chunk_id, score)`` of every chunk that shares a term with a query."""
    scores = rt.bm25_scores(chunks, queries, index=stored_index(spark, chunks))
    return sinks.overwrite_table(scores, run_dir(spark, "keyword_scores"))


def reachable_scores(spark: SparkSession, chunks: DataFrame, queries: DataFrame) -> DataFrame:
    """Stored BM25 scores of the chunks that can be retrieved for each query."""
    scores = rt.bm25_scores(chunks, queries, index=stored_index(spark, chunks))
    return sinks.overwrite_table(rt.reachable_scores(scores, chunks), run_dir(spark, "reachable_scores"))


def keyword_ranking(spark: SparkSession, chunks: DataFrame, queries: DataFrame) -> DataFrame:
    """``(item_id, doc_id, chunk_id, score, rank)`` of every chunk that shares a term with a query."""
    return rt.rank_scores_distributed(keyword_scores(spark, chunks, queries)).select(
        "item_id", "doc_id", "chunk_id", "score", "rank")


def split_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    """Newline-separated paragraphs of every document with token counts."""
    return co.split_paragraphs(Tables(spark, base).documents)


def token_count(spark: SparkSession, base: str) -> DataFrame:
    """Token count per document, and the document cut to 1,000 tokens (head; head and tail)."""
    return co.token_budget(Tables(spark, base).documents, 1000)


def clean_paragraph(spark: SparkSession, base: str) -> DataFrame:
    """Extracted text cleaned of font ids, hex runs, filler runs and excess blank lines."""
    d = Tables(spark, base).documents
    return d.select("doc_id", co.clean_paragraph(F.col("text")).alias("cleaned"))


def chunk_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token-bounded retrieval chunks with overlap; small documents stay whole."""
    return co.chunk_documents(Tables(spark, base).documents)


def term_index(spark: SparkSession, base: str) -> DataFrame:
    """Keyword postings of all chunks."""
    return rt.term_index(stored_chunks(spark, base))


def query_terms(spark: SparkSession, base: str) -> DataFrame:
    """Terms of every search query in order, repeats kept."""
    return rt.query_terms(Tables(spark, base).benchmark)


def bm25_search(spark: SparkSession, base: str) -> DataFrame:
    """BM25 score and rank of every query against every chunk sharing a term with it."""
    chunks = stored_chunks(spark, base)
    return keyword_ranking(spark, chunks, Tables(spark, base).benchmark)


def search_quality(spark: SparkSession, base: str) -> DataFrame:
    """How well keyword search finds the documents that quote each benchmark query."""
    t = Tables(spark, base)
    chunks = stored_chunks(spark, base)
    scores = rt.bm25_scores(chunks, t.benchmark, index=stored_index(spark, chunks))
    best = sinks.overwrite_table(scores.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")), run_dir(spark, "document_scores"))
    relevant = sinks.overwrite_table(rt.quoting_documents(t.documents, t.benchmark), run_dir(spark, "quoting_documents"))
    return rt.search_quality(rt.document_places(best, relevant))


def vector_search(spark: SparkSession, base: str) -> DataFrame:
    """Exact 10 nearest neighbours of every embedding among all others."""
    return rt.vector_knn(Tables(spark, base).embeddings, k=10)


def front_part(spark: SparkSession, base: str) -> DataFrame:
    """Query-less fallback: every document's equal share of the token budget."""
    return rt.front_part(stored_chunks(spark, base))


def front_page_boost(spark: SparkSession, base: str) -> DataFrame:
    """Opening chunks pinned ahead of ranked results, per single-document scope."""
    return rt.front_page_boost(stored_chunks(spark, base))


def retrieve(spark: SparkSession, base: str) -> DataFrame:
    """Keyword retrieval per benchmark query within a 20,000-token budget, with fallbacks."""
    chunks = stored_chunks(spark, base)
    queries = Tables(spark, base).benchmark
    return rt.retrieve(chunks, queries, scores=reachable_scores(spark, chunks, queries))


def assemble_context(spark: SparkSession, base: str) -> DataFrame:
    """One context text per query from the retrieved chunks, grouped under document headings."""
    chunks = stored_chunks(spark, base)
    queries = Tables(spark, base).benchmark
    scores = reachable_scores(spark, chunks, queries)
    return rt.assemble_context(rt.retrieve(chunks, queries, scores=scores), rt.rank_scores(scores))


def tfidf_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Top ten TF-IDF terms of every document."""
    docs = Tables(spark, base).documents
    return rt.tfidf_vocabulary(docs, 10, sinks.overwrite_table(rt.term_counts(docs), run_dir(spark, "term_counts")))


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Bare URLs and Markdown link targets in every document."""
    return co.extract_links(Tables(spark, base).documents)


def url_features(spark: SparkSession, base: str) -> DataFrame:
    """Hash key, decoded base name, HTTP and image flags of every page URL."""
    return co.url_features(Tables(spark, base).pages)


# --- DuckDB statements of the same results -------------------------------------------

CLEAN_PARAGRAPH_SQL = r"""
SELECT doc_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
         '\(cid:[0-9]+\)', '', 'g'), '[0-9a-fA-F]{21,}', '', 'g'), '[.\- —。_*]{7,}', chr(9), 'g'),
         '\n{3,}', chr(10) || chr(10), 'g') AS cleaned
FROM documents
"""

EXTRACT_LINKS_SQL = r"""
WITH u AS (SELECT doc_id, regexp_extract_all(text, 'https?://[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+', 0) AS m FROM documents),
     k AS (SELECT doc_id, regexp_extract_all(text, '!?\[[^\]]*\]\(([^)]+)\)', 1) AS m FROM documents)
SELECT doc_id, 'url' AS kind, CAST(generate_subscripts(m, 1) - 1 AS INTEGER) AS pos, unnest(m) AS url FROM u
UNION ALL
SELECT doc_id, 'markdown' AS kind, CAST(generate_subscripts(m, 1) - 1 AS INTEGER) AS pos, unnest(m) AS url FROM k
"""


# --- stored chunks, embeddings, hybrid search, pages, tables ------------------------------------


def refresh_chunk_store(spark: SparkSession, docs: DataFrame, target: str, page_size: int = co.PAGE_SIZE,
                        whole_doc_limit: int = co.WHOLE_DOC_LIMIT) -> tuple[DataFrame, int]:
    """Bring the stored chunk table at ``target`` up to date with ``docs``.

    Only buckets that hold new, changed or removed documents are rewritten; a
    run without any writes nothing.  Returns the current table and the number
    of documents chunked.
    """
    table = BucketedTable(spark, target, "doc_id bigint, chunk_id int, cache_key string, content string, tokens int", ["doc_id"], buckets=64)
    stale = co.stale_documents(docs, table.read(), page_size, whole_doc_limit).persist()
    total, chunked = stale.agg(F.count(F.lit(1)), F.count("cache_key")).first()
    if total:
        changes = co.refresh_chunks(docs, stale, page_size, whole_doc_limit)
        table.merge(changes, (table.version() or 0) + 1, co.replace_documents)
    stale.unpersist()
    return table.read(), chunked


def refresh_chunks(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Incrementally maintained chunk table with each document's cache key."""
    target = target or run_dir(spark, "chunk_store")
    table, _ = refresh_chunk_store(spark, Tables(spark, base).documents, target)
    return table


def embed_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of the first 2,000 characters of every chunk (built-in hashing embedder)."""
    return inf.embed_chunks(stored_chunks(spark, base))


#: More characters than a text can have.
WHOLE = 2 ** 31 - 1


def vector_ranking(spark: SparkSession, chunks: DataFrame, queries: DataFrame, wanted: DataFrame | None = None,
                   depth: int = 1000, slice_chars: int = 2000) -> DataFrame:
    """Ranks of chunks per query by the cosine similarity of their nearest slice: the
    first ``depth`` of each query, and those that ``wanted`` names, however far down.

    The embedder reads short texts, so a chunk is embedded in slices of
    ``slice_chars`` characters and a passage counts wherever it stands.
    Queries are embedded whole."""
    content = F.coalesce("content", F.lit(""))
    last = F.greatest(F.lit(0), F.ceil(F.length(content) / slice_chars).cast("int") - 1)
    parts = F.transform(F.sequence(F.lit(0), last), lambda k: content.substr(k * slice_chars + 1, F.lit(slice_chars)))
    vector = rt.whole_vector(F.col("embedding")).alias("vec")
    slices = inf.embed_texts(chunks.select("doc_id", "chunk_id", F.explode(parts).alias("content")), ["doc_id", "chunk_id"],
                             "content", max_chars=slice_chars).select("doc_id", "chunk_id", vector)
    asked = inf.embed_texts(queries, ["item_id"], "text", max_chars=WHOLE).select("item_id", vector)
    slices, asked = (sinks.overwrite_table(df, run_dir(spark, "vectors")) for df in (slices, asked))
    wanted = spark.createDataFrame([], "item_id bigint, doc_id bigint, chunk_id int") if wanted is None else wanted
    found = rt.block_ranks(asked, slices, wanted, depth)
    return rt.merge_ranks(sinks.overwrite_table(found, run_dir(spark, "vector_ranks")), depth)


def hybrid_search(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Top ``k`` chunks per benchmark query by reciprocal rank fusion of the BM25
    ranking and a vector ranking, with pinned opening chunks first when the
    corpus is a single document.

    The result is that of fusing both rankings in full.  Only chunks near the top
    of either can reach it (:func:`~tessera.operators.retrieval.fusion_depth`), so
    only their exact ranks in both are worked out."""
    chunks = stored_chunks(spark, base)
    queries = Tables(spark, base).benchmark
    ids = ["item_id", "doc_id", "chunk_id"]
    scores = keyword_scores(spark, chunks, queries)
    single = chunks.select(F.count_distinct("doc_id")).scalar() == 1
    pins = rt.front_page_boost(chunks).where(single).withColumn("_one", F.lit(1))
    pinned = queries.select("item_id", F.lit(1).alias("_one")).join(F.broadcast(pins), "_one").drop("_one")
    depth = rt.fusion_depth(k)
    wanted = rt.rank_scores(scores, top=depth).select(*ids).unionByName(pinned.select(*ids))
    vector = sinks.overwrite_table(vector_ranking(spark, chunks, queries, wanted, depth), run_dir(spark, "vector_ranking"))
    keyword = rt.rank_scores_distributed(scores).join(vector.select(*ids), ids, "left_semi").select(*ids, "rank")
    return rt.hybrid_rank(keyword.unionByName(vector), pinned).where(F.col("rank") <= k)


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """Title and cleaned non-blank paragraphs of every raw web page."""
    return co.extract_pages(Tables(spark, base).pages)


def tables_to_markdown(spark: SparkSession, base: str) -> DataFrame:
    """Each contract's lines rendered as one Markdown pipe table for indexing."""
    lines = Tables(spark, base).contract_line
    return co.tables_to_markdown(lines, "contract_id", ["receivable_id", "start_date", "end_date",
                                                        "contract_item_area", "contract_item_price", "delete_flag"])
