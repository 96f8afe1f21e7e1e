"""Finding benchmark passages in training texts by their word n-grams.

The benchmark's windows of a fixed number of words form a hash set that is
broadcast in blocks of a fixed size.  Every window of the training texts is
looked up by its hash, and each hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

WINDOW = 13
#: Windows in one broadcast; a larger benchmark takes several passes over the texts.
BLOCK = 400_000
_FLAG_BITS = 22


def _joined(raw: bytes, words: arrays.Words, first: int, size: int) -> bytes:
    return b" ".join([raw[a:b] for a, b in zip(words.start[first:first + size].tolist(), words.end[first:first + size].tolist(), strict=True)])


def benchmark_windows(benchmark: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """Distinct ``(item, size, hash, words)`` of all windows; a shorter item is one window of its own size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                data = arrays.lower_ascii(s.data)
                words, raw = arrays.find_words(data, s.offsets, arrays.ALPHANUMERIC), data.tobytes()
                at = arrays.bounds(words.text, s.last - s.first).tolist()
                rows = []
                for name, a, b in zip(batch.column(0)[s.first:s.last].to_pylist(), at[:-1], at[1:], strict=True):
                    own = min(size, b - a)
                    if own:
                        hashes = arrays.hash_windows(words.hash[a:b], own).view(np.int64).tolist()
                        rows += [(name, own, h, _joined(raw, words, a + k, own)) for k, h in enumerate(hashes)]
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                    ["item", "size", "hash", "words"])

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "item string, size int, hash long, words binary").distinct()


def _mark(df: DataFrame, windows: pa.Table) -> DataFrame:
    """Add one block's hits to ``spans`` and ``items`` of ``df(row, text, n_words, spans, items)``."""
    hashes = windows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    windows = windows.take(order)
    shared = df.sparkSession.sparkContext.broadcast(
        (hashes[order], windows["words"].to_pylist(), windows["item"].to_pylist(), sorted(set(windows["size"].to_pylist()))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, text_of, item_of, sizes = shared.value
        flags = np.zeros(1 << _FLAG_BITS, bool)
        shift = np.uint64(64 - _FLAG_BITS)
        flags[known >> shift] = True
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                count = s.last - s.first
                data = arrays.lower_ascii(s.data)
                words = arrays.find_words(data, s.offsets, arrays.ALPHANUMERIC)
                at, raw = arrays.bounds(words.text, count), data.tobytes()
                steps = np.zeros(len(words.start) + 1, np.int64)
                items = [set(x) for x in batch.column(4)[s.first:s.last].to_pylist()]
                for own, spans in enumerate(batch.column(3)[s.first:s.last].to_pylist()):
                    for span in spans:
                        steps[at[own] + span["start"]] += 1
                        steps[at[own] + span["end"]] -= 1
                for size in sizes:
                    hashes = arrays.hash_windows(words.hash, size)
                    maybe = np.flatnonzero(flags[hashes >> shift])
                    maybe = maybe[words.text[maybe] == words.text[maybe + size - 1]]
                    low, high = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
                    for k, a, b in np.stack([maybe, low, high], 1)[low < high].tolist():
                        passage = _joined(raw, words, k, size)
                        hit = [item_of[x] for x in range(a, b) if text_of[x] == passage]
                        if hit:
                            items[words.text[k]].update(x for x in hit if x is not None)
                            steps[k] += 1
                            steps[k + size] -= 1
                covered = np.cumsum(steps[:-1]) > 0
                opens, closes = covered.copy(), covered.copy()
                opens[1:] &= ~covered[:-1] | (words.text[1:] != words.text[:-1])
                closes[:-1] &= ~covered[1:] | (words.text[1:] != words.text[:-1])
                start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                first = at[words.text[start]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(start - first, pa.int32()), pa.array(end - first, pa.int32())], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, count), batch.column(1).slice(s.first, count), pa.array(np.diff(at), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(start, at), pa.int32()), spans),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    ["row", "text", "n_words", "spans", "items"])

    return df.mapInArrow(scan, df.schema)


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", size: int = WINDOW, into: str = "contamination") -> DataFrame:
    """``df`` with the struct column ``into``: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case.  A word is hit when it lies in an occurrence of one of
    the benchmark's windows.  ``spans`` are the runs of hit words (start and
    end, exclusive, counted in words), ``items`` the items with windows found.
    NULL and empty texts have no words; an item without words matches nothing,
    and one with a NULL id marks words but isn't listed.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = run_dir(spark, "benchmark-windows")
    benchmark_windows(benchmark, item, item_text, size).write.parquet(path)
    windows = spark.read.parquet(path)
    blocks = max(1, -(-windows.count() // BLOCK))
    kept = [c for c in df.columns if c != into]
    marked = df.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                       F.expr("cast(array() as array<string>)").alias("items"))
    for k in range(blocks):
        marked = _mark(marked, windows.where(F.pmod("hash", F.lit(blocks)) == k).toArrow())
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return marked.select(*[F.col("row")[c].alias(c) for c in kept],
                         F.struct("n_words", hit.alias("n_hit"), "spans", "items").alias(into))


def is_contaminated(into: str = "contamination", one_in: int = 20):
    """Hit words make up at least one in ``one_in`` of a text's words."""
    found = F.col(into)
    return (found["n_hit"] > 0) & (one_in * found["n_hit"] >= found["n_words"])


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is not contaminated."""
    found = find_contamination(df, benchmark, text, into="_contamination")
    return found.where(~is_contaminated("_contamination")).drop("_contamination")


def remove_spans(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with benchmark passages cut from its texts, from their first word to their last."""
    found = find_contamination(df, benchmark, text, into="_contamination")
    word, gap = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]|[A-Z]", r"(?:(?![A-Z])[\x00-\x2F\x3A-\x60\x7B-\x7F])"
    parts = F.regexp_extract_all(text, F.lit(f"(?s)((?:{word})+{gap}*|^{gap}+)"), F.lit(1))
    lead = F.when(F.col(text).rlike(f"^{gap}"), 1).otherwise(0)
    rest = F.array_join(F.filter(parts, lambda _, k: ~F.exists(
        F.col("_contamination")["spans"], lambda s: (k - lead >= s["start"]) & (k - lead < s["end"]))), "")
    cut = F.when(F.size(F.col("_contamination")["spans"]) > 0, rest).otherwise(F.col(text))
    return found.withColumn(text, cut).drop("_contamination")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in all ``documents``: words, hit words and items per document."""
    found = find_contamination(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
