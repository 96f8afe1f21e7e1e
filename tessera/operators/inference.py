"""Model and tool calls over tables, with Spark doing the batching, deduplication,
caching and joining.  The model or tool itself is a caller-supplied Python
function; it runs on the executors in pandas batches.
"""

from __future__ import annotations

import json
import re
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.messages import unfenced
from tessera.session import run_dir, ship_package
from tessera.sources.sinks import overwrite_table

# A model maps a list of prompts to a list of replies.
Model = Callable[[list[str]], list[str]]
# An embedder maps a list of texts to a list of vectors.
Embedder = Callable[[list[str]], list[list[float]]]


class BadRequest(Exception):
    """A request the model rejects; it is reported, never retried."""


class TransientError(Exception):
    """A failure worth retrying (rate limit, timeout)."""


def request_key(prompt) -> F.Column:
    """Cache key of a request: SHA-256 of its text."""
    return F.sha2(prompt, 256)


def _call_batches(model: Model, batch_size: int, retries: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys, prompts = b["request_key"].tolist(), b["prompt"].tolist()
            for s in range(0, len(prompts), batch_size):
                ks, ps = keys[s:s + batch_size], prompts[s:s + batch_size]
                replies, errors = [None] * len(ps), [None] * len(ps)
                for attempt in range(retries + 1):
                    try:
                        replies = list(model(ps))
                        break
                    except BadRequest as e:
                        errors = [f"bad_request: {e}"] * len(ps)
                        break
                    except TransientError as e:
                        if attempt == retries:
                            errors = [f"failed after {retries + 1} attempts: {e}"] * len(ps)
                        else:
                            time.sleep(backoff * (2 ** attempt))
                yield pd.DataFrame({"request_key": ks, "reply": replies, "error": errors})

    return run


def batch_infer(requests: DataFrame, prompt_col: str, model: Model, cache: DataFrame | None = None,
                batch_size: int = 16, retries: int = 3, backoff: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Answer every request with one model call per distinct uncached prompt.

    Returns ``(answered, new_cache)``: the requests with ``reply`` and
    ``error``, and the cache rows ``(request_key, prompt, reply)`` created by
    this run (append them to the cache table).  Transient errors are retried
    with exponential backoff; bad requests are not.
    """
    keyed = requests.withColumn("request_key", request_key(F.col(prompt_col)))
    distinct = keyed.select("request_key", F.col(prompt_col).alias("prompt")).dropDuplicates(["request_key"])
    if cache is not None:
        distinct = distinct.join(cache.select("request_key"), "request_key", "left_anti")
    ship_package(requests.sparkSession)
    # Replies are stored before anything reads them, so that no reader repeats the calls.
    replies = overwrite_table(distinct.mapInPandas(_call_batches(model, batch_size, retries, backoff),
                                                   "request_key string, reply string, error string"),
                              run_dir(requests.sparkSession, "replies"))
    fresh = replies.join(distinct, "request_key")
    known = replies
    if cache is not None:
        known = known.unionByName(cache.select("request_key", "reply", F.lit(None).cast("string").alias("error")))
    answered = keyed.join(known, "request_key", "left")
    new_cache = fresh.where(F.col("error").isNull()).select("request_key", "prompt", "reply")
    return answered, new_cache


# --- embeddings ---------------------------------------------------------------------------------

_WORD = regex.compile(r"[\p{L}\p{N}]+")
#: The same words in lower-case ASCII text, found several times faster.
_ASCII_WORD = re.compile(r"[a-z0-9]+")


@lru_cache(maxsize=2 ** 17)
def _word_hash(word: str) -> int:
    return zlib.crc32(word.encode("utf-8"))


def hashing_embedder(dim: int = 64) -> Embedder:
    """A deterministic bag-of-words embedder: words hashed (CRC-32) into ``dim`` signed
    buckets, L2-normalised.  A stand-in for a real embedding model."""

    def embed(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            text = (t or "").lower()
            words = (_ASCII_WORD if text.isascii() else _WORD).findall(text)
            h = np.fromiter(map(_word_hash, words), dtype=np.int64, count=len(words))
            v = np.bincount(h % dim, weights=(h >> 16 & 1) * 2.0 - 1.0, minlength=dim)
            n = np.linalg.norm(v)
            out.append((v / n if n else v).astype(np.float32).tolist())
        return out

    return embed


def _embed_batches(embedder: Embedder, id_cols: Sequence[str], batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for s in range(0, len(b), batch_size):
                part = b.iloc[s:s + batch_size]
                vecs = embedder(part["_text"].tolist())
                out = part[list(id_cols)].copy()
                out["embedding"] = vecs
                yield out

    return run


def embed_texts(df: DataFrame, id_cols: Sequence[str], text_col: str, embedder: Embedder | None = None,
                batch_size: int = 64, max_chars: int = 2000) -> DataFrame:
    """Embed the first ``max_chars`` characters of ``text_col`` in batches of ``batch_size``."""
    embedder = embedder or hashing_embedder()
    src = df.select(*id_cols, F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, max_chars).alias("_text"))
    schema = ", ".join(f"{c} {src.schema[c].dataType.simpleString()}" for c in id_cols) + ", embedding array<float>"
    ship_package(df.sparkSession)
    return src.mapInPandas(_embed_batches(embedder, id_cols, batch_size), schema)


def embed_chunks(chunks: DataFrame, embedder: Embedder | None = None, batch_size: int = 64) -> DataFrame:
    """Embedding of the first 2,000 characters of every chunk."""
    return embed_texts(chunks, ["doc_id", "chunk_id"], "content", embedder, batch_size)


# --- tools --------------------------------------------------------------------------------------


def _run_tools(tools: dict[str, Callable[[dict], object]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            results, errors = [], []
            for name, args in zip(b["name"], b["arguments"]):
                try:
                    value = tools[name](json.loads(args) if args else {})
                    results.append(value if isinstance(value, str) else json.dumps(value, ensure_ascii=False))
                    errors.append(None)
                except Exception as e:
                    results.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            out = b[["call_id"]].copy()
            out["result"] = results
            out["error"] = errors
            yield out

    return run


def apply_tools(calls: DataFrame, specs: DataFrame, tools: dict[str, Callable[[dict], object]]) -> DataFrame:
    """Run named tools over a table of calls ``(call_id, name, arguments JSON)``.

    ``specs`` lists ``(name, required array<string>)``.  Unknown tools, bad
    JSON and missing required arguments are reported by Spark without calling
    anything; the remaining calls run in pandas batches, one result or error
    per call.  A code fence around the arguments is ignored.
    """
    c = calls.withColumn("arguments", unfenced(F.col("arguments"))).join(specs.select("name", "required"), "name", "left")
    keys = F.json_object_keys(F.col("arguments"))
    missing = F.array_except(F.coalesce(F.col("required"), F.array().cast("array<string>")),
                             F.coalesce(keys, F.array().cast("array<string>")))
    check = (
        F.when(F.col("required").isNull(), F.concat(F.lit("unknown tool: "), F.coalesce("name", F.lit(""))))
        .when(keys.isNull(), F.lit("arguments are not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing required arguments: "), F.array_join(missing, ", ")))
    )
    c = c.withColumn("_problem", check)
    bad = c.where(F.col("_problem").isNotNull()).select("call_id", F.lit(None).cast("string").alias("result"),
                                                        F.col("_problem").alias("error"))
    ship_package(calls.sparkSession)
    ran = c.where(F.col("_problem").isNull()).select("call_id", "name", "arguments").mapInPandas(
        _run_tools(tools), "call_id bigint, result string, error string")
    return calls.select("call_id", "name", "arguments").join(ran.unionByName(bad), "call_id", "left")
