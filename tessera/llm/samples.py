"""Bounded samples of labelled texts, and which documents are held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_part(key: str, parts: int, part: int) -> Column:
    """Whether the checksum of a key's text leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``size`` labelled rows of ``docs``, chosen by the hash of their key.

    The choice is made on keys and labels alone, so texts are neither sorted
    nor moved.  Rows of ``labels`` with a NULL key or label are left out.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).alias("label")).dropDuplicates([key])
    last = known.select(F.xxhash64(key).alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    chosen = known.where(F.xxhash64(key) <= F.lit(last).cast("long"))
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "label")
