"""Token ids of a corpus in files with constant-time access by document key.

A store is a folder of Parquet files in which each row is one shard: a run of
documents in ascending order of their keys.  Its columns are

- ``shard``: place in the order of all shards, from 0
- ``payload``: the ids of all its documents as little-endian unsigned numbers
  of ``width`` bytes (2 where the vocabulary allows, else 4)
- ``starts``: where each document begins in the payload, in ids, and the end
- ``keys``: the documents' keys in order, for scans
- ``pilots``, ``places``, ``prints``: a minimal perfect hash of the distinct
  keys.  A key's bucket names a pilot, key and pilot give its slot, and the
  slot holds the key's fingerprint and the place of its first document.

A key is found with three array reads, whatever the size of the shard, and
without the keys themselves; an unknown key fails on its fingerprint but for
a chance of 2**-32.  Spark's writer commits the files, so a lost executor
leaves no half-written shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.byte_pairs import byte_letters, read_description
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

#: Characters of text in a shard, on average.
SHARD_CHARS = 16_000_000
#: Words that a Python worker remembers the ids of.
REMEMBERED = 1_400_000
#: Keys in a bucket of the perfect hash, on average.
BUCKET = 4
SHARD_SCHEMA = ("shard int, width int, documents long, tokens long, keys binary, starts binary, "
                "pilots binary, places binary, prints binary, payload binary")


def _bucket_and_hash(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix(keys.view(np.uint64) + np.uint64(0x632BE59BD9B4E019))
    return (arrays.mix(hashes) % np.uint64(buckets)).astype(np.int64), hashes


def _slot(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return (arrays.mix(hashes ^ arrays.mix(pilots.astype(np.uint64))) % np.uint64(size)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pilots, the place in ``keys`` for each slot, and fingerprints of distinct 64-bit keys.

    Buckets are placed from the largest to the smallest, each with the first
    pilot that sends all its keys to free slots.
    """
    size, buckets = len(keys), -(-len(keys) // BUCKET)
    bucket, hashes = _bucket_and_hash(keys, max(1, buckets))
    order = np.argsort(bucket, kind="stable")
    at = np.searchsorted(bucket[order], np.arange(buckets + 1))
    pilots, taken, places = np.zeros(buckets, np.uint32), np.zeros(size, bool), np.zeros(size, np.uint32)
    for b in np.argsort(-np.diff(at), kind="stable").tolist():
        own = order[at[b]:at[b + 1]]
        if not len(own):
            break
        first, step = 0, 8
        while True:
            tried = np.arange(first, first + step)
            slots = _slot(hashes[own][:, None], tried, size)
            fits = ~taken[slots].any(axis=0)
            if len(own) > 1:
                ranked = np.sort(slots, axis=0)
                fits &= (ranked[1:] != ranked[:-1]).all(axis=0)
            if fits.any():
                k = int(np.argmax(fits))
                pilots[b] = tried[k]
                taken[slots[:, k]] = True
                places[slots[:, k]] = own
                break
            first, step = first + step, min(2 * step, 1 << 14)
    prints = (hashes[places] >> np.uint64(32)).astype(np.uint32) if size else np.zeros(0, np.uint32)
    return pilots, places, prints


def find_places(keys: np.ndarray, pilots: np.ndarray, places: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The place of each key that the index was built with; -1 for others."""
    if not len(places):
        return np.full(len(keys), -1)
    bucket, hashes = _bucket_and_hash(keys, len(pilots))
    slots = _slot(hashes, pilots[bucket], len(places))
    return np.where(prints[slots] == (hashes >> np.uint64(32)).astype(np.uint32), places[slots].astype(np.int64), -1)


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    For vocabularies that drop white space no token reaches over a space or line break, so a text's ids
    are those of its words in order.  New words go to the library together,
    joined by spaces; token positions tell whose ids are whose.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(description)
        self.library.no_truncation()
        self.library.no_padding()
        self.width = 2 if self.library.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.model, self.letters = self.library.model, {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[str, bytes] = {"": b""}
        #: Whether plain words can skip the library's normalising and splitting, which leave them as they are.
        self.direct = all(self._plain(w) == self._whole([w])[0] for w in ("word", "naïve", "über", "x", ","))
        self.lowers = self._whole(["ABC"]) == self._whole(["abc"])

    def _plain(self, word: str) -> bytes:
        """Ids of one lower-case word of Latin letters, or of one mark."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(word)], f"<u{self.width}").tobytes()

    def _whole(self, words: Sequence[str]) -> list[bytes]:
        """Ids of each word, from one call of the library."""
        found = self.library.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *[len(w) + 1 for w in words]])
        owner = np.searchsorted(starts, [a for a, _ in found.offsets], "right") - 1
        ids, at = np.array(found.ids, f"<u{self.width}").tobytes(), (np.searchsorted(owner, np.arange(len(words) + 1)) * self.width).tolist()
        return [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def _learn(self, words: Sequence[str]) -> None:
        known, rest = self.known, []
        for word in words:
            stem, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if self.direct and stem.isalpha() and stem.islower() and max(stem) < "\u0180":
                if stem not in known:
                    known[stem] = self._plain(stem)
                if mark:
                    known[word] = known[stem] + self._plain(mark)
            else:
                rest.append(word)
        for k in range(0, len(rest), 100):
            part = rest[k:k + 100]
            known.update(zip(part, self._whole(part), strict=True))

    def encode_batch(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as unsigned numbers of ``width`` bytes."""
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        if self.lowers:  # Fewer distinct words; but "<|" could open the name of a special token.
            texts = [t if "<|" in t else t.encode().lower().decode() for t in texts]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(list({w for s in split for w in s}.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, s)) for s in split]


@lru_cache(maxsize=2)
def word_encoder(description: str) -> WordEncoder:
    """One encoder per Python worker, so that known words outlive a task."""
    return WordEncoder(description)


def write_store(df: DataFrame, path: str, description: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text``, append the id ``end`` to each document and store it under the integer ``key``.

    ``description`` is the JSON text of a tokenizer that drops white space.
    NULL texts count as empty.  Documents with equal keys stand together, in
    order of their texts.  Rows with a NULL key are refused.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(description)
    rows = df.select(F.when(F.col(key).isNull(), F.raise_error(F.lit("a document has no key"))).otherwise(F.col(key)).cast("long").alias("key"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    chars = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, -(-chars // SHARD_CHARS)), "key").sortWithinPartitions("key", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_encoder(shared.value)
        last = np.array([end], f"<u{own.width}").tobytes()
        keys, sizes, payload = [], [], bytearray()
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                part = batch.slice(s.first, s.last - s.first)
                keys.append(part.column(0).to_numpy())
                for ids in own.encode_batch(part.column(1).to_pylist()):
                    payload += ids
                    payload += last
                    sizes.append(len(ids) // own.width + 1)
        if not sizes:
            return
        keys, starts = np.concatenate(keys), np.cumsum([0, *sizes])
        distinct, first = np.unique(keys, return_index=True)
        pilots, places, prints = build_index(distinct)
        row = (TaskContext.get().partitionId(), own.width, len(keys), int(starts[-1]), keys.astype("<i8").tobytes(),
               starts.astype("<i8").tobytes(), pilots.tobytes(), first[places].astype("<u4").tobytes(), prints.tobytes(), bytes(payload))
        names = ["shard", "width", "documents", "tokens", "keys", "starts", "pilots", "places", "prints", "payload"]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 6]
        yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

    ordered.mapInArrow(pack, SHARD_SCHEMA).write.parquet(path)


class Shard:
    """One row of a store, for access by key."""

    def __init__(self, row: dict):
        self.keys, self.starts = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["starts"], "<i8")
        self.index = [np.frombuffer(row[c], "<u4") for c in ("pilots", "places", "prints")]
        self.payload = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of the first document with each key; -1 for keys that the shard doesn't hold."""
        return find_places(keys, *self.index)

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at a place, with its end id."""
        return self.payload[self.starts[place]:self.starts[place + 1]]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every stored document, each found through the index.

    ``start`` counts the ids of all documents before it.  The checksum is that
    of the ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(spark)
    store = spark.read.parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                first = np.searchsorted(shard.keys, shard.keys)
                places = shard.find(shard.keys) + np.arange(len(first)) - first
                sums = [crc32(shard.ids(k).astype("<u4").tobytes()) for k in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), row["shard"]), pa.int32()), pa.array(shard.keys), pa.array(shard.starts[places]),
                     pa.array(np.diff(shard.starts)[places]), pa.array(sums, pa.int64())],
                    ["shard", "key", "start", "n_tokens", "ids_crc32"])

    documents = store.mapInArrow(read, "shard int, key long, start long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return documents.join(F.broadcast(offsets), "shard").select("key", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` written as token ids with end id 2, then read back from the files."""
    path = run_dir(spark, "token-store")
    write_store(read_table(spark, base, "documents"), path, read_description(tokenizer, "word_bpe_49k.json"), end=2)
    return read_store(spark, path).withColumnRenamed("key", "doc_id")
