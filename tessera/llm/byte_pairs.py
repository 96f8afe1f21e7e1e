"""Byte-pair encoding and decoding with a segment tree over the ranks of neighbouring pairs.

A piece of text starts as its bytes.  The tree's leaves hold the merge rank of
each neighbouring pair, ties broken by position, so its root is the leftmost
pair of lowest rank.  Merging that pair changes three leaves and their paths
to the root; a piece is done when its root holds no mergeable pair.  The trees
of all new pieces of a batch are worked on together, as rows of one array.

Text is cut at single spaces and line breaks, where no piece can reach over,
and each distinct part is encoded once and remembered up to a fixed number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tessera.llm import arrays
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: How byte-level vocabularies split text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Parts remembered by a Python worker.
REMEMBERED = 600_000
_NONE = np.int64(2 ** 62)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it prints, else from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairEncoder:
    """Encoder and decoder for the text of a byte-level BPE file (JSON with vocabulary and merges)."""

    def __init__(self, description: str):
        whole = json.loads(description)
        letters, vocabulary = byte_letters(), whole["model"]["vocab"]
        special = {t["content"]: t["id"] for t in whole.get("added_tokens") or []}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, number in vocabulary.items():
            if token not in special:
                self.bytes_of[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            self.bytes_of[number] = token.encode()
        self.text_of = [str(k) for k in range(len(self.bytes_of))]
        self.single = np.full(256, -1, np.int64)
        for letter, byte in letters.items():
            self.single[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in whole["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank and place of each pair; no pair where ``right`` is below 0."""
        key = (left << 32) | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0) & (left >= 0), self.ranks[at] * width + place, _NONE)

    def _merge(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """Token ids (as 4-byte numbers) of pieces of at most ``width`` bytes (a power of two)."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        places = np.arange(width)
        symbols = np.full((count, width + 1), -1, np.int64)
        symbols[:, :-1][places < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = self._rank(symbols[:, :-1], symbols[:, 1:], places, width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.arange(count)
        while True:
            root = tree[rows, 1]
            rows, root = rows[root < _NONE], root[root < _NONE]
            if not len(rows):
                break
            rank, left = root // width, root % width
            right = after[rows, left]
            beyond = np.minimum(after[rows, right], width)
            symbols[rows, left] = self.merged[rank]
            symbols[rows, right] = -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            ahead = before[rows, left]
            first = np.where(ahead >= 0, ahead, left)
            tree[rows, width + right] = _NONE
            tree[rows, width + left] = self._rank(symbols[rows, left], symbols[rows, beyond], left, width)
            tree[rows, width + first] = self._rank(symbols[rows, first], symbols[rows, after[rows, first]], first, width)
            for node in (width + right, width + left, width + first):
                while node[0] > 1:
                    node = node // 2
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        alive = symbols >= 0
        joined = symbols[alive].astype(np.uint32).tobytes()
        ends = (4 * np.cumsum(alive.sum(1))).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_pieces(self, pieces: Sequence[str]) -> dict[str, bytes]:
        """Token ids (as 4-byte numbers) of each piece; pieces of similar length share an array."""
        found = {}
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault((4 * len(piece) - 1).bit_length(), []).append(piece)
        for similar in by_width.values():
            step = max(1, (1 << 17) // len(similar[0]))
            for k in range(0, len(similar), step):
                part = similar[k:k + step]
                raw = [p.encode() for p in part]
                found.update(zip(part, self._merge(raw, max(2, 1 << (max(map(len, raw)) - 1).bit_length())), strict=True))
        return found

    def _learn(self, parts: set[str]) -> None:
        """Encode and remember parts; one that opens with a line break stands as it is, others follow a space."""
        split = [[" " + p] if p.isalpha() else PIECE.findall(p if p[0] == "\n" else " " + p) for p in parts]
        ids = self.encode_pieces({x for s in split for x in s})
        for part, own in zip(parts, split, strict=True):
            self.known[part] = ids[own[0]] if len(own) == 1 else b"".join([ids[x] for x in own])

    def _plain(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of texts without special tokens.

        No piece reaches over a space or line break that stands alone, so those
        cut a text into parts; a text with other white space is one part.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split: list[list[str]] = []
        for text in texts:
            words = text.split()
            gaps = len(words) - 1
            alone = text.count(" ") + text.count("\n") == gaps and len("".join(words)) + gaps == len(text)
            split.append(text.replace("\n", " \n").split(" ") if alone else [text])
        missing = {p for s in split for p in s[1:]}.difference(self.known)
        if missing:
            self._learn(missing)
        first = [PIECE.findall(s[0]) for s in split]
        ids, known = self.encode_pieces({x for f in first for x in f}), self.known
        return [b"".join([ids[x] for x in f] + [known[p] for p in s[1:]]) for f, s in zip(first, split, strict=True)]

    def encode_batch(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text; a special token's text gives its own id."""
        flat, owner = [], []
        for k, text in enumerate(texts):
            parts = self.special_split.split(text) if self.special_split and any(s in text for s in self.special) else [text]
            flat += parts
            owner += [k] * len(parts)
        plain = self._plain(["" if p in self.special else p for p in flat])
        joined: list[list[bytes]] = [[] for _ in texts]
        for k, part, ids in zip(owner, flat, plain, strict=True):
            joined[k].append(np.uint32(self.special[part]).tobytes() if part in self.special else ids)
        return [np.frombuffer(b"".join(j), np.uint32) for j in joined]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(description: str) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary, so that remembered parts outlive a task."""
    return BytePairEncoder(description)


def read_description(path: str | None, name: str) -> str:
    """The text of a tokenizer file; ``path`` defaults to ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, description: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``df`` with the token ids of ``text`` as the array column ``into``; NULL counts as empty."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            texts = batch.column(1)
            for s in arrays.slices(texts):
                part = batch.slice(s.first, s.last - s.first)
                ids = own.encode_batch([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["row", into])

    row = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c != into]
    return row.mapInArrow(run, StructType([row.schema["row"]]).add(into, ArrayType(IntegerType()))).select(*kept, into)


def decode_ids(df: DataFrame, description: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with the text of the token ids in ``ids`` as the column ``into``; NULL counts as no ids."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            texts = [own.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", into])

    row = df.select(F.struct("*").alias("row"), F.col(ids).alias("ids"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c != into]
    return row.mapInArrow(run, StructType([row.schema["row"]]).add(into, "string")).select(*kept, into)


def round_trip(df: DataFrame, description: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of tokens, SHA-256 of the comma-joined ids and of the text decoded from them.

    Encodes and decodes in one pass, so the ids themselves are never moved.
    NULL texts count as empty; repeated rows keep a row each.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(description)
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                part = batch.slice(s.first, s.last - s.first)
                counts, id_sums, text_sums = [], [], []
                for ids in own.encode_batch([x or "" for x in part.column(1).to_pylist()]):
                    ids = ids.tolist()
                    counts.append(len(ids))
                    id_sums.append(sha256(",".join(map(own.text_of.__getitem__, ids)).encode()).hexdigest())
                    text_sums.append(sha256(own.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())],
                    [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` encoded with a byte-level vocabulary and decoded again, as digests."""
    return round_trip(read_table(spark, base, "documents"), read_description(tokenizer, "byte_bpe_50k.json"))
