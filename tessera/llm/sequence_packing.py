"""Whole documents packed into training sequences of limited size.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of its documents' squared lengths, which is what masked attention costs).
Documents go, from the largest to the smallest, to the open sequence that they
suit best: the one with the least left over in all three capacities together,
or the one whose free capacities point the same way as the document's needs.
Each capacity weighs as much as documents use of it on average.

Documents are dealt at random to groups of bounded size, which are packed side
by side.  That leaves a poorly filled sequence in each group; the documents of
these are packed again together, until one group is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.byte_pairs import read_description
from tessera.llm.token_store import word_encoder
from tessera.llm.vectors import named
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

#: Pieces that are packed together, on average.
GROUP = 8192


def best_fit(needs: np.ndarray, capacities: np.ndarray, by_product: bool = False) -> np.ndarray:
    """The number of a bin for each row of ``needs``, so that no bin exceeds any of the ``capacities``.

    Every row must fit an empty bin.
    """
    weights = needs.mean(axis=0) / capacities ** 3
    order = np.lexsort(needs.T[::-1])[::-1]
    bins = np.zeros(len(needs), np.int64)
    whole = int((needs[order, 0] == capacities[0]).sum())  # These come first and fill a bin each.
    bins[order[:whole]] = np.arange(whole)
    least = np.minimum.accumulate(needs[order][::-1])[::-1]
    free, names, opened, total = np.zeros((1024, len(capacities))), np.zeros(1024, np.int64), 0, whole
    for k, row in enumerate(order[whole:].tolist(), whole):
        left = free[:opened] - needs[row]
        fitting = np.flatnonzero((left >= 0).all(axis=1))
        if len(fitting):
            scores = -free[fitting] @ (weights * needs[row]) if by_product else left[fitting] ** 2 @ weights
            own = fitting[np.argmin(scores)]
        else:
            if opened == len(free):  # Forget bins that not even the smallest needs to come would fit.
                keep = np.flatnonzero((free >= least[k]).all(axis=1))
                opened = len(keep)
                free[:opened], names[:opened] = free[keep], names[keep]
                if 2 * opened > len(free):
                    free, names = np.concatenate([free, np.zeros_like(free)]), np.concatenate([names, np.zeros_like(names)])
            own, opened, total = opened, opened + 1, total + 1
            free[own], names[own] = capacities, total - 1
        free[own] -= needs[row]
        bins[row] = names[own]
    return bins


def encoded_pieces(df: DataFrame, description: str, end: int, longest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids and the id ``end``, cut into pieces of ``longest`` ids; the last one may be shorter.

    Returns ``(row, key, piece, start, length, ids, ids_crc32)``.  ``row``
    numbers the pieces, ``start`` counts the document's ids before the piece.
    ``ids`` are little-endian unsigned numbers of 2 bytes where the vocabulary
    allows, else 4; the checksum is that of the 4-byte form.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(description)
    rows = df.select(named(key).alias("key"), F.coalesce(named(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = word_encoder(shared.value), TaskContext.get().partitionId() << 40
        last = np.array([end], f"<u{own.width}").tobytes()
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                part, found = batch.slice(s.first, s.last - s.first), []
                for k, ids in enumerate(own.encode_batch(part.column(1).to_pylist())):
                    ids, step = ids + last, longest * own.width
                    found += [(k, n, ids[a:a + step]) for n, a in enumerate(range(0, len(ids), step))]
                document, piece, ids = zip(*found, strict=True)
                piece, lengths = np.array(piece), np.array([len(x) // own.width for x in ids])
                sums = [crc32(np.frombuffer(x, f"<u{own.width}").astype("<u4").tobytes()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(ids))), part.column(0).take(pa.array(document)), pa.array(piece, pa.int32()),
                     pa.array(piece * longest), pa.array(lengths), pa.array(ids, pa.binary()), pa.array(sums, pa.int64())],
                    ["row", "key", "piece", "start", "length", "ids", "ids_crc32"])
                row += len(ids)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, key {kind}, piece int, start long, length long, ids binary, ids_crc32 long")


def place_pieces(pieces: DataFrame, capacities: tuple[int, int, int], by_product: bool = False) -> DataFrame:
    """``(row, sequence_id, offset)`` for ``pieces`` with a unique ``row`` and a ``length``, packed by :func:`best_fit`."""
    spark = pieces.sparkSession
    ship_package(spark)
    folder, turn, rest = run_dir(spark, "packing"), 0, pieces.select("row", "length")
    limits = np.array(capacities, float)

    def pack(group: pa.Table) -> pa.Table:
        row, length = group["row"].to_numpy(), group["length"].to_numpy()
        order = np.argsort(row)  # Independent of the order in which rows arrive.
        row, length = row[order], length[order]
        bins = best_fit(np.stack([length, np.ones_like(length), length ** 2], axis=1).astype(float), limits, by_product)
        order = np.argsort(bins, kind="stable")
        before = np.concatenate([[0], np.cumsum(length[order])[:-1]])
        first = np.searchsorted(bins[order], bins[order])
        emptiest = np.argmin(np.bincount(bins, length))
        name = (turn << 56) + (group["part"][0].as_py() << 24) + bins[order]
        return pa.table({"row": row[order], "length": length[order], "sequence_id": name, "offset": before - before[first], "again": bins[order] == emptiest})

    while True:
        parts = -(-rest.count() // GROUP)
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(max(1, parts))))
        # A fixed number of tasks: groups are small in bytes but take a second each, so Spark would merge too many.
        packed = dealt.repartition(max(1, -(-parts // 4)), "part").groupBy("part").applyInArrow(pack, "row long, length long, sequence_id long, offset long, again boolean")
        packed.withColumn("again", F.col("again") & F.lit(parts > 1)).write.parquet(f"{folder}/turn={turn}")
        if parts <= 1:
            return spark.read.parquet(folder).where("not again").select("row", "sequence_id", "offset")
        rest, turn = spark.read.parquet(f"{folder}/turn={turn}").where("again").select("row", "length"), turn + 1


def pack_documents(df: DataFrame, description: str, end: int, tokens: int = 4096, documents: int | None = None, attention: int | None = None,
                   by_product: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of :func:`encoded_pieces`, without ``row``, each with its ``sequence_id`` and ``offset`` in the sequence.

    A sequence holds at most ``tokens`` ids, pieces of ``documents`` documents
    and an attention cost of ``attention``; without these two, only tokens
    count.  Only documents that exceed a sequence alone are cut.

    NULL texts count as empty and still have their end id.  NULL and repeated
    keys are kept, every row as a document of its own.  A very long text is
    encoded in one task, which takes several times its size in memory.  An
    empty table gives an empty result.
    """
    attention = attention or tokens * tokens
    spark, path = df.sparkSession, run_dir(df.sparkSession, "token-pieces")
    encoded_pieces(df, description, end, min(tokens, isqrt(attention)), key, text).write.parquet(path)
    pieces = spark.read.parquet(path)
    return pieces.join(place_pieces(pieces, (tokens, documents or tokens, attention), by_product), "row").drop("row")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``ids`` of all its pieces in order, and ``offsets`` where they begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"), F.col("parts.offset").alias("offsets"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` with end id 1, packed into sequences of 4096 tokens."""
    packed = pack_documents(read_table(spark, base, "documents"), read_description(tokenizer, "word_bpe_49k.json"), end=1)
    return packed.withColumnRenamed("key", "doc_id").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
