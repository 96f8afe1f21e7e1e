"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

An anchor's positives are the highest-scoring rows of its own label.  For each
of them the wanted negatives lie in a window of scores that ends at a share of
the positive's score.  The windows overlap, so the upper ends of all of them
cut the scores into disjoint slots.  Every task keeps the best few rows per
anchor and slot.  A window's answer is then read off the slots from its own
upper end downwards, so one pass over the rows serves all windows of an anchor.

Anchors are compared with all rows in tiles: a block of anchors that fits in
memory, against a part of the rows that streams past it.  No pair of rows is
ever written, apart from the best few per tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, named, product, usable, whole_numbers, within_64_bits
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

#: Bytes of anchor vectors that a task holds.
ANCHOR_BYTES = 16_000_000
#: Scores that a task holds at once.
SCORES = 2_000_000
LEAST = np.iinfo(np.int64).min
FOUND = "anchor long, anchor_key long, slot int, score long, key long"


class BestPerSlot:
    """The best ``k`` rows per anchor and slot, among rows that arrive in order of their keys.

    Slot ``j`` of an anchor holds scores up to ``upper[j]`` and above ``upper[j + 1]``.
    """

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, upper: np.ndarray, lower: np.ndarray, k: int, same: bool):
        self.keys, self.labels, self.vectors, self.same = keys, labels, vectors, same
        self.upper = upper
        beneath = np.concatenate([upper[:, 1:], np.full((len(upper), 1), LEAST)], axis=1)
        self.above = np.maximum(beneath, np.maximum(lower, LEAST + 1)[:, None] - 1)
        self.scores, self.found = np.full((*upper.shape, k), LEAST), np.zeros((*upper.shape, k), np.int64)

    def add(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, SCORES // max(1, len(self.keys)))
        for first in range(0, len(keys), step):
            part = slice(first, first + step)
            scores = within_64_bits(product(self.vectors, vectors[part].T))
            scores[((self.labels[:, None] == labels[part]) != self.same) | (self.keys[:, None] == keys[part])] = LEAST
            for slot in range(self.upper.shape[1]):
                # A tie never displaces an earlier row, whose key is smaller.
                worst = np.maximum(self.above[:, slot], self.scores[:, slot, -1])
                anchor, row = np.nonzero((scores <= self.upper[:, slot, None]) & (scores > worst[:, None]))
                if len(anchor):
                    self._keep(slot, anchor, scores[anchor, row], keys[part][row])

    def _keep(self, slot: int, anchor: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        k, own = self.scores.shape[2], np.unique(anchor)
        anchor = np.concatenate([np.repeat(own, k), anchor])
        scores = np.concatenate([self.scores[own, slot].ravel(), scores])
        keys = np.concatenate([self.found[own, slot].ravel(), keys])
        order = np.lexsort((~scores, anchor))
        place = np.arange(len(order)) - np.searchsorted(anchor[order], anchor[order])
        order, place = order[place < k], place[place < k]
        self.scores[anchor[order], slot, place] = scores[order]
        self.found[anchor[order], slot, place] = keys[order]

    def rows(self) -> tuple[np.ndarray, ...]:
        """Anchor's place, slot, score and key of all rows kept."""
        anchor, slot, place = np.nonzero(self.scores > LEAST)
        return anchor, slot, self.scores[anchor, slot, place], self.found[anchor, slot, place]


def _best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, dims: int, slots: int, k: int, same: bool) -> DataFrame:
    """The best ``k`` rows per anchor and slot over all ``rows``.

    ``anchors`` has ``upper`` (limits of the slots, falling) and ``lower``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks)

    def tile(block: Column, part: Column) -> Column:
        return (block * parts + part).cast("int").alias("tile")

    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("copy") for n in (blocks, parts)]
    own = F.pmod(F.xxhash64("key"), F.lit(parts))
    streamed = rows.select("*", every[0]).select(
        tile(F.col("copy"), own), "key", "label", "vector", F.lit(None).cast("long").alias("anchor"),
        F.lit(None).cast("array<long>").alias("upper"), F.lit(None).cast("long").alias("lower"))
    held = anchors.select("*", every[1]).select(
        tile(F.pmod("anchor", F.lit(blocks)), F.col("copy")), "key", "label", "vector", "anchor", "upper", "lower")
    tiles = held.unionByName(streamed).repartition(blocks * parts, "tile").sortWithinPartitions("tile", F.col("anchor").isNull(), "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, best = None, [], None

        def result() -> Iterator[pa.RecordBatch]:
            if best is not None:
                a, slot, score, key = best.rows()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[a]), pa.array(best.keys[a]), pa.array(slot, pa.int32()), pa.array(score), pa.array(key)],
                    ["anchor", "anchor_key", "slot", "score", "key"])

        for batch in batches:
            places, is_row = batch.column(0).to_numpy(), batch.column(4).is_null().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(places) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(places)], strict=True):
                if a == b:
                    continue
                if places[a] != current:
                    yield from result()
                    current, waiting, best = places[a], [], None
                part = batch.slice(a, b - a)
                if not is_row[a]:
                    waiting.append(part)
                    continue
                if waiting:
                    held = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    waiting, numbers = [], held.column(4).to_numpy()
                    best = BestPerSlot(held.column(1).to_numpy(), held.column(2).to_numpy(), matrix(held.column(3), dims),
                                       matrix(held.column(5), slots, LEAST), held.column(6).to_numpy(), k, same)
                if best is not None:
                    best.add(part.column(1).to_numpy(), part.column(2).to_numpy(), matrix(part.column(3), dims))
        yield from result()

    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "key")
    return tiles.mapInArrow(compare, FOUND).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(df: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``(anchor, positive, rank, negative, positive_score, negative_score)`` of the rows for which ``anchors`` holds.

    Scores are exact inner products of the vectors as whole numbers; those beyond
    64 bits become the nearest 64-bit number.  Ties go to the smaller key.  An anchor's positives are the
    first ``positives`` other rows of its label.  Each of them gets the first
    ``negatives`` rows of other labels whose score is from ``low`` to ``high``
    percent of its own.  Anchors without positives, and positives without
    negatives, give no rows.

    Rows with a NULL key or label, or with a vector that is NULL or holds NULL
    or non-finite components, take no part.  Shorter vectors count as filled up
    with zeros.  Repeated rows count once each, but never as partners of an
    anchor with their own key; repeated anchors count once.
    """
    spark = df.sparkSession
    rows = df.select(named(key).cast("long").alias("key"), F.xxhash64(named(label)).alias("label"), named(vector).alias("vector"),
                     F.coalesce(anchors, F.lit(False)).alias("chosen"), named(label).isNotNull().alias("labelled"))
    rows = rows.where(F.col("key").isNotNull() & F.col("labelled") & usable(F.col("vector"))).select(
        "key", "label", whole_numbers(F.col("vector")).alias("vector"), "chosen")
    count, dims = rows.agg(F.count_if("chosen"), F.max(F.size("vector"))).first()
    blocks, dims = max(1, -(-count * 8 * (dims or 1) // ANCHOR_BYTES)), dims or 1
    chosen = rows.where("chosen").select("key", "label", "vector", F.xxhash64("key", "label", "vector").alias("anchor")).dropDuplicates(["anchor"])
    rows = rows.select("key", "label", "vector")

    anywhere = chosen.withColumns({"upper": F.array(F.lit(2 ** 63 - 1)), "lower": F.lit(int(LEAST))})
    best = _best_rows(rows, anywhere, blocks, dims, 1, positives, same=True)
    score = F.col("score").cast("decimal(20,0)")
    limits = best.withColumns({"top": F.least(F.floor(score * high / 100), F.lit(2 ** 63 - 1)).cast("long"),
                               "bottom": F.ceil(score * low / 100).cast("long")})
    stored = run_dir(spark, "positives")
    limits.groupBy("anchor", "anchor_key").agg(F.array_sort(F.collect_list(
        F.struct("place", "key", "score", "top", "bottom"))).alias("positives")).write.parquet(stored)
    found = spark.read.parquet(stored)

    windows = found.select("anchor", F.col("positives.top").alias("upper"), F.array_min("positives.bottom").alias("lower"))
    slots = _best_rows(rows, chosen.join(windows, "anchor"), blocks, dims, positives, negatives, same=False)
    # In order of slots and places, scores fall and ties have rising keys.
    falling = slots.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "score", "key"))).alias("rows"))
    each = found.join(falling, "anchor").select("anchor_key", "rows", F.posexplode("positives").alias("own", "positive"))
    inside = F.filter("rows", lambda r: (r["slot"] >= F.col("own")) & (r["score"] >= F.col("positive.bottom")))
    return each.select("anchor_key", "positive", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "negative")).select(
        F.col("anchor_key").alias("anchor"), F.col("positive.key").alias("positive"), (F.col("at") + 1).alias("rank"),
        F.col("negative.key").alias("negative"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for every hundredth vector; every seventh gets the next label, as a noisy annotator would give."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    mined = mine_hard_negatives(read_table(spark, base, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
    return mined.withColumnsRenamed({"anchor": "anchor_id", "positive": "positive_id", "negative": "negative_id"}).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
