"""Near-copies by an exact join on the Jaccard similarity of word n-gram sets.

Two texts link when their sets share at least ``numerator / denominator`` of
their union.  The join is a grouped prefix join:

1. Every set is put in one order of all n-grams, rarest first.  Two sets can
   only link if the first few n-grams of each (their prefixes) share one.
   Rarity comes from counts over the whole corpus in a fixed number of
   buckets; any order gives the same result, a good one gives few candidates.
2. Sets with the same size, prefix and parity bits form a group.  Sizes,
   positions in the prefixes and parity bits rule out most pairs of groups.
3. What is left is expanded to members and verified on the whole texts.

A group of very many copies must not cost all its pairs.  So a first pass
compares each group only with the most central group of each shared n-gram
and joins the links found into components.  The second pass looks at the pairs
that still lie in different components, which completes the result: every link
joins two texts of one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.components import connected_components
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

#: Buckets of the corpus-wide n-gram counts: 4 MB as counters, whatever the corpus.
BUCKET_BITS = 22
#: Buckets are sent in parts of this many.
PART_BITS = 16
#: Bits of the filter that keeps texts without a candidate partner from being moved: 4 MB.
FILTER_BITS = 25
PARITY = ["p0", "p1", "p2", "p3"]


def _bucket_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often n-grams of each bucket occur in all texts (at most 255 counted per task)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, waiting, held = np.zeros(1 << BUCKET_BITS, np.uint8), [], 0

        def add() -> None:
            found = np.bincount(np.concatenate(waiting), minlength=len(totals))
            np.copyto(totals, np.minimum(found + totals, 255), casting="unsafe")

        for batch in batches:
            for s in arrays.slices(batch.column(0)):
                words = arrays.find_words(arrays.lower_ascii(s.data), s.offsets, arrays.NON_SPACE)
                hashes, _ = arrays.shingle_sets(words, s.last - s.first, size)
                waiting.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
                held += len(hashes)
                if held > len(totals):
                    add()
                    waiting, held = [], 0
        if held:
            add()
        parts = totals.reshape(-1, 1 << PART_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
            ["part", "counts"])

    def merge(key: tuple[pa.Scalar, ...], table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << PART_BITS, np.int64)
        for batch in table:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()),
             pa.array([np.minimum(total, 2 ** 32 - 1).astype(np.uint32).tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    parts = docs.mapInArrow(count, schema).groupBy("part").applyInArrow(merge, schema).collect()
    counts = np.zeros((1 << (BUCKET_BITS - PART_BITS), 1 << PART_BITS), np.uint32)
    for row in parts:
        counts[row.part] = np.frombuffer(row.counts, np.uint32)
    return counts.reshape(-1)


def _signatures(docs: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """Per row of ``docs(key, ref, text)``: size and id of its n-gram set, id of its group, prefix and parity bits."""
    up, down = share
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(_bucket_counts(docs.select("text"), size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = order.value
        for batch in batches:
            for s in arrays.slices(batch.column(2)):
                words = arrays.find_words(arrays.lower_ascii(s.data), s.offsets, arrays.NON_SPACE)
                hashes, at = arrays.shingle_sets(words, s.last - s.first, size)
                rank = np.minimum(counts[hashes >> np.uint64(64 - BUCKET_BITS)], (1 << 20) - 1).astype(np.uint64)
                rank = (rank << np.uint64(44)) | (hashes >> np.uint64(20))
                rows, lengths = [], np.diff(at)
                odd = np.zeros((len(lengths), 256), np.uint8)
                owner = np.repeat(np.arange(len(lengths)), lengths)
                np.copyto(odd, np.bincount(owner * 256 + (hashes & np.uint64(255)).astype(np.int64),
                                           minlength=odd.size).reshape(odd.shape) & 1, casting="unsafe")
                bits = np.packbits(odd, axis=1).view(np.int64)
                for k, n in enumerate(lengths.tolist()):
                    if not n:
                        rows.append((None, None, None))
                        continue
                    keep = n - -(-up * n // down) + 1
                    own = rank[at[k]:at[k + 1]]
                    prefix = np.sort(np.partition(own, keep - 1)[:keep]).view(np.int64)
                    group = hashlib.blake2b(prefix.tobytes() + bits[k].tobytes() + n.to_bytes(8, "little"), digest_size=8)
                    whole = hashlib.blake2b(hashes[at[k]:at[k + 1]].tobytes(), digest_size=8)
                    rows.append((int.from_bytes(whole.digest(), "little", signed=True),
                                 int.from_bytes(group.digest(), "little", signed=True), prefix))
                ids, groups, prefixes = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(s.first, s.last - s.first) for k in range(2)], pa.array(lengths), pa.array(ids, pa.int64()),
                     pa.array(groups, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                     *[pa.array(np.ascontiguousarray(bits[:, k])) for k in range(4)]],
                    ["key", "ref", "n", "set_id", "group_id", "prefix", *PARITY])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "ref", "text").mapInArrow(
        sign, f"key {kind}, ref long, n long, set_id long, group_id long, prefix array<long>, " + ", ".join(f"{p} long" for p in PARITY))


def _overlap(n: Column, m: Column, share: tuple[int, int]) -> Column:
    """The least number of common n-grams with which sets of sizes ``n`` and ``m`` link."""
    up, down = share
    return F.ceil(up * (n + m) / F.lit(up + down))


def _possible(share: tuple[int, int]) -> Column:
    """Sizes and positions of a shared n-gram in both prefixes leave room for a link."""
    need = _overlap(F.col("n"), F.col("other_n"), share)
    return (F.col("n") - F.col("pos") >= need) & (F.col("other_n") - F.col("other_pos") >= need)


def _differences_fit(share: tuple[int, int]) -> Column:
    """Each n-gram in one set alone flips one parity bit, so the bits bound the difference from below."""
    flips = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY), F.lit(0))
    return flips <= F.col("n") + F.col("other_n") - 2 * _overlap(F.col("n"), F.col("other_n"), share)


def _other(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"other_{c}") for c in df.columns])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """The pairs ``(set_id, other_set_id)`` that link, judged on the whole texts.

    Only texts whose ``ref`` passes a bitmap of fixed size are moved to their pairs.
    """
    up, down = share
    keyed = pairs.join(sets.select("set_id", "ref"), "set_id").join(
        sets.select(F.col("set_id").alias("other_set_id"), F.col("ref").alias("other_ref")), "other_set_id")
    bit = F.pmod("ref", F.lit(1 << FILTER_BITS))
    wanted = pairs.select("set_id").union(pairs.select("other_set_id")).distinct().join(sets.select("set_id", "ref"), "set_id")
    bitmap = wanted.select(bit.alias("b")).groupBy(F.shiftright("b", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(b & 63))")).alias("bits"))
    texts = docs.withColumn("b", bit).withColumn("word", F.shiftright("b", 6)).join(F.broadcast(bitmap), "word").where(
        F.expr("(shiftrightunsigned(bits, int(b & 63)) & 1) = 1")).select("ref", "text")
    rows = keyed.join(texts, "ref").join(
        texts.select(F.col("ref").alias("other_ref"), F.col("text").alias("other_text")), "other_ref")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in arrays.slices(batch.column(2)):
                count, linked = s.last - s.first, []
                words = arrays.find_words(arrays.lower_ascii(s.data), s.offsets, arrays.NON_SPACE)
                mine, at = arrays.shingle_sets(words, count, size)
                for t in arrays.slices(batch.column(3).slice(s.first, count)):
                    words = arrays.find_words(arrays.lower_ascii(t.data), t.offsets, arrays.NON_SPACE)
                    theirs, there = arrays.shingle_sets(words, t.last - t.first, size)
                    for k in range(t.last - t.first):
                        a, b = mine[at[t.first + k]:at[t.first + k + 1]], theirs[there[k]:there[k + 1]]
                        both = np.sort(np.concatenate([a, b]))
                        common = int(np.count_nonzero(both[1:] == both[:-1]))
                        linked.append(common > 0 and down * common >= up * (len(both) - common))
                chosen = pa.array(linked)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(s.first, count).filter(chosen) for k in range(2)], ["u", "v"])

    return rows.select("set_id", "other_set_id", "text", "other_text").mapInArrow(judge, "u long, v long")


def near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3,
                share: tuple[int, int] = (90, 100)) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key that links reach from the row, itself
    included.  Texts are compared by their sets of distinct ``size``-word
    n-grams (words between white space, A-Z in lower case); two link when
    ``share[1] * common >= share[0] * union``.  A text with fewer words has its
    word sequence as the only element.  NULL texts and texts without a word
    have no element, link with nothing and are their own component.  Repeated
    texts and repeated keys keep a row each; a NULL key counts only where a
    component has no other.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "near-copies")
    # Keys may repeat or be missing, so a set finds its text by a hash of both.
    docs = df.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("ref"), F.col(text).alias("text"))
    signed = _stored(_signatures(docs, size, share), f"{folder}/signed")
    sets = _stored(signed.where("n > 0").groupBy("set_id").agg(
        F.min("ref").alias("ref"), *[F.min(c).alias(c) for c in ("group_id", "n", *PARITY)]), f"{folder}/sets")
    groups = signed.where("n > 0").groupBy("group_id").agg(
        F.first("prefix").alias("prefix"), F.min("n").alias("n"), (F.min("set_id") < F.max("set_id")).alias("several"))
    listed = groups.select("group_id", "n", "several", F.posexplode("prefix").alias("pos", "token"))
    # One pair of sets that share an n-gram is settled by the first pass; more than that can need the second.
    central = listed.groupBy("token").agg(
        F.count("*").alias("many"), ((F.count("*") > 2) | F.max("several")).alias("again"),
        F.min(F.struct("pos", "group_id", "n")).alias("c")).where("many > 1").select(
        "token", "again", *[F.col(f"c.{c}").alias(f"other_{c}") for c in ("pos", "group_id", "n")])
    partner = (F.col("group_id") != F.col("other_group_id")) & _possible(share)
    shared = _stored(listed.drop("several").join(central, "token").where(F.col("again") | partner), f"{folder}/shared")

    # First pass: each group against the central group of each n-gram that it shares.
    near = shared.where(partner).select("group_id", "other_group_id").distinct()
    head = sets.groupBy("group_id").agg(F.min("set_id").alias("head"), *[F.min(c).alias(c) for c in ("n", *PARITY)])
    stars = near.join(head, "group_id").join(_other(head), "other_group_id").where(_differences_fit(share)).select(
        F.col("head").alias("set_id"), F.col("other_head").alias("other_set_id"))
    inner = sets.join(head, "group_id").where("set_id <> head").select("set_id", F.col("head").alias("other_set_id"))
    pairs = _stored(stars.union(inner), f"{folder}/stars")
    links = _stored(_verified(pairs, sets, docs, size, share), f"{folder}/links")
    parts = _stored(connected_components(links), f"{folder}/parts")

    # Second pass: what shares an n-gram but lies in different components so far.
    placed = sets.join(parts.withColumnRenamed("vertex", "set_id"), "set_id", "left").select(
        "set_id", "group_id", F.coalesce("component", "set_id").alias("component"), *PARITY)
    # Both are stored, so that Spark can split a group that very many others have as their centre.
    pieces = _stored(placed.groupBy("group_id", "component").agg(*[F.min(p).alias(p) for p in PARITY]), f"{folder}/pieces")
    centre = _stored(pieces.groupBy(F.col("group_id").alias("central_id")).agg(F.min("component").alias("central_component")),
                     f"{folder}/centre")
    spots = shared.where("again").select("token", "pos", "n", "group_id", F.col("other_group_id").alias("central_id"))
    spots = _stored(spots.join(pieces, "group_id").join(centre, "central_id").drop("central_id"), f"{folder}/spots")
    loose = spots.where("component <> central_component").drop("central_component")
    apart = loose.join(_other(spots, "token"), "token").where(
        (F.col("component") != F.col("other_component")) & _possible(share) & _differences_fit(share)
        & ((F.col("other_component") == F.col("other_central_component")) | (F.col("component") < F.col("other_component"))))
    apart = apart.select("group_id", "component", "other_group_id", "other_component").distinct()
    members = apart.join(placed, ["group_id", "component"]).join(
        _other(placed), ["other_group_id", "other_component"])
    alike = placed.join(_other(placed, "group_id"), "group_id").where("component < other_component")
    rest = members.select("set_id", "other_set_id").union(alike.select("set_id", "other_set_id")).distinct()
    rest = _stored(rest, f"{folder}/rest")
    late = _verified(rest, sets, docs, size, share)
    whole = connected_components(_stored(late, f"{folder}/late").union(links))

    labelled = signed.select("key", "n", "set_id").join(whole.withColumnRenamed("vertex", "set_id"), "set_id", "left").select(
        "key", "n", F.coalesce("component", "set_id").alias("component"))
    least = labelled.where("n > 0").groupBy("component").agg(F.min("key").alias("least"))
    return labelled.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-copies among all ``documents``: three-word shingles, similarity 0.9 or more."""
    return near_copies(read_table(spark, base, "documents"))


def one_of_each_group(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                      share: tuple[int, int] = (80, 100)) -> DataFrame:
    """The rows of ``df`` without those whose text is a near-copy of a row with a smaller key.

    Rows without a word are all kept.  Of rows that repeat the smallest key of
    a group, all are kept, since the key can't tell them apart.
    """
    groups = near_copies(df, key, text, size, share)
    kept = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_kept")).distinct()
    return df.join(kept, df[key].eqNullSafe(F.col("_kept")), "left_semi")
