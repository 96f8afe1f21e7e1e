"""A uniform shuffle of a table into shards of exactly equal size.

Rows sent to random shards would give shards of unequal size.  Instead, the
number of rows that each partition sends to each shard is drawn first, from the
hypergeometric distribution that a perfect shuffle would follow.  Each
partition then orders its own rows at random and deals them out by those
counts, and each shard orders what it gets at random.  No step needs all rows,
or all rows of a shard, in one place.

Rows are numbered and stored first.  The random order comes from hashes of
these numbers and a seed, so repeated rows part like any others, and a task
that runs again after a lost executor repeats its decisions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_table


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (of the given sizes) sends to each shard, drawn exactly.

    Shard sizes differ by at most one.  A partition's row follows the
    multivariate hypergeometric distribution over the places still free.
    """
    total, rng = sum(sizes), np.random.default_rng(seed)
    free = np.array([total // shards + (k < total % shards) for k in range(shards)])
    matrix = np.zeros((len(sizes), shards), np.int64)
    for k, size in enumerate(sizes):
        matrix[k] = rng.multivariate_hypergeometric(free, size, method="marginals")
        free -= matrix[k]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, gapless from 0).

    Every order of all rows is equally likely, as far as the hash is random.
    The number of partitions is the square root of the number of rows, so both
    a partition and the table of counts stay small.  Repeated rows get a place
    each, independent of one another; NULLs are values like others; an empty
    table gives an empty result.  Columns may have any name and type; those
    named ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    path = run_dir(spark, "numbered-rows")
    df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).write.parquet(path)
    rows = spark.read.parquet(path)
    parts = max(1, math.isqrt(rows.count()))

    def random(step: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(step), "number")

    dealt = rows.select("row", "number", F.pmod(random(0), F.lit(parts)).alias("part"), random(1).alias("order"))
    sizes = {r["part"]: r["count"] for r in dealt.groupBy("part").count().collect()}
    order = sorted(sizes)
    limits = np.cumsum(communication_matrix([sizes[p] for p in order], shards, seed), axis=1)
    table = spark.createDataFrame(list(zip(order, limits.tolist(), strict=True)), "part long, limits array<long>")
    own = F.row_number().over(Window.partitionBy("part").orderBy("order", "number"))
    placed = dealt.withColumn("own", own).join(F.broadcast(table), "part").withColumn(
        "shard", F.size(F.filter("limits", lambda x: x < F.col("own"))))

    blocks = max(1, parts // math.isqrt(shards))
    placed = placed.select("row", "number", "shard", F.pmod(random(2), F.lit(blocks)).alias("block"), random(3).alias("order"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "number"))
    return placed.withColumn("within", within).join(starts, ["shard", "block"]).select(
        *[F.col("row").getField(c).alias(c) for c in columns], "shard", (F.col("start") + F.col("within") - 1).alias("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as one folder per shard, files and rows in order of slots."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` shuffled into 16 shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
