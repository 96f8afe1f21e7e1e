"""Shards of exact sizes with gapless slots, and their uniformity."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.uniform_shards import communication_matrix, shuffle_into_shards, write_shards


def check_places(rows, shards):
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(k, [])) for k in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sizes_and_slots(spark):
    for count in (0, 1, 5, 16, 1003):
        df = spark.range(count).select("id", (F.col("id") % 3).alias("slot"), F.lit(None).cast("string").alias("text"))
        rows = shuffle_into_shards(df).collect()
        assert sorted(r.id for r in rows) == list(range(count))
        check_places(rows, 16)


def test_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a")] * 300 + [(None, None)] * 50, "id long, text string")
    rows = shuffle_into_shards(df, shards=7).collect()
    assert Counter(r.id for r in rows) == {1: 300, None: 50}
    check_places(rows, 7)


def test_matrix_follows_the_hypergeometric_distribution():
    draws = np.array([communication_matrix([6, 10], 4, seed) for seed in range(3000)])
    assert (draws.sum(axis=1) == 4).all() and (draws.sum(axis=2) == [6, 10]).all()
    chances = np.bincount(draws[:, 0, 3], minlength=5) / 3000
    assert np.allclose(chances, [0.1154, 0.3626, 0.3709, 0.1319, 0.0082 + 0.0110], atol=0.04)


def test_every_place_is_as_likely(spark):
    df = spark.range(40)
    seen = Counter()
    for seed in range(30):
        seen.update(r.shard for r in shuffle_into_shards(df, 4, seed).where("id < 10").collect())
    assert all(abs(seen[k] - 75) < 35 for k in range(4))


def test_written_shards(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 4), str(tmp_path / "out"))
    check_places(spark.read.parquet(str(tmp_path / "out")).collect(), 4)


def test_copies_part_like_other_rows(spark):
    """Four copies of each of 1,000 values: a shuffle leaves hardly any value whole in one shard."""
    df = spark.range(4000).select((F.col("id") % 1000).alias("a.b"), F.lit("x").alias("_part"), F.lit(0).alias("number"))
    rows = shuffle_into_shards(df.repartition(3, "`a.b`"), 16).collect()
    check_places(rows, 16)
    shards = {}
    for r in rows:
        shards.setdefault(r["a.b"], set()).add(r.shard)
    assert len(shards) == 1000 and sum(len(s) == 1 for s in shards.values()) <= 3
    assert 3.4 < np.mean([len(s) for s in shards.values()]) < 3.8  # 3.64 are expected.


def test_registered_documents(spark, small_dir):
    from tessera.llm.uniform_shards import sharded_documents

    rows = sharded_documents(spark, small_dir).collect()
    check_places(rows, 16)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(v) + 1, crc32(v)) for k, v in texts.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
