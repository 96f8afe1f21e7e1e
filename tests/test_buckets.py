"""Keyed tables: merges rewrite few buckets, repeats change nothing, readers see whole merges only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.relational import aggregate_load, upsert
from tessera.sources.buckets import BucketedTable


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(spark, str(tmp_path / "t"), "k bigint, day date, n bigint", ["k", "day"], buckets=8)


def add(current, changes):
    return aggregate_load(current, changes, ["k", "day"], {"n": "sum"})


def rows(table):
    return sorted(((r.k, r.n) for r in table.read().collect()), key=str)


def test_merges(spark, table):
    assert table.version() is None and rows(table) == []
    first = spark.range(100).select(F.col("id").alias("k"), F.lit(None).cast("date").alias("day"), F.lit(1).alias("n"))
    assert table.merge(first, 0, add) == list(range(8))
    before = {b: v for b, v in table._places().items()}
    one = spark.createDataFrame([(5, None, 10), (None, None, 3)], "k bigint, day date, n bigint")
    touched = table.merge(one, 1, add)
    want = sorted([(k, 11 if k == 5 else 1) for k in range(100)] + [(None, 3)], key=str)
    assert rows(table) == want and len(touched) <= 2
    assert {b: v for b, v in table._places().items() if b not in touched} == {b: v for b, v in before.items() if b not in touched}
    table.merge(one, 1, add)  # The same merge again, as after a restart.
    assert rows(table) == want
    assert table.merge(one.limit(0), 2, add) == [] and rows(table) == want


def test_a_bucket_can_become_empty(spark, table):
    only = spark.createDataFrame([(1, None, 1)], "k bigint, day date, n bigint")
    table.merge(only, 0, add)
    table.merge(only, 1, lambda current, changes: current.limit(0))
    assert rows(table) == [] and table.version() == 1
    table.merge(only, 2, add)
    assert rows(table) == [(1, 1)]


def test_unfinished_merges_stay_invisible(spark, table):
    only = spark.createDataFrame([(1, None, 1)], "k bigint, day date, n bigint")
    table.merge(only, 0, add)
    table.merge(only, 1, add)
    os.remove(f"{table.path}/commits/version=1/_SUCCESS")
    assert rows(table) == [(1, 1)]
    table.merge(only, 1, add)
    assert rows(table) == [(1, 2)]


def test_upsert_into_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "u"), "k bigint, v string, seq bigint", ["k"])
    for version, changes in enumerate([[(1, "a", 1), (2, "b", 2), (2, "c", 3)], [(2, "d", 4), (3, "e", 5)]]):
        table.merge(spark.createDataFrame(changes, table.schema), version, lambda current, new: upsert(current, new, ["k"], "seq"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 1), (2, "d", 4), (3, "e", 5)]
