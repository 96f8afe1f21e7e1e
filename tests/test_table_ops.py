"""Generic table operators: upsert, partial update, aggregate load, conform, ragged union,
text helpers, run calendar and delimited / JSON-lines files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators import relational as rel


def test_upsert(spark):
    cur = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, seq int")
    ch = spark.createDataFrame([(2, "b2", 3), (2, "b1", 2), (3, "c", 2)], "k int, v string, seq int")
    assert sorted((r.k, r.v) for r in rel.upsert(cur, ch, ["k"], "seq").collect()) == [(1, "a"), (2, "b2"), (3, "c")]


def test_partial_update_null_versus_absent(spark):
    cur = spark.createDataFrame([(1, "x", 10)], "k int, a string, b int")
    ch = spark.createDataFrame([(1, None, 11, 2, True, False), (1, "late", None, 1, True, True)],
                               "k int, a string, b int, seq int, a__set boolean, b__set boolean")
    got = rel.partial_update(cur, ch, ["k"], "seq", ["a", "b"]).collect()[0]
    assert (got.a, got.b) == (None, None)


def test_aggregate_load(spark):
    cur = spark.createDataFrame([(1, 5, 3, 9, "x")], "k int, n int, lo int, hi int, s string")
    ch = spark.createDataFrame([(1, 2, 1, 4, "y"), (2, 1, 1, 1, "z")], "k int, n int, lo int, hi int, s string")
    got = {r.k: tuple(r)[1:] for r in rel.aggregate_load(cur, ch, ["k"], {"n": "sum", "lo": "min", "hi": "max",
                                                                        "s": "replace"}).collect()}
    assert got == {1: (7, 1, 9, "y"), 2: (1, 1, 1, "z")}


def test_split_join(spark):
    """A third of the rows has one key and a third none; the result is that of a plain join, in tasks of like size."""
    big = spark.range(9000).select(F.col("id").alias("n"), F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id) END AS k"))
    other = spark.createDataFrame([("hot", 1), ("hot", 2), ("k4", 3), (None, 4)], "k string, v int")
    assert len(rel.hot_keys(big, ["k"], 8)) == 1
    for how in ("inner", "left"):
        want = sorted(map(tuple, big.join(other, "k", how).select("n", "k", "v").collect()))
        joined = rel.join_split(big, other.hint("merge"), ["k"], how).select("n", "k", "v")
        assert sorted(map(tuple, joined.collect())) == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # It would merge these few rows into one task.
    try:
        tasks = rel.join_split(big, other.hint("merge"), ["k"], "left").select(F.spark_partition_id().alias("task")).groupBy("task").count()
        sizes = [r["count"] for r in tasks.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert rel.join_split(big.limit(0), other, ["k"], "left").count() == 0


def test_conform_and_ragged_union(spark):
    a = spark.createDataFrame([(1, "x")], "id int, nm string")
    out = rel.conform(a, [("id", "bigint"), ("name", "string"), ("flag", "int")], {"nm": "name"}, {"flag": -1})
    assert out.collect()[0].asDict() == {"id": 1, "name": "x", "flag": -1}
    b = spark.createDataFrame([(2, True)], "id int, ok boolean")
    u = rel.union_ragged([a, b])
    assert sorted(u.columns) == ["id", "nm", "ok"] and u.count() == 2


def test_text_helpers_and_calendar(spark):
    from tessera.functions.text import json_fields, run_calendar, sanitize_text

    df = spark.createDataFrame([(" a\r\nb \n",)], "t string")
    assert df.select(sanitize_text(F.col("t"))).collect()[0][0] == "a,b ,"
    assert df.select(sanitize_text(F.col("t"), "spaces")).collect()[0][0] == " a b "
    j = spark.createDataFrame([('```json\n{"a": 1, "b": "x"}\n```',)], "t string")
    assert j.select(json_fields(F.col("t"))).collect()[0][0] == {"a": "1", "b": "x"}
    cal = spark.range(1).select(*[c.alias(k) for k, c in run_calendar(dt.date(2024, 3, 1)).items()]).collect()[0]
    assert (str(cal.yesterday), cal.partition, str(cal.month_back_3), cal.label) == (
        "2024-02-29", "p202402", "2023-11-01", "load_20240229")


def test_delimited_and_jsonl(spark):
    from tessera.sources.files import read_delimited, read_jsonl, write_delimited, write_jsonl

    folder = tempfile.mkdtemp(prefix="io-")
    with open(os.path.join(folder, "in.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,x\n2,y,extra\n3,z\n")
    got = read_delimited(spark, os.path.join(folder, "in.csv"), schema="a int, b string").collect()
    assert [(r.a, r.b) for r in got] == [(1, "x"), (3, "z")]
    write_delimited(spark.createDataFrame(got), os.path.join(folder, "out"))
    write_jsonl(spark.createDataFrame(got), os.path.join(folder, "j"))
    with open(os.path.join(folder, "j", "bad.json"), "w") as fh:
        fh.write("{not json\n")
    back = read_jsonl(spark, os.path.join(folder, "j"), "a int, b string")
    assert sorted((r.a, r.b) for r in back.collect()) == [(1, "x"), (3, "z")]
