"""Change-record load and space dimension against their DuckDB statements."""

from __future__ import annotations

import pytest

from tessera.plans import records as r
from tests.oracle import assert_same

CASES = [
    (r.normalize_records, r.NORMALIZE_RECORDS_SQL),
    (r.record_rejects, r.RECORD_REJECTS_SQL),
    (r.route_counts, r.ROUTE_COUNTS_SQL),
    (r.partial_update_state, r.PARTIAL_UPDATE_STATE_SQL),
    (r.current_plan_houses, r.CURRENT_PLAN_HOUSES_SQL),
    (r.manage_house_rollup, r.MANAGE_HOUSE_ROLLUP_SQL),
    (r.space_dim, r.SPACE_DIM_SQL),
    (r.space_key_collisions, r.SPACE_KEY_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_time_forms(spark):
    from pyspark.sql import functions as F

    from tessera.functions.times import normalize_time

    rows = [
        ("1674979291195",), ("2023-07-15 09:04:48",), ("Tue Jun 24 14:05:54 CST 2025",), ("",),
        ("2023-02-30 10:00:00",), ("2023-01-01 24:00:00",), ("Tue Feb 30 14:05:54 CST 2025",), (None,), ("abc",),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [x[0] for x in df.select(normalize_time(F.col("t"))).collect()]
    assert got == ["2023-01-29 16:01:31", "2023-07-15 09:04:48", "2025-06-24 14:05:54", None, None, None, None,
                   None, None]


def test_record_rules(spark):
    from tessera.operators.records import normalize

    # Records made up for the test: body values, attribute values, bad forms.
    rows = [
        (1, '{"database": "d", "table_name": "spc_format", "id": 5, "name": " a\\r\\nb ", "create_time": "1674979291195"}',
         {"load_type": "json"}),
        (2, '{"database": "d", "table_name": "spc_format", "id": "", "name": ""}',
         {"load_type": "attr", "id": "6", "name": "x"}),
        (3, '{"table_name": "spc_format", "id": 7, "create_time": ""}', {"load_type": "json"}),
        (4, '{"table_name": "nope", "id": 8}', {"load_type": "json"}),
        (5, '{"table_name": "spc_format", "id": 9,}', {"load_type": "json"}),
        (6, '{"table_name": "spc_format", "id": 10, "time": "x", "createTime": "y", "TABLE_NAME": "q"}',
         {"load_type": "json"}),
    ]
    df = spark.createDataFrame(rows, "seq bigint, value string, attributes map<string,string>")
    out = {x.seq: x for x in normalize(df).collect()}
    assert out[1].reason is None and dict(zip(out[1].fields, out[1]["values"])) == {
        "id": "5", "name": "a,b", "create_time": "2023-01-29 16:01:31"}
    assert dict(zip(out[2].fields, out[2]["values"])) == {"id": "6", "name": "x"}
    assert out[3].reason == "bad_time"
    assert out[4].reason == "unknown_table"
    assert out[5].reason == "bad_json"
    assert out[6].reason is None and out[6].fields == ["id", "time", "createTime"]


def test_json_object_as_written(spark):
    from tessera.operators.records import json_object

    texts = {'{"a":1.50,"b": 1E3 ,"c":-0.10,"d":"x 1.50, 2","e":{"z":1.5},"f":[1.5, 2],"g":null,"h":7}':
             {"a": "1.50", "b": "1E3", "c": "-0.10", "d": "x 1.50, 2", "e": '{"z":1.5}', "f": "[1.5,2]", "g": None, "h": "7"},
             '{"a":1} more': None, '{"a":1},{"b":2}': None, '{"a":1}{"b":2}': None, ' {"a":1} ': {"a": "1"}, "[1]": None, "{}": {},
             '{"a":["]",1.50],"b":1.50,"c":{"d":[-0.10,"2.50"],"e":"1 \\"3\\""}}':
             {"a": '["]",1.50]', "b": "1.50", "c": '{"d":[-0.10,"2.50"],"e":"1 \\"3\\""}'},
             '{"a":1-2}': None, '{"a":01}': None, "": None, '{"a":': None}
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r.m for r in df.select(json_object(df.v).alias("m")).collect()] == list(texts.values())


def test_records_are_parsed_once(spark, small_dir):
    plan = r.normalize_records(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_times_are_normalized_once(spark, small_dir):
    from tessera.operators import records as rec

    changes = spark.read.parquet(f"{small_dir}/space_change.parquet")
    plan = rec.normalize(changes).select("values", "reason")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("convert_timezone") == 1
