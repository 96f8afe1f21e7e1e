"""Streaming jobs: stream equals batch over several micro-batches, across restarts and replays."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest

from tessera.plans import dialogue, records, streams
from tests.oracle import assert_same, rows_of


def _split(spark, src_base, table, parts, dest_base):
    """Copy a table into ``parts`` files (rows spread by hash, so later files hold smaller keys too)."""
    df = spark.read.parquet(f"{src_base}/{table}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(f"{dest_base}/{table}.parquet")


@pytest.fixture(scope="module")
def split_base(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="split-")
    for t in ("space_change", "order_payment", "chat_log"):
        _split(spark, mid_dir, t, 4, base)
    shutil.copy(f"{mid_dir}/project.parquet", f"{base}/project.parquet")
    return base


def test_record_load_equals_batch(spark, split_base, mid_dir):
    got = streams.record_stream_load(spark, split_base, max_files_per_trigger=1)
    want = records.record_state(spark, mid_dir).select("table_name", "id", "seq", "fields")
    assert rows_of(got) == rows_of(want)


def test_space_dim_stream_equals_batch(spark, split_base, mid_dir):
    got = streams.space_dim_stream(spark, split_base, max_files_per_trigger=1)
    assert_same(got, mid_dir, streams.SPACE_DIM_STREAM_SQL)


def test_space_dim_stream_restart_and_replay(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="restart-")
    src = f"{base}/space_change.parquet"
    parts_dir = os.path.join(tempfile.mkdtemp(prefix="parts-"), "p")
    spark.read.parquet(f"{mid_dir}/space_change.parquet").repartition(4).write.parquet(parts_dir)
    files = sorted(f for f in os.listdir(parts_dir) if f.endswith(".parquet"))
    os.makedirs(src)
    root = tempfile.mkdtemp(prefix="dimroot-")
    for f in files[:2]:
        shutil.copy(os.path.join(parts_dir, f), src)
    streams.space_dim_stream(spark, base, root=root, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(parts_dir, f), src)
    streams.space_dim_stream(spark, base, root=root, max_files_per_trigger=1)
    # Forget the last commit so the last micro-batch runs again on restart.
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(c) for c in os.listdir(commits) if c.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    got = streams.space_dim_stream(spark, base, root=root, max_files_per_trigger=1)
    assert_same(got, mid_dir, streams.SPACE_DIM_STREAM_SQL)


def test_change_activity(spark, split_base, mid_dir):
    assert_same(streams.change_activity(spark, split_base, max_files_per_trigger=1), mid_dir,
                streams.CHANGE_ACTIVITY_SQL)


def test_realtime_project_receipts(spark, split_base, mid_dir):
    assert_same(streams.realtime_project_receipts(spark, split_base, max_files_per_trigger=1), mid_dir,
                streams.REALTIME_PROJECT_RECEIPTS_SQL)


def test_chat_daily_activity(spark, split_base, mid_dir):
    assert_same(streams.chat_daily_activity(spark, split_base, max_files_per_trigger=1), mid_dir,
                dialogue.CHAT_DAILY_ACTIVITY_SQL)


def test_receipts_restart_replay_and_late_rows(spark, mid_dir):
    """Files arrive one by one, the first pay days last; the last micro-batch runs twice."""
    base, root = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="receipts-")
    shutil.copy(f"{mid_dir}/project.parquet", f"{base}/project.parquet")
    payments = spark.read.parquet(f"{mid_dir}/order_payment.parquet")
    middle = payments.approxQuantile(["order_line_id"], [0.5], 0.1)[0][0]
    for part in (f"pay_time >= '2024-06-01' AND order_line_id > {middle}", "pay_time < '2024-06-01'",
                 f"pay_time >= '2024-06-01' AND order_line_id <= {middle} OR pay_time IS NULL"):
        payments.where(part).coalesce(1).write.mode("append").parquet(f"{base}/order_payment.parquet")
        streams.realtime_project_receipts(spark, base, root=root)
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(c) for c in os.listdir(commits) if c.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert_same(streams.realtime_project_receipts(spark, base, root=root), mid_dir, streams.REALTIME_PROJECT_RECEIPTS_SQL)


def test_activity_table_is_the_result(spark, split_base, mid_dir):
    """The stored table holds one merged row per key; a restart without new files leaves it."""
    root = tempfile.mkdtemp(prefix="activity-")
    streams.change_activity(spark, split_base, root=root, max_files_per_trigger=2)
    again = streams.change_activity(spark, split_base, root=root)
    assert again.count() == again.select("table_name", "day").distinct().count()
    assert_same(again, mid_dir, streams.CHANGE_ACTIVITY_SQL)


def test_load_files_once_per_label(spark, split_base, mid_dir):
    root = tempfile.mkdtemp(prefix="loadfiles-")
    first = streams.load_files_export(spark, split_base, root=root, max_files_per_trigger=1)
    accepted = records.normalize_records(spark, mid_dir).select("seq").distinct().count()
    rows = first.collect()
    assert len(rows) == accepted and len({r.seq for r in rows}) == accepted
    assert all(r.label.startswith("space-change-") for r in rows)
    from tessera.sources.sinks import load_once

    label = rows[0].label
    table = rows[0].table_name
    assert not load_once(spark.range(3).selectExpr("'x' AS value"), f"{root}/{table}", label, fmt="text")
    again = streams.load_files_export(spark, split_base, root=root, max_files_per_trigger=1)
    assert rows_of(again) == rows_of(first)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_record_load_and_files_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(streams.record_stream_load(spark, base), base, streams.RECORD_STREAM_LOAD_SQL)
    assert_same(streams.load_files_export(spark, base), base, streams.LOAD_FILES_EXPORT_SQL)


def test_compacted_load_equals_batch(spark, split_base, mid_dir):
    loaded = streams.record_stream_load(spark, split_base, max_files_per_trigger=1, compact_every=2)
    want = records.record_state(spark, mid_dir).select("table_name", "id", "seq", "fields")
    assert rows_of(loaded) == rows_of(want)


def test_a_small_change_reads_few_rows(spark, small_dir, tmp_path, monkeypatch):
    """A renamed room changes its own space and nothing else; the other rows aren't even looked up."""
    from tessera.streaming.space import SpaceDimension

    dim = SpaceDimension(spark, str(tmp_path / "dim"), buckets=64)
    changes = spark.read.parquet(f"{small_dir}/space_change.parquet")
    dim.apply(changes, 0)
    before = {r.id: r for r in dim.dimension.read().collect()}
    room = next(r for r in before.values() if r.type == "PLANHOUSE" and r.room_no)
    old = dim.rows.read().where(f"table_name = 'spc_plan_house' AND id = {room.source_id}").first()
    fields = {**old.fields, "room_no": "made up", "table_name": "spc_plan_house"}
    new = spark.createDataFrame([(10 ** 12, json.dumps(fields), {"load_type": "json"})], changes.schema)
    looked_up = []
    monkeypatch.setattr(dim.rows, "lookup", lambda keys, own=dim.rows.lookup: looked_up.append(keys.count()) or own(keys))
    dim.apply(new, 1)
    after = {r.id: r for r in dim.dimension.read().collect()}
    assert after[room.id].room_no == "made up" and set(after) == set(before)
    changed = [k for k in after if after[k] != before[k]]
    assert room.id in changed and len(changed) <= 5
    assert looked_up[0] < 60


def test_a_batch_is_parsed_once(spark, small_dir, tmp_path, monkeypatch):
    from tessera.operators import records as rec
    from tessera.streaming.space import SpaceDimension

    calls, normalize = [], rec.normalize
    monkeypatch.setattr(rec, "normalize", lambda changes: calls.append(1) or normalize(changes))
    changes = spark.read.parquet(f"{small_dir}/space_change.parquet")
    SpaceDimension(spark, str(tmp_path)).apply(changes, 0)
    assert len(calls) == 1
    rejected = spark.read.parquet(f"{tmp_path}/quarantine").select("seq", "value", "reason")
    assert rows_of(rejected) == rows_of(records.record_rejects(spark, small_dir).select("seq", "value", "reason"))
