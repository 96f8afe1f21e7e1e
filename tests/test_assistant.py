"""Jobs over session logs, evaluation records, contacts and the change history."""

from __future__ import annotations

import pytest

from tessera.operators import keyvalue as kv
from tessera.plans import assistant, dialogue, records, streams
from tests.oracle import assert_same

CASES = [
    (assistant.kv_requests, assistant.KV_REQUESTS_SQL),
    (dialogue.roster_mentions, dialogue.ROSTER_MENTIONS_SQL),
    (records.change_history, records.CHANGE_HISTORY_SQL),
    (streams.partial_stream_load, streams.PARTIAL_STREAM_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_requests_see_the_state_of_their_moment(spark):
    # A made-up log: a value read before, between and after its changes, and a folder scan.
    log = spark.createDataFrame([
        ("a/b", "get", None, 1), ("/a/b", "put", "x", 2), ("a/b", "get", None, 3), ("a/b", "delete", None, 4),
        ("a/b", "get", None, 5), ("a/c/d", "put", "y", 6), ("/a/", "scan", None, 7), ("/", "scan", None, 8),
        ("a/c/d", "scan", None, 9), (None, "scan", None, 10)], "key string, op string, value string, seq long")
    found = {(r.id, r.found_key, r.value) for r in kv.answer_requests(log).collect()}
    assert found == {(1, None, None), (3, "a/b", "x"), (5, None, None), (7, "/c/d", "y"), (8, "/a/c/d", "y"),
                     (9, None, None), (10, None, None)}


def test_tools_and_answers(spark, mid_dir):
    results = assistant.apply_tools(spark, mid_dir)
    ok = results.where("error is null")
    assert results.count() == spark.read.parquet(f"{mid_dir}/session_log.parquet").where("kind = 'call'").count()
    assert ok.count() > 0 and ok.where("result is null or name not in ('room_label', 'object_id')").count() == 0
    answers = assistant.gather_answers(spark, mid_dir)
    assert answers.count() > 0 and answers.where("answer like '%<None>%' or answer like '%```%'").count() == 0


def test_scores(spark, mid_dir):
    board = assistant.scoreboard(spark, mid_dir).collect()
    assert board and all(0 <= v <= 100 for r in board for v in (r.numeric, r.executable, r.charts) if v is not None)
    levels = {r.level: r.n for r in assistant.judged_accuracy(spark, mid_dir).collect()}
    assert levels["all"] == levels.get("easy", 0) + levels.get("hard", 0) > 0
    assert {r.style for r in assistant.extract_tool_calls(spark, mid_dir).select("style").distinct().collect()} == {
        "tagged", "marked", "react"}
