"""Conversation and chat jobs against DuckDB, and truncation against a direct Python walk."""

from __future__ import annotations

import pytest

from tessera.plans import dialogue as d
from tests.oracle import assert_same

CASES = [
    (d.assign_rounds, d.ASSIGN_ROUNDS_SQL),
    (d.last_rounds, d.LAST_ROUNDS_SQL),
    (d.merge_speaker_runs, d.MERGE_SPEAKER_RUNS_SQL),
    (d.validate_conversations, d.VALIDATE_CONVERSATIONS_SQL),
    (d.pair_turns, d.PAIR_TURNS_SQL),
    (d.render_transcripts, d.RENDER_TRANSCRIPTS_SQL),
    (d.conversation_language, d.CONVERSATION_LANGUAGE_SQL),
    (d.extract_code, d.EXTRACT_CODE_SQL),
    (d.trim_generation, d.TRIM_GENERATION_SQL),
    (d.chat_time_normalize, d.CHAT_TIME_NORMALIZE_SQL),
    (d.chat_mentions, d.CHAT_MENTIONS_SQL),
    (d.chat_digest, d.CHAT_DIGEST_SQL),
    (d.chat_daily_activity_batch, d.CHAT_DAILY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def _walk(msgs, limit):
    """Direct form of the truncation rule for one conversation (msgs sorted by turn)."""
    from tessera.functions.tokens import count_tokens_py, spaced_tokens_py

    sys0 = msgs[0] if msgs and msgs[0][1] == "system" else None
    sys_turns = [m for m in msgs if m[1] == "system"]
    sys0 = sys_turns[0] if sys_turns else None
    budget = limit - (count_tokens_py(sys0[2]) if sys0 else 0)
    rest = [m for m in msgs if m is not sys0]
    kept = []
    for i, m in enumerate(reversed(rest)):
        t = count_tokens_py(m[2])
        if t <= budget:
            kept.append(m)
            budget -= t
            continue
        if m[1] == "user" and i > 0 and budget > 0:
            kept.append((m[0], m[1], "".join(spaced_tokens_py(m[2])[:budget])))
        break
    if not kept:
        return [(None, None, None, "empty")]
    rows = ([sys0] if sys0 else []) + kept
    return [(t, r, x, "ok") for t, r, x in rows]
