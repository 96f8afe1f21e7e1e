"""Conversation jobs over ``conversations (conv_id, turn, role, text)`` and chat jobs over
``chat_log (str_content, str_time, nick_name, sender)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import chat as ch
from tessera.operators import conversations as cv
from tessera.plans.records import time_text_sql
from tessera.sources.tables import Tables


def assign_rounds(spark: SparkSession, base: str) -> DataFrame:
    """Dialogue round of every message; each user message opens a round."""
    return cv.assign_rounds(Tables(spark, base).conversations)


def last_rounds(spark: SparkSession, base: str) -> DataFrame:
    """The last four user-led rounds of each conversation plus a leading system message."""
    return cv.last_rounds(Tables(spark, base).conversations)


def truncate_history(spark: SparkSession, base: str) -> DataFrame:
    """Each conversation fitted into the model's token limit."""
    return cv.truncate_history(Tables(spark, base).conversations)


def merge_speaker_runs(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive messages of one speaker merged into one."""
    return cv.merge_speaker_runs(Tables(spark, base).conversations)


def validate_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Malformed-conversation flags."""
    return cv.validate_conversations(Tables(spark, base).conversations)


def pair_turns(spark: SparkSession, base: str) -> DataFrame:
    """System text, user/assistant pairs and the pending query per conversation."""
    return cv.pair_turns(Tables(spark, base).conversations)


def render_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """ChatML prompt text and plain role lines per conversation."""
    return cv.render_transcripts(Tables(spark, base).conversations)


def conversation_language(spark: SparkSession, base: str) -> DataFrame:
    """Chinese or English label per conversation."""
    return cv.conversation_language(Tables(spark, base).conversations)


def _assistant(spark: SparkSession, base: str) -> DataFrame:
    return cv.clean_messages(Tables(spark, base).conversations).where(F.col("role") == "assistant")


def extract_code(spark: SparkSession, base: str) -> DataFrame:
    """The code in each assistant reply, and its last complete Python block."""
    a = _assistant(spark, base)
    return a.select("conv_id", "turn", cv.extract_code(F.col("text")).alias("code"),
                    cv.last_python_block(F.col("text")).alias("last_python"))


def trim_generation(spark: SparkSession, base: str) -> DataFrame:
    """Each assistant reply cut at stop strings, keeping the answer after the last reasoning block."""
    a = _assistant(spark, base)
    return a.select("conv_id", "turn", cv.trim_generation(F.col("text")).alias("trimmed"))


def chat_time_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Chat export times in one text form; NULL when unparsable."""
    c = Tables(spark, base).chat_log
    return c.select("str_time", "nick_name", "sender", "str_content",
                    ch.chat_time_text(F.col("str_time")).alias("time_text"))


def chat_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Who each chat message mentions with @, in order."""
    return ch.chat_mentions(Tables(spark, base).chat_log)


def roster_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Contacts that each chat message calls on with @."""
    t = Tables(spark, base)
    return ch.roster_mentions(t.chat_log, t.contact)


def resolve_sender_names(spark: SparkSession, base: str) -> DataFrame:
    """Directory id of every display name in the chat export; NULL for unknown names."""
    t = Tables(spark, base)
    return ch.resolve_names(t.chat_log.select("nick_name").distinct(), t.contact.select("id", F.col("nick_name").alias("name")),
                            "nick_name")


def chat_digest(spark: SparkSession, base: str) -> DataFrame:
    """One transcript per chat group for the ticket-extraction step."""
    return ch.chat_digest(Tables(spark, base).chat_log)


def chat_daily_activity_batch(spark: SparkSession, base: str) -> DataFrame:
    """Messages, active senders and mentions per chat group and day, over the whole export."""
    return ch.chat_daily_activity(Tables(spark, base).chat_log)


# --- DuckDB statements of the same results -------------------------------------------

CLEAN_CTE = """
clean AS (
  SELECT conv_id, turn, role, text FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
  QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY role ASC NULLS LAST, text ASC NULLS LAST) = 1)
"""

ASSIGN_ROUNDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT conv_id, turn, role,
       CASE WHEN role = 'system' THEN NULL
            ELSE CAST(sum(CASE WHEN role = 'user' THEN 1 ELSE 0 END)
                      OVER (PARTITION BY conv_id ORDER BY turn ROWS UNBOUNDED PRECEDING) AS INTEGER) END AS round
FROM clean
"""

LAST_ROUNDS_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT *, sum(u) OVER (PARTITION BY conv_id)
                - sum(u) OVER (PARTITION BY conv_id ORDER BY turn ROWS UNBOUNDED PRECEDING) AS users_after,
             min(turn) OVER (PARTITION BY conv_id) AS t0
      FROM (SELECT *, CASE WHEN role = 'user' THEN 1 ELSE 0 END AS u FROM clean))
SELECT conv_id, turn, role, text FROM m
WHERE (role = 'system' AND turn = t0) OR (coalesce(role <> 'system', true) AND users_after < 4)
"""

MERGE_SPEAKER_RUNS_SQL = f"""
WITH {CLEAN_CTE},
f AS (SELECT * FROM clean WHERE coalesce(role <> 'function', true) AND text IS NOT NULL AND text <> ''),
s AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1 WHEN role IS NOT DISTINCT FROM lag(role) OVER w THEN 0
                     ELSE 1 END AS st
      FROM f WINDOW w AS (PARTITION BY conv_id ORDER BY turn)),
r AS (SELECT *, sum(st) OVER (PARTITION BY conv_id ORDER BY turn ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT conv_id, min(turn) AS first_turn, first(role) AS role, CAST(count(*) AS INTEGER) AS n_messages,
       string_agg(text, chr(10) ORDER BY turn) AS text
FROM r GROUP BY conv_id, run
"""

VALIDATE_CONVERSATIONS_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT *, lag(role) OVER (PARTITION BY conv_id ORDER BY turn) AS prev FROM clean),
g AS (SELECT conv_id,
        CAST(count(*) FILTER (WHERE role IS NULL OR role NOT IN ('system', 'user', 'assistant', 'function'))
             AS INTEGER) AS unknown_roles,
        count(*) FILTER (WHERE role = 'system') > 1 AS multi_system,
        count(*) FILTER (WHERE coalesce(role <> 'system', true)) AS n_other,
        arg_min({{'r': role}}, turn) FILTER (WHERE coalesce(role <> 'system', true)) AS first_other,
        CAST(count(*) FILTER (WHERE role = 'function' AND NOT coalesce(prev IN ('assistant', 'function'), false))
             AS INTEGER) AS orphan_results
      FROM m GROUP BY conv_id)
SELECT conv_id, unknown_roles, multi_system,
       CASE WHEN n_other = 0 THEN false ELSE NOT coalesce(first_other.r = 'user', false) END AS bad_opening,
       orphan_results,
       unknown_roles = 0 AND NOT multi_system AND orphan_results = 0
         AND NOT (CASE WHEN n_other = 0 THEN false ELSE NOT coalesce(first_other.r = 'user', false) END) AS valid
FROM g
"""

PAIR_TURNS_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT *, turn = min(turn) OVER (PARTITION BY conv_id) AND coalesce(role = 'system', false) AS sys0 FROM clean),
rest AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1 AS k FROM m WHERE NOT sys0),
agg AS (SELECT conv_id, count(*) AS n,
               bool_and(coalesce(role = CASE WHEN k % 2 = 0 THEN 'user' ELSE 'assistant' END, false)) AS ok,
               arg_max({{'t': text}}, k).t AS last_text
        FROM rest GROUP BY conv_id),
pairs AS (SELECT u.conv_id, list({{'user': u.text, 'assistant': a.text}} ORDER BY u.k) AS pairs
          FROM rest u JOIN rest a ON u.conv_id = a.conv_id AND a.k = u.k + 1 WHERE u.k % 2 = 0 GROUP BY u.conv_id),
convs AS (SELECT DISTINCT conv_id FROM clean),
err AS (SELECT c.conv_id, NOT (coalesce(g.ok, false) AND coalesce(g.n, 0) % 2 = 1) AS error, g.last_text
        FROM convs c LEFT JOIN agg g ON c.conv_id = g.conv_id)
SELECT e.conv_id, coalesce(s.text, '') AS system,
       CASE WHEN NOT e.error THEN coalesce(p.pairs, []) END AS pairs,
       CASE WHEN NOT e.error THEN e.last_text END AS query, e.error
FROM err e LEFT JOIN (SELECT conv_id, text FROM m WHERE sys0) s ON e.conv_id = s.conv_id
LEFT JOIN pairs p ON e.conv_id = p.conv_id
"""

RENDER_TRANSCRIPTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT conv_id,
       coalesce(string_agg('<|im_start|>' || role || chr(10) || coalesce(text, '') || '<|im_end|>' || chr(10), ''
                           ORDER BY turn), '') || '<|im_start|>assistant' || chr(10) AS chatml,
       coalesce(string_agg(role || ': ' || text, chr(10) ORDER BY turn), '') AS lines
FROM clean GROUP BY conv_id
"""

CONVERSATION_LANGUAGE_SQL = r"""
SELECT conv_id, CASE WHEN bool_or(coalesce(role IN ('system', 'user') AND regexp_matches(text, '[\x{4E00}-\x{9FFF}]'), false))
                     THEN 'zh' ELSE 'en' END AS lang
FROM conversations GROUP BY conv_id
"""

_FENCED = r"(?s)```\w*\n(.*?)```"
_INLINE = r"`([^`\n]+)`"
_PY = r"(?s)```(?:python|py)\n(.*?)```"

EXTRACT_CODE_SQL = f"""
WITH {CLEAN_CTE}
SELECT conv_id, turn,
       coalesce(CASE WHEN regexp_matches(text, '{_FENCED}') THEN regexp_extract(text, '{_FENCED}', 1) END,
                CASE WHEN regexp_matches(text, '{_INLINE}') THEN regexp_extract(text, '{_INLINE}', 1) END,
                text) AS code,
       regexp_extract_all(text, '{_PY}', 1)[-1] AS last_python
FROM clean WHERE role = 'assistant'
"""


def _cut(x: str, stop: str) -> str:
    return f"CASE WHEN strpos({x}, '{stop}') > 0 THEN substr({x}, 1, strpos({x}, '{stop}') - 1) ELSE {x} END"


TRIM_GENERATION_SQL = f"""
WITH {CLEAN_CTE},
t AS (SELECT conv_id, turn, {_cut(_cut(_cut('text', '<|im_end|>'), '<|endoftext|>'), chr(10) + 'Observation:')} AS x
      FROM clean WHERE role = 'assistant')
SELECT conv_id, turn,
       CASE WHEN strpos(x, '</think>') > 0 THEN regexp_replace(string_split(x, '</think>')[-1], '^\\s+', '')
            ELSE x END AS trimmed
FROM t
"""

_TRIMMED_TIME = r"regexp_replace(str_time, '^\s+|\s+$', '', 'g')"

CHAT_TIME_NORMALIZE_SQL = f"""
SELECT str_time, nick_name, sender, str_content, {time_text_sql(_TRIMMED_TIME, '[0-9]{10,13}')} AS time_text
FROM chat_log
"""

CHAT_MENTIONS_SQL = """
SELECT nick_name, sender, str_time, str_content, CAST(pos - 1 AS INTEGER) AS pos, mention FROM (
  SELECT *, unnest(m) AS mention, generate_subscripts(m, 1) AS pos FROM (
    SELECT DISTINCT nick_name, sender, str_time, str_content FROM chat_log) d,
    LATERAL (SELECT regexp_extract_all(d.str_content, '@([^\\s@]+)', 1) AS m))
"""

ROSTER_MENTIONS_SQL = """
WITH roster AS (SELECT nick_name AS name, min(id) AS contact_id FROM contact WHERE trim(nick_name) <> '' GROUP BY 1),
parts AS (SELECT *, string_split(str_content, '@')[2:] AS p
          FROM (SELECT DISTINCT nick_name, sender, str_time, str_content FROM chat_log)),
seg AS (SELECT * EXCLUDE p, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS s FROM parts)
SELECT nick_name, sender, str_time, str_content, pos, arg_min(name, contact_id) AS mention, min(contact_id) AS contact_id
FROM seg JOIN roster ON starts_with(s, name)
GROUP BY nick_name, sender, str_time, str_content, pos
"""

_DIGEST_TIME = f"""CASE WHEN regexp_full_match(str_time, '[0-9]+') THEN {time_text_sql('str_time', '[0-9]{1,15}')}
     WHEN regexp_full_match(str_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN {time_text_sql('str_time')} END"""

CHAT_DIGEST_SQL = f"""
WITH k AS (SELECT *, {_DIGEST_TIME} AS t FROM chat_log
           WHERE str_content IS NOT NULL AND regexp_replace(str_content, '^\\s+|\\s+$', '', 'g') <> ''
             AND nick_name IS NOT NULL)
SELECT nick_name AS group_name, CAST(count(*) AS BIGINT) AS n_messages,
       string_agg(coalesce(t, '') || ' ' || coalesce(sender, '') || ': ' || str_content, chr(10)
                  ORDER BY t ASC NULLS LAST, sender ASC NULLS LAST, str_content) AS transcript
FROM k GROUP BY nick_name
"""

CHAT_DAILY_ACTIVITY_SQL = f"""
WITH k AS (SELECT *, CAST(try_strptime({time_text_sql(_TRIMMED_TIME, '[0-9]{10,13}')}, '%Y-%m-%d %H:%M:%S') AS DATE)
                     AS day FROM chat_log)
SELECT nick_name, day, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT sender) AS BIGINT) AS senders,
       CAST(count(*) FILTER (WHERE strpos(str_content, '@') > 0) AS BIGINT) AS mentions
FROM k WHERE day IS NOT NULL GROUP BY nick_name, day
"""
