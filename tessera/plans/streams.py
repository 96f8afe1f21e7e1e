"""Streaming jobs run to completion over the given tables.

Each job streams its source table in checkpointed micro-batches into a fresh
folder under the session's shared folder and returns the maintained table
read back.  Running a job again on the same folder resumes from its
checkpoint; replayed micro-batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.records import PARTIAL_UPDATE_STATE_SQL, RECORDS_CTE, SPACE_DIM_BODY, SPACE_TABLES_CTE
from tessera.session import run_dir
from tessera.sources.tables import Tables
from tessera.streaming import aggregates as agg
from tessera.streaming import exports as ex
from tessera.streaming import records as rs
from tessera.streaming.space import DIM_COLUMNS, SpaceDimension


def record_stream_load(spark: SparkSession, base: str, root: str | None = None,
                       max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Load the change-record stream into keyed current-state tables (and a quarantine)."""
    root = root or run_dir(spark, "record_load")
    rs.load_records(spark, base, root, max_files_per_trigger, compact_every)
    return rs.keyed_state(spark, root).select("table_name", "id", "seq", "fields")


def partial_stream_load(spark: SparkSession, base: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Load the change-record stream so that each record updates only the fields it carries."""
    root = root or run_dir(spark, "partial_load")
    rs.load_partial_records(spark, base, root, max_files_per_trigger, compact_every)
    return rs.partial_state(spark, root)


def space_dim_stream(spark: SparkSession, base: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the space dimension current while change records stream in."""
    return SpaceDimension(spark, root or run_dir(spark, "space_dim_stream")).follow(base, max_files_per_trigger)


def change_activity(spark: SparkSession, base: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Change activity per source table and day, merged across micro-batches."""
    root = root or run_dir(spark, "change_activity")
    agg.load_change_activity(spark, base, root, max_files_per_trigger)
    return agg.change_activity_table(spark, root).read()


def realtime_project_receipts(spark: SparkSession, base: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipts per project and day from the payment stream, with project names."""
    root = root or run_dir(spark, "project_receipts")
    receipts = agg.load_project_receipts(spark, base, root, max_files_per_trigger)
    return agg.with_project_names(receipts, Tables(spark, base).project)


def chat_daily_activity(spark: SparkSession, base: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages, active senders and mentions per chat group and day, as the export streams in."""
    root = root or run_dir(spark, "chat_activity")
    return agg.load_chat_activity(spark, base, root, max_files_per_trigger)


def load_files_export(spark: SparkSession, base: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Headerless tab-separated load files per target table, read back."""
    root = root or run_dir(spark, "load_files")
    ex.export_load_files(spark, base, root, max_files_per_trigger)
    return ex.read_load_files(spark, root)


# --- DuckDB statements of the same results -------------------------------------------

CHANGE_ACTIVITY_SQL = f"""
WITH {RECORDS_CTE},
acc AS (SELECT r.seq, r.table_name, s.attributes FROM records r JOIN space_change s ON r.seq = s.seq
        WHERE r.reason IS NULL),
d AS (SELECT a.*, CASE WHEN regexp_full_match(attributes['op_ts'], '[0-9]{{1,15}}') THEN
        CAST(timezone('Asia/Shanghai', CAST(make_timestamp(CAST(attributes['op_ts'] AS BIGINT) * 1000) AS TIMESTAMPTZ))
             AS DATE) END AS day,
        (SELECT f.value_text FROM accepted_fields f WHERE f.seq = a.seq AND f.field = 'delete_flag') AS del
      FROM acc a)
SELECT table_name, day, CAST(count(*) AS BIGINT) AS n_records, max(seq) AS max_seq, min(seq) AS min_seq,
       CAST(count(*) FILTER (WHERE del = '1') AS BIGINT) AS deletes
FROM d GROUP BY table_name, day
"""

REALTIME_PROJECT_RECEIPTS_SQL = """
SELECT p.project_id, CAST(p.pay_time AS DATE) AS day, j.name AS project_name, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS received, CAST(count(DISTINCT p.order_line_id) AS BIGINT) AS payers
FROM order_payment p LEFT JOIN project j ON p.project_id = j.id
GROUP BY p.project_id, CAST(p.pay_time AS DATE), j.name
"""

SPACE_DIM_STREAM_SQL = f"""
WITH {SPACE_TABLES_CTE}, {SPACE_DIM_BODY}
SELECT {', '.join(DIM_COLUMNS)} FROM dim
"""

RECORD_STREAM_LOAD_SQL = f"""
WITH {RECORDS_CTE}
SELECT table_name, id, seq, map_from_entries(list({{'key': field, 'value': value_text}} ORDER BY pos)) AS fields
FROM (SELECT c.table_name, c.id, c.seq, f.field, f.value_text, f.pos
      FROM current_rec c JOIN accepted_fields f ON f.seq = c.seq)
GROUP BY table_name, id, seq
"""

PARTIAL_STREAM_LOAD_SQL = f"""
SELECT table_name, id, max(last_seq) AS last_seq, map_from_entries(list({{'key': field, 'value': value_text}})) AS fields
FROM ({PARTIAL_UPDATE_STATE_SQL}) GROUP BY table_name, id
"""

LOAD_FILES_EXPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT r.table_name, r.seq, 'space-change-00000000' AS label,
       coalesce(string_agg(coalesce(replace(f.value_text, chr(9), ' '), '\\N'), chr(9) ORDER BY f.pos), '') AS line
FROM records r LEFT JOIN fields f ON r.seq = f.seq
WHERE r.reason IS NULL
GROUP BY r.table_name, r.seq
"""
