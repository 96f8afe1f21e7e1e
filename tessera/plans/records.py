"""Batch jobs over the space change-record stream table ``space_change``.

The streaming counterparts that maintain keyed tables live in
:mod:`tessera.streaming`; these jobs state the same results over the whole
table and are what the streaming output is checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as rec
from tessera.operators import space as sp
from tessera.session import run_dir
from tessera.sources import sinks
from tessera.sources.tables import Tables


def normalize_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per accepted change record and field, with the normalised value."""
    f = rec.normalized_fields(Tables(spark, base).space_change)
    return f.select("seq", "table_name", "field", "value_text", "is_time")


def record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Change records that cannot be loaded, with the first reason."""
    return rec.rejected_records(Tables(spark, base).space_change)


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected records and distinct keys per target table."""
    return rec.route_counts(Tables(spark, base).space_change)


def current_source_rows(spark: SparkSession, base: str, store: bool = True) -> DataFrame:
    """Keyed current state of every source table: newest accepted record per (table_name, id).

    With ``store`` the state is written once under the shared folder,
    partitioned by source table, and read back: the six typed source tables
    derived from it neither re-parse the change records nor scan each other's
    rows.
    """
    cur = rec.current_rows(rec.accepted_records(Tables(spark, base).space_change))
    return sinks.overwrite_table(cur, run_dir(spark, "space_sources"), ("table_name",)) if store else cur


def record_state(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the keyed record load: ``(table_name, id, seq, fields)``."""
    return current_source_rows(spark, base, store=False)


def partial_update_state(spark: SparkSession, base: str) -> DataFrame:
    """Per source row and field, the value of the newest record carrying the field."""
    return rec.partial_update_state(Tables(spark, base).space_change)


def change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every source row, with what changed in it."""
    return rec.change_history(Tables(spark, base).space_change)


def current_plan_houses(spark: SparkSession, base: str) -> DataFrame:
    """Typed current planned houses, soft-deleted rows kept."""
    return sp.typed_table(current_source_rows(spark, base), "spc_plan_house", with_seq=True)


def space_dim(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The conformed space dimension, one row per space id, stored at ``target`` and read back."""
    return sinks.overwrite_table(sp.space_dim(current_source_rows(spark, base)), target or run_dir(spark, "space_dim"))


def manage_house_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per managed house: remaining areas, room list and format ids of its live planned houses."""
    return sp.manage_house_rollup(current_source_rows(spark, base))


def space_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Dimension keys shared by different spaces."""
    return sp.key_collisions(space_dim(spark, base))


def change_activity_batch(spark: SparkSession, base: str) -> DataFrame:
    """Change activity per source table and day over the whole change table."""
    n = rec.normalize(Tables(spark, base).space_change).where(F.col("accepted"))
    n = n.withColumn("field_map", F.map_from_arrays("fields", "values"))
    return rec.change_activity(n)


# --- DuckDB statements of the same results -------------------------------------------

_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
_JAVA_TIME = (r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              r"([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) CST ([0-9]{4})")


def time_text_sql(x: str, epoch: str = "[+-]?[0-9]{1,15}") -> str:
    """DuckDB expression: accepted time text as 'yyyy-MM-dd HH:mm:ss', else NULL."""
    return f"""(CASE
  WHEN regexp_full_match({x}, '{epoch}') THEN
    CASE WHEN CAST({x} AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN
      strftime(timezone('Asia/Shanghai', CAST(make_timestamp(CAST({x} AS BIGINT) * 1000) AS TIMESTAMPTZ)),
               '%Y-%m-%d %H:%M:%S') END
  WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN
    strftime(try_strptime({x}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({x}, '{_JAVA_TIME}') THEN
    strftime(try_strptime(regexp_extract({x}, '{_JAVA_TIME}', 5) || '-' ||
      lpad(CAST((strpos('{_MONTHS}', regexp_extract({x}, '{_JAVA_TIME}', 2)) - 1) // 3 + 1 AS VARCHAR), 2, '0') || '-' ||
      regexp_extract({x}, '{_JAVA_TIME}', 3) || ' ' || regexp_extract({x}, '{_JAVA_TIME}', 4), '%Y-%m-%d %H:%M:%S'),
      '%Y-%m-%d %H:%M:%S')
END)"""


RECORDS_CTE = f"""
parsed AS (
  SELECT seq, value, attributes,
         CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\\s*[}}\\]]\\s*$')
                   AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS keys,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              THEN json_extract_string(value, '$.table_name') END AS table_name,
         coalesce(attributes['load_type'] = 'json', false) AS from_body
  FROM space_change),
exploded AS (
  SELECT seq, table_name, from_body, value, attributes, unnest(keys) AS field, generate_subscripts(keys, 1) AS pos
  FROM parsed WHERE keys IS NOT NULL),
raw_fields AS (
  SELECT seq, table_name, field, min(pos) AS pos,
         first(CASE WHEN from_body THEN json_extract_string(value, '$."' || field || '"')
                    ELSE attributes[field] END ORDER BY pos) AS raw
  FROM exploded WHERE lower(field) NOT IN ('database', 'table_name')
  GROUP BY seq, table_name, field),
fields AS (
  SELECT seq, table_name, field, pos, strpos(field, 'time') > 1 AS is_time,
         CASE WHEN strpos(field, 'time') > 1 THEN {time_text_sql('raw')}
              ELSE regexp_replace(regexp_replace(raw, '\\r\\n|\\r|\\n', ',', 'g'), '^\\s+|\\s+$', '', 'g') END
           AS value_text
  FROM raw_fields),
records AS (
  SELECT p.seq, p.value, p.table_name,
         CASE WHEN p.keys IS NULL THEN 'bad_json'
              WHEN p.table_name IS NULL OR p.table_name NOT IN ('spc_space', 'spc_plan_house', 'spc_public_area',
                   'spc_manage_house', 'spc_manage_house_source_map', 'spc_format') THEN 'unknown_table'
              WHEN EXISTS (SELECT 1 FROM fields f WHERE f.seq = p.seq AND f.is_time AND f.value_text IS NULL)
                THEN 'bad_time' END AS reason
  FROM parsed p),
accepted_fields AS (
  SELECT f.* FROM fields f JOIN records r ON f.seq = r.seq WHERE r.reason IS NULL),
accepted AS (
  SELECT r.seq, r.table_name,
         (SELECT CASE WHEN regexp_full_match(a.value_text, '[+-]?[0-9]+') THEN try_cast(a.value_text AS BIGINT) END
          FROM accepted_fields a WHERE a.seq = r.seq AND a.field = 'id') AS id
  FROM records r WHERE r.reason IS NULL),
current_rec AS (
  SELECT table_name, id, max(seq) AS seq FROM accepted GROUP BY table_name, id),
cur AS (
  SELECT c.table_name, c.id, c.seq, f.field, f.value_text
  FROM current_rec c JOIN accepted_fields f ON f.seq = c.seq)
"""

NORMALIZE_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT seq, table_name, field, value_text, is_time FROM accepted_fields
"""

RECORD_REJECTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT seq, value, reason FROM records WHERE reason IS NOT NULL
"""

ROUTE_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT CASE WHEN p.keys IS NULL THEN '' ELSE p.table_name END AS target,
       CAST(count(*) FILTER (WHERE r.reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE r.reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(DISTINCT a.id) AS BIGINT) AS keys
FROM parsed p JOIN records r ON p.seq = r.seq LEFT JOIN accepted a ON a.seq = p.seq
GROUP BY 1
"""

PARTIAL_UPDATE_STATE_SQL = f"""
WITH {RECORDS_CTE}
SELECT table_name, id, field, arg_max({{'v': value_text}}, seq).v AS value_text, max(seq) AS last_seq
FROM (SELECT a.table_name, a.id, f.field, f.value_text, f.seq
      FROM accepted a JOIN accepted_fields f ON a.seq = f.seq)
GROUP BY table_name, id, field
"""

CHANGE_HISTORY_SQL = f"""
WITH {RECORDS_CTE},
h AS (SELECT a.table_name, a.id, a.seq, map_from_entries(list({{'key': f.field, 'value': f.value_text}} ORDER BY f.pos)) AS fields,
             list(f.field || chr(1) || coalesce('=' || f.value_text, '') ORDER BY f.field) AS e
      FROM accepted a JOIN accepted_fields f ON a.seq = f.seq GROUP BY a.table_name, a.id, a.seq),
v AS (SELECT *, lag(e) OVER (PARTITION BY table_name, id ORDER BY seq) AS before FROM h)
SELECT table_name, id, CAST(row_number() OVER w AS INTEGER) AS version, seq AS from_seq, lead(seq) OVER w AS to_seq,
       CASE WHEN before IS NULL THEN [] ELSE list_sort(list_distinct(list_transform(
         list_filter(e, lambda x: NOT list_contains(before, x)) || list_filter(before, lambda x: NOT list_contains(e, x)),
         lambda x: string_split(x, chr(1))[1]))) END AS changed, fields
FROM v WHERE e IS DISTINCT FROM before
WINDOW w AS (PARTITION BY table_name, id ORDER BY seq)
"""


def _int(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN try_cast({f} AS BIGINT) END"


def _dec(f: str) -> str:
    return (f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN try_cast({f} AS DECIMAL(18,2)) END")


def _typed_sql(table: str) -> str:
    cols = []
    for name, dtype in sp.SOURCE_SCHEMAS[table]:
        if name == "id":
            continue
        v = f"max(value_text) FILTER (WHERE field = '{name}')"
        if dtype == "bigint":
            e = _int(v)
        elif dtype == "int":
            e = f"CAST({_int(v)} AS INTEGER)"
        elif dtype.startswith("decimal"):
            e = _dec(v)
        elif dtype == "timestamp_ntz":
            e = f"try_strptime({v}, '%Y-%m-%d %H:%M:%S')"
        else:
            e = v
        cols.append(f"{e} AS {name}")
    all_ids = f"(SELECT id, seq FROM current_rec WHERE table_name = '{table}')"
    return (f"(SELECT k.id, {', '.join(c.replace('max(value_text)', 'max(cur.value_text)') for c in cols)}, k.seq "
            f"FROM {all_ids} k LEFT JOIN cur ON cur.table_name = '{table}' AND cur.id IS NOT DISTINCT FROM k.id "
            f"GROUP BY k.id, k.seq)")


SPACE_TABLES_CTE = f"""
{RECORDS_CTE},
t_space AS {_typed_sql('spc_space')},
t_plan AS {_typed_sql('spc_plan_house')},
t_public AS {_typed_sql('spc_public_area')},
t_manage AS {_typed_sql('spc_manage_house')},
t_map AS {_typed_sql('spc_manage_house_source_map')},
t_format AS {_typed_sql('spc_format')},
rollup AS (
  SELECT m.manage_house_id, CAST(sum(p.remaining_build_area) AS DECIMAL(18,2)) AS remaining_build_area,
         CAST(sum(p.remaining_inside_area) AS DECIMAL(18,2)) AS remaining_inside_area,
         string_agg(p.room_no, ',' ORDER BY p.room_no) AS room_nos,
         max(p.level1_format_id) AS level1_format_id, max(p.level2_format_id) AS level2_format_id
  FROM t_map m JOIN t_plan p ON m.source_space_id = p.id
  WHERE m.delete_flag = 0 AND p.delete_flag = 0
  GROUP BY m.manage_house_id)
"""

CURRENT_PLAN_HOUSES_SQL = f"""
WITH {SPACE_TABLES_CTE}
SELECT id, room_no, level1_format_id, level2_format_id, remaining_build_area, remaining_inside_area,
       resident_status, delete_flag, seq FROM t_plan
"""

MANAGE_HOUSE_ROLLUP_SQL = f"""
WITH {SPACE_TABLES_CTE}
SELECT * FROM rollup
"""

SPACE_DIM_BODY = """
dim AS (
  SELECT
    CASE WHEN s.type IN ('PLANHOUSE', 'PUBLICAREA', 'MANAGEHOUSE')
         THEN CAST(s.id AS VARCHAR) || CAST(s.project_id AS VARCHAR) || CAST(s.tenant_id AS VARCHAR) ||
              coalesce(CASE s.type WHEN 'PLANHOUSE' THEN p.room_no WHEN 'PUBLICAREA' THEN s.name ELSE mh.no_flink END, 'null')
         ELSE CAST(s.id AS VARCHAR) || CAST(s.project_id AS VARCHAR) || CAST(s.tenant_id AS VARCHAR) END AS the_key,
    s.id, s.tenant_id, s.project_id, s.building_id, s.type, s.source_id,
    CASE s.type WHEN 'PLANHOUSE' THEN p.level1_format_id WHEN 'MANAGEHOUSE' THEN r.level1_format_id ELSE -1 END
      AS level1_format_id,
    CASE WHEN s.type IN ('PLANHOUSE', 'MANAGEHOUSE') THEN f1.name WHEN s.type = 'PUBLICAREA' THEN '公区' ELSE '' END
      AS level1_format_name,
    CASE s.type WHEN 'PLANHOUSE' THEN p.level2_format_id WHEN 'MANAGEHOUSE' THEN r.level2_format_id ELSE -1 END
      AS level2_format_id,
    CASE WHEN s.type IN ('PLANHOUSE', 'MANAGEHOUSE') THEN f2.name WHEN s.type = 'PUBLICAREA' THEN '公区' ELSE '' END
      AS level2_format_name,
    s.building_name,
    CASE s.type WHEN 'PLANHOUSE' THEN p.room_no WHEN 'PUBLICAREA' THEN s.name WHEN 'MANAGEHOUSE' THEN mh.no_flink
      ELSE '' END AS room_no,
    CASE s.type WHEN 'PLANHOUSE' THEN p.room_no WHEN 'MANAGEHOUSE' THEN r.room_nos ELSE '' END AS plan_room_no,
    s.name, s.build_area,
    CASE s.type WHEN 'PLANHOUSE' THEN p.remaining_build_area WHEN 'PUBLICAREA' THEN pa.area
      WHEN 'MANAGEHOUSE' THEN r.remaining_build_area ELSE 0 END AS remaining_build_area,
    CASE s.type WHEN 'PLANHOUSE' THEN p.remaining_inside_area WHEN 'PUBLICAREA' THEN pa.area
      WHEN 'MANAGEHOUSE' THEN r.remaining_inside_area ELSE 0 END AS remaining_inside_area,
    CASE s.type WHEN 'PLANHOUSE' THEN p.resident_status WHEN 'MANAGEHOUSE' THEN mh.resident_status ELSE '' END
      AS resident_status,
    CASE WHEN s.type IN ('PLANHOUSE', 'PUBLICAREA') THEN s.delete_flag ELSE 0 END AS delete_flag,
    s.create_time + INTERVAL 8 HOUR AS create_time, s.update_time + INTERVAL 8 HOUR AS update_time
  FROM t_space s
  LEFT JOIN t_plan p ON s.type = 'PLANHOUSE' AND s.source_id = p.id
  LEFT JOIN t_public pa ON s.type = 'PUBLICAREA' AND s.source_id = pa.id
  LEFT JOIN (SELECT * FROM t_manage WHERE delete_flag = 0) mh ON s.type = 'MANAGEHOUSE' AND s.source_id = mh.id
  LEFT JOIN rollup r ON mh.id = r.manage_house_id
  LEFT JOIN (SELECT * FROM t_format WHERE delete_flag = 0) f1 ON s.type IN ('PLANHOUSE', 'MANAGEHOUSE')
       AND f1.id = CASE s.type WHEN 'PLANHOUSE' THEN p.level1_format_id ELSE r.level1_format_id END
  LEFT JOIN (SELECT * FROM t_format WHERE delete_flag = 0) f2 ON s.type IN ('PLANHOUSE', 'MANAGEHOUSE')
       AND f2.id = CASE s.type WHEN 'PLANHOUSE' THEN p.level2_format_id ELSE r.level2_format_id END
  WHERE s.type IN ('PLANHOUSE', 'PUBLICAREA') OR (s.type IS NOT NULL AND s.delete_flag = 0))
"""

SPACE_DIM_SQL = f"""
WITH {SPACE_TABLES_CTE}, {SPACE_DIM_BODY}
SELECT * FROM dim
"""

SPACE_KEY_COLLISIONS_SQL = f"""
WITH {SPACE_TABLES_CTE}, {SPACE_DIM_BODY}
SELECT the_key, CAST(count(DISTINCT id) AS BIGINT) AS n_spaces, list_sort(list(DISTINCT id)) AS ids
FROM dim WHERE the_key IS NOT NULL GROUP BY the_key HAVING count(DISTINCT id) >= 2
"""
