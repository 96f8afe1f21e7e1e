"""Change records of the space master tables: parse, normalise, accept or reject.

A change record is ``(seq, value, attributes)``: ``value`` is one JSON object
naming its ``database`` and ``table_name`` plus the row's fields; attributes
carry ``load_type`` and, for non-``json`` load types, the field values.

Rules:

- Field names come from the JSON body, minus ``database`` and ``table_name``
  (compared case-insensitively), in body order.
- Values come from the body when ``load_type`` is ``json``, else from the
  attribute of the same name.
- A field is a time when ``time`` first occurs in its name after position 0
  (``create_time`` yes; ``time``, ``timestamp``, ``createTime`` no).  Times are
  normalised to ``yyyy-MM-dd HH:mm:ss`` (see :mod:`tessera.functions.times`).
- Other values: each CR, LF or CRLF becomes ``,``; leading and trailing white
  space is removed; JSON null stays NULL.
- A record is accepted when it is a JSON object, its table is one of the six
  known tables and every time field holds a valid time.  Otherwise the first
  failing reason of ``bad_json``, ``unknown_table``, ``bad_time`` is recorded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.times import epoch_millis_to_wall, normalize_time, strip_ws
from tessera.operators.relational import spread

# Source tables of the space dimension carried by the change stream.
KNOWN_TABLES = (
    "spc_space", "spc_plan_house", "spc_public_area", "spc_manage_house", "spc_manage_house_source_map", "spc_format",
)
# Body keys that describe the record instead of the row.
ENVELOPE_FIELDS = ("database", "table_name")


def is_time_field(name: Column) -> Column:
    return F.instr(name, "time") > 1


def clean_value(raw: Column) -> Column:
    return strip_ws(F.regexp_replace(raw, r"\r\n|\r|\n", ","))


# What may precede a number outside of texts, and the number.
_BARE_NUMBER = (
    r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
)
# Marks a number that was made a text; Unicode reserves this code point for use inside programs.
_NUMBER_MARK = "\ufdd0"


def json_object(text: Column) -> Column:
    """Fields of a text that is exactly one JSON object, else NULL; numbers stay as they are written.

    A parser would rewrite numbers, so they are made marked texts first and
    restored after it, in nested objects and lists too.  The text is parsed as
    the only element of a list, since a parser stops at an object's end and
    would miss what follows it.
    """
    quoted = F.regexp_replace(text, _BARE_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>")

    def restored(_, value: Column) -> Column:
        nested = value.contains(f'"{_NUMBER_MARK}')
        return F.when(nested, F.regexp_replace(value, f'"{_NUMBER_MARK}([^"]*)"', "$1")).otherwise(F.replace(value, F.lit(_NUMBER_MARK), F.lit("")))

    # A list of one names the parsed value, so that it is computed once.
    return F.transform(F.array(found), lambda x: F.when(F.size(x) == 1, F.transform_values(x[0], restored)))[0]


def _parsed(changes: DataFrame) -> DataFrame:
    """Records with their parsed body; each is parsed once, since no expression moves past an exploded column."""
    parse = F.struct(json_object(F.col("value")).alias("body"), F.json_object_keys(F.col("value")).alias("keys"))
    load_type = F.try_element_at(F.col("attributes"), F.lit("load_type"))
    df = spread(changes).select("seq", "value", "attributes", F.explode(F.array(parse)).alias("_parsed")).select(
        "seq", "value", "attributes",
        F.col("_parsed.body").alias("_body"),
        F.when(F.col("_parsed.body").isNotNull(), F.col("_parsed.keys")).alias("_keys"),
        (load_type == "json").alias("_from_body"),
    )
    fields = F.array_distinct(F.filter(F.col("_keys"), lambda k: ~F.lower(k).isin(*ENVELOPE_FIELDS)))
    return df.withColumn("table_name", F.try_element_at(F.col("_body"), F.lit("table_name"))).withColumn(
        "fields", fields)


def _raw(k: Column) -> Column:
    return F.when(F.col("_from_body"), F.try_element_at(F.col("_body"), k)).otherwise(
        F.try_element_at(F.col("attributes"), k))


def _norm(k: Column) -> Column:
    return F.when(is_time_field(k), normalize_time(_raw(k), trim=False)).otherwise(clean_value(_raw(k)))


def _with_reason(df: DataFrame, bad_time: Column) -> DataFrame:
    reason = (
        F.when(F.col("_keys").isNull(), F.lit("bad_json"))
        .when(F.col("table_name").isNull() | ~F.col("table_name").isin(*KNOWN_TABLES), F.lit("unknown_table"))
        .when(bad_time, F.lit("bad_time"))
    )
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def normalize(changes: DataFrame) -> DataFrame:
    """Parse and normalise every change record.

    Adds ``table_name``, ``fields`` (field names in body order), ``values``
    (normalised text, aligned with ``fields``), ``accepted`` and ``reason``.
    Stateless and row-local, so it runs unchanged on batch and stream input,
    with no shuffle.
    """
    # Exploded like the parsed body, so that values are worked out once and the reason follows from them.
    values = F.explode(F.array(F.struct(F.transform("fields", _norm).alias("values"))))
    df = _parsed(changes).select("seq", "value", "attributes", "_keys", "table_name", "fields", values.alias("_normal"))
    df = df.withColumn("values", F.col("_normal.values")).drop("_normal")
    bad_time = F.exists(F.zip_with("fields", "values", lambda k, v: is_time_field(k) & v.isNull()), lambda bad: bad)
    return _with_reason(df, bad_time)


def integer_text(c: Column) -> Column:
    """Exact integer text to bigint; anything else NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def accepted_records(changes: DataFrame) -> DataFrame:
    """Accepted records as ``(seq, table_name, id, fields map<string,string>, keys)``."""
    return _accepted(normalize(changes))


def _accepted(normalized: DataFrame) -> DataFrame:
    row_id = F.try_element_at("values", F.array_position("fields", F.lit("id")).cast("int"))
    return normalized.where(F.col("accepted")).select(
        "seq", "table_name", "fields", "values",
        F.map_from_arrays(F.col("fields"), F.col("values")).alias("field_map"),
        integer_text(F.when(F.array_contains("fields", "id"), row_id)).alias("id"),
    )


def _rejected(normalized: DataFrame) -> DataFrame:
    return normalized.where(~F.col("accepted")).select("seq", "value", "reason")


def sorted_records(changes: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """:func:`accepted_records` and :func:`rejected_records` of one reading of ``changes``.

    ``store`` keeps the normalised records, so that both start from rows
    instead of parsing every record again."""
    n = normalize(changes)
    kept = store(n.select("seq", F.when(~F.col("accepted"), F.col("value")).alias("value"), "table_name", "fields", "values", "accepted", "reason"))
    return _accepted(kept), _rejected(kept)


def normalized_fields(changes: DataFrame) -> DataFrame:
    """One row per accepted record and field: ``(seq, table_name, id, pos, field, value_text, is_time)``.

    Fields are exploded first and normalised as plain (code-generated) column
    expressions, one row per field."""
    # Only time fields are normalised here; exists() stops at the first bad one.
    bad_time = F.exists(F.col("fields"),
                        lambda k: is_time_field(k) & normalize_time(_raw(k), trim=False).isNull())
    df = _with_reason(_parsed(changes), bad_time).where(F.col("accepted"))
    df = df.withColumn("id", F.when(F.array_contains("fields", "id"), integer_text(_norm(F.lit("id")))))
    z = df.select("seq", "table_name", "id", "_body", "_from_body", "attributes",
                  F.posexplode("fields").alias("pos", "field"))
    return z.select("seq", "table_name", "id", "pos", "field", _norm(F.col("field")).alias("value_text"),
                    is_time_field(F.col("field")).alias("is_time"))


def rejected_records(changes: DataFrame) -> DataFrame:
    return _rejected(normalize(changes))


def route_counts(changes: DataFrame) -> DataFrame:
    """Accepted and rejected records and distinct row ids per target table, in one pass."""
    target = F.when(F.col("_keys").isNull(), F.lit("")).otherwise(F.col("table_name"))
    row_id = integer_text(F.try_element_at(F.map_from_arrays("fields", "values"), F.lit("id")))
    routed = normalize(changes).select(target.alias("target"), "accepted", F.when(F.col("accepted"), row_id).alias("id"))
    return routed.groupBy("target").agg(
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected"),
        F.count_distinct("id").cast("bigint").alias("keys"),
    )


def current_rows(accepted: DataFrame) -> DataFrame:
    """Current state: per (table_name, id) the accepted record with the largest seq.

    ``max_by`` over a struct aggregates partially before the shuffle, so a hot
    key costs one row per map task."""
    cur = accepted.groupBy("table_name", "id").agg(
        F.max_by(F.struct("seq", "field_map"), F.col("seq")).alias("_last")
    )
    return cur.select("table_name", "id", F.col("_last.seq").alias("seq"), F.col("_last.field_map").alias("fields"))


def change_history(changes: DataFrame) -> DataFrame:
    """Every version of every source row, numbered from 1, with the names of the fields that changed.

    Records that repeat the values before them, such as redelivered ones, open
    no version.  Maps have no equality in Spark, so sorted entries are compared."""
    by_seq = Window.partitionBy("table_name", "id").orderBy("seq")
    entries = F.array_sort(F.map_entries("field_map"))
    records = accepted_records(changes).select("table_name", "id", "seq", F.col("field_map").alias("fields"),
                                               entries.alias("_now"))
    versions = records.withColumn("_before", F.lag("_now").over(by_seq)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    differing = F.concat(F.array_except("_now", "_before"), F.array_except("_before", "_now"))
    names = F.array_sort(F.array_distinct(F.transform(differing, lambda e: e["key"])))
    return versions.select(
        "table_name", "id", F.row_number().over(by_seq).alias("version"), F.col("seq").alias("from_seq"),
        F.lead("seq").over(by_seq).alias("to_seq"),
        F.coalesce(names, F.array().cast("array<string>")).alias("changed"), "fields")


def partial_update_state(changes: DataFrame) -> DataFrame:
    """Per (table_name, id, field): the value of the newest record that carries the field."""
    f = normalized_fields(changes)
    cur = f.groupBy("table_name", "id", "field").agg(
        F.max_by(F.struct("seq", "value_text"), F.col("seq")).alias("_last")
    )
    return cur.select(
        "table_name", "id", "field", F.col("_last.value_text").alias("value_text"),
        F.col("_last.seq").alias("last_seq"),
    )


def change_activity(accepted_with_attrs: DataFrame) -> DataFrame:
    """Aggregate form of the change activity per (table_name, day)."""
    op_ts = F.try_element_at(F.col("attributes"), F.lit("op_ts"))
    day = F.to_date(epoch_millis_to_wall(F.when(op_ts.rlike(r"^[0-9]{1,15}\z"), op_ts.try_cast("bigint"))))
    deleted = F.try_element_at(F.col("field_map"), F.lit("delete_flag")) == "1"
    return accepted_with_attrs.groupBy("table_name", day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.max("seq").alias("max_seq"),
        F.min("seq").alias("min_seq"),
        F.count_if(F.coalesce(deleted, F.lit(False))).cast("bigint").alias("deletes"),
    )
