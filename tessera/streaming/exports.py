"""Headerless tab-separated load files per target table, one batch label each.

Each accepted change record becomes one line: its sequence number, then its
field values in the record's own key order (``database`` and ``table_name``
left out), normalised like the record load, NULL written as ``\\N`` and tabs
inside values replaced by a space.  The leading sequence column lets the
target order loads of the same key.  Files go to
``<root>/<table_name>/label=<label>``; a label already committed (its folder
holds ``_SUCCESS``) is skipped, so writing a label twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as rec
from tessera.operators.records import KNOWN_TABLES
from tessera.sources import sinks
from tessera.streaming.source import run_batches, stream_table

NULL_MARK = "\\N"


def load_lines(changes: DataFrame) -> DataFrame:
    """``(table_name, seq, line)`` for every accepted record."""
    n = rec.normalize(changes).where(F.col("accepted"))
    values = F.transform("values", lambda v: F.coalesce(F.regexp_replace(v, "\t", " "), F.lit(NULL_MARK)))
    return n.select("table_name", "seq", F.array_join(values, "\t").alias("line"))


def batch_label(batch_id: int) -> str:
    """Deterministic label of a micro-batch, so a replay reuses it."""
    return f"space-change-{batch_id:08d}"


def export_batch(lines: DataFrame, root: str, label: str, tables: list[str]) -> None:
    for table in tables:
        part = lines.where(F.col("table_name") == table).select(
            F.concat_ws("\t", F.col("seq").cast("string"), F.col("line")).alias("value"))
        sinks.load_once(part, f"{root}/{table}", label, fmt="text")


def export_load_files(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = load_lines(batch).persist()
        present = [r[0] for r in lines.select("table_name").distinct().collect()]
        export_batch(lines, root, batch_label(batch_id), [t for t in KNOWN_TABLES if t in present])
        lines.unpersist()

    run_batches(stream_table(spark, base, "space_change", max_files_per_trigger), handle, f"{root}/_checkpoint")


def read_load_files(spark: SparkSession, root: str) -> DataFrame:
    """The written load files read back as ``(table_name, seq, label, line)``."""
    raw = spark.read.text(f"{root}/*/label=*").select("value", F.col("_metadata.file_path").alias("_path"))
    table = F.regexp_extract("_path", r"/([^/]+)/label=[^/]+/[^/]+$", 1)
    label = F.regexp_extract("_path", r"/label=([^/]+)/[^/]+$", 1)
    return raw.select(
        table.alias("table_name"), F.substring_index("value", "\t", 1).cast("bigint").alias("seq"),
        label.alias("label"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("line"),
    )
