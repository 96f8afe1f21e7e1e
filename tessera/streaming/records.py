"""Stream the change records into keyed current-state tables.

Layout under ``root``:

- ``tables/table_name=<t>/batch_id=<n>``: accepted records of batch ``n``,
  newest per id within the batch; the keyed table of ``t`` is the newest
  record per id across batches (largest ``seq`` wins, so a late batch holding
  older records never overrides newer ones);
- ``quarantine/batch_id=<n>``: rejected records with their reason.

Every ``compact_every`` batches the merged state of ``tables`` is committed as ``_snapshot/version=<n>``; readers start from the newest
snapshot and merge only later batches, so a batch reads the current state
plus a few deltas rather than the whole change history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as rec
from tessera.streaming.source import read_compacted, run_batches, stream_table, write_batch, write_snapshot

def _accepted(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    n = rec.normalize(batch)
    acc = n.where(F.col("accepted")).select(
        "seq", "table_name",
        rec.integer_text(F.try_element_at(F.map_from_arrays("fields", "values"), F.lit("id"))).alias("id"),
        F.map_from_arrays("fields", "values").alias("fields"),
    )
    rej = n.where(~F.col("accepted")).select("seq", "value", "reason")
    return acc, rej


def keyed_state(spark: SparkSession, root: str, upto_batch: int | None = None,
                keys: DataFrame | None = None) -> DataFrame:
    """Current rows ``(table_name, id, seq, fields)`` of every source table, as of
    ``upto_batch`` (inclusive) and, with ``keys``, only for those ``(table_name, id)``."""
    log = read_compacted(spark, f"{root}/tables", upto_batch)
    if keys is not None:
        k = keys.select(F.col("table_name").alias("_t"), F.col("id").alias("_i")).distinct()
        log = log.join(k, (log["table_name"] == k["_t"]) & log["id"].eqNullSafe(k["_i"]), "left_semi")
    return rec.current_rows(log.withColumnRenamed("fields", "field_map"))


def _write_records(acc: DataFrame, rej: DataFrame, root: str, batch_id: int) -> None:
    newest = rec.current_rows(acc.withColumnRenamed("fields", "field_map"))
    write_batch(newest, f"{root}/tables", batch_id, ["table_name"])
    write_batch(rej, f"{root}/quarantine", batch_id)


def load_records(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None,
                 compact_every: int = 16) -> None:
    """Stream ``space_change`` into keyed tables and a quarantine, resumable from ``root``'s checkpoint."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        acc, rej = _accepted(batch)
        _write_records(acc, rej, root, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            write_snapshot(keyed_state(spark, root, batch_id), f"{root}/tables", batch_id)

    run_batches(stream_table(spark, base, "space_change", max_files_per_trigger), handle, f"{root}/_checkpoint")


def _newest_fields(rows: DataFrame) -> DataFrame:
    """Per source row and field the value of the newest record that carries the field."""
    g = rows.groupBy("table_name", "id", "field").agg(F.max_by(F.struct("seq", "value"), "seq").alias("_last"))
    return g.select("table_name", "id", "field", "_last.*")


def load_partial_records(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None,
                         compact_every: int = 16) -> None:
    """Stream ``space_change`` in partial-column mode: a record changes only the fields it carries."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        acc, rej = _accepted(batch)
        carried = acc.select("table_name", "id", "seq", F.explode_outer("fields").alias("field", "value"))
        write_batch(_newest_fields(carried), f"{root}/fields", batch_id, ["table_name"])
        write_batch(rej, f"{root}/quarantine", batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            write_snapshot(_newest_fields(read_compacted(spark, f"{root}/fields", batch_id)), f"{root}/fields", batch_id)

    run_batches(stream_table(spark, base, "space_change", max_files_per_trigger), handle, f"{root}/_checkpoint")


def partial_state(spark: SparkSession, root: str) -> DataFrame:
    """Current rows ``(table_name, id, last_seq, fields)`` of the partial-column load."""
    newest = _newest_fields(read_compacted(spark, f"{root}/fields"))
    entries = F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value")))
    return newest.groupBy("table_name", "id").agg(F.max("seq").alias("last_seq"),
                                                  F.map_from_entries(entries).alias("fields"))
