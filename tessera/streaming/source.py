"""Streaming sources and the batch-labelled table layout used by the streaming sinks.

Every sink writes a micro-batch's rows under ``batch_id=<n>`` partitions with
dynamic partition overwrite.  A micro-batch replayed after a restart carries
the same ``batch_id`` and the same rows (the file source's offsets are in the
checkpoint), so it replaces exactly what it wrote before: replays change
nothing.  Readers merge the partitions (newest row per key, or the aggregate
of partial rows), which is the read side of a keyed or aggregate table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sinks import committed_versions
from tessera.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a file stream (new files become new rows)."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available in checkpointed micro-batches, then stop.

    A later call with the same checkpoint resumes after the last committed batch.
    """
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``batch_id=<n>`` (and ``partition_by``), replacing only those partitions."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(root))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root)


def read_compacted(spark: SparkSession, root: str, upto_batch: int | None = None) -> DataFrame:
    """Rows of a batch-labelled table as of ``upto_batch``: the newest snapshot at or
    before it plus the batches written after that snapshot (not yet merged)."""
    versions = [v for v in committed_versions(spark, f"{root}/_snapshot")
                if upto_batch is None or v <= upto_batch]
    log = read_batches(spark, root)
    if upto_batch is not None:
        log = log.where(F.col("batch_id") <= upto_batch)
    if not versions:
        return log
    v = versions[-1]
    snap = spark.read.parquet(f"{root}/_snapshot/version={v}")
    return snap.unionByName(log.where(F.col("batch_id") > v), allowMissingColumns=True)


def write_snapshot(merged: DataFrame, root: str, version: int) -> None:
    """Commit the merged state as of ``version``; a replay rewrites the same version."""
    merged.write.mode("overwrite").parquet(f"{root}/_snapshot/version={version}")
