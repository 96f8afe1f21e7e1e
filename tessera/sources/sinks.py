"""Writers for warehouse tables stored as Parquet folders.

- :func:`overwrite_table` replaces a whole table.
- :func:`overwrite_partitions` replaces only the listed partitions of a table
  partitioned by one column; a listed partition without rows is cleared.
- :func:`load_once` writes a labelled load and skips a label already committed.

On a table format with ``MERGE``/``REPLACE WHERE`` support (Delta, Iceberg) the
same calls map onto those statements; on plain Parquet each partition is a
folder, so replacing a partition is replacing its folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``version=<n>`` folders under ``path`` whose writer has finished, rising."""
    versions = [n.removeprefix("version=") for n in subfolders(spark, path) if n.startswith("version=")]
    return sorted(int(v) for v in versions if path_exists(spark, f"{path}/version={v}/_SUCCESS"))


def overwrite_table(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``target`` with ``df`` and return the table read back
    (with the original column order, partition columns included)."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.parquet(target).select(*df.columns)


def partition_value_text(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def overwrite_partitions(df: DataFrame, target: str, column: str, values: Iterable) -> None:
    """Static overwrite of the ``column=value`` partitions of ``target``.

    Rows of the listed values are written with dynamic partition overwrite in
    one job, which replaces only partitions with rows.  Listed values without
    rows are counted on the way and then overwritten with an empty partition,
    which clears what they held.  Partitions not listed are left untouched.
    """
    values = list(values)
    if not values:
        return
    seen = Observation()
    subset = df.where(df[column].isin(*values)).observe(
        seen, *[F.count_if(df[column] == F.lit(v)).alias(f"rows_{k}") for k, v in enumerate(values)])
    (subset.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(target))
    empty = df.drop(column).limit(0)
    for k, v in enumerate(values):
        if not seen.get[f"rows_{k}"]:
            empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={partition_value_text(v)}")


def read_partitioned(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.option("basePath", target).parquet(target)


def load_once(df: DataFrame, target: str, label: str, fmt: str = "parquet", **options) -> bool:
    """Write ``df`` to ``<target>/label=<label>`` unless that label is committed.

    A label counts as committed when its folder holds ``_SUCCESS``, which the
    Parquet/CSV writers create last.  Returns True when data was written.
    """
    spark = df.sparkSession
    folder = f"{target.rstrip('/')}/label={label}"
    if path_exists(spark, os.path.join(folder, "_SUCCESS")):
        return False
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(folder)
    return True
