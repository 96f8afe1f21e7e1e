"""Copy source database tables into warehouse tables in hash shards.

A manifest lists, per table: the hash field and shard count, an optional
condition, a target prefix and suffix, and whether to recreate the target.
Each table is read in ``hash_num`` shards (JDBC predicates
``MOD(ABS(field), n) = i``, one task per shard), optionally filtered, and
written to ``<target_root>/<prefix><table><suffix>``.  A failing table is
reported in its status row and the others continue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Reads one source table split into hash shards: (table, hash_field, hash_num) -> DataFrame.
Reader = Callable[[str, str, int], DataFrame]


@dataclass(frozen=True)
class SyncSpec:
    table: str
    hash_field: str = "id"
    hash_num: int = 5
    where: str | None = None
    prefix: str = ""
    suffix: str = ""
    recreate: bool = True
    enabled: bool = True


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str]) -> Reader:
    """Reader over a JDBC source: one partition per hash shard."""

    def read(table: str, field: str, n: int) -> DataFrame:
        predicates = [f"MOD(ABS({field}), {n}) = {i}" for i in range(n)]
        predicates[0] += f" OR {field} IS NULL"
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)

    return read


def parquet_reader(spark: SparkSession, base: str) -> Reader:
    """Reader over ``<base>/<table>.parquet``, repartitioned into the same hash shards."""
    def read(table: str, field: str, n: int) -> DataFrame:
        return read_table(spark, base, table).repartition(n, F.col(field))

    return read


def sync_table(read: Reader, spec: SyncSpec, target_root: str) -> tuple[str, int]:
    """Copy one table; returns the target path and the number of rows written."""
    df = read(spec.table, spec.hash_field, spec.hash_num)
    if spec.where:
        df = df.where(F.expr(spec.where))
    obs = Observation(f"sync_{spec.table}")
    df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    target = f"{target_root.rstrip('/')}/{spec.prefix}{spec.table}{spec.suffix}"
    df.write.mode("overwrite" if spec.recreate else "append").parquet(target)
    return target, int(obs.get["rows"])


def sync_manifest(spark: SparkSession, read: Reader, specs: Iterable[SyncSpec], target_root: str) -> DataFrame:
    """Run every enabled spec; one status row ``(table, target, rows, status, error)`` per table."""
    status = []
    for spec in specs:
        if not spec.enabled:
            status.append((spec.table, None, None, "skipped", None))
            continue
        try:
            target, rows = sync_table(read, spec, target_root)
            status.append((spec.table, target, rows, "ok", None))
        except Exception as e:
            status.append((spec.table, None, None, "failed", f"{type(e).__name__}: {str(e)[:500]}"))
    return spark.createDataFrame(status, "table string, target string, rows bigint, status string, error string")
