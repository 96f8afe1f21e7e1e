"""Keyed tables in plain Parquet, of which a merge rewrites only what it changes.

Rows lie in buckets by the hash of their keys.  A merge reads the buckets that
its changes fall in, writes their new content under its own version number and
then commits a list that says which version holds each bucket.  Readers follow
the newest committed list, so they never see half a merge, and a merge that is
repeated under its number starts from the state before it and changes nothing.

Superseded files stay where they are; ``<path>/commits`` tells which are in use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sinks import committed_versions, subfolders


class BucketedTable:
    """The table at ``path`` with columns ``schema`` (DDL), told apart by ``keys``.

    The number of ``buckets`` is fixed once the table holds rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets
        self.schema = spark.createDataFrame([], schema).schema

    def version(self) -> int | None:
        """The newest committed version."""
        return max(committed_versions(self.spark, f"{self.path}/commits"), default=None)

    def _places(self, before: int | None = None) -> dict[int, int]:
        """The version that holds each bucket with rows, as of the newest commit (before the one named)."""
        known = [v for v in committed_versions(self.spark, f"{self.path}/commits") if before is None or v < before]
        if not known:
            return {}
        return {r.bucket: r.written_in for r in self.spark.read.schema("bucket int, written_in long").parquet(
            f"{self.path}/commits/version={known[-1]}").collect()}

    def _read(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/version={v}/bucket={b}" for b, v in sorted(places.items())])

    def read(self) -> DataFrame:
        """All rows as of the newest commit."""
        return self._read(self._places())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Rows whose keys occur in ``keys``; only buckets that can hold them are read.  NULL keys find nothing."""
        wanted = keys.select(*self.keys).distinct()
        touched = {r[0] for r in wanted.select(self._bucket()).distinct().collect()}
        return self._read({b: v for b, v in self._places().items() if b in touched}).join(wanted, self.keys, "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def merge(self, changes: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets that ``changes`` fall in by ``combine(their rows, changes)``; returns their numbers.

        ``changes`` needs the key columns.  ``combine`` must keep rows whose
        keys it doesn't change, and a key in its bucket.
        """
        places, bucket = self._places(before=version), self._bucket()
        changes = changes.persist()
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        if touched:
            merged = combine(self._read({b: places.pop(b) for b in touched if b in places}), changes)
            target = f"{self.path}/rows/version={version}"
            # Rebalancing makes files of even size, whatever the buckets hold.
            merged.select(*self.schema.names).withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy(
                "bucket").parquet(target)
            places |= {int(name.removeprefix("bucket=")): version for name in subfolders(self.spark, target) if name.startswith("bucket=")}
        self.spark.createDataFrame(sorted(places.items()), "bucket int, written_in long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/commits/version={version}")
        changes.unpersist()
        return touched
