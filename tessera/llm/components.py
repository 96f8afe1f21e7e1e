"""Connected components of a large graph, by alternating star contractions.

Each round joins every vertex to the smallest vertex it knows of, first among
its larger neighbours, then among its smaller ones.  The number of rounds
grows with the logarithm of the graph's size, also for long chains, and a hub
costs one row per edge.  Every round is written to the shared folder, so a
lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    ends = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return ends.where("u <> v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for each vertex of ``edges(u, v)``; a component is its smallest vertex.

    Repeated edges, loops and either direction are fine.  A vertex that has no
    edge but a loop, or none at all, has no row.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    seen, rounds = None, 0
    current = _oriented(edges)
    while True:
        path = f"{folder}/{rounds}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.xxhash64("v", "u"), F.lit(1 << 30)))).first()
        if now == seen:
            break
        seen, rounds = now, rounds + 1
        current = _oriented(_small_star(_oriented(_large_star(current))))
    members = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return members.union(current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
