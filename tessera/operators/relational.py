"""Relational building blocks shared by the warehouse jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Newest row per key: ``row_number() = 1`` under ``order``.

    Catalyst turns this filter into a ``WindowGroupLimit`` that keeps one row
    per key inside each map task before the shuffle, so a key holding a large
    share of the rows is cut down before it reaches a single task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sum_when(cond: Column, value: Column, name: str, dtype: str = "decimal(18,2)") -> Column:
    """Conditional sum that adds 0 when the condition is false or NULL."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast(dtype).alias(name)


def ordered_join(values: Column, order: Sequence[Column], sep: str = ",", empty_as_null: bool = False) -> Column:
    """Aggregate: ``values`` joined by ``sep`` in ``order``; NULL values skipped.

    With ``empty_as_null`` a group without any non-NULL value gives NULL (as
    SQL's ``string_agg`` does) instead of an empty text.  Used inside ``agg``;
    the per-group list is bounded by the group's own output text, which the
    result row has to hold anyway.
    """
    packed = F.collect_list(F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], values.alias("v")))
    joined = F.array_join(F.transform(F.array_sort(packed), lambda s: s["v"]), sep)
    if empty_as_null:
        return F.when(F.count(values) > 0, joined)
    return joined


def full_outer_by_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL equals NULL; key columns coalesced."""
    lk = left.select(*[F.col(c) for c in left.columns])
    rk = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [lk[k].eqNullSafe(rk[f"_r_{k}"]) for k in keys]
    joined = lk.join(rk, cond, "full_outer")
    out = [F.coalesce(lk[k], rk[f"_r_{k}"]).alias(k) for k in keys]
    out += [F.col(c) for c in left.columns if c not in keys]
    out += [F.col(c) for c in right.columns if c not in keys]
    return joined.select(*out)


def hot_keys(df: DataFrame, keys: Sequence[str], parts: int, most: int = 100) -> list[int]:
    """Hashes of the keys that hold more than a ``parts``-th of all rows, NULL keys aside; ``most`` at most.

    One pass with a sketch of fixed size finds them."""
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    top = F.call_function("approx_top_k", F.col("_hash"), F.lit(most), F.lit(100 * most))
    found = df.where(known).select(F.xxhash64(*keys).alias("_hash")).agg(top, F.count(F.lit(1))).first()
    return [r.item for r in found[0] or [] if r["count"] * parts > found[1]]


def join_split(big: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner", hot: Sequence[int] | None = None) -> DataFrame:
    """Equi-join (``inner`` or ``left``) in which no task gets all ``big`` rows of a frequent or NULL key.

    Rows of a frequent key are dealt out to as many sub-keys as there are
    shuffle partitions, and the matching rows of ``other``, which should be few
    per key, are copied to each.  Rows with a NULL key match nothing and are
    dealt out too.  ``hot`` lists the hashes of frequent keys; without it they
    are found by :func:`hot_keys`, which reads ``big`` once more, so it should
    be stored.  Keys need the same types on both sides."""
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(big, keys, parts) if hot is None else hot
    is_hot = F.xxhash64(*keys).isin(list(hot)) if hot else F.lit(False)
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # By the whole row, so that a task that runs again deals its rows out the same way.
    sub = F.when(missing | is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(parts))).otherwise(0)
    copies = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))) if hot else F.lit(0)
    return big.withColumn("_sub", sub.cast("int")).join(other.withColumn("_sub", copies), [*keys, "_sub"], how).drop("_sub")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy row-local work.

    A table stored as a few large files scans as a few partitions, which would
    leave regex-heavy per-row work on a few cores.  When the input has fewer
    partitions than the default parallelism, rows are repartitioned round-robin
    to it; otherwise the input partitioning is kept and nothing moves.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Whole-row upsert: the newest change per key (largest ``order``) replaces the current
    row; keys without changes keep theirs; new keys are inserted."""
    newest = latest_per_key(changes, keys, [F.col(order).desc()])
    kept = current.join(newest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(newest.select(*current.columns))


def partial_update(current: DataFrame, changes: DataFrame, keys: Sequence[str], order: str,
                   columns: Sequence[str]) -> DataFrame:
    """Column-wise update: each column takes the value of the newest change that carries it.

    ``changes`` has, per column ``c``, a boolean ``c__set`` telling whether the
    change carries ``c`` (so an explicit NULL differs from an absent column).
    Current rows count as the oldest change carrying every column."""
    base = current.select(*keys, *columns, F.lit(None).cast("long").alias("_order"),
                          *[F.lit(True).alias(f"{c}__set") for c in columns])
    ch = changes.select(*keys, *columns, F.col(order).cast("long").alias("_order"),
                        *[F.col(f"{c}__set") for c in columns])
    both = base.unionByName(ch)
    aggs = [F.max_by(F.col(c), F.when(F.col(f"{c}__set"), F.coalesce(F.col("_order"), F.lit(-(2 ** 62)))))
            .alias(c) for c in columns]
    return both.groupBy(*keys).agg(*aggs)


def aggregate_load(current: DataFrame, changes: DataFrame, keys: Sequence[str], reducers: dict[str, str]) -> DataFrame:
    """Aggregate-table load: rows with equal keys merge by ``sum``, ``min``, ``max`` or
    ``replace`` (the changes' value wins) per column."""
    cols = list(reducers)
    both = current.select(*keys, *cols, F.lit(0).alias("_side")).unionByName(
        changes.select(*keys, *cols, F.lit(1).alias("_side")))
    fn = {"sum": F.sum, "min": F.min, "max": F.max}
    aggs = [(fn[r](c) if r in fn else F.max_by(F.col(c), F.col("_side"))).alias(c) for c, r in reducers.items()]
    return both.groupBy(*keys).agg(*aggs)


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], renames: dict[str, str] | None = None,
            defaults: dict[str, object] | None = None) -> DataFrame:
    """Select, rename, cast and order columns to ``schema``; absent ones take a default (or NULL)."""
    renames, defaults = renames or {}, defaults or {}
    source = {renames.get(c, c): c for c in df.columns}
    out = []
    for name, dtype in schema:
        if name in source:
            out.append(F.col(source[name]).cast(dtype).alias(name))
        else:
            out.append(F.lit(defaults.get(name)).cast(dtype).alias(name))
    return df.select(*out)


def union_ragged(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
