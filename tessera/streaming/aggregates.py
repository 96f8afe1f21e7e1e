"""Aggregate tables kept current by streams.

Change activity merges: each micro-batch is aggregated and added to the stored
rows of its keys by sum, minimum and maximum.

Receipts and chat activity also count distinct members (payers, senders).
Spark's streaming state holds the totals and members of every key, in slices by
the members' hash, so that no state row grows with a dominant key.  A
micro-batch emits only the slices it changed, and these replace the stored
ones.  There is no watermark, so late rows count like others.

Both kinds end in a :class:`~tessera.sources.buckets.BucketedTable`: its stored
rows are the result, only buckets with changed keys are rewritten, and a
micro-batch that runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as rec
from tessera.operators.chat import chat_time
from tessera.operators.relational import aggregate_load
from tessera.sources.buckets import BucketedTable
from tessera.streaming.source import run_batches, stream_table

#: Parts of a key's members that are counted apart.
SLICES = 16


def change_activity_table(spark: SparkSession, root: str) -> BucketedTable:
    schema = "table_name string, day date, n_records bigint, max_seq bigint, min_seq bigint, deletes bigint"
    return BucketedTable(spark, f"{root}/table", schema, ["table_name", "day"])


def load_change_activity(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Stream ``space_change`` into the aggregate table of change activity."""
    table = change_activity_table(spark, root)
    reducers = {"n_records": "sum", "max_seq": "max", "min_seq": "min", "deletes": "sum"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        n = rec.normalize(batch).where(F.col("accepted")).withColumn("field_map", F.map_from_arrays("fields", "values"))
        table.merge(rec.change_activity(n), batch_id, lambda current, new: aggregate_load(current, new, table.keys, reducers))

    run_batches(stream_table(spark, base, "space_change", max_files_per_trigger), handle, f"{root}/_checkpoint")


class Totals:
    """Sums and a distinct count per key, kept by a stream in a stored table.

    ``keys`` and ``sums`` map column names to types; ``distinct`` names the
    column that counts distinct non-NULL values of ``member``.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], sums: dict[str, str], distinct: str):
        self.root, self.keys, self.sums, self.distinct = root, list(keys), sums, distinct
        values = {**sums, distinct: "bigint"}
        parts = ", ".join(f"{name}: {kind}" for name, kind in values.items())
        columns = [f"{name} {kind}" for name, kind in {**keys, **values, "slices": f"map<int, struct<{parts}>>"}.items()]
        self.table = BucketedTable(spark, f"{root}/table", ", ".join(columns), self.keys)

    def read(self) -> DataFrame:
        return self.table.read().drop("slices")

    def _replace_slices(self, current: DataFrame, changed: DataFrame) -> DataFrame:
        values = [*self.sums, self.distinct]
        old = current.select(*self.keys, F.explode("slices").alias("slice", "part"), F.lit(0).alias("turn"))
        new = changed.select(*self.keys, "slice", F.struct(*values).alias("part"), F.lit(1).alias("turn"))
        newest = old.union(new).groupBy(*self.keys, "slice").agg(F.max_by("part", "turn").alias("part"))
        return newest.groupBy(*self.keys).agg(
            *[F.sum(f"part.{c}").cast(kind).alias(c) for c, kind in self.sums.items()], F.sum(f"part.{self.distinct}").alias(self.distinct),
            F.map_from_entries(F.collect_list(F.struct("slice", "part"))).alias("slices"))

    def follow(self, rows: DataFrame, member: str) -> None:
        """Bring the table up to date with the stream ``rows``, which has the keys, the values to add up, and ``member``."""
        totals = rows.groupBy(*self.keys, F.pmod(F.xxhash64(member), F.lit(SLICES)).cast("int").alias("slice")).agg(
            *[F.sum(c).cast(kind).alias(c) for c, kind in self.sums.items()],
            F.size(F.collect_set(member)).cast("bigint").alias(self.distinct))
        run_batches(totals, lambda batch, batch_id: self.table.merge(batch, batch_id, self._replace_slices) and None,
                    f"{self.root}/_checkpoint", mode="update")


def load_project_receipts(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``order_payment`` into payments, amount and distinct paid lines per project and pay day."""
    totals = Totals(spark, root, {"project_id": "bigint", "day": "date"}, {"n_payments": "bigint", "received": "decimal(18,2)"}, "payers")
    payments = stream_table(spark, base, "order_payment", max_files_per_trigger).select(
        "project_id", F.to_date("pay_time").alias("day"), F.lit(1).alias("n_payments"), F.col("amount").alias("received"), "order_line_id")
    totals.follow(payments, "order_line_id")
    return totals.read()


def with_project_names(receipts: DataFrame, project: DataFrame) -> DataFrame:
    names = project.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return receipts.join(names, "project_id", "left").select("project_id", "day", "project_name", "n_payments", "received", "payers")


def load_chat_activity(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``chat_log`` into messages, mentions and distinct senders per group and day."""
    totals = Totals(spark, root, {"nick_name": "string", "day": "date"}, {"messages": "bigint", "mentions": "bigint"}, "senders")
    mentions = F.coalesce(F.col("str_content").contains("@"), F.lit(False)).cast("int")
    messages = stream_table(spark, base, "chat_log", max_files_per_trigger).select(
        "nick_name", F.to_date(chat_time(F.col("str_time"))).alias("day"), F.lit(1).alias("messages"), mentions.alias("mentions"), "sender")
    totals.follow(messages.where(F.col("day").isNotNull()), "sender")
    return totals.read().select("nick_name", "day", "messages", "senders", "mentions")
