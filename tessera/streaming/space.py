"""Keep the space dimension current while change records stream in.

Three bucketed tables hold the state:

- ``rows``: the current source rows (largest ``seq`` per table and id);
- ``links``: which source rows feed which others.  A format feeds the planned
  houses that name it, a planned house the maps to managed houses, and so on up
  to the spaces.  Each link follows from one source row and is kept when that
  row changes, since what it fed before has to be computed again too;
- ``dimension``: the result.

A micro-batch follows the links from its changed rows to the spaces they can
affect, and from these back to the rows that the spaces are made of.  Only
those rows are read, and only those spaces are computed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as rec
from tessera.operators import space as sp
from tessera.session import run_dir
from tessera.sources import sinks
from tessera.sources.buckets import BucketedTable
from tessera.streaming.source import run_batches, stream_table, write_batch

DIM_SCHEMA = (
    "the_key string, id bigint, tenant_id bigint, project_id bigint, type string, source_id bigint, level1_format_name string, "
    "level2_format_name string, room_no string, plan_room_no string, remaining_build_area decimal(18,2), delete_flag int"
)
DIM_COLUMNS = tuple(column.split()[0] for column in DIM_SCHEMA.split(", "))
#: Links from a format to a space: format, planned house, map, managed house, space.
LONGEST_PATH = 4


def links(rows: DataFrame) -> DataFrame:
    """``(table_name, id, up, other_table, other_id)``: each link that ``rows`` state, seen from both ends.

    ``up`` marks the way from a row to what it is made of."""

    def link(low: str | Column, low_id: Column | str, high: str, high_id: Column | str) -> Column:
        def end(value: str | Column) -> Column:
            return rec.integer_text(F.try_element_at("fields", F.lit(value))) if isinstance(value, str) else value

        return F.struct((F.lit(low) if isinstance(low, str) else low).alias("low"), end(low_id).alias("low_id"),
                        F.lit(high).alias("high"), end(high_id).alias("high_id"))

    kind, own, table = F.try_element_at("fields", F.lit("type")), F.col("id"), F.col("table_name")
    source = F.when(kind == "PLANHOUSE", "spc_plan_house").when(kind == "PUBLICAREA", "spc_public_area").when(
        kind == "MANAGEHOUSE", "spc_manage_house")
    maps = "spc_manage_house_source_map"
    stated = (
        F.when(table == "spc_space", F.array(link(source, "source_id", "spc_space", own)))
        .when(table == "spc_plan_house", F.array(*[link("spc_format", f"level{k}_format_id", "spc_plan_house", own) for k in (1, 2)]))
        .when(table == maps, F.array(link("spc_plan_house", "source_space_id", maps, own), link(maps, own, "spc_manage_house", "manage_house_id"))))
    found = rows.select(F.explode(stated).alias("l")).select("l.*").where("low IS NOT NULL AND low_id IS NOT NULL AND high_id IS NOT NULL")
    ends = F.array(F.struct(F.col("low").alias("table_name"), F.col("low_id").alias("id"), F.lit(False).alias("up"),
                            F.col("high").alias("other_table"), F.col("high_id").alias("other_id")),
                   F.struct(F.col("high").alias("table_name"), F.col("high_id").alias("id"), F.lit(True).alias("up"),
                            F.col("low").alias("other_table"), F.col("low_id").alias("other_id")))
    return found.select(F.inline(ends)).distinct()


class SpaceDimension:
    """The maintained dimension under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.root, keys = root, ["table_name", "id"]
        self.rows = BucketedTable(spark, f"{root}/rows", "table_name string, id bigint, seq bigint, fields map<string,string>", keys, buckets)
        self.links = BucketedTable(spark, f"{root}/links", "table_name string, id bigint, up boolean, other_table string, other_id bigint", keys, buckets)
        self.dimension = BucketedTable(spark, f"{root}/dimension", DIM_SCHEMA, ["id"], buckets)

    def _stored(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back, so that later steps start from rows instead of its whole plan."""
        return sinks.overwrite_table(df, run_dir(df.sparkSession, "space-links"))

    def _reached(self, start: DataFrame, up: bool) -> DataFrame:
        """``start`` and all ``(table_name, id)`` that links lead to from there, in one direction."""
        reached = [start.select("table_name", "id")]
        for _ in range(LONGEST_PATH):
            step = self.links.lookup(reached[-1]).where(F.col("up") == up).select(F.col("other_table").alias("table_name"), F.col("other_id").alias("id"))
            reached.append(self._stored(step.distinct()))
            if reached[-1].isEmpty():
                break
        return self._stored(reduce(DataFrame.union, reached).distinct())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of change records and bring the spaces it affects up to date."""
        accepted, rejected = rec.sorted_records(batch, self._stored)
        write_batch(rejected, f"{self.root}/quarantine", batch_id)
        changed = self._stored(rec.current_rows(accepted).where(F.col("id").isNotNull()))

        def newest(current: DataFrame, new: DataFrame) -> DataFrame:
            return rec.current_rows(current.unionByName(new).withColumnRenamed("fields", "field_map"))

        self.rows.merge(changed, batch_id, newest)
        self.links.merge(links(changed), batch_id, lambda current, new: current.unionByName(new).distinct())
        spaces = self._reached(changed, up=False).where("table_name = 'spc_space'")
        sources = self._stored(self.rows.lookup(self._reached(spaces, up=True)))
        computed = sp.space_dim(sources, spaces.select("id")).select(*DIM_COLUMNS)
        # A space without a row any more keeps only its id here, which removes it.
        changes = spaces.select("id").join(computed.withColumn("alive", F.lit(True)), "id", "left")
        self.dimension.merge(changes, batch_id, lambda current, new: current.join(new.select("id"), "id", "left_anti").unionByName(
            new.where("alive").drop("alive")))

    def follow(self, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream ``space_change``, resumable from the checkpoint under the root; returns the dimension."""
        run_batches(stream_table(self.rows.spark, base, "space_change", max_files_per_trigger), self.apply, f"{self.root}/_checkpoint")
        return self.dimension.read()
