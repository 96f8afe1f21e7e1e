"""Assistant jobs over ``session_log`` (messages, tool calls, storage operations, saved
pages, per-chunk replies) and ``generation`` (evaluation records with their logs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators import inference as inf
from tessera.operators import keyvalue as kv
from tessera.operators import messages as msg
from tessera.sources.tables import Tables

CODE_TAG, CHART_TAG, MATH_TAG = "all_ci", "visualization", "number"


def _logged(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return Tables(spark, base).session_log.where(F.col("kind") == kind)


# --- messages, tools and replies --------------------------------------------------------


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return _logged(spark, base, "message").select("conv_id", "turn", F.col("name").alias("role"), "content")


def flatten_content(spark: SparkSession, base: str) -> DataFrame:
    """Every multi-part message as one text, attachments named in a leading note."""
    return msg.flatten_content(_messages(spark, base))


def referenced_files(spark: SparkSession, base: str, defaults: Sequence[str] = ()) -> DataFrame:
    """Per conversation the ``defaults``, then its attached files, in first-seen order."""
    return msg.referenced_files(_messages(spark, base), defaults)


def room_label(args: dict) -> str:
    return f"{args['building']}-{args['room']}"


def object_id(args: dict) -> dict:
    kind, _, ident = args["code"].partition("|")
    return {"type": kind, "id": int(ident)}


# Tools by name, with the arguments they require.
TOOLS = {"room_label": (room_label, ["building", "room"]), "object_id": (object_id, ["code"])}


def apply_tools(spark: SparkSession, base: str) -> DataFrame:
    """Result or error of every logged tool call."""
    calls = _logged(spark, base, "call").select(F.col("id").alias("call_id"), "name", F.col("text").alias("arguments"))
    specs = spark.createDataFrame([(n, required) for n, (_, required) in TOOLS.items()],
                                  "name string, required array<string>")
    return inf.apply_tools(calls, specs, {n: tool for n, (tool, _) in TOOLS.items()})


def gather_answers(spark: SparkSession, base: str) -> DataFrame:
    """One answer per conversation's question from the replies over its document's chunks.

    A chunk that replied twice contributes both replies, the earlier one first."""
    replies = _logged(spark, base, "reply").select(
        F.col("conv_id").alias("question_id"), F.struct("turn", "id").alias("chunk_index"), F.col("text").alias("reply"))
    return msg.gather_answers(replies)


# --- key-value storage and saved pages --------------------------------------------------


def _storage(spark: SparkSession, base: str) -> DataFrame:
    return _logged(spark, base, "storage").select("key", F.col("name").alias("op"), F.col("text").alias("value"),
                                                  F.col("id").alias("seq"))


def kv_replay(spark: SparkSession, base: str) -> DataFrame:
    """What the storage holds after all logged operations."""
    return kv.replay_log(_storage(spark, base))


def kv_requests(spark: SparkSession, base: str) -> DataFrame:
    """What every logged get and scan found at its moment."""
    return kv.answer_requests(_storage(spark, base))


def page_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Saved pages with their time, title and check mark."""
    return kv.page_catalog(_logged(spark, base, "page").select(
        F.col("key").alias("url"), F.col("name").alias("event"), F.col("event_time").alias("time"),
        F.col("text").alias("title"), F.col("id").alias("seq")))


# --- evaluation -------------------------------------------------------------------------


def _tagged(tag: str) -> Column:
    return F.array_contains(F.split("tags", ","), tag)


def _charts(spark: SparkSession, base: str) -> DataFrame:
    """Chart tasks with what their logs show: a saved figure, and observations free of errors."""
    return Tables(spark, base).generation.where(_tagged(CHART_TAG)).select(
        "model", F.col("question").alias("query"), F.col("completion").rlike(r"!\[fig-[0-9]+\]\(").alias("has_figure"),
        (~F.col("completion").rlike(r"error:|Traceback")).alias("error_free"), "verdict")


def extract_tool_calls(spark: SparkSession, base: str) -> DataFrame:
    """Tool calls with arguments and observations from every generation log."""
    return msg.extract_tool_calls(Tables(spark, base).generation, "id", "completion")


def numeric_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy per model on questions whose answer is a number."""
    return ev.numeric_accuracy(Tables(spark, base).generation.where(_tagged(MATH_TAG)), group=["model"])


def execution_rates(spark: SparkSession, base: str) -> DataFrame:
    """How much generated code runs, fails or is missing, per tag."""
    return ev.execution_rates(Tables(spark, base).generation.where(_tagged(CODE_TAG)))


def judged_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy on chart tasks: easy, hard and all."""
    return ev.judged_accuracy(_charts(spark, base))


def scoreboard(spark: SparkSession, base: str) -> DataFrame:
    """Per model: numeric accuracy, share of code that runs and chart accuracy, in percent."""
    code = Tables(spark, base).generation.where(_tagged(CODE_TAG))

    def percent(df: DataFrame, metric: str, passed: Column) -> DataFrame:
        return df.groupBy("model").agg(F.lit(metric).alias("metric"),
                                       (F.avg(F.coalesce(passed, F.lit(False)).cast("int")) * 100).alias("value"))

    numbers = numeric_accuracy(spark, base).select("model", F.lit("numeric").alias("metric"), F.col("percent").alias("value"))
    metrics = numbers.unionByName(percent(code, "executable", F.col("executable_code"))).unionByName(
        percent(_charts(spark, base), "charts", ev.chart_is_right()))
    return ev.scoreboard(metrics, ["numeric", "executable", "charts"])


def failed_cases(spark: SparkSession, base: str, tag: str = CODE_TAG) -> DataFrame:
    """Records of one tag whose code did not run."""
    return ev.failed_cases(Tables(spark, base).generation, tag, "executable_code")


# --- DuckDB statements of the same results ----------------------------------------------

KV_REQUESTS_SQL = """
WITH log AS (SELECT id, name, text, regexp_replace(key, '^/', '') AS k FROM session_log WHERE kind = 'storage'),
v AS (SELECT *, lead(id) OVER (PARTITION BY k ORDER BY id) AS until FROM log
      WHERE k <> '' AND (name = 'delete' OR (name IN ('put', 'update') AND text IS NOT NULL))),
r AS (SELECT id, name, k, regexp_replace(k, '/$', '') AS folder FROM log WHERE name IN ('get', 'scan'))
SELECT r.id, r.name AS operate,
       CASE WHEN r.name = 'get' THEN v.k WHEN folder = '' THEN '/' || v.k ELSE substr(v.k, length(folder) + 1) END AS found_key,
       v.text AS value
FROM r LEFT JOIN v ON v.name <> 'delete' AND v.id < r.id AND (v.until IS NULL OR r.id < v.until)
  AND CASE WHEN r.name = 'get' THEN v.k = r.k ELSE folder = '' OR starts_with(v.k, folder || '/') END
"""
