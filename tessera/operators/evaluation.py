"""Evaluation metrics over tables of model outputs.

Outcome flags (ran, had code, judged right) are inputs: executing generated
code or asking a judge model happens upstream (for example with
:func:`tessera.operators.inference.batch_infer`); these operators only count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
EASY_MARKER = "<|im_end|>"


def _percent(part: Column, whole: Column) -> Column:
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), 2)


def last_number(text: Column) -> Column:
    """The last number in the text after removing ``,`` and ``+``, as a decimal; NULL when none."""
    cleaned = F.regexp_replace(text, r"[,+]", "")
    found = F.regexp_extract_all(cleaned, F.lit(NUMBER), 0)
    return F.try_element_at(found, F.lit(-1)).try_cast("decimal(38,10)")


def numeric_accuracy(results: DataFrame, completion: str = "completion", answer: str = "answer",
                     group: Sequence[str] = ()) -> DataFrame:
    """Count, correct and percent: a completion is right when its last number equals the
    gold answer's last number; a completion without a number is wrong."""
    pred, gold = last_number(F.col(completion)), last_number(F.col(answer))
    right = F.coalesce(pred == gold, F.lit(False))
    g = results.groupBy(*group).agg(F.count(F.lit(1)).alias("count"), F.count_if(right).alias("correct"))
    return g.withColumn("percent", _percent(F.col("correct"), F.col("count")))


def execution_rates(results: DataFrame, tags: str = "tags", executable: str = "executable_code",
                    missing: str = "missing_code") -> DataFrame:
    """Per evaluation tag: how much generated code runs, runs among those with code, fails or is missing."""
    t = results.select(F.explode(F.split(F.col(tags), ",")).alias("tag"), F.col(executable).alias("_ok"),
                       F.col(missing).alias("_missing"))
    t = t.withColumn("tag", F.trim("tag")).where(F.col("tag") != "")
    has_code = ~F.coalesce(F.col("_missing"), F.lit(False))
    runs = F.coalesce(F.col("_ok"), F.lit(False))
    g = t.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(runs).alias("n_executable"),
        F.count_if(has_code).alias("n_with_code"),
        F.count_if(has_code & ~runs).alias("n_failed"),
        F.count_if(~has_code).alias("n_missing"),
    )
    return g.select(
        "tag", "n", "n_executable", "n_with_code", "n_failed", "n_missing",
        _percent(F.col("n_executable"), F.col("n")).alias("executable_pct"),
        _percent(F.col("n_executable"), F.col("n_with_code")).alias("executable_with_code_pct"),
        _percent(F.col("n_failed"), F.col("n")).alias("failed_pct"),
        _percent(F.col("n_missing"), F.col("n")).alias("missing_pct"),
    )


def chart_is_right(has_figure: str = "has_figure", error_free: str = "error_free", verdict: str = "verdict") -> Column:
    """Right needs a figure, an error-free observation and a verdict containing ``right``."""
    return (F.coalesce(F.col(has_figure), F.lit(False)) & F.coalesce(F.col(error_free), F.lit(False))
            & F.coalesce(F.lower(F.col(verdict)).contains("right"), F.lit(False)))


def judged_accuracy(results: DataFrame, query: str = "query", has_figure: str = "has_figure",
                    error_free: str = "error_free", verdict: str = "verdict") -> DataFrame:
    """Percent right for easy queries (holding the end-of-turn marker), hard ones and all."""
    right = chart_is_right(has_figure, error_free, verdict)
    level = F.when(F.col(query).contains(EASY_MARKER), "easy").otherwise("hard")
    g = results.select(level.alias("level"), right.alias("_right")).rollup("level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_right").alias("n_right"))
    return g.select(F.coalesce(F.col("level"), F.lit("all")).alias("level"), "n", "n_right",
                    _percent(F.col("n_right"), F.col("n")).alias("accuracy"))


def scoreboard(metrics: DataFrame, metric_names: Sequence[str] | None = None) -> DataFrame:
    """One row per model and one column per metric, rounded to two decimals."""
    p = metrics.groupBy("model")
    p = p.pivot("metric", list(metric_names)) if metric_names else p.pivot("metric")
    g = p.agg(F.first("value"))
    return g.select("model", *[F.round(F.col(c), 2).alias(c) for c in g.columns if c != "model"])


def failed_cases(results: DataFrame, tag: str, flag: str, tags: str = "tags") -> DataFrame:
    """Records of one tag whose outcome flag is not true."""
    tagged = F.array_contains(F.transform(F.split(F.col(tags), ","), lambda x: F.trim(x)), tag)
    return results.where(tagged & ~F.coalesce(F.col(flag), F.lit(False)))
