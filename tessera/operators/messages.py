"""Message content, attachments, tool calls in generation logs and per-chunk answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTACHMENT_KINDS = ("image", "file", "audio", "video")


def _basename(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/\\?#]+)(?:[?#].*)?$", 1)


def attachments(content: Column) -> Column:
    """Attachment paths of a content array, in order."""
    items = F.transform(content, lambda it: F.coalesce(*[it[k] for k in ATTACHMENT_KINDS]))
    return F.filter(items, lambda x: x.isNotNull())


def flatten_content(messages: DataFrame, content: str = "content") -> DataFrame:
    """Multi-part content as text; user and system messages get one leading note naming their attachments.

    Content is ``array<struct<text, image, file, audio, video>>``; text items
    are concatenated in order."""
    c = F.col(content)
    text = F.array_join(F.filter(F.transform(c, lambda it: it["text"]), lambda x: x.isNotNull()), "")
    names = F.transform(attachments(c), _basename)
    note = F.when(F.col("role").isin("user", "system") & (F.size(names) > 0),
                  F.concat(F.lit("[attachments: "), F.array_join(names, ", "), F.lit("]\n"))).otherwise(F.lit(""))
    return messages.select("conv_id", "turn", "role", F.concat(note, text).alias("text"))


def referenced_files(messages: DataFrame, defaults: Sequence[str] = (), content: str = "content") -> DataFrame:
    """Per conversation: the default files, then attached files, without repeats, in first-seen order."""
    att = messages.select("conv_id", "turn", F.posexplode(attachments(F.col(content))).alias("pos", "file"))
    att = att.select("conv_id", F.lit(1).alias("_src"), "turn", "pos", "file")
    if defaults:
        convs = messages.select("conv_id").distinct()
        dflt = convs.select("conv_id", F.posexplode(F.array(*[F.lit(d) for d in defaults])).alias("pos", "file"))
        att = att.unionByName(dflt.select("conv_id", F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("turn"),
                                          "pos", "file"))
    first = att.groupBy("conv_id", "file").agg(F.min(F.struct("_src", "turn", "pos")).alias("_first"))
    g = first.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("_first", "file"))).alias("_f"))
    return g.select("conv_id", F.transform("_f", lambda s: s["file"]).alias("files"))


# Markers of the three tool-call markups mined from generation logs.
TAGGED_CALL = r"(?s)<tool_call>\s*(\{.*?\})\s*</tool_call>(?:\s*<tool_response>\s*(.*?)\s*</tool_response>)?"
MARKED_CALL = (r"(?s)✿FUNCTION✿:\s*(.*?)\s*\n✿ARGS✿:\s*(.*?)"
               r"(?:\n✿RESULT✿:\s*(.*?))?(?=\n?✿RETURN✿|\n✿FUNCTION✿|$)")
REACT_CALL = r"(?s)\nAction:\s*(.*?)\s*\nAction Input:\s*(.*?)(?:\nObservation:\s*(.*?))?(?=\nThought:|\nAction:|$)"


def extract_tool_calls(generations: DataFrame, id_col: str = "gen_id", text: str = "text") -> DataFrame:
    """Tool calls ``(id, style, pos, name, arguments, observation)`` in three markup styles:
    tagged JSON, function markers and ReAct ``Action`` / ``Action Input`` lines."""
    t = F.col(text)
    tagged = generations.select(
        id_col, F.lit("tagged").alias("style"),
        F.posexplode(F.arrays_zip(F.regexp_extract_all(t, F.lit(TAGGED_CALL), 1).alias("body"),
                                  F.regexp_extract_all(t, F.lit(TAGGED_CALL), 2).alias("obs"))).alias("pos", "m"))
    tagged = tagged.select(id_col, "style", "pos", F.get_json_object("m.body", "$.name").alias("name"),
                           F.get_json_object("m.body", "$.arguments").alias("arguments"),
                           F.when(F.col("m.obs") != "", F.col("m.obs")).alias("observation"))

    def triple(pattern: str, style: str, source: Column) -> DataFrame:
        z = F.arrays_zip(F.regexp_extract_all(source, F.lit(pattern), 1).alias("a"),
                         F.regexp_extract_all(source, F.lit(pattern), 2).alias("b"),
                         F.regexp_extract_all(source, F.lit(pattern), 3).alias("c"))
        e = generations.select(id_col, F.lit(style).alias("style"), F.posexplode(z).alias("pos", "m"))
        return e.select(id_col, "style", "pos", F.col("m.a").alias("name"), F.trim(F.col("m.b")).alias("arguments"),
                        F.when(F.col("m.c") != "", F.trim(F.col("m.c"))).alias("observation"))

    marked = triple(MARKED_CALL, "marked", t)
    react = triple(REACT_CALL, "react", F.concat(F.lit("\n"), t))
    return tagged.unionByName(marked).unionByName(react).select(
        id_col, "style", F.col("pos").cast("int"), "name", "arguments", "observation")


# Plain replies that say the chunk holds no answer.
NO_ANSWER = r"(?i)^\s*(<?none>?\s*$|(很)?抱歉|sorry)"
_FENCE = r"(?s)^\s*```\w*\n(.*)\n```\s*$"


def unfenced(text: Column) -> Column:
    """Text without the code fence around it, if there is one."""
    return F.regexp_replace(text, _FENCE, "$1")


def gather_answers(responses: DataFrame, question: str = "question_id", index: str = "chunk_index",
                   reply: str = "reply", sep: str = "\n\n") -> DataFrame:
    """Reduce per-chunk answers to one per question.

    A reply that is a JSON object ``{"res": "ans" | "none", "content": ...}``
    contributes its content when ``res`` is ``ans`` and nothing when it is
    ``none``; other replies contribute their text unless they are empty, the
    bare word ``none`` or an apology.  Contributions are joined in chunk order.
    """
    r = unfenced(F.col(reply))
    is_json = F.json_object_keys(r).isNotNull()
    res = F.lower(F.get_json_object(r, "$.res"))
    content = F.when(is_json, F.when(res == "ans", F.get_json_object(r, "$.content"))).otherwise(
        F.when(~r.rlike(NO_ANSWER), F.trim(r)))
    kept = responses.select(question, index, content.alias("_c")).where(
        F.col("_c").isNotNull() & (F.trim(F.col("_c")) != ""))
    w = kept.groupBy(question).agg(F.count(F.lit(1)).cast("int").alias("n_answers"),
                                   F.array_sort(F.collect_list(F.struct(index, "_c"))).alias("_a"))
    return w.select(question, "n_answers", F.array_join(F.transform("_a", lambda s: s["_c"]), sep).alias("answer"))
