"""Quality rules: simple counts per document, and lines that a host repeats on many documents.

Navigation, notices and templates recur on a host's pages.  Each line is
hashed after normalising case and white space; a line found in more distinct
texts of one host than the limit is removed from all but the first document
that has it.  A document that loses nearly all of its text that way holds
little of its own and is rejected.

All steps are DataFrame functions.  Texts are read twice: first for their line
hashes, from which the lines above the limits are found and stored by host in
the shared folder, then to count and to remove those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_table

SPACE = r"[ \t\n\x0B\f\r]+"
#: Words in a repeated window.
WINDOW = 5


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of ``words`` that the text has twice or more.

    Window hashes are sorted together with their places, so equal windows
    become neighbours; the words covered follow from the sorted places.  A
    place takes as many low bits of the hash as the number of windows needs.
    """
    hashed = df.withColumn("_w", F.transform("words", lambda x: F.xxhash64(x)))
    parts = ", ".join(f"_w[i + {k}]" for k in range(WINDOW))
    last = f"size(_w) - {WINDOW}"
    hashed = hashed.withColumn("_g", F.expr(f"if({last} > 0, transform(sequence(0, {last}), i -> xxhash64({parts})), null)"))
    again = "size(array_distinct(_g)) < size(_g)"
    hashed = hashed.withColumn("_p", F.expr("shiftleft(1L, length(bin(size(_g))))"))
    packed = "transform(_g, (h, i) -> (h & -_p) | i)"
    hashed = hashed.withColumn("_s", F.expr(
        f"if({again}, transform(sort_array({packed}), x -> int(x & (_p - 1))), null)"))
    twin = "(k > 0 and _g[_s[k - 1]] = _g[i]) or (k < size(_s) - 1 and _g[_s[k + 1]] = _g[i])"
    hashed = hashed.withColumn("_d", F.expr(f"sort_array(filter(_s, (i, k) -> {twin}))"))
    covered = F.expr(f"transform(_d, (i, k) -> if(k = size(_d) - 1, {WINDOW}, least({WINDOW}, _d[k + 1] - i)))")
    return hashed.withColumn("n_repeat_words", F.coalesce(_sum(covered), F.lit(0).cast("long"))).drop("_w", "_g", "_p", "_s", "_d")


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the simple counts of ``text``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, and ``base_failed``.

    Words are runs without ASCII white space.  ``base_failed`` marks texts with
    fewer than 10 words, or with more than a fifth of them in repeated
    five-word windows.  NULL counts as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    out = df.withColumn("words", F.filter(F.split(whole, SPACE), lambda x: x != "")).withColumn("_lines", lines)
    out = out.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    out = _repeated_words(out).drop("words", "_lines")
    return out.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _plain_lines(text: Column) -> Column:
    """The lines of a text, with case and white space normalised."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                       lambda x: F.lower(F.btrim(F.regexp_replace(x, SPACE, " "))))


def _lines_above_limits(df: DataFrame, least: int, percent: int) -> DataFrame:
    """One row per ``host`` with lines above the limits: ``above`` has each line's hash and its first document.

    ``df`` has ``host``, ``text``, its hash ``copy``, and ``document``, a hash of key and text.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "line-rules")
    df.select(
        "host", "copy", F.struct(F.monotonically_increasing_id().alias("row"), "document").alias("first"),
        F.transform(F.array_distinct(F.filter(_plain_lines(F.col("text")), lambda x: x != "")), lambda x: F.xxhash64(x)).alias("lines"),
    ).write.parquet(f"{folder}/lines")
    stored = spark.read.parquet(f"{folder}/lines")

    found = stored.select("host", "copy", "first", F.explode("lines").alias("line"))
    texts = found.groupBy("host", "line", "copy").agg(F.min("first").alias("first")).groupBy("host", "line").agg(
        F.count("*").alias("texts"), F.min("first").alias("first")).where(F.col("texts") > least)
    hosts = stored.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("all_texts"))
    above = texts.join(hosts, "host").where(100 * F.col("texts") > percent * F.col("all_texts"))
    above.groupBy("host").agg(F.collect_list(F.struct("line", F.col("first.document").alias("first"))).alias("above")).write.parquet(
        f"{folder}/above")
    return spark.read.parquet(f"{folder}/above")


def _judged(df: DataFrame, key: str, text: str, host: str, least: int, percent: int, own_percent: int) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with what :func:`quality_rules` adds and ``text`` without the removed lines; its columns are renamed as the dict says."""
    names = {c: f"_c{k}" for k, c in enumerate(df.columns)}
    whole = F.col(names[text])
    rows = df.toDF(*names.values()).withColumns({
        "host": F.coalesce(F.col(names[host]).cast("string"), F.lit("")), "document": F.xxhash64(names[key], names[text])})
    above = _lines_above_limits(rows.select("host", "document", whole.alias("text"), F.xxhash64(whole).alias("copy")), least, percent)
    rows = text_counts(rows.join(above, "host", "left"), names[text])

    rows = rows.withColumn("plain", F.when(F.col("above").isNotNull(), _plain_lines(whole)))
    elsewhere = F.transform(F.filter("above", lambda x: x["first"] != F.col("document")), lambda x: x["line"])
    rows = rows.withColumn("removed", F.array_intersect(F.transform("plain", lambda x: F.xxhash64(x)), elsewhere))

    def is_removed(line: Column) -> Column:
        return F.array_contains("removed", F.xxhash64(line))

    some = F.size("removed") > 0
    left = F.filter(F.split(whole, "\n"), lambda x, k: ~is_removed(F.get("plain", k)))
    rows = rows.withColumns({
        "total": F.when(some, _sum(F.transform("plain", lambda x: F.length(x)))),
        "removed_chars": F.when(some, _sum(F.transform(F.filter("plain", is_removed), lambda x: F.length(x)))).otherwise(F.lit(0).cast("long")),
        names[text]: F.when(some, F.array_join(left, "\n")).otherwise(whole)})
    own = F.coalesce(100 * (F.col("total") - F.col("removed_chars")) >= own_percent * F.col("total"), F.lit(True))
    return rows.withColumn("kept", ~F.col("base_failed") & own), names


def quality_rules(df: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                  least: int = 20, percent: int = 10, own_percent: int = 20) -> DataFrame:
    """One row per row of ``df``: ``key``, ``text`` without the removed lines, the counts of
    :func:`text_counts` for the whole text, ``kept``, and the removed lines' ``removed_chars``.

    A line is above the limit on a host if more than ``least`` distinct texts
    and more than ``percent`` per cent of the host's texts have it; copies of
    one text count once.  A document is kept if it passes the simple rules and
    at least ``own_percent`` per cent of its characters lie in other lines.
    Rows with a NULL host form one host; NULL texts have no words and fail.
    """
    rows, names = _judged(df, key, text, host, least, percent, own_percent)
    return rows.select(
        F.col(names[key]).alias(key), F.col(names[text]).alias(text), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "removed_chars")


def kept_documents(df: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                   least: int = 20, percent: int = 10, own_percent: int = 20) -> DataFrame:
    """The rows of ``df`` that :func:`quality_rules` keeps, with ``text`` without the removed lines."""
    rows, names = _judged(df, key, text, host, least, percent, own_percent)
    # A row number in the condition keeps the optimizer from copying the counts' expressions into the filter.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    return rows.where("kept and row >= 0").select(*[F.col(own).alias(c) for c, own in names.items()])


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """The quality rules on all ``documents``, with ``source`` as the host."""
    return quality_rules(read_table(spark, base, "documents"))


#: The simple counts in SQL, without the repeated windows and the line limits.
TEXT_COUNTS_SQL = r"""
SELECT doc_id,
       len(words) AS n_words,
       length(array_to_string(words, '')) AS word_chars,
       length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines
FROM (SELECT doc_id, text,
             list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words,
             list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
      FROM documents)
"""
