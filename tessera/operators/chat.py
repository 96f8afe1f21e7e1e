"""Group-chat exports ``(str_content, str_time, nick_name, sender)``: times, mentions,
per-group transcripts and ticket extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import TEXT_FORMAT, epoch_millis_to_wall, parse_time, strip_ws
from tessera.operators.inference import batch_infer
from tessera.operators.relational import ordered_join

MENTION = r"@([^\p{IsWhite_Space}@]+)"
_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def chat_time(str_time: Column) -> Column:
    """Export time (trimmed): epoch milliseconds (10 to 13 digits, shown in Asia/Shanghai),
    plain ``yyyy-MM-dd HH:mm:ss`` that is a real time, or Java date text; else NULL."""
    return parse_time(str_time, epoch_pattern=r"^[0-9]{10,13}$", trim=True)


def chat_time_text(str_time: Column) -> Column:
    return F.date_format(chat_time(str_time), TEXT_FORMAT)


def digest_time(str_time: Column) -> Column:
    """Transcript time: plain ``yyyy-MM-dd HH:mm:ss`` or a digit run of epoch milliseconds."""
    plain_or_epoch = str_time.rlike(_PLAIN) | str_time.rlike(r"^[0-9]+$")
    epoch = epoch_millis_to_wall(F.when(str_time.rlike(r"^[0-9]{1,15}$"), str_time.try_cast("bigint")))
    return F.when(str_time.rlike(r"^[0-9]+$"), epoch).when(plain_or_epoch, parse_time(str_time, trim=False))


def chat_mentions(chat: DataFrame) -> DataFrame:
    """Who each distinct message mentions with ``@``, in order of occurrence."""
    d = chat.select("nick_name", "sender", "str_time", "str_content").distinct()
    found = F.regexp_extract_all(F.col("str_content"), F.lit(MENTION), 1)
    z = d.select("nick_name", "sender", "str_time", "str_content", F.posexplode(found).alias("pos", "mention"))
    return z.select("nick_name", "sender", "str_time", "str_content", F.col("pos").cast("int"), "mention")


def chat_digest(chat: DataFrame) -> DataFrame:
    """One transcript per chat group: ``time sender: content`` lines in time order.

    A group can hold a large share of all messages, so transcripts are built in
    two steps: partial transcripts per (group, day) in parallel, then the day
    parts of each group joined in day order.  Ordering by time first makes the
    day order agree with the line order.
    """
    kept = chat.where(F.col("str_content").isNotNull() & (strip_ws(F.col("str_content")) != "")
                      & F.col("nick_name").isNotNull())
    ts = digest_time(F.col("str_time"))
    lines = kept.select(
        F.col("nick_name").alias("group_name"), ts.alias("ts"), "sender", "str_content",
        F.concat(F.coalesce(F.date_format(ts, TEXT_FORMAT), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("sender"), F.lit("")), F.lit(": "), F.col("str_content")).alias("line"),
    )
    order = [F.col("ts").isNull(), F.col("ts"), F.col("sender").isNull(), F.col("sender"), F.col("str_content")]
    parts = lines.groupBy("group_name", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), ordered_join(F.col("line"), order, "\n").alias("part"))
    return parts.groupBy("group_name").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        ordered_join(F.col("part"), [F.col("day").isNull(), F.col("day")], "\n").alias("transcript"),
    )


def chat_daily_activity(chat: DataFrame) -> DataFrame:
    """Messages, distinct senders and mention rows per group and day (rows without a time left out)."""
    ts = F.to_date(chat_time(F.col("str_time")))
    d = chat.select("nick_name", ts.alias("day"), "sender", "str_content").where(F.col("day").isNotNull())
    return d.groupBy("nick_name", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_distinct("sender").cast("bigint").alias("senders"),
        F.count_if(F.coalesce(F.col("str_content").contains("@"), F.lit(False))).cast("bigint").alias("mentions"),
    )


def resolve_names(names: DataFrame, directory: DataFrame, name: str = "name", ident: str = "id") -> DataFrame:
    """Map display names to one directory id (the smallest when several match), NULL if unknown.

    ``name`` is the column of ``names``; the directory's is always ``name``."""
    best = directory.groupBy(F.col("name").alias("_n")).agg(F.min(ident).alias("directory_id"))
    return names.join(best, names[name] == best["_n"], "left").drop("_n")


TICKET_SCHEMA = ("array<struct<description:string,reporter:string,owner:string,suggested_action:string,"
                 "sentiment:string>>")
TICKET_INSTRUCTION = (
    "Read the property-management group chat below and list the work tickets it raises as a JSON array. "
    "Each ticket is an object with the keys description, reporter, owner, suggested_action and sentiment "
    "(positive, neutral or negative). Reply with the JSON array only.\n\n"
)


def chat_tickets(digests: DataFrame, model, cache: DataFrame | None = None) -> DataFrame:
    """Work tickets per chat group from its transcript, via a caller-supplied model.

    One model call per distinct transcript (see
    :func:`tessera.operators.inference.batch_infer`); the reply is parsed as a
    JSON array of tickets, and a reply that does not parse yields one row
    with the error."""
    prompts = digests.select("group_name", F.concat(F.lit(TICKET_INSTRUCTION), F.col("transcript")).alias("prompt"))
    answered, _ = batch_infer(prompts, "prompt", model, cache)
    parsed = answered.withColumn("_t", F.from_json(F.col("reply"), TICKET_SCHEMA))
    ok = parsed.where(F.col("_t").isNotNull()).select("group_name", F.posexplode("_t").alias("ticket_no", "t"))
    ok = ok.select("group_name", F.col("ticket_no").cast("int"), "t.description", "t.reporter", "t.owner",
                   "t.suggested_action", "t.sentiment", F.lit(None).cast("string").alias("error"))
    bad = parsed.where(F.col("_t").isNull()).select(
        "group_name", F.lit(None).cast("int").alias("ticket_no"), *[F.lit(None).cast("string").alias(c) for c in (
            "description", "reporter", "owner", "suggested_action", "sentiment")],
        F.coalesce(F.col("error"), F.lit("reply is not a JSON array of tickets")).alias("error"))
    return ok.unionByName(bad)


def roster_mentions(chat: DataFrame, contacts: DataFrame) -> DataFrame:
    """Who each distinct message calls on: contact names that follow an ``@``.

    Where several names fit, the contact with the smallest id is meant.  Names
    are matched on a digest of the message, so that long texts move once."""
    columns = ["nick_name", "sender", "str_time", "str_content"]
    messages = chat.select(*columns).distinct().withColumn("_key", F.sha2(F.to_json(F.struct(*columns)), 256))
    named = contacts.where(strip_ws(F.col("nick_name")) != "")
    roster = named.groupBy(F.col("nick_name").alias("name")).agg(F.min("id").alias("roster_pos"))
    hits = match_roster(messages.where(F.col("str_content").contains("@")), roster, ["_key"])
    called = hits.join(roster, "name").select("_key", "pos", F.col("name").alias("mention"),
                                              F.col("roster_pos").alias("contact_id"))
    return messages.join(called, "_key").drop("_key")


def match_roster(messages: DataFrame, roster: DataFrame, id_cols: list[str], text: str = "str_content") -> DataFrame:
    """Roster names that follow ``@`` in each message, in order; where several roster names
    match at one ``@`` (one a prefix of another), the earliest in roster order wins.

    ``roster`` is ``(name, roster_pos)``.  Matching is an equi-join on the
    prefixes of the text after each ``@`` that are as long as some name, so the
    roster is never compared with messages pairwise.
    """
    sizes = sorted(r[0] for r in roster.select(F.length("name")).distinct().collect() if r[0])
    lengths = F.array(*map(F.lit, sizes)).cast("array<int>")
    after = F.slice(F.split(F.col(text), "@"), 2, 1 << 30)
    seg = messages.select(*id_cols, F.posexplode(after).alias("pos", "_seg"))
    seg = seg.select(*id_cols, "pos", F.explode(F.filter(lengths, lambda n: n <= F.length("_seg"))).alias("_len"), "_seg")
    pref = seg.select(*id_cols, "pos", F.expr("substring(_seg, 1, _len)").alias("name"))
    hits = pref.join(roster.select("name", "roster_pos"), "name")
    best = hits.groupBy(*id_cols, "pos").agg(F.min_by("name", "roster_pos").alias("name"))
    return best.select(*id_cols, F.col("pos").cast("int"), "name")
