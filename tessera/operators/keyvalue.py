"""Key-value state and the saved-page catalog, folded from operation logs.

Operations are rows ``(key, op, value, seq)``; the final state keeps, per
key, the effect of the operation with the largest ``seq``.  Keys are
path-like; one leading ``/`` is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import latest_per_key

WRITE_OPS = ("put", "update")
DELETE_OPS = ("delete",)


def normalize_key(key: Column) -> Column:
    return F.regexp_replace(key, "^/", "")


def _changes(ops: DataFrame) -> DataFrame:
    """Operations that change a key; others, and writes without a value, are left out."""
    changing = F.col("op").isin(*DELETE_OPS) | (F.col("op").isin(*WRITE_OPS) & F.col("value").isNotNull())
    return ops.where(changing).select(normalize_key(F.col("key")).alias("key"), "op", "value", "seq").where("key <> ''")


def replay_log(ops: DataFrame) -> DataFrame:
    """Final ``(key, value, seq)`` state after put, update and delete operations.

    The newest operation per key is found with a per-key top-1 that Catalyst limits
    inside each map task, so a hot key does not gather its whole history."""
    last = latest_per_key(_changes(ops), ["key"], [F.col("seq").desc()])
    return last.where(F.col("op").isin(*WRITE_OPS)).select("key", "value", "seq")


def answer_requests(ops: DataFrame) -> DataFrame:
    """What each ``get`` and ``scan`` in the log found: ``(id, operate, found_key, value)``.

    A value lives from its write to the key's next change.  It is listed under
    its own key for gets and under each folder above it for scans, so that all
    requests are answered by one join on the name asked for.  A request that
    finds nothing gives one row with NULLs.
    """
    until = F.lead("seq").over(Window.partitionBy("key").orderBy("seq"))
    spans = _changes(ops).withColumn("until", until).where(F.col("op").isin(*WRITE_OPS))
    parts = F.split("key", "/", -1)

    def place(operate: str, name: Column, found: Column) -> Column:
        return F.struct(F.lit(operate).alias("op"), name.alias("name"), found.alias("found_key"))

    depths = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda k: k < F.size(parts))
    folders = F.transform(depths, lambda k: place(
        "scan", F.array_join(F.slice(parts, F.lit(1), k), "/"),
        F.concat(F.lit("/"), F.array_join(F.slice(parts, k + 1, F.size(parts)), "/"))))
    places = F.concat(
        F.array(place("get", F.col("key"), F.col("key")), place("scan", F.lit(""), F.concat(F.lit("/"), F.col("key")))),
        F.filter(folders, lambda p: p["name"] != ""))
    held = spans.select("seq", "until", "value", F.inline(places))
    asked = normalize_key(F.col("key"))
    requests = ops.where(F.col("op").isin("get", "scan")).select(
        F.col("seq").alias("id"), F.col("op").alias("operate"),
        F.when(F.col("op") == "get", asked).otherwise(F.regexp_replace(asked, r"/\z", "")).alias("asked"))
    found = requests.join(
        held, (F.col("operate") == F.col("op")) & (F.col("asked") == F.col("name")) & (F.col("seq") < F.col("id"))
        & (F.col("until").isNull() | (F.col("id") < F.col("until"))), "left")
    return found.select("id", "operate", "found_key", "value")


def lookup_keys(state: DataFrame, keys: DataFrame) -> DataFrame:
    """Bulk get: every requested key with its value (NULL when absent)."""
    k = keys.select(F.col("key").alias("requested"), normalize_key(F.col("key")).alias("key"))
    return k.join(state.select("key", "value"), "key", "left").select("requested", "key", "value")


def scan_prefix(state: DataFrame, prefix: str) -> DataFrame:
    """Every key below ``prefix`` (recursively), relative to it."""
    p = prefix.strip("/")
    under = state.where(F.col("key").startswith(p + "/")) if p else state
    return under.select(F.col("key").substr(F.lit(len(p) + 2 if p else 1), F.length("key")).alias("key"), "value")


def page_catalog(events: DataFrame) -> DataFrame:
    """Current catalog ``(url, time, title, checked)`` from save, toggle and remove events.

    Per url: the newest save or remove decides whether the page is listed; a
    save resets ``checked`` to true, and every later toggle flips it."""
    e = events.select("url", F.lower(F.col("event")).alias("event"), "time", "title", "seq").where(
        F.col("event").isin("save", "toggle", "remove") & F.col("url").isNotNull())
    anchors = latest_per_key(e.where(F.col("event").isin("save", "remove")), ["url"], [F.col("seq").desc()])
    saved = anchors.where(F.col("event") == "save").select("url", "time", "title", F.col("seq").alias("_saved_at"))
    toggles = e.where(F.col("event") == "toggle").select("url", F.col("seq").alias("_t"))
    flips = saved.join(toggles, "url", "left").where(F.col("_t") > F.col("_saved_at")).groupBy("url").agg(
        F.count(F.lit(1)).alias("_flips"))
    j = saved.join(flips, "url", "left")
    return j.select("url", "time", "title",
                    (F.coalesce(F.col("_flips"), F.lit(0)) % 2 == 0).alias("checked"))
