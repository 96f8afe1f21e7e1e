"""URL filtering: a list of rules decides what it covers, mined token combinations the rest.

FP-growth finds the combinations of URL tokens (host labels, path words, file
ending, query names) that go along with rejected pages.  Combinations with too
little support or confidence are dropped, and so are those that a shorter kept
one implies.  Each combination is indexed under its rarest token; a URL looks
up its own tokens there and is blocked if it has all tokens of a combination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Verdict and place of each listed rule: a host (with its subdomains) and the start of a path.
LISTED = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"
_BLOCKED = "verdict=block"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct ``(verdict, rule)``; NULL if none fits."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, start = rule.partition("/")
        fits = ((host == own_host) | F.endswith(host, F.lit(f".{own_host}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL, each with the part it stands in; numbers don't count."""
    host = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split(F.lower(path_of(url)), r"[/_\-]+|(?=\.)"), lambda x: F.concat(F.lit("path:"), x))
    query = F.transform(F.regexp_extract_all(F.coalesce(F.col(url), F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.filter(F.concat(host, path, query), lambda x: ~x.rlike(r"^\w+:\d*$")))


def mine_combinations(labelled: DataFrame, url: str = "url", blocked: str = "blocked",
                      support: float = 0.002, confidence: float = 0.6) -> DataFrame:
    """``(tokens, support, confidence)`` of token combinations that go along with ``blocked`` URLs."""
    items = F.concat(url_tokens(url), F.when(F.col(blocked), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>")))
    rows = labelled.where(F.col(url).isNotNull() & F.col(blocked).isNotNull()).select(items.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows)
    rules = model.associationRules.where(F.col("consequent")[0] == _BLOCKED).select(
        F.array_sort("antecedent").alias("tokens"), "support", "confidence")
    shorter = rules.select(F.col("tokens").alias("part"), F.explode("tokens").alias("token"))
    longer = rules.select("tokens", F.explode("tokens").alias("token"))
    implied = longer.join(shorter, "token").where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)).select("tokens").distinct()
    return rules.join(implied, "tokens", "left_anti")


def match_combinations(df: DataFrame, combinations: DataFrame, key: str, url: str) -> DataFrame:
    """Distinct ``key`` values of the URLs that have all tokens of some combination."""
    tokens = df.select(key, url_tokens(url).alias("own"))
    used = combinations.select(F.explode("tokens").alias("token")).distinct()
    counts = tokens.select(F.explode("own").alias("token")).join(used, "token", "left_semi").groupBy("token").count()
    index = combinations.select("tokens", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(
        F.min_by("token", F.struct("count", "token")).alias("token"))
    return tokens.select(key, "own", F.explode("own").alias("token")).join(index, "token").where(
        F.size(F.array_except("tokens", "own")) == 0).select(key).distinct()


def filter_urls(df: DataFrame, labelled: DataFrame, key: str = "page_id", url: str = "url",
                rules: Sequence[tuple[str, str]] = LISTED, support: float = 0.002, confidence: float = 0.6) -> DataFrame:
    """One row per row of ``df``: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest listed rule that fits decides; without one, a URL is blocked if
    it has all tokens of a combination mined from ``labelled(url, blocked)``.
    NULL URLs and those without ``://`` have an empty host and path and no
    tokens but their query's.  Rows with equal keys share a mined verdict.
    """
    matched = match_combinations(df, mine_combinations(labelled, support=support, confidence=confidence), key, url)
    judged = df.select(key, host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "_listed", listed_rule(F.col("host"), F.col("path"), rules))
    return judged.join(matched.withColumn("_mined", F.lit("block")), key, "left").select(
        key, "host", "path", F.col("_listed.rule").alias("rule"),
        F.coalesce("_listed.verdict", "_mined", F.lit("allow")).alias("verdict"))


def filtered_pages(spark: SparkSession, base: str) -> DataFrame:
    """A verdict for every URL in ``pages``.

    The number in a page's path names the document that it shows.  Pages whose
    document is labelled as of low quality or toxic are the blocked examples.
    """
    pages = read_table(spark, base, "pages").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/(?:[^/?#]*/)*([0-9]+)', 1) as long)")
    labels = read_table(spark, base, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "blocked")
    return filter_urls(pages, labelled)


#: Host, path and listed rule of each page; the verdict only where a rule decides.
LISTED_PAGES_SQL = r"""
WITH parts AS (
    SELECT page_id, coalesce(lower(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1)), '') AS host,
           coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages),
rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/'))
SELECT p.page_id, p.host, p.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       max_by(r.verdict, length(r.host || r.path)) AS verdict
FROM parts p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
