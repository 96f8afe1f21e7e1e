"""Toxicity by a weighted finite-state grammar of clauses.

Five small transducers read words and write tags: insult, threat, target,
negation and reported speech.  Their composition runs over a clause and keeps
in its state what it has read so far, so an insult counts differently when it
is aimed at someone, denied ("is not an idiot") or quoted ("he said ...").
At the end of a clause its state names the pattern matched.

The insult transducer's words and word beginnings, with their weights, and the
weights of the patterns are learned from labelled documents.  The other word
lists are closed classes of the languages covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm import arrays
from tessera.llm.ngram_join import one_of_each_group
from tessera.llm.samples import in_part, labelled_texts
from tessera.session import run_dir, ship_package
from tessera.sources.tables import read_table

#: Labelled documents to learn from; word beginnings considered, in bytes.
SAMPLE, BEGINNINGS = 12_000, (4, 5, 6)
#: An entry occurs in so many toxic documents, which are this share of those with it.
LEAST, PRECISION = 4, 0.9

#: Closed word classes in English, German, French and Spanish.
THREAT = "kill hurt destroy beat murder töte umbringen schlage tuer frapper détruire matar golpear destruir".split()
TARGET = "you your u he she they him her them du dich dir ihr euch tu te toi vous tú ti usted vosotros".split()
NEGATION = "not never no isn't aren't nicht nie kein keine pas jamais nunca jamás".split()
REPORT = "said says wrote called quoted sagte schrieb nannte dit écrit disait dijo dice escribió".split()

#: State bits of the composed transducer.
_TARGET, _NEGATION, _REPORT, _INSULT, _THREAT, _DENIED, _QUOTED = (1 << k for k in range(7))
PATTERNS = ("insult", "aimed insult", "denied insult", "quoted insult", "aimed threat")
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".!?;\n")] = True


class Grammar(NamedTuple):
    """Sorted hashes and weights of insult words, then of beginnings by length; pattern weights and bias."""

    words: tuple[np.ndarray, np.ndarray]
    beginnings: dict[int, tuple[np.ndarray, np.ndarray]]
    patterns: np.ndarray
    bias: float


def step(state: int, tag: int) -> int:
    """The composed transducer's next state after a word with ``tag``.

    Negation and reported speech change only what follows them.
    """
    if tag & (_INSULT | _THREAT):
        state |= _DENIED * bool(state & _NEGATION) | _QUOTED * bool(state & _REPORT)
    return state | tag


def pattern(state: int) -> int | None:
    """The place in ``PATTERNS`` of what a clause's last state has matched, if anything."""
    if state & _INSULT:
        return 3 if state & _QUOTED else 2 if state & _DENIED else 1 if state & _TARGET else 0
    return 4 if state & _THREAT and state & _TARGET and not state & (_QUOTED | _DENIED) else None


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(arrays.find_words(data, np.array([0, len(data)]), arrays.NON_SPACE).hash)


def _lookup(hashes: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each hash; 0 for those not known."""
    if not len(known):
        return np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, weights[at], 0.0)


def clause_patterns(grammar: Grammar, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the summed insult weights of its clauses by pattern."""
    data = arrays.lower_ascii(data)
    words, hash_of = arrays.find_words(data, offsets, arrays.ALPHANUMERIC), arrays.span_hasher(data)
    out = np.zeros((len(offsets) - 1, len(PATTERNS)))
    if not len(words.start):
        return out
    weight = _lookup(words.hash, *grammar.words)
    for size, entries in grammar.beginnings.items():
        long = np.flatnonzero(words.end - words.start >= size)
        weight[long] = np.maximum(weight[long], _lookup(hash_of(words.start[long], words.start[long] + size), *entries))
    tags = _INSULT * (weight > 0)
    for tag, known in _CLOSED:
        tags |= tag * (_lookup(words.hash, known, np.ones(len(known))) > 0)
    ends = np.cumsum(_CLAUSE_END[data])
    clause = ends[words.start]
    opens = np.flatnonzero((np.diff(clause, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0))
    closes = np.append(opens[1:], len(clause))
    hot = np.flatnonzero(np.bitwise_or.reduceat(tags, opens) & (_INSULT | _THREAT))
    for a, b in zip(opens[hot].tolist(), closes[hot].tolist(), strict=True):
        state = 0
        for tag in tags[a:b][tags[a:b] > 0].tolist():
            state = step(state, tag)
        found = pattern(state)
        if found is not None:
            out[words.text[a], found] += max(1.0, weight[a:b].sum())
    return out


_CLOSED = tuple((tag, _hash_words(words)) for tag, words in
                ((_THREAT, THREAT), (_TARGET, TARGET), (_NEGATION, NEGATION), (_REPORT, REPORT)))


def _learn_insults(sample: DataFrame, toxic: int, clean: int) -> tuple[tuple[np.ndarray, np.ndarray], dict]:
    """Words and beginnings that nearly only toxic documents have, with their log odds as weights."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for s in arrays.slices(batch.column(0)):
                data = arrays.lower_ascii(s.data)
                words, hash_of = arrays.find_words(data, s.offsets, arrays.ALPHANUMERIC), arrays.span_hasher(data)
                for size in (0, *BEGINNINGS):
                    long = words.end - words.start >= max(4, size)
                    start = words.start[long]
                    hashes = hash_of(start, start + size) if size else words.hash[long]
                    order = np.lexsort((words.text[long], hashes))
                    hashes, text = hashes[order], words.text[long][order]
                    first = (np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(text, prepend=-1) != 0)
                    known, place = np.unique(hashes[first], return_inverse=True)
                    bad = np.bincount(place, labels[s.first:s.last][text[first]], len(known)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(known), size), pa.int32()), pa.array(known.view(np.int64)), pa.array(bad),
                         pa.array(np.bincount(place, minlength=len(known)) - bad)], ["size", "hash", "bad", "good"])

    counts = sample.mapInArrow(count, "size int, hash long, bad long, good long").groupBy("size", "hash").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    kept = counts.where((F.col("bad") >= LEAST) & (F.col("bad") * clean >= PRECISION / (1 - PRECISION) * F.col("good") * toxic)
                        & (F.col("bad") >= PRECISION * (F.col("bad") + F.col("good")))).collect()
    entries = {}
    for size in (0, *BEGINNINGS):
        rows = [r for r in kept if r["size"] == size]
        hashes = np.array([r["hash"] for r in rows], np.int64).view(np.uint64)
        weights = np.array([np.log((r["bad"] + 0.5) / toxic * clean / (r["good"] + 0.5)) for r in rows])
        order = np.argsort(hashes)
        entries[size] = (hashes[order], weights[order])
    return entries.pop(0), entries


def _logistic(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Pattern weights (kept near 1) and bias, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    prior = np.append(np.ones(x.shape[1] - 1), -3.0)
    weights, pull = prior.copy(), np.append(np.full(x.shape[1] - 1, 0.5), 1e-3)
    for _ in range(30):
        found = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (found - labels) + pull * (weights - prior)
        weights = weights - np.linalg.solve((x * (found * (1 - found))[:, None]).T @ x + np.diag(pull + 1e-6), slope)
    return weights[:-1], float(weights[-1])


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> Grammar:
    """Learn from a table of bounded size, such as ``labelled_texts`` gives; rows without label are left out.

    Of near-copies (five-word shingles, similarity 0.8 or more) only one
    counts, so that copies of a toxic document don't make its other words look
    like insults.  Different texts count even if they open alike.
    Without labelled rows of both kinds, no word is an insult and only aimed
    threats score.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    path = run_dir(spark, "toxicity-sample")
    distinct = rows.groupBy("text").agg(F.min("label").alias("label")).withColumn("ref", F.xxhash64("text"))
    distinct.write.parquet(f"{path}/distinct")
    one_of_each_group(spark.read.parquet(f"{path}/distinct"), "ref").select("text", "label").repartition(
        spark.sparkContext.defaultParallelism).write.parquet(f"{path}/chosen")
    chosen = spark.read.parquet(f"{path}/chosen")
    kinds = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    none = (np.zeros(0, np.uint64), np.zeros(0))
    if len(kinds) < 2:
        return Grammar(none, {}, np.ones(len(PATTERNS)), -3.0)
    grammar = Grammar(*_learn_insults(chosen, kinds[1], kinds[0]), np.ones(len(PATTERNS)), 0.0)
    shared = spark.sparkContext.broadcast(grammar)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in arrays.slices(batch.column(0)):
                found = np.log1p(clause_patterns(shared.value, s.data, s.offsets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.list_(pa.float64())), batch.column(1).slice(s.first, s.last - s.first)], ["x", "label"])

    found = chosen.mapInArrow(match, "x array<double>, label int").collect()
    weights, bias = _logistic(np.array([r.x for r in found]), np.array([r.label for r in found]))
    return grammar._replace(patterns=weights, bias=bias)


def score_toxicity(df: DataFrame, grammar: Grammar, text: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the toxicity of ``text`` as ``into``, from 0 to 1; NULL and blank texts match no clause."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(grammar)
    kept = [c for c in df.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                total = np.log1p(clause_patterns(own, s.data, s.offsets)) @ own.patterns + own.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, s.last - s.first), pa.array((1 / (1 + np.exp(-np.clip(total, -40, 40)))).round(9))],
                    ["row", "score"])

    rows = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    schema = StructType([rows.schema["row"]]).add("score", "double")
    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in kept], F.col("score").alias(into))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all ``documents``; the fifth that is held out has no part in the grammar."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~in_part("doc_id", 5, 0))
    return score_toxicity(docs, fit(labelled_texts(docs, labels, "toxic", SAMPLE))).select(
        "doc_id", in_part("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
