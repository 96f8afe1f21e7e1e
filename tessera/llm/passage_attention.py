"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages of a fixed number of words.  Each passage is
described by shares of character classes, word lengths and repetition, and
encoded by a small network.  A gated attention network weighs the passages,
and the weighted sum of their codes gives the score.  Only the document's
label is known; which passages give a document away is learned.

Training runs on a sample of labelled documents of bounded size.  Scoring
reads every passage of every text.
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
from tessera.llm.samples import in_part, labelled_texts
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Words in a passage, and labelled documents to learn from.
PASSAGE, SAMPLE = 100, 6000
#: Bytes of text that are described at once; a worker needs about 70 times as many.
AT_ONCE = 1 << 20
#: Character classes by their ASCII members; lower-case letters and the rest are class 0.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'\"-()?", "!", "#*$%&", "|", "<>{}[]=\\/_@~^+`")
_CLASS_OF = np.zeros(256, np.int64)
for _k, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members.encode())] = _k + 1
_CLASS_OF[128:] = len(CLASSES) + 1
_KINDS = len(CLASSES) + 2
FEATURES = _KINDS + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages and, for each text, where its passages begin.

    A text without words has one passage with all features 0.
    """
    count = len(offsets) - 1
    words = arrays.find_words(data, offsets, arrays.NON_SPACE)
    at = arrays.bounds(words.text, count)
    per_text = np.maximum(1, -(-np.diff(at) // PASSAGE))
    first = np.concatenate([[0], np.cumsum(per_text)])
    passage = first[words.text] + (np.arange(len(words.text)) - at[words.text]) // PASSAGE
    out = np.zeros((first[-1], FEATURES))
    if not len(passage):
        return out, first
    # A byte belongs to the passage of the last word that begins at or before it.
    opens = np.flatnonzero(np.diff(passage, prepend=-1))
    edges = np.append(words.start[opens], len(data))
    owner = np.repeat(passage[opens], np.diff(edges))
    kinds = np.bincount(owner * _KINDS + _CLASS_OF[data[edges[0]:]], minlength=out.shape[0] * _KINDS).reshape(-1, _KINDS)
    out[:, :_KINDS] = np.sqrt(kinds / np.maximum(1, kinds.sum(1, keepdims=True)))
    total = np.maximum(1, np.bincount(passage, minlength=len(out)))
    out[:, _KINDS] = np.log1p(np.bincount(passage, words.end - words.start, len(out)) / total)
    same = (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])
    out[:, _KINDS + 1] = np.bincount(passage[1:][same], minlength=len(out)) / total
    keyed = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
    fresh = np.diff(keyed, prepend=keyed[:1] + np.uint64(1)) != 0
    out[:, _KINDS + 2] = np.bincount((keyed[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(out)) / total
    out[:, _KINDS + 3] = np.log1p(total) / 5
    return out, first


class AttentionModel(NamedTuple):
    """Weights: feature scaling, passage encoder, gated attention and output."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(model: AttentionModel, x: np.ndarray, first: np.ndarray):
    """Scores of documents from scaled features, and what the gradient needs."""
    starts, owner = first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
    code = np.tanh(x @ model.encode + model.encode_bias)
    content, gate = np.tanh(code @ model.content), _sigmoid(code @ model.gate)
    weight = (content * gate) @ model.weigh
    weight = np.exp(weight - np.maximum.reduceat(weight, starts)[owner])
    weight /= np.add.reduceat(weight, starts)[owner]
    whole = np.add.reduceat(weight[:, None] * code, starts, axis=0)
    return _sigmoid(whole @ model.output + model.output_bias), (owner, starts, code, content, gate, weight, whole)


def scores(model: AttentionModel, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The score of each document, from 0 to 1."""
    return _forward(model, (features - model.mean) / model.scale, first)[0]


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, size: int = 16, steps: int = 400,
          rate: float = 0.02) -> AttentionModel:
    """Fit by gradient descent (Adam) on all given documents at once."""
    rng = np.random.default_rng(7)
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x = (features - mean) / scale
    shapes = [(x.shape[1], size), (size,), (size, size), (size, size), (size,), (size,), ()]
    weights = [rng.normal(0, 0.3, s) if len(s) else np.zeros(()) for s in shapes]
    moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
    for step in range(1, steps + 1):
        model = AttentionModel(mean, scale, *weights)
        found, (owner, starts, code, content, gate, weight, whole) = _forward(model, x, first)
        error = (found - labels) / len(labels)
        back = (error[:, None] * model.output)[owner]
        d_weight = (code * back).sum(1)
        d_weight = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[owner])
        d_mixed = d_weight[:, None] * model.weigh
        d_content, d_gate = d_mixed * gate * (1 - content ** 2), d_mixed * content * gate * (1 - gate)
        d_code = (weight[:, None] * back + d_content @ model.content.T + d_gate @ model.gate.T) * (1 - code ** 2)
        slopes = [x.T @ d_code, d_code.sum(0), code.T @ d_content, code.T @ d_gate, (content * gate).T @ d_weight, whole.T @ error, error.sum()]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[k]
            moments[k] = (0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2)
            weights[k] = weights[k] - rate * (moments[k][0] / (1 - 0.9 ** step)) / (np.sqrt(moments[k][1] / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(mean, scale, *weights)


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> AttentionModel | None:
    """Learn from a table of bounded size, such as ``labelled_texts`` gives; rows without label are left out.

    All passages of each text are used.  With no labelled row there is no model.
    """
    ship_package(labelled.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in arrays.slices(batch.column(0), AT_ONCE):
                features, first = passage_features(s.data, s.offsets)
                rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.binary()), batch.column(1).slice(s.first, s.last - s.first)], ["features", "label"])

    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    found = rows.mapInArrow(describe, "features binary, label double").collect()
    if not found:
        return None
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in found]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return train(np.concatenate(bags).astype(float), first, np.array([r.label for r in found]))


def score_quality(df: DataFrame, model: AttentionModel | None, text: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the model's score of ``text`` as ``into``: from 0 to 1, higher for label 1.

    NULL and blank texts are scored as one empty passage.  Without a model
    every score is 0.5.
    """
    ship_package(df.sparkSession)
    if model is None:
        return df.withColumn(into, F.lit(0.5))
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows = df.drop(into)
    kept, place = rows.columns, rows.columns.index(text)
    rows = rows.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in arrays.slices(batch.column(0).field(place), AT_ONCE):
                found = scores(shared.value, *passage_features(s.data, s.offsets)).round(9)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(s.first, s.last - s.first), pa.array(found)], ["row", "score"])

    return rows.mapInArrow(run, StructType([*rows.schema]).add("score", "double")).select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("score").alias(into))


def document_quality(spark: SparkSession, base: str) -> AttentionModel | None:
    """The model of ``quality`` from two thirds of the labelled ``documents``."""
    labels = read_table(spark, base, "labels").where(~in_part("doc_id", 3, 1))
    return fit(labelled_texts(read_table(spark, base, "documents"), labels, "quality", SAMPLE))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all ``documents``; the third that is held out has no part in the model."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return score_quality(docs, document_quality(spark, base)).select(
        "doc_id", in_part("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
