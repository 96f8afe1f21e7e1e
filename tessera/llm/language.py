"""Language identification by a linear-chain conditional random field over words.

Each word has features from its beginning and end, its letter n-grams and the
word itself; neighbouring labels are tied by learned transitions.  The
forward-backward algorithm gives each word's chance of belonging to each
language, so text that switches languages is labelled word by word, and a
document's language is the one with most words.

Words are worked on in chains of a fixed length, many chains at a time.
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

#: Words in a chain, and documents to learn from.
CHAIN, SAMPLE = 32, 1500
#: Weights of each kind of feature are kept in so many hashed places.
PLACES = 1 << 14
UNKNOWN = "und"
#: Words are runs of ASCII letters and characters beyond ASCII.
LETTERS = arrays.byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Byte runs in a word: from its start where the first number is 0 or more, else from its end.
RUNS = ((0, 2), (0, 3), (1, 3), (2, 3), (3, 3), (-2, 2), (-3, 3), (-4, 4))


class Field(NamedTuple):
    """Languages, emission weights (feature place, language), transitions and start weights."""

    languages: tuple[str, ...]
    emit: np.ndarray
    move: np.ndarray
    start: np.ndarray


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature places of each word (words x features) and where each text's words begin."""
    data = arrays.lower_ascii(data)
    words = arrays.find_words(data, offsets, LETTERS)
    hash_of, size = arrays.span_hasher(data), words.end - words.start
    out = np.empty((len(size), len(RUNS) + 1), np.int32)
    shift = np.uint64(64 - PLACES.bit_length() + 1)
    out[:, 0] = words.hash >> shift
    for k, (at, length) in enumerate(RUNS):
        start = np.clip(words.start + at if at >= 0 else words.end + at, words.start, words.end)
        end = np.minimum(start + length, words.end)
        out[:, k + 1] = (hash_of(start, end) >> shift).astype(np.int32) + (k + 1) * PLACES
    return out, arrays.bounds(words.text, len(offsets) - 1)


def _chains(values: np.ndarray, at: np.ndarray, fill) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values per word as chains (chains x CHAIN x ...); which places hold words; the text of each chain."""
    count = -(-np.diff(at) // CHAIN)
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), np.diff(at))
    place = (first[text] * CHAIN) + np.arange(len(text)) - at[text]
    out = np.full((first[-1] * CHAIN, *values.shape[1:]), fill, values.dtype)
    held = np.zeros(len(out), bool)
    out[place], held[place] = values, True
    return out.reshape(-1, CHAIN, *values.shape[1:]), held.reshape(-1, CHAIN), np.repeat(np.arange(len(count)), count)


def forward_backward(emission: np.ndarray, held: np.ndarray, move: np.ndarray, start: np.ndarray, pairs: bool = True):
    """Chances of each label at each place of each chain and, with ``pairs``, summed chances of each label pair.

    A chain's words stand at its first places; the rest have no influence.
    """
    kind = emission.dtype
    score = np.exp(emission - emission.max(2, keepdims=True))
    step, length = np.exp(move).astype(kind), emission.shape[1]
    ahead, back = np.empty_like(score), np.ones_like(score)
    now = score[:, 0] * np.exp(start).astype(kind)
    ahead[:, 0] = now / now.sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * score[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (score[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(held[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
    chance = ahead * back
    chance /= chance.sum(2, keepdims=True)
    if not pairs:
        return chance, None
    right = score[:, 1:] * back[:, 1:] * held[:, 1:, None]
    weight = 1 / np.maximum(1e-300, np.einsum("cti,ij,ctj->ct", ahead[:, :-1], step, right))
    return chance, np.einsum("cti,ct,ctj->ij", ahead[:, :-1], weight * held[:, 1:], right) * step


def train(features: np.ndarray, held: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], rounds: int = 4,
          batch: int = 200) -> Field:
    """Fit chains (chains x CHAIN x features) whose words all have the chain's label.

    Half of each batch is made code-switched: from a random place on, a chain
    takes the words of another, so the transitions are learned as well.
    """
    rng, kinds = np.random.default_rng(11), len(languages)
    emit = np.zeros(((len(RUNS) + 1) * PLACES, kinds))
    seen = np.full(emit.shape, 1e-2)
    move, start = np.eye(kinds) * 2.0, np.zeros(kinds)
    for _ in range(rounds):
        order = rng.permutation(len(features))
        for k in range(0, len(order), batch):
            own = order[k:k + batch]
            other = rng.permutation(own)
            cut = np.where(rng.random(len(own)) < 0.5, rng.integers(1, CHAIN, len(own)), CHAIN)
            later = (np.arange(CHAIN) >= cut[:, None]) & held[own] & held[other]
            x = np.where(later[..., None], features[other], features[own])
            truth = np.eye(kinds)[np.where(later, labels[other][:, None], labels[own][:, None])]
            chance, pairs = forward_backward(emit[x].sum(2), held[own], move, start)
            error = (chance - truth) * held[own][..., None]
            both = held[own][:, 1:, None, None] * truth[:, :-1, :, None] * truth[:, 1:, None, :]
            used, place = np.unique(x, return_inverse=True)
            for j in range(kinds):
                slope = np.bincount(place.ravel(), np.repeat(error[..., j].ravel(), x.shape[2]), len(used))
                seen[used, j] += slope ** 2
                emit[used, j] -= 0.3 * slope / np.sqrt(seen[used, j])
            move -= 0.5 * (pairs - both.sum((0, 1))) / max(1, held[own].sum())
            start -= 0.5 * (chance[:, 0] - truth[:, 0]).mean(0)
    return Field(languages, emit.astype(np.float32), move, start)


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> Field | None:
    """Learn from a table of bounded size, such as ``labelled_texts`` gives; rows without text or label are left out.

    All words of each text are used, in chains of ``CHAIN``.
    """
    ship_package(labelled.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in arrays.slices(batch.column(0)):
                places, at = word_features(s.data, s.offsets)
                rows = []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    rows.append([places[k:min(k + CHAIN, b)].tobytes() for k in range(a, b, CHAIN)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.list_(pa.binary())), batch.column(1).slice(s.first, s.last - s.first)], ["chains", "label"])

    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    found = [(np.frombuffer(c, np.int32).reshape(-1, len(RUNS) + 1), r.label)
             for r in rows.mapInArrow(describe, "chains array<binary>, label string").collect() for c in r.chains]
    if not found:
        return None
    languages = tuple(sorted({label for _, label in found}))
    features, held, _ = _chains(np.concatenate([x for x, _ in found]), np.cumsum([0, *[len(x) for x, _ in found]]), 0)
    return train(features, held, np.array([languages.index(label) for _, label in found]), languages)


def word_chances(field: Field, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of belonging to each language, and where each text's words begin."""
    places, at = word_features(data, offsets)
    if not len(places):
        return np.zeros((0, len(field.languages))), at
    emission = field.emit[places[:, 0]]
    for k in range(1, places.shape[1]):
        emission = emission + field.emit[places[:, k]]
    emission, held, _ = _chains(emission, at, 0)
    chance, _ = forward_backward(emission, held, field.move, field.start, pairs=False)
    return chance[held], at


def predict_language(df: DataFrame, field: Field | None, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``: the language of most words, and its share of them.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there is no model.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in ("lang_pred", "score")]
    if field is None:
        return df.select(*[F.col(f"`{c}`") for c in kept], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = df.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for s in arrays.slices(batch.column(1)):
                chances, at = word_chances(own, s.data, s.offsets)
                sums = np.concatenate([np.zeros((1, len(own.languages))), np.cumsum(chances, axis=0, dtype=float)])
                share = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(1, np.diff(at))[:, None]
                best, plain = share.argmax(1), np.zeros(len(share), bool)
                # Characters beyond ASCII needn't be letters.
                ascii_letters = np.concatenate([[0], np.cumsum((s.data < 128) & LETTERS[s.data])])
                for k in np.flatnonzero(ascii_letters[s.offsets[1:]] == ascii_letters[s.offsets[:-1]]).tolist():
                    plain[k] = not any(map(str.isalpha, batch.column(1)[s.first + k].as_py() or ""))
                names = [UNKNOWN if p else own.languages[b] for p, b in zip(plain, best, strict=True)]
                score = np.where(plain, 0, np.clip(share[np.arange(len(best)), best], 0, 1)).round(6)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, s.last - s.first), pa.array(names, pa.string()), pa.array(score)],
                    ["row", "lang_pred", "score"])

    rows = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    schema = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema).select(
        *[F.col("row")[c].alias(c) for c in kept], "lang_pred", "score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of all ``documents``; the fifth that is held out has no part in the model."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    field = fit(labelled_texts(docs, docs.where(~in_part("doc_id", 5, 0)), "lang", SAMPLE))
    return predict_language(docs.drop("lang"), field).select("doc_id", in_part("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
