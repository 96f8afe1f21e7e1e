"""Words and word n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A Spark batch hands the texts of many rows as one byte buffer.  The functions
here find the words in that buffer and hash them without a Python loop over
rows or words, so a task costs a few array passes over its bytes.  Buffers are
worked through in slices of about two megabytes, which bounds the memory of a
task; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
#: One random 64-bit value for each byte; the seed is part of the hash's definition.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2 ** 64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """``start`` and ``end`` (exclusive) byte positions, text number and 64-bit hash of each word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


class Slice(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch: their bytes and the offsets in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to a word, given the bytes that don't."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs without space, tab, line breaks, vertical tab and form feed.
NON_SPACE = byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay as they are."""
    return _LOWER[data]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts' bytes in slices of about ``size``; NULL texts count as empty."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse (modulo 2**64), 2**bits of each."""
    up, down = np.full((2, 1 << bits), 1, np.uint64)
    up[1:], down[1:] = _MULTIPLIER, _INVERSE
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the byte runs from ``start`` to ``end`` (exclusive) of ``data``.

    Equal runs have equal hashes; different ones differ but for a chance of
    about 2**-64.
    """
    up, down = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """The words of the texts whose bytes lie in ``data`` between ``offsets``.

    A word never reaches over the end of its text.
    """
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty, empty.astype(np.uint64))
    inside = table[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, span_hasher(data)(start, end))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` word hashes; the last ``size - 1`` words start none."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _MULTIPLIER + words[k:k + count]
    return mix(total)


def bounds(text: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` texts begins in arrays that are ordered by text number."""
    return np.searchsorted(text, np.arange(count + 1))


def shingle_sets(words: Words, count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingle hashes of each text, ascending, and where each text's begin.

    A text with fewer words has its whole word sequence as the one shingle;
    a text without words has none.
    """
    at = bounds(words.text, count)
    windows = hash_windows(words.hash, size)
    parts = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a:b - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            parts.append(found[keep])
        else:
            parts.append(hash_windows(words.hash[a:b], b - a) if b > a else windows[:0])
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts) if parts else windows[:0], np.concatenate([[0], np.cumsum(sizes)])
