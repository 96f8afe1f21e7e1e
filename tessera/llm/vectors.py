"""Whole-number vectors: which vectors can be used, and how tasks hold them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each component is multiplied by this and rounded down.
SCALE = 256


def named(column: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def usable(vector: Column) -> Column:
    """False for NULL vectors and for those with a NULL or non-finite component."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """``floor(SCALE * c)`` for each component; what exceeds 64 bits becomes the nearest 64-bit number."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def matrix(lists: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    """One row of ``width`` numbers for each list; shorter lists are filled up."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.full((len(sizes), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers, exactly; numbers beyond 64 bits come as Python integers."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    largest = float(np.abs(a.astype(float)).max()) * float(np.abs(b.astype(float)).max()) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b if largest < 2 ** 62 else a.astype(object) @ b.astype(object)


def within_64_bits(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers of any size; what exceeds 64 bits becomes the nearest 64-bit number."""
    return np.clip(numbers, -2 ** 63, 2 ** 63 - 1).astype(np.int64) if numbers.dtype == object else numbers
