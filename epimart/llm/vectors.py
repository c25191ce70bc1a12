"""Embedding columns as whole numbers, so that sums, distances and inner products are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit of a component.
STEPS = 256
#: Larger components count as this, so that no distance or inner product leaves 64 bits.
LIMIT = 1 << 25


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are present and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))


def widest(rows: DataFrame, column: str) -> int:
    """The length of the longest vector; shorter ones count as filled up with zeros."""
    return rows.agg(F.max(F.size(column))).first()[0] or 0


def quantized(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of ``floor(256 * x)``."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    values = np.clip(values, -LIMIT, LIMIT).astype(np.int64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
