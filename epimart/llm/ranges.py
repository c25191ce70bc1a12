"""Finding a value's range among sorted bounds inside Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence[int], kind: str = "bigint") -> Column:
    """A list from the planning side as one array constant, whatever its length."""
    text = F.lit(",".join(map(str, values)))
    return F.split(text, ",").cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>")


def range_of(value: Column, bounds: Sequence[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    known = constant_array(bounds)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at),
    )
