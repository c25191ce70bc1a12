"""Dimensional-model operators: members, surrogate keys, star joins and parent lookups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, store_rows
from .transform import expand_stored_copies


def _ordered(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``; NULL is a value like any other."""
    return df.select(*columns).distinct()


def mean_by_parent(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Plain (unweighted) mean of a DECIMAL(5,2) value per group over non-NULL values, rounded half up to 2 places.

    The sum is exact and the division keeps 20+ decimal places before the final rounding, so the result is the
    exactly rounded mean; NULL when a group has no non-NULL value.
    """
    agg = df.groupBy(*keys).agg(F.sum(value).alias("_s"), F.count(value).alias("_n"))
    mean = F.when(F.col("_n") > 0, F.round(F.col("_s") / F.col("_n"), 2))
    return agg.select(*keys, mean.cast("decimal(5,2)").alias(out))


def dimension_key(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Gap-free 1..n key over a small dimension, in the given order.

    A single ordered window runs in one task, which is right for member lists bounded by the geography (hundreds
    to thousands of rows); large tables use :func:`gapless_row_numbers`.
    """
    w = Window.orderBy(*_ordered(order))
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def _running_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill ``_gl_start``: how many copies the rows before this one in the partition stand for."""
    total = 0
    for batch in batches:
        at = batch.schema.get_field_index("_gl_start")
        copies = batch.column("_gl_copies").to_numpy()
        ends = total + np.cumsum(copies)
        yield batch.set_column(at, batch.schema.field(at), pa.array(ends - copies))
        total = int(ends[-1]) if len(ends) else total


def gapless_row_numbers(
    df: DataFrame, order: Sequence[str | Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..n without gaps in a multi-column order, without moving the table to one task.

    1. Count the copies of every distinct row, so that a row repeated a third of the table is sorted only once.
    2. Range-partition the distinct rows by ``order`` and then by their other columns, sort each partition and sum up
       the copies before each row. Range bounds come from sampling, so the rows are stored with their partition: the
       sums per partition and the numbers must not come from two different ones.
    3. Turn the sums per partition, one row each however large the input, into offsets, send them to all tasks, and
       make the copies again, each with its own number.

    Rows that tie in ``order`` are numbered by their other columns, so equal inputs get equal numbers. The result is a
    BIGINT column ``name`` in front of the input columns, which must be of types that can be grouped and sorted.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_gl_copies"))
    sort_cols = _ordered(order) + [F.col(c).asc_nulls_first() for c in cols if c not in order]
    ranged = distinct.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.select("*", F.spark_partition_id().alias("_gl_part"), F.lit(0).cast("long").alias("_gl_start"))
    summed = store_rows(tagged.mapInArrow(_running_copies, tagged.schema), "numbering")
    sizes = summed.groupBy("_gl_part").agg(F.sum("_gl_copies").alias("size")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_gl_part"]):
        offsets.append((row["_gl_part"], running))
        running += row["size"]
    offsets = spark.createDataFrame(offsets, "_gl_part int, _gl_offset bigint")
    placed = summed.join(F.broadcast(offsets), "_gl_part")
    rows = expand_stored_copies(placed, "_gl_copies", "_gl_copy")
    return rows.select((F.col("_gl_offset") + F.col("_gl_start") + F.col("_gl_copy") + 1).alias(name), *cols)


def fact_key(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Gap-free 1..n surrogate key of a fact table in a multi-column order (see :func:`gapless_row_numbers`)."""
    return gapless_row_numbers(df, order, name)


@dataclass(frozen=True)
class DimensionLookup:
    """How a fact finds one dimension: ``fact_column = dim_column`` and the key it takes from the dimension.

    ``max_rows`` is the size bound under which the dimension is broadcast; it is checked before broadcasting unless
    ``proven`` says the bound holds by construction (a calendar of known length, a fixed band list).
    """

    dimension: DataFrame
    fact_column: str
    dim_column: str
    key: str
    max_rows: int = 1_000_000
    proven: bool = False


def resolve_dimension_keys(df: DataFrame, lookups: Sequence[DimensionLookup], keep: Sequence[str]) -> DataFrame:
    """Star join from the fact side: swap natural keys for dimension keys; rows with no match drop.

    A natural key held by k dimension rows gives k fact rows. ``keep`` lists the fact columns to carry along.
    """
    out = df
    for i, lk in enumerate(lookups):
        dim = lk.dimension.select(F.col(lk.dim_column).alias(f"_dk{i}"), F.col(lk.key))
        dim = F.broadcast(dim) if lk.proven else bounded_broadcast(dim, lk.max_rows, sized=lk.dimension)
        out = out.join(dim, out[lk.fact_column] == dim[f"_dk{i}"], "inner").drop(f"_dk{i}")
    return out.select(*[lk.key for lk in lookups], *keep)


def attach_parent(
    df: DataFrame, hierarchy: DataFrame, child: str, on: str, parent: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Join rows to the de-duplicated hierarchy so that repeated child rows there do not multiply the input.

    With ``max_rows`` the hierarchy is broadcast after checking it is no larger, so ``df`` is never shuffled.
    """
    parents = hierarchy.select(on, *parent).distinct()
    if max_rows is not None:
        parents = bounded_broadcast(parents, max_rows, sized=hierarchy)
    return df.join(parents, df[child] == parents[on], "inner").drop(on)


def join_by_name_and_code(
    dim: DataFrame,
    by_name: DataFrame,
    name_cond: tuple[str, str],
    by_code: DataFrame,
    code_cond: tuple[str, str],
) -> DataFrame:
    """Bridge a name-keyed and a code-keyed dataset through a dimension holding both name and code."""
    d = dim.alias("d")
    a = by_name.alias("n")
    b = by_code.alias("c")
    j = d.join(a, F.col(f"d.{name_cond[0]}") == F.col(f"n.{name_cond[1]}"), "inner")
    return j.join(b, F.col(f"d.{code_cond[0]}") == F.col(f"c.{code_cond[1]}"), "inner")
