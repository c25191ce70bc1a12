"""Row-wise operators, alignment joins and unions.

All of them are narrow ``DataFrame -> DataFrame`` functions built from the DataFrame API, meant to be chained with
``DataFrame.transform``. Joins state only their keys and join type; the planner picks the strategy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def conform_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    strict: Sequence[str] = (),
) -> DataFrame:
    """Match a target schema by name: rename, reorder and cast.

    Values that do not fit the target type become NULL (``try_cast``), so quality checks can report them instead of
    the load failing; columns listed in ``strict`` (keys) use a plain cast and fail loudly instead.
    """
    renames = dict(renames or {})
    cols: list[Column] = []
    for field in schema.fields:
        source = next((s for s, t in renames.items() if t == field.name), field.name)
        c = F.col(source)
        typed: Column = c.cast(field.dataType) if field.name in strict else c.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return df.select(*cols)


def align_counted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_columns: Sequence[str],
    measures: Mapping[str, str],
    copies: str = "_copies",
) -> DataFrame:
    """Inner equi-join of two feeds on ``keys``, as distinct joined rows with their number of copies in ``copies``.

    Descriptive columns come from the left side. ``measures`` maps each output name to ``"l.<column>"`` or
    ``"r.<column>"``. A key present on one side only drops; repeated keys multiply.

    Each side is first reduced to distinct rows with counts (partial aggregation before any shuffle), so a row
    repeated a large share of a feed is joined once instead of multiplying inside the join; the product of the two
    counts says how many joined rows it stands for. Expand with :func:`expand_copies` where rows are needed.
    """
    def counted(df: DataFrame, cols: Sequence[str], side: str) -> DataFrame:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(f"_n{side}"))

    lcols = list(dict.fromkeys([*left_columns, *keys, *[m[2:] for m in measures.values() if m.startswith("l.")]]))
    rcols = list(dict.fromkeys([*keys, *[m[2:] for m in measures.values() if m.startswith("r.")]]))
    lhs = counted(left.select(*lcols), lcols, "l").alias("l")
    rhs = counted(right.select(*rcols), rcols, "r").alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys])
    out = [F.col(f"l.{c}").alias(c) for c in left_columns]
    out += [F.col(src).alias(alias) for alias, src in measures.items()]
    out.append((F.col("l._nl") * F.col("r._nr")).alias(copies))
    return lhs.join(rhs, cond, "inner").select(*out)


def restrict_to_members(
    df: DataFrame, members: DataFrame, on: Mapping[str, str], max_rows: int | None = None
) -> DataFrame:
    """Rows of ``df`` whose code is among ``members``; a semi-join, so a member listed twice never doubles a row.

    With ``max_rows`` the member list is broadcast after checking it is no larger, so ``df`` is never shuffled.
    """
    if max_rows is not None:
        from ..session import bounded_broadcast

        members = bounded_broadcast(members, max_rows)
    cond = reduce(lambda a, b: a & b, [df[a] == members[b] for a, b in on.items()])
    return df.join(members, cond, "left_semi")


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def stack_measures(frames: Sequence[DataFrame], keys: Sequence[str], measures: Mapping[str, DataType]) -> DataFrame:
    """Stack frames that carry different measures. A measure a frame lacks is 0; a real NULL stays NULL."""
    aligned = []
    for frame in frames:
        present = set(frame.columns)
        cols = [F.col(k) for k in keys]
        for name, kind in measures.items():
            cols.append((F.col(name) if name in present else F.lit(0)).cast(kind).alias(name))
        aligned.append(frame.select(*cols))
    return union_all(*aligned)


def flatten_hierarchy(levels: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Turn ``(frame, name_column, code_column, type_label)`` levels into distinct ``(name, type, code)`` members."""
    parts = [
        frame.select(F.col(name).alias("name"), F.lit(label).alias("type"), F.col(code).alias("code")).distinct()
        for frame, name, code, label in levels
    ]
    return union_all(*parts)


# Largest array of copies built at once when expanding counted rows back into copies.
COPIES_PER_CHUNK = 100_000
# Rows of a stored table with at most this many copies are expanded where they are.
COPIES_IN_PLACE = 64


def expand_copies(
    df: DataFrame, copies: str, first: str | None = None, chunk: int = COPIES_PER_CHUNK, index: str | None = None
) -> DataFrame:
    """Each row repeated ``copies`` times (the count column is dropped), in a single pass.

    Copies are generated in chunks of at most ``chunk`` rows, and the chunks are dealt over all tasks before they are
    expanded, so a row repeated a large share of the table fills neither the memory nor the time of one task.
    ``first`` names an optional boolean column that is true on exactly one copy of each row, ``index`` an optional
    number of each copy, from 0.
    """
    cols = [c for c in df.columns if c != copies]
    n = F.col(copies).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(tasks, *cols, "_chunk")  # a fixed number: small partitions would be merged again
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    rows = chunks.select(*cols, "_chunk", F.posexplode(F.array_repeat(F.lit(0), size)).alias("_pos", "_x"))
    number = F.col("_chunk") * chunk + F.col("_pos")
    extra = [(number == 0).alias(first)] if first else []
    extra += [number.alias(index)] if index else []
    return rows.select(*cols, *extra)


def expand_stored_copies(df: DataFrame, copies: str, index: str) -> DataFrame:
    """:func:`expand_copies` for a stored or checkpointed ``df``, which is cheap to read twice.

    Rows with few copies are expanded where they are; only those with many are shuffled.
    """
    few = F.col(copies) <= COPIES_IN_PLACE
    here = df.where(few).withColumn(index, F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies).cast("long") - 1)))
    return here.drop(copies).unionByName(expand_copies(df.where(~few), copies, index=index))
