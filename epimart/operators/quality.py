"""Data-quality operators: counts, duplicate and NULL profiles, orphan keys and batch numbering.

Every check is a single aggregation pass over the table it checks (partial aggregation on each task, then a small
final merge), and every one-row result is a global aggregate, so an empty input still yields its row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import verdict
from .transform import union_all


def labelled_count(df: DataFrame, labels: Mapping[str, str], name: str = "records_count") -> DataFrame:
    """One row: the row count of ``df`` (repeats included; 0 when empty) tagged with literal labels."""
    return df.agg(F.count(F.lit(1)).alias(name)).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], F.col(name)
    )


def count_by_dimension(
    fact: DataFrame,
    fact_key: str,
    dim: DataFrame,
    dim_key: str,
    attribute: str,
    values: Sequence[str],
    counted: str,
) -> DataFrame:
    """Non-NULL ``counted`` values of the fact per dimension attribute value, 0 for listed values with no rows.

    One join and one grouped count instead of one scan per attribute value.
    """
    keys = dim.select(F.col(dim_key).alias("_dk"), F.col(attribute).alias("_attr"))
    joined = fact.join(keys, fact[fact_key] == keys["_dk"], "inner")
    counts = joined.groupBy("_attr").agg(F.count(F.col(counted)).alias("_n"))
    spark = fact.sparkSession
    wanted = spark.createDataFrame([(v,) for v in values], "_attr string")
    return wanted.join(counts, "_attr", "left").select(
        F.col("_attr").alias(attribute), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("records_count")
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """Groups of equal rows (NULL equal to NULL) that occur more than once, with their row count."""
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def duplicate_violations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of repeated groups."""
    return duplicate_groups(df, columns).agg(F.count(F.lit(1)).alias("violations"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One ``(table_name, column_name, nulls)`` row per column, from a single scan.

    Only real NULLs count: NaN, the empty string and placeholder text are values.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))


def null_violations(df: DataFrame) -> DataFrame:
    """One row: the number of NULL cells in the whole table (0 for an empty table)."""
    if not df.columns:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("violations"))
    total = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
    return df.agg(total.cast("bigint").alias("violations"))


# Dimension key lists up to this size are broadcast to the fact side of referential checks.
KEY_BROADCAST_ROWS = 1_000_000


def dimension_keys(dim: DataFrame, pk: str, proven_small: bool = False) -> DataFrame:
    """The distinct non-NULL keys of a dimension, ready to broadcast: always when ``proven_small`` (a bound that
    holds by construction), otherwise after checking they number at most ``KEY_BROADCAST_ROWS``."""
    from ..session import bounded_broadcast

    keys = dim.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return F.broadcast(keys) if proven_small else bounded_broadcast(keys, KEY_BROADCAST_ROWS, sized=dim)


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame | None = None, pk: str | None = None,
                keys: DataFrame | None = None) -> DataFrame:
    """Non-NULL foreign keys that match no dimension key.

    Written as an anti-join, so a NULL key in the dimension cannot hide orphans (as ``NOT IN`` would). Pass the
    dimension and its key column, or ``keys`` prepared once with :func:`dimension_keys` when several facts are checked
    against the same dimension; the keys are broadcast, so the fact is not shuffled.
    """
    if keys is None:
        keys = dimension_keys(dim, pk)
    return fact.where(F.col(fk).isNotNull()).join(keys, fact[fk] == keys["_pk"], "left_anti")


def orphan_counts(fact: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """One row: for every foreign-key column in ``keys``, how many of its non-NULL values match no dimension key.

    ``keys`` holds each column's key list from :func:`dimension_keys`. All columns are checked in one pass over the
    fact; the lists hold every key once, so the joins never multiply rows.
    """
    matched = fact.select(*keys)
    for fk, members in keys.items():
        matched = matched.join(members.withColumnRenamed("_pk", f"_{fk}"), F.col(fk) == F.col(f"_{fk}"), "left")
    return matched.agg(*[F.count_if(F.col(fk).isNotNull() & F.col(f"_{fk}").isNull()).alias(fk) for fk in keys])


def next_batch_id(log: DataFrame, where=None) -> DataFrame:
    """One row: the highest ``batch_id`` of the log plus 1, or 1 for an empty log."""
    scope = log if where is None else log.where(where)
    return scope.agg((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).cast("int").alias("batch_id"))


def verdict_rows(checks: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """``(database_name, table_name, dq_type, result)`` per check from one-row ``violations`` frames."""
    rows = [
        v.select(
            F.lit(db).alias("database_name"),
            F.lit(table).alias("table_name"),
            F.lit(kind).alias("dq_type"),
            verdict("violations").alias("result"),
        )
        for db, table, kind, v in checks
    ]
    return union_all(*rows)
